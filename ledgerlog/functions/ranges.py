"""Range predicates for splitting and filtering a column's values."""

import heapq
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def range_predicates(value: Column, boundaries: Sequence) -> list[Column]:
    """Build disjoint predicates that cover all non-null values. Each boundary starts a range.

    They are plain comparisons, so a Parquet scan can skip the row groups outside a range.
    """
    inner_ranges = [
        (value >= start) & (value < end) for start, end in pairwise(boundaries)
    ]
    return [value < boundaries[0], *inner_ranges, value >= boundaries[-1]]


def _build_range_sql(col_name: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate nested as a binary search tree to limit comparisons per row."""
    bounds_sql = f"`{col_name}` >= {ranges[0][0]} AND `{col_name}` <= {ranges[-1][1]}"
    mid = len(ranges) // 2
    if not mid:
        return bounds_sql
    return f"{bounds_sql} AND ({_build_range_sql(col_name, ranges[:mid])} OR {_build_range_sql(col_name, ranges[mid:])})"


def prefix_range_filter(
    col_name: str, prefixes: Iterable[int], low_bits: int = 0, max_ranges: int = 64
) -> Column:
    """Build a predicate matching integers that are in ``prefixes`` after dropping ``low_bits`` bits.

    This enables page skipping on a sorted Parquet table. The closest ranges are merged to stay
    within ``max_ranges``, so the result may include false positives.
    """
    if not (values := sorted(set(prefixes))):
        return lit(False)
    gaps = (gap for gap in pairwise(values) if gap[1] - gap[0] > 1)
    widest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [values[0], *(after for _, after in widest_gaps)]
    ends = [*(before for before, _ in widest_gaps), values[-1]]
    ranges = [
        (low << low_bits, ((high + 1) << low_bits) - 1)
        for low, high in zip(starts, ends)
    ]
    return expr(_build_range_sql(col_name, ranges))
