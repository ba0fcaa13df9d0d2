"""Column expressions for document spans, which are zero-based ``[start, end)`` intervals."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

_MAX_TEXT_OFFSET = 2**31 - 1


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def _gaps(starts: Column, ends: Column, lower: Column, upper: Column) -> Column:
    return zip_with(concat(array(lower), ends), concat(starts, array(upper)), span)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given in any order, into sorted, disjoint spans."""
    gaps = _gaps(sort_array(starts), sort_array(ends), lit(-1), lit(_MAX_TEXT_OFFSET))
    return evaluate_once(
        F.filter(gaps, lambda gap: gap.start < gap.end),
        lambda nonempty: transform(
            F.slice(nonempty, 2, size(nonempty)),
            lambda gap, i: span(nonempty[i].end, gap.start),
        ),
    )


def total_length(spans: Column | str) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from ``data``. Spans must be sorted and disjoint."""

    def concat_gaps(value: Column) -> Column:
        parts = transform(
            _gaps(spans.start, spans.end, lit(0), length(value)),
            lambda gap: substring(value, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    return when(size(spans) > 0, evaluate_once(data, concat_gaps)).otherwise(data)
