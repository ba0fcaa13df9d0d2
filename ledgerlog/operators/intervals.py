"""Interval overlap join that handles arbitrary interval lengths and skewed keys.

Two intervals overlap if and only if the later start falls inside the other interval. Each side's
starts are joined to the other side's intervals, which finds every pair once without a ``distinct``.

This is an equi-join on bins of several widths, each 16 times the previous one. An interval spans at
most two bins of the smallest width that is at least its length, and a start probes one bin of each
width in use. A single width would either replicate long intervals across too many bins or pair too
many short ones within a bin. Bins with too many starts are salted across several tasks.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sequence,
    unix_micros,
)

from ledgerlog.operators.lookup import ROWS_PER_TASK, salted_join
from ledgerlog.session import run_concurrently
from ledgerlog.workspace import checkpoint

# Bin width is 2**level microseconds. The minimum is about one second.
_MIN_LEVEL = 20
_LEVEL_STEP = 4


class Intervals(NamedTuple):
    """A DataFrame and its ``[start, end)`` timestamp column names. A null end is unbounded."""

    rows: DataFrame
    start: str
    end: str


def _drop_invalid_intervals(intervals: Intervals, keys: Sequence[str]) -> Intervals:
    df, start, end = intervals
    has_length = isnull(end) | (col(start) < col(end))
    return intervals._replace(
        rows=checkpoint(df.dropna(subset=[*keys, start]).filter(has_length))
    )


def _bin_index(micros: Column) -> Column:
    return call_function("shiftright", micros, col("_level"))


def candidates(
    holding: Intervals,
    starting: Intervals,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join each start to the intervals in its bins, a superset of the intervals that contain it."""
    probe_micros = unix_micros(starting.start)
    start_micros = unix_micros(holding.start)
    # Nothing matches after the latest start, so clip all intervals there, even open-ended ones.
    max_probe_micros = starting.rows.agg(F.max(probe_micros)).first()[0] or 0
    end_micros = least(unix_micros(holding.end) - 1, lit(max_probe_micros))
    bits = greatest(log2(end_micros - start_micros + 1), lit(_MIN_LEVEL))
    with_levels = holding.rows.filter(start_micros <= end_micros).withColumn(
        "_level", (ceil(bits / _LEVEL_STEP) * _LEVEL_STEP).cast("int")
    )
    levels = lit(with_levels.agg(collect_set("_level")).first()[0]).cast("array<int>")
    return salted_join(
        starting.rows.withColumn("_level", explode(levels)).withColumn(
            "_bin", _bin_index(probe_micros)
        ),
        with_levels.withColumn(
            "_bin", explode(sequence(_bin_index(start_micros), _bin_index(end_micros)))
        ),
        [*keys, "_level", "_bin"],
        rows_per_task,
    ).drop("_level", "_bin")


def overlap_join(
    left: Intervals,
    right: Intervals,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join left and right rows that have equal ``keys`` and overlapping intervals.

    Intervals are half-open, ``[start, end)``, so adjacent or empty intervals do not match. Rows
    with null keys or null starts are dropped. Duplicate rows each produce their own matches.

    Returns:
        The columns of both sides, ``overlap_start``, and ``overlap_end``, which is null if both
        intervals are open-ended.

    Raises:
        ValueError: If a non-key column name appears on both sides.
    """
    if ambiguous_columns := set(left.rows.columns) & set(right.rows.columns) - set(
        keys
    ):
        raise ValueError(f"Both sides have the columns {sorted(ambiguous_columns)}")
    spark = left.rows.sparkSession
    left, right = run_concurrently(
        spark, *(partial(_drop_invalid_intervals, side, keys) for side in (left, right))
    )
    left_candidates, right_candidates = run_concurrently(
        spark,
        partial(candidates, left, right, keys, rows_per_task),
        partial(candidates, right, left, keys, rows_per_task),
    )
    left_starts_first = col(left.start) <= col(right.start)
    start = greatest(left.start, right.start)
    end = least(left.end, right.end)
    columns = dict.fromkeys([*left.rows.columns, *right.rows.columns])
    return (
        left_candidates.filter(left_starts_first)
        .unionByName(right_candidates.filter(~left_starts_first))
        .filter(end.isNull() | (start < end))
        .select(*columns, start.alias("overlap_start"), end.alias("overlap_end"))
    )
