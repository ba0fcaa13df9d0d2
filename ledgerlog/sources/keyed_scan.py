"""Key lookups on sorted Parquet files using predicate pushdown.

Parquet stores min/max statistics for every page. When the lookup keys are pushed down, each key
costs one page read per file, regardless of key distribution or file size.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgerlog.operators.lookup import MAX_BROADCAST_ROWS
from ledgerlog.session import using_settings
from ledgerlog.workspace import checkpoint

PAGE_ROWS = 128
PAGE_WRITE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}

# Parquet evaluates key lists recursively, so long lists are split across several scans.
KEYS_PER_SCAN = 256
MAX_PUSHED_KEYS = 32 * KEYS_PER_SCAN

# With fewer table bytes per lookup key than this, nearly every page matches and few are skipped.
_MIN_BYTES_PER_KEY = 4096

# IN lists longer than this threshold prune pages only by their min and max values.
_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_SCAN)
}


def _filter_by_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    scans = [
        df.filter(col(column).isin(*batch)) for batch in batched(values, KEYS_PER_SCAN)
    ]
    with using_settings(df.sparkSession, _PUSHDOWN_SETTINGS):
        return checkpoint(reduce(DataFrame.union, scans))


def filter_by_keys(
    df: DataFrame, size_bytes: int, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``lookup_df``. Keys with nulls never match.

    Up to ``MAX_PUSHED_KEYS`` lookup keys can be pushed down to prune pages. Beyond that, only the
    key range is pushed down, and unmatched rows are dropped before any shuffle as long as
    ``lookup_df`` can be broadcast.
    """
    leading_key = keys[0]
    lookup_df = lookup_df.select(*keys).dropna()
    key_stats = lookup_df.agg(
        F.count("*"), F.min(leading_key), F.max(leading_key)
    ).toArrow()
    count, min_key, max_key = (column[0].as_py() for column in key_stats.columns)
    if count == 0:
        return df.limit(0)
    if count <= min(MAX_PUSHED_KEYS, size_bytes // _MIN_BYTES_PER_KEY):
        values = lookup_df.select(leading_key).toArrow()[leading_key].unique().sort()
        df = _filter_by_values(df, leading_key, values.to_pylist())
    else:
        df = df.filter(col(leading_key).between(min_key, max_key))
    lookup_df = (
        broadcast(lookup_df) if count <= MAX_BROADCAST_ROWS else lookup_df.distinct()
    )
    return df.join(lookup_df, list(keys), "semi")
