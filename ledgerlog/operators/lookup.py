"""Join helpers that handle key skew and avoid oversized broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerlog.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 1_000_000

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A lookup table that was just aggregated by the join keys does not, so the hot
    key would stay in one task. Adding the key hash to the join keys forces a separate shuffle of
    that table. Spark can still broadcast it if its runtime size is small enough.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Use this for joins where Spark would learn the size only after it starts shuffling the other
    side, or not at all, as in a stateful stream.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join with salting, limiting each task to about ``rows_per_task`` rows of any one key.

    Rows of a hot key are hashed into as many salt buckets as needed, and the matching lookup rows
    are replicated to each bucket. Unlike ``lookup_join``, this reads ``df`` twice, but it measures
    skew in rows rather than bytes and does not depend on AQE.
    """
    required_buckets = ceil(count("*") / rows_per_task).alias(_SALT)
    hot_keys = broadcast_if_small(
        df.groupBy(*keys).agg(required_buckets).filter(col(_SALT) > 1)
    )
    num_buckets = coalesce(_SALT, lit(1))
    salted, replicated = (
        side.join(hot_keys, list(keys), "left").withColumn(_SALT, salt)
        for side, salt in [
            (df, pmod(xxhash64(*df.columns), num_buckets)),
            (lookup_df, explode(sequence(lit(0), num_buckets - 1))),
        ]
    )
    return salted.join(replicated, [*keys, _SALT]).drop(_SALT)
