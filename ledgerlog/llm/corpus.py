"""Helpers for keying, labelling and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from ledgerlog.operators.lookup import broadcast_if_small

# The variant is a hash of the text that distinguishes rows that incorrectly share a doc_id.
DOC_KEY = ["doc_id", "variant"]
DOC_KEY_SCHEMA = "doc_id long, variant int"


def text_bytes() -> Column:
    """Cast the ``text`` column to binary, replacing null with empty bytes."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOC_KEY``, binary ``text`` and ``extra_cols`` from rows with a non-null id."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        F.hash(text_bytes()).alias("variant"),
        text_bytes().alias("text"),
        *extra_cols,
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``DOC_KEY``. Small key sets avoid a text shuffle."""
    keys = broadcast_if_small(excluded.select(*DOC_KEY))
    # The merge hint stops Spark broadcasting a large key set; a small set's broadcast hint wins.
    return (
        keyed_texts(docs, row_struct())
        .hint("merge")
        .join(keys, DOC_KEY, "anti")
        .select("row.*")
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``keyed_texts`` with a 0/1 ``label`` for up to ``max_rows`` ids, sampled by hash.

    Null labels are ignored. An id with conflicting labels is labelled 1.
    """
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), (col(label_col) > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
