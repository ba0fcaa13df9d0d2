"""Deduplicate boilerplate lines across documents, such as menus, licences and cookie notices.

Implemented entirely with column expressions. Texts are exploded into line digests, documents are
counted per digest, and each text is rebuilt from its remaining line positions. Texts are shuffled
once, for the join with their dropped positions; the text of individual lines is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlog.functions.text import ascii_lower, pushdown_barrier
from ledgerlog.llm.corpus import DOC_KEY, keyed_texts, row_struct
from ledgerlog.llm.spans import evaluate_once
from ledgerlog.llm.tasks import materialize
from ledgerlog.llm.texts import WHITE_SPACE
from ledgerlog.session import get_shuffle_partitions

# Use two 64-bit hashes: a single one would have thousands of collisions in a trillion lines.
_DIGEST_COLUMNS = ["hash_1", "hash_2"]


def _split_lines() -> Column:
    return split(col("text").cast("string"), "\n")


def _select_lines(lines: Column, positions: Column) -> Column:
    # Without evaluate_once, a downstream filter would inline the split and rerun it for every line.
    return evaluate_once(
        lines,
        lambda line_array: transform(positions, lambda position: line_array[position]),
    )


def line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``DOC_KEY``, 0-based ``position`` and digest for lines of at least ``min_chars``."""
    line = col("line")
    return (
        keyed_texts(docs)
        .select(*DOC_KEY, posexplode(_split_lines()).alias("position", "line"))
        .withColumn(
            "line",
            pushdown_barrier(ascii_lower(btrim(line, lit(WHITE_SPACE.decode())))),
        )
        .filter(length(line) >= min_chars)
        .withColumns(
            {
                name: xxhash64(lit(seed), line)
                for seed, name in enumerate(_DIGEST_COLUMNS)
            }
        )
        .drop("line")
    )


def _common_occurrences(digests_df: DataFrame, min_documents: int) -> DataFrame:
    """Filter ``line_digests`` to common lines, adding the ``documents`` count and ``keeper`` id.

    A line may appear in a third of all documents, so rows are salted by document id to avoid skew.
    Distinct document counts are additive across salts, and the window over a digest only processes
    one row per salt.
    """
    salt = pmod(
        xxhash64("doc_id"), lit(get_shuffle_partitions(digests_df.sparkSession))
    )
    salted_df = digests_df.withColumn("salt", salt)
    digest_window = Window.partitionBy(*_DIGEST_COLUMNS)
    common_df = (
        salted_df.groupBy(*_DIGEST_COLUMNS, "salt")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .withColumns(
            {
                "documents": F.sum("documents").over(digest_window),
                "keeper": F.max("keeper").over(digest_window),
            }
        )
        .filter(col("documents") >= min_documents)
    )
    return salted_df.join(common_df, [*_DIGEST_COLUMNS, "salt"])


def find_lines_to_drop(digests_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``DOC_KEY`` and ``position`` of each ``line_digests`` row to remove."""
    occurrences_df = _common_occurrences(digests_df, min_documents)
    return occurrences_df.filter("doc_id != keeper").select(*DOC_KEY, "position")


def _rebuild_documents(
    docs: DataFrame, min_chars: int, min_documents: int, *extra_columns: Column
) -> DataFrame:
    digests_df = materialize(line_digests(docs, min_chars), "line-digests")
    dropped_df = (
        find_lines_to_drop(digests_df, min_documents)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    texts_df = keyed_texts(docs, *extra_columns)
    lines = col("lines")
    retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    rebuilt_text = array_join(_select_lines(lines, retained_positions), "\n")
    return (
        texts_df.join(dropped_df, DOC_KEY, "left")
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            size(lines).cast("long").alias("n_lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
            coalesce(rebuilt_text, col("text").cast("string")).alias("text"),
            *texts_df.drop(*DOC_KEY, "text").columns,
        )
    )


def remove_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest id. Lines are split on LF and
    compared after trimming ASCII whitespace and lowercasing A to Z; those with fewer than
    ``min_chars`` code points left are not compared.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    A line repeated within a document counts once, and its copies are all dropped or all kept. Rows
    with the same id count as one document, but each produces an output row. Rows with a null id are
    dropped, and other columns are ignored.

    Returns:
        ``doc_id``, the original ``n_lines``, the ``dropped`` positions (0-based), and the remaining
        ``text``.
    """
    return _rebuild_documents(docs, min_chars, min_documents)


def without_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Apply ``remove_common_lines`` while preserving all columns of ``docs``.

    Rows with no lines removed are unchanged, even if the text is null or empty. Rows left blank by
    the removal are dropped. For other modified rows, ``n_chars`` is recomputed if present.
    """
    # The text is carried in a separate column, so the struct only needs to record if it was null.
    row_without_text = row_struct().withField("text", when(isnotnull("text"), lit("")))
    is_modified = size("dropped") > 0
    text = col("text")
    row = col("row").withField("text", when(isnotnull("row.text"), text))
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        _rebuild_documents(
            docs, min_chars, min_documents, row_without_text.alias("row")
        )
        .filter(~is_modified | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """List the lines that ``remove_common_lines`` would deduplicate, for review before removal.

    Returns:
        Each ``line`` as it first appears in the document that retains it, the number of
        ``documents`` containing it, and the retaining document's id (``keeper``).
    """
    digests_df = materialize(line_digests(docs, min_chars), "line-digests")
    retained_df = (
        _common_occurrences(digests_df, min_documents)
        .filter("doc_id = keeper")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(struct(*DOC_KEY, "position", "documents")).alias("first"))
        .select("first.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("position", "documents")).alias("kept"))
    )
    lines_with_counts = arrays_zip(
        _select_lines(_split_lines(), col("kept.position")), "kept.documents"
    )
    return (
        keyed_texts(docs)
        .join(retained_df, DOC_KEY)
        .select(
            inline(lines_with_counts).alias("line", "documents"),
            col("doc_id").alias("keeper"),
        )
        .distinct()
    )
