"""Assemble records from logs that are too large to read whole and were shipped line by line.

Files are never reassembled in full. Lines are grouped into blocks of bounded size, each block is
split independently, and only the fragments at block boundaries are shuffled again to be merged with
those of adjacent blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_set,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from ledgerlog.functions.log_format import STANDARD_HEADER, TIMESTAMP
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.records import (
    RECORD_KEY,
    split_at_record_starts,
    parse_headers,
    normalize_inner_line_breaks,
    normalize_line_endings,
)
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import materialize_scratch_table

LINES_PER_BLOCK = 1_024


def assemble_records(
    lines: DataFrame,
    header_pattern: str = STANDARD_HEADER,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Parse rows of ``source_file``, ``line_no`` and ``line`` into typed records.

    Rows may be unordered or duplicated, and line numbers may have gaps. The result is the same as
    parsing the full text of each file.
    """
    blocks = materialize_scratch_table(_blocks(lines, lines_per_block), "line-blocks")
    fragments = (
        blocks.join(_first_record_numbers(blocks), ["source_file", "block"])
        .select("*", posexplode("fragments").alias("index", "fragment"))
        .select(
            "source_file",
            (col("first_record_no") + col("index")).alias("record_no"),
            "block",
            "fragment",
            col("index").between(1, col("fragment_count") - 2).alias("is_whole"),
        )
        .filter(col("record_no") > 0)
    )
    merged = (
        fragments.filter(~col("is_whole"))
        .groupBy(*RECORD_KEY)
        .agg(_concat_in_order("block", "fragment").alias("fragment"))
    )
    records = (
        fragments.filter("is_whole").select(*RECORD_KEY, "fragment").unionByName(merged)
    )
    record_text = normalize_inner_line_breaks(col("fragment")).alias("record_text")
    return parse_headers(records.select(*RECORD_KEY, record_text), header_pattern)


def _concat_in_order(order_col: str, text_col: str) -> Column:
    """Deduplicate a group's (position, text) pairs and join the texts in order with LF."""
    return array_join(
        sort_array(collect_set(struct(order_col, text_col)))[text_col], "\n"
    )


def _blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Split each block's text into fragments. Every fragment after the first starts a record."""
    block = call_function("div", col("line_no"), lit(lines_per_block))
    # Strip a trailing CR, which is part of the line ending between this block and the next.
    text = normalize_line_endings(
        regexp_replace(_concat_in_order("line_no", "line"), r"\r\z", "")
    )
    first_fragment = col("fragments")[0]
    return (
        lines.groupBy("source_file", block.alias("block"))
        .agg(split_at_record_starts(text).alias("fragments"))
        .withColumns(
            {
                "fragment_count": size("fragments"),
                "continues": (~first_fragment.rlike(rf"(?U)\A{TIMESTAMP}")).cast("int"),
                "starts_blank": ~first_fragment.rlike(r"(?U)\S"),
            }
        )
    )


def _first_record_numbers(blocks: DataFrame) -> DataFrame:
    """Return the record number of each block's first fragment; 0 for a file's leading blanks."""
    new_record_count = col("fragment_count") - col("continues")
    numbered_blocks = with_running_columns(
        blocks.drop("fragments"),
        ["source_file"],
        ["block"],
        totals={"opened": new_record_count},
    ).withColumn("owner", col("opened") - col("fragment_count") + 1)
    # Text before a file's first timestamp counts as a record and increments later record numbers.
    preamble_offsets = (
        numbered_blocks.filter((col("owner") == 0) & ~col("starts_blank"))
        .select("source_file", lit(1).alias("shift"))
        .distinct()
    )
    return lookup_join(numbered_blocks, preamble_offsets, ["source_file"]).select(
        "source_file",
        "block",
        (col("owner") + zeroifnull("shift")).alias("first_record_no"),
    )
