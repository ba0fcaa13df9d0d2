"""Parse log text into records by splitting at timestamps, then parsing each record's header.

Both steps are column expressions and need no shuffle. Columns that they do not use, such as
``source_file``, pass through.
"""

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    btrim,
    col,
    concat,
    get,
    left,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    right,
    size,
    split,
    substr,
    when,
)

from ledgerlog.functions import utc
from ledgerlog.functions.log_format import (
    HEADER_FIELDS,
    OTHER_LINE_BREAKS,
    RECORD_BOUNDARY,
    STANDARD_HEADER,
    WHITE_SPACE,
)
from ledgerlog.functions.text import pushdown_barrier, contains_any, first_line
from ledgerlog.operators.running import with_position

RECORD_CONTENT = (*HEADER_FIELDS, "message")
RECORD_KEY = ("source_file", "record_no")
RECORD_COLUMNS = (*RECORD_CONTENT, *RECORD_KEY)

_TIME_FIELDS = ("time", "secondary_time")
_GROUP_NAME = re.compile(r"\(\?P<\w+>")


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )


def split_at_record_starts(text: Column) -> Column:
    """Split LF-normalized text at every newline followed by a timestamp."""
    return split(text, f"(?U){RECORD_BOUNDARY}")


def normalize_inner_line_breaks(record: Column) -> Column:
    """Convert uncommon line breaks to LF. Apply after splitting, as they never delimit records."""
    normalized = regexp_replace(record, f"[{OTHER_LINE_BREAKS}]", "\n")
    return when(contains_any(record, OTHER_LINE_BREAKS), normalized).otherwise(record)


def split_records(raw_logs: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode the ``text`` column into one row per record, with ``record_no`` and ``record_text``.

    A record is a line that starts with a timestamp and all lines up to the next such line. Text
    before the first timestamp is a record too, unless it is blank. With ``keep_empty``, a text
    without records produces one row whose new columns are null.
    """
    text = col("text")
    trimmed_text = regexp_replace(text, rf"(?U)\A\s*{RECORD_BOUNDARY}", "")
    ends_in_newline = right(text, lit(1)).isin("\n", *OTHER_LINE_BREAKS)
    records = split_at_record_starts(
        left(text, length(text) - ends_in_newline.cast("int"))
    )
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [name for name in raw_logs.columns if name != "text"]
    return (
        raw_logs.withColumn("text", normalize_line_endings(text))
        .withColumn("text", when(text.rlike(r"(?U)\S"), trimmed_text))
        .select(*passthrough_cols, explode(records).alias("_index", "_record"))
        .select(
            *passthrough_cols,
            (col("_index").cast("bigint") + 1).alias("record_no"),
            normalize_inner_line_breaks(col("_record")).alias("record_text"),
        )
    )


def line_count() -> Column:
    """Return the number of lines in ``record_text``."""
    return size(split("record_text", "\n")).cast("bigint")


def _header_groups(spark: SparkSession, pattern: str) -> tuple[str, list[int]]:
    """Return the pattern in Java regex syntax and each header field's capture group index."""
    java_pattern = _GROUP_NAME.sub("(", pattern)
    try:
        group_count = (
            spark._jvm.java.util.regex.Pattern.compile(java_pattern)
            .matcher("")
            .groupCount()
        )
        named_groups = re.compile(pattern).groupindex if java_pattern != pattern else {}
    except (IllegalArgumentException, re.error) as error:
        raise ValueError(
            f"The header pattern is not a regular expression: {error}"
        ) from None
    if not named_groups and group_count == len(HEADER_FIELDS):
        return java_pattern, list(range(1, group_count + 1))
    if all(field in named_groups for field in HEADER_FIELDS):
        return java_pattern, [named_groups[field] for field in HEADER_FIELDS]
    raise ValueError(
        f"A header pattern needs seven groups, in order or by name: {', '.join(HEADER_FIELDS)}"
    )


def parse_headers(
    records: DataFrame, header_pattern: str = STANDARD_HEADER
) -> DataFrame:
    """Replace the ``record_text`` column with the seven header fields and ``message``.

    ``header_pattern`` is matched at the start of the first line. It has one capture group per
    header field, either in field order or named ``(?P<field>...)``. Empty captures and invalid
    timestamps become null. The message is the trimmed remainder of the first line plus all
    continuation lines, or the whole record if the pattern does not match.

    Raises:
        ValueError: If the pattern is malformed or lacks a group.
    """
    pattern, groups = _header_groups(records.sparkSession, header_pattern)
    record = col("record_text")
    # Extract all fields in one regex pass by rewriting the header as one line per capture group,
    # followed by the rest of the line.
    replacement = "".join(f"${group}\n" for group in groups)
    rewritten = regexp_replace(first_line(record), rf"(?U)\A(?:{pattern})", replacement)

    parts = col("_parts")
    matched = size(parts) > 1
    fields = {
        name: when(matched & (get(parts, index) != ""), get(parts, index))
        for index, name in enumerate(HEADER_FIELDS)
    }
    fields |= {name: utc.parse_time(fields[name]) for name in _TIME_FIELDS}
    rest_of_line = btrim(get(parts, len(groups)), lit(WHITE_SPACE))
    remaining_lines = substr(record, length(first_line(record)) + 1)
    fields["message"] = when(matched, concat(rest_of_line, remaining_lines)).otherwise(
        record
    )

    passthrough_cols = [name for name in records.columns if name != "record_text"]
    return records.withColumn(
        "_parts", pushdown_barrier(split(rewritten, "\n"))
    ).select(*(value.alias(name) for name, value in fields.items()), *passthrough_cols)


def parse_records(
    raw_logs: DataFrame, header_pattern: str = STANDARD_HEADER
) -> DataFrame:
    """Parse rows of ``source_file`` and ``text`` into typed records."""
    return parse_headers(split_records(raw_logs), header_pattern)


def union_in_time_order(**origins: DataFrame) -> DataFrame:
    """Union record tables and number the rows by time, with null timestamps last.

    Rows are not deduplicated. Each row's ``origin`` is the keyword its table was passed under.
    """
    combined, *remaining = (
        records.select(lit(name).alias("origin"), *RECORD_COLUMNS)
        for name, records in origins.items()
    )
    for records in remaining:
        combined = combined.unionByName(records)
    return with_position(
        combined, [asc_nulls_last("time"), *RECORD_KEY, "origin"], "position"
    )
