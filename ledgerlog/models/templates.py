"""Mine log templates from records without message-specific patterns.

Three rules distinguish variables from constant text:

* A token containing a digit is a variable. Masking these reduces the records to a few shapes
  (masked messages) before any shuffle, and the other two rules are learned from those shapes.
* A token is a variable if several distinct tokens occur in its slot: the same position in a line
  of the same length, between the same neighbours.
* The rest of a record is free text if its leading tokens have many distinct continuations and
  line lengths.

Truncated documents all share one template, since the truncation point is not informative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    md5,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from ledgerlog.functions import messages, utc
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.records import RECORD_KEY
from ledgerlog.workspace import checkpoint

WILDCARD = "<*>"
FREE_TEXT = "<...>"
TRUNCATION_MARKER = "{<cut off>"

# Fraction of records trimmed from each end of the logs' time range, to exclude outlier timestamps.
_OUTLIER_SHARE = 0.01

# A token is quoted text, or letters and digits optionally joined by dots, hyphens and similar.
_WORD = r"'[^'\n]*'|<\*>|\w(?:[\w.+/@-]*\w)?"
_WORD_WITH_DIGIT = (
    r"(?U)(?<![\w.+/@-])(?:'(?=[^'\n]*\d)[^'\n]*'|(?=[\w.+/@-]*\d)[\w.:+/@-]*\w)"
)
_PREFIX_AND_WORD = rf"(?sU)(?!\z)(.*?)({_WORD}|\z)"


def _collapse_repeated_lines(text: Column) -> Column:
    """Collapse consecutive duplicate lines so that stack traces of different depths match."""
    return regexp_replace(text, r"(?md)^(.*+)(?:\n\1$)++", "$1")


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.sum("error_records").alias("error_records"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def _aggregate_by_shape(records: DataFrame) -> DataFrame:
    # With a log level, the category is a header tag; otherwise it is the text's first token.
    first_token = when(isnull("level"), col("category"))
    text = rtrim(concat_ws(" ", first_token, "message"), lit(" \n"))
    num_open, num_close = (regexp_count(text, lit(brace)) for brace in ("[{]", "[}]"))
    shape = when(
        first_token.startswith("{") & (num_open > num_close), TRUNCATION_MARKER
    ).otherwise(
        _collapse_repeated_lines(regexp_replace(text, _WORD_WITH_DIGIT, WILDCARD))
    )
    return (
        records.select(
            *RECORD_KEY,
            shape.alias("shape"),
            lit(1).alias("records"),
            messages.is_error().cast("int").alias("error_records"),
            col("time").alias("first_time"),
            col("time").alias("last_time"),
        )
        .distinct()
        .groupBy("shape")
        .agg(*_volume_aggregates())
        .withColumn("shape_id", md5("shape"))
    )


def _words(shapes: DataFrame) -> DataFrame:
    """Explode shapes into tokens, each with its prefix and ``slot``/``opening`` context hashes."""
    prefixes, tokens = (
        regexp_extract_all("line", lit(_PREFIX_AND_WORD), n) for n in (1, 2)
    )
    line = col("words")

    def build_token_struct(token: Column, position: Column) -> Column:
        second_left, left, right = (
            get(line, position + offset) for offset in (-2, -1, 1)
        )
        prefix = get("leads", position)
        # Skip the first token, which identifies the line, and tokens with no constant neighbour.
        has_slot = (
            (position > 0)
            & (token != "")
            & ((left != WILDCARD) | ~right.isin(WILDCARD, ""))
        )
        has_opening = (
            (col("line_no") == 0) & (second_left != WILDCARD) & (left != WILDCARD)
        )
        slot = xxhash64(line[0], size(line), position, left, prefix, right)
        return struct(
            position.alias("place"),
            prefix.alias("lead"),
            token.alias("word"),
            size(line).alias("line_length"),
            when(has_slot, slot).alias("slot"),
            when(has_opening, xxhash64(line[0], position, second_left, left)).alias(
                "opening"
            ),
        )

    lines = posexplode(split("shape", r"(?=\n)")).alias("line_no", "line")
    return (
        shapes.select("shape_id", lines)
        .withColumns({"leads": prefixes, "words": tokens})
        .select(
            "shape_id", "line_no", inline_outer(transform(line, build_token_struct))
        )
    )


def _flag_contexts(
    tokens: DataFrame, key: str, condition: Column, flag: str
) -> DataFrame:
    """Return the ``key`` values that meet an aggregate condition, with column ``flag`` as true."""
    return (
        tokens.filter(isnotnull(key))
        .groupBy(key)
        .agg(condition.alias(flag))
        .filter(flag)
    )


def _derive_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    tokens = _words(shapes)
    num_variants = count_distinct("word")
    num_lengths = count_distinct("line_length")
    is_free_text = (num_variants >= 3 * min_variants) & (num_lengths >= min_variants)
    flagged = lookup_join(
        tokens,
        _flag_contexts(tokens, "slot", num_variants >= min_variants, "varies"),
        ["slot"],
    )
    flagged = lookup_join(
        flagged, _flag_contexts(tokens, "opening", is_free_text, "is_free"), ["opening"]
    )

    placeholder = when(col("is_free"), FREE_TEXT).when(col("varies"), WILDCARD)
    text = concat("lead", placeholder.otherwise(col("word"))).alias("text")
    parts = sort_array(collect_list(struct("line_no", "place", text)))["text"]
    num_parts = coalesce(F.min(when(col("is_free"), col("place") + 1)), count("*"))
    template = _collapse_repeated_lines(array_join(F.slice(parts, 1, num_parts), ""))
    return flagged.groupBy("shape_id").agg(template.alias("template"))


def learn_templates(
    records: DataFrame,
    min_variants: int = 3,
    rare_share: float = 0.0001,
    recent_days: int = 14,
) -> DataFrame:
    """Return one row per template of the full record text, with its volume and time range.

    Args:
        min_variants: Minimum number of distinct tokens for a slot to be treated as a variable.
        rare_share: A template is rare if it covers less than this fraction of all records.
        recent_days: A template is new if it first appears after the logs' start and within this
            many days of their end.
    """
    shapes = checkpoint(_aggregate_by_shape(records))
    templates = checkpoint(
        shapes.join(_derive_templates(shapes, min_variants), "shape_id")
        .groupBy("template")
        .agg(*_volume_aggregates())
    )
    share = col("records") / col("whole.records")
    percentiles = percentile(
        unix_date(utc.day("time")), [_OUTLIER_SHARE, 1 - _OUTLIER_SHARE]
    )
    day_range = records.agg(percentiles).scalar()
    first_day = unix_date(utc.day("first_time"))
    is_new = first_day > greatest(day_range[0], day_range[1] - recent_days)
    return templates.withColumn(
        "whole", templates.agg(struct(*_volume_aggregates())).scalar()
    ).select(
        md5("template").alias("template_id"),
        *templates.columns,
        share.alias("share"),
        (share < rare_share).alias("is_rare"),
        coalesce(is_new, lit(False)).alias("is_new"),
    )
