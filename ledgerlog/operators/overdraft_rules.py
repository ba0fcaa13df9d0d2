"""Overdraft rules defined by accounting as JSON.

A rule looks like ``{"field": "payment_balance", "below": -100, "currency": "AED"}``. The keys
``currency``, ``type`` and ``enabled`` are optional, JSON null counts as absent, and other keys are
ignored. An invalid rule matches nothing and does not affect the other rules.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    sequence,
    signum,
    struct,
    when,
)

from ledgerlog.functions import strict_json
from ledgerlog.functions.text import pushdown_barrier
from ledgerlog.operators.lookup import MAX_BROADCAST_ROWS
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.workspace import checkpoint

BALANCE_FIELDS = ("payment_balance", "old_balance", "new_balance")

_BALANCE_UPPER_BOUND = 1e16
_BALANCE_EPSILON = 0.0005


def _limit(value: Column) -> Column:
    """Parse a JSON threshold, rounded up to three decimals, which matches the same balances."""
    number = strict_json.as_number(value)
    # Digits past the third decimal only matter if nonzero, so collapse them into a single digit.
    truncated = regexp_replace(
        value.try_cast("string"), r"(?<=\.\d{3})0*[1-9]\d*$", "5"
    )
    magnitude = least(
        greatest(F.abs(number), lit(_BALANCE_EPSILON)), lit(_BALANCE_UPPER_BOUND)
    )
    clamped = (signum(number) * magnitude).cast("string")
    threshold = when(magnitude == F.abs(number), truncated).otherwise(clamped)
    return ceil(threshold.cast("decimal(38,20)"), 3)


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse rules into typed columns, with validation errors in ``faults`` (empty if valid)."""
    members = col("members")
    raw = {
        key: members[key] for key in ("field", "below", "currency", "type", "enabled")
    }
    parsed = {
        "field": strict_json.as_string(raw["field"]),
        "below": _limit(raw["below"]),
        "currency": strict_json.as_string(raw["currency"]),
        "type": strict_json.as_string(raw["type"]),
        "enabled": strict_json.as_boolean(raw["enabled"]),
    }
    is_invalid = {
        key: strict_json.is_present(raw[key]) & parsed[key].isNull() for key in raw
    }
    is_invalid["field"] = parsed["field"].isNull() | ~parsed["field"].isin(
        *BALANCE_FIELDS
    )
    is_invalid["below"] = parsed["below"].isNull()
    errors = concat_ws(
        ",", *(when(cond, f"bad_{key}") for key, cond in is_invalid.items())
    )
    rule = struct(
        *(value.alias(key) for key, value in parsed.items()),
        when(members.isNull(), "not_a_json_object").otherwise(errors).alias("faults"),
    )
    return (
        rules.withColumn("members", strict_json.parse_object(col("rule_json"), *raw))
        .withColumn("rule", pushdown_barrier(rule))
        .select("rule_id", "rule_name", "rule_json", "rule.*")
    )


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid rules, each with all of its validation errors."""
    return (
        _parse_rules(rules)
        .filter("faults != ''")
        .select("rule_id", "rule_name", "rule_json", "faults")
    )


class ActiveRules(NamedTuple):
    """The rules to apply, replicated across ``lanes`` salt buckets."""

    copies: DataFrame
    lanes: int


def active_rules(
    rules: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> ActiveRules:
    """Return the valid, enabled rules, prepared for ``rule_hits``.

    Small rule sets are broadcast. For larger ones, joining on the three balance fields would use
    only three tasks, so the join key is salted and the rules are replicated to every salt bucket.
    """
    active = checkpoint(
        _parse_rules(rules)
        .filter("faults = '' AND enabled IS NOT FALSE")
        .select(
            "rule_id",
            "rule_name",
            "field",
            "below",
            col("currency").alias("only_currency"),
            col("type").alias("only_type"),
        )
    )
    if active.count() <= max_broadcast_rows:
        return ActiveRules(broadcast(active.withColumn("lane", lit(0))), 1)
    num_buckets = get_shuffle_partitions(rules.sparkSession)
    salts = explode(sequence(lit(0), lit(num_buckets - 1)))
    return ActiveRules(active.withColumn("lane", salts).hint("merge"), num_buckets)


def rule_hits(transactions: DataFrame, rules: ActiveRules) -> DataFrame:
    """Return one row per active rule and matching transaction. Supports streaming transactions."""
    salt = pmod(F.hash("id", "timestamp"), lit(rules.lanes))
    id_cols = ["id", "user_id", "timestamp", "currency", "type", "lane"]
    return (
        transactions.withColumn("lane", salt)
        .unpivot(id_cols, list(BALANCE_FIELDS), "field", "balance")
        .join(rules.copies, ["field", "lane"])
        .filter("balance < below")
        .filter("only_currency IS NULL OR only_currency = currency")
        .filter("only_type IS NULL OR only_type = type")
        .select("rule_id", "rule_name", "id", "user_id", "timestamp", "balance")
    )
