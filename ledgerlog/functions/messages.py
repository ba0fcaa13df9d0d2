"""Predicates and field extractors for a log record's ``level`` and ``message`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
    upper,
)

from ledgerlog.functions import log_format

# Consume the character before the word, because a lookbehind would see only half of the surrogate
# pair for a letter outside the Basic Multilingual Plane.
_ERROR_WORD = r"(?:^|[^\p{L}\p{N}_])(?i:error)(?![\p{L}\p{N}_])"


def is_transaction() -> Column:
    """Return whether the message contains a transaction id."""
    return col("message").rlike(f"id: {log_format.QUOTED_TEXT}")


def payload_value(key: str, value_pattern: str) -> Column:
    """Extract the first unquoted value for ``key`` that matches the pattern, or null if absent."""
    return substring_index(
        regexp_substr("message", lit(f"{key}: {value_pattern}")), " ", -1
    )


def payload_text(key: str) -> Column:
    """Extract the first quoted string for ``key``, which may be empty, or null if absent."""
    entry = regexp_substr("message", lit(f"{key}: {log_format.QUOTED_TEXT}"))
    return substring_index(substring_index(entry, "'", 2), "'", -1)


def is_error() -> Column:
    """Return whether the record has level ERROR or contains the whole word "error". Never null."""
    message = col("message")
    # The substring search rules out most records at a fraction of the cost of the whole-word match.
    has_error_word = message.rlike("(?i)error") & message.rlike(_ERROR_WORD)
    return coalesce((upper("level") == "ERROR") | has_error_word, lit(False))


def sync_error_pattern(signed: bool) -> str:
    """Build a regex that captures the user id, subscription balance and payment balance."""
    number_pattern = log_format.SIGNED_NUMBER if signed else log_format.WHOLE_NUMBER
    return "(?sU)" + log_format.SYNC_ERROR.format(number=number_pattern)


def is_sync_error(signed: bool) -> Column:
    """Return whether the message contains a user id and both of the user's balances."""
    return col("message").rlike(sync_error_pattern(signed))


def extract_user_id() -> Column:
    """Extract the first user id in the message, or an empty string if there is none."""
    return regexp_extract("message", "(?U)" + log_format.USER_ID_PATTERN, 1)
