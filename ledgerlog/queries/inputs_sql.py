"""DuckDB reference SQL for derived tables and expressions shared across queries."""

NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"

# DuckDB's shorthand regex classes are ASCII-only, so define the Unicode equivalents explicitly.
SPACE = r"[\t-\r\x85\p{Z}]"
NOT_SPACE = r"[^\t-\r\x85\p{Z}]"
WORD_CHARACTERS = r"\p{L}\p{N}_"

IS_ERROR = f"""(
    coalesce(upper(level) = 'ERROR', false)
    OR regexp_matches(message, '(^|[^{WORD_CHARACTERS}])(?i:error)($|[^{WORD_CHARACTERS}])')
)"""

IS_TRANSACTION = "regexp_matches(message, 'id: ''[^'']*''')"

IS_OVERDRAWN = "coalesce(payment_balance < 0 OR new_balance < 0, false)"


def day(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def month_sql(timestamp: str) -> str:
    """Build SQL for the UTC month of a timestamp, formatted as ``YYYY-MM``."""
    return f"strftime({day(timestamp)}, '%Y-%m')"


def total(amount: str, condition: str = "true") -> str:
    """Build SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(38, 3))"


def difference_sql(left: str, right: str) -> str:
    """Build SQL for ``left - right``, widening the decimal type to avoid overflow."""
    return f"CAST(CAST({left} AS DECIMAL(19, 3)) - {right} AS DECIMAL(19, 3))"


def build_sync_error_pattern(number_pattern: str) -> str:
    """Build the sync error regex as a SQL string literal."""
    return (
        f"'(?s)userId:{SPACE}*''([^'']+)''.*?subscriptionBalance:{SPACE}*{number_pattern}"
        f".*?paymentBalance:{SPACE}*{number_pattern}'"
    )


def build_sync_errors_sql(number_pattern: str, extra_columns: str = "") -> str:
    """Build SQL for sync errors in ``error_records`` whose balances match ``number_pattern``."""
    pattern = build_sync_error_pattern(number_pattern)
    return f"""
SELECT request_id, regexp_extract(message, {pattern}, 1) AS user_id,
    TRY_CAST(regexp_extract(message, {pattern}, 2) AS DECIMAL(18, 3)) AS subscription_balance,
    TRY_CAST(regexp_extract(message, {pattern}, 3) AS DECIMAL(18, 3)) AS payment_balance,
    time {extra_columns}
FROM error_records
WHERE regexp_matches(message, {pattern})
"""


IS_SYNC_ERROR = f"regexp_matches(message, {build_sync_error_pattern(NUMBER)})"

SYNC_ERRORS = build_sync_errors_sql("([0-9]+)")

SIGNED_SYNC_ERRORS = build_sync_errors_sql(NUMBER)

LEDGER = """
SELECT * EXCLUDE (loaded_at),
    count(*) OVER (PARTITION BY id) AS copies,
    count(DISTINCT request_id) OVER (PARTITION BY id) AS requests
FROM payment_transactions
WHERE id <> '' AND user_id <> '' AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY timestamp, request_id, type, source, action, user_id, payment_balance,
        update_payment_balance, metadata, currency, amount, vat, old_balance, new_balance
) = 1
"""

HISTORY = f"""
SELECT *, {day("timestamp")} AS day, {month_sql("timestamp")} AS month, {IS_OVERDRAWN} AS is_overdrawn,
    EXISTS (
        SELECT 1 FROM ({SIGNED_SYNC_ERRORS}) e
        WHERE e.request_id = l.request_id AND e.user_id = l.user_id
    ) AS has_failed
FROM ({LEDGER}) l
"""
