"""DuckDB reference SQL for the queries in ``evidence``."""

from ledgerlog.operators.extraction import TRANSACTION_COLUMNS
from ledgerlog.queries.evidence import SAVED_SEARCH_PATTERNS
from ledgerlog.queries.inputs_sql import IS_OVERDRAWN, LEDGER

REQUEST_EVIDENCE = f"""
WITH stored AS (
    SELECT request_id, 'transaction' AS kind, timestamp AS time, loaded_at, id, user_id, type,
        action, currency, amount, payment_balance, new_balance
    FROM payment_transactions
    UNION ALL BY NAME
    SELECT request_id, 'error' AS kind, time, loaded_at, message FROM error_records
)
SELECT *,
    count(*) OVER (PARTITION BY request_id) - count(*) OVER (PARTITION BY request_id, kind)
        AS partner_rows
FROM stored
WHERE request_id IN (SELECT request_id FROM ({LEDGER}) WHERE {IS_OVERDRAWN})
"""

MESSAGE_MATCHES = "UNION ALL".join(f"""
SELECT {pattern_no} AS pattern_no, source_file, record_no, time, level,
    len(regexp_extract_all(message, '{pattern}')) AS match_count,
    regexp_extract(message, '{pattern}') AS first_match
FROM (SELECT DISTINCT * FROM log_records) WHERE regexp_matches(message, '{pattern}')
""" for pattern_no, pattern in enumerate(SAVED_SEARCH_PATTERNS, start=1))


def _build_ledger_sql(load_filter: str) -> str:
    subquery = f"(SELECT * FROM payment_transactions WHERE {load_filter})"
    return LEDGER.replace("payment_transactions", subquery)


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN l.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in TRANSACTION_COLUMNS
)

LOAD_DIFFERENCES = f"""
SELECT coalesce(l.id, r.id) AS id,
    CASE WHEN r.id IS NULL THEN 'only_left' WHEN l.id IS NULL THEN 'only_right' ELSE 'changed' END
        AS difference,
    CASE WHEN l.id = r.id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
    l.user_id AS left_user_id, r.user_id AS right_user_id,
    l.timestamp AS left_timestamp, r.timestamp AS right_timestamp,
    l.amount AS left_amount, r.amount AS right_amount
FROM ({_build_ledger_sql("loaded_at BETWEEN timestamp AND timestamp + INTERVAL 24 HOURS")}) l
FULL JOIN ({_build_ledger_sql("loaded_at < TIMESTAMPTZ '2024-09-01 00:00:00+00'")}) r ON l.id = r.id
WHERE concat_ws(',', {_CHANGED_COLUMNS}) <> ''
"""
