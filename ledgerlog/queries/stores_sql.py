"""DuckDB SQL for the queries in ``stores``."""

from ledgerlog.queries.inputs_sql import (
    HISTORY,
    IS_ERROR,
    IS_TRANSACTION,
    SIGNED_SYNC_ERRORS,
    SYNC_ERRORS,
    day,
)
from ledgerlog.queries.logs_sql import PARSED_RECORDS, SIGNED_TRANSACTIONS
from ledgerlog.queries.losses_sql import BALANCE_SYNC_REPORT, build_report_sql

EXPORTED_REPORT = f"""
SELECT unnest(['csv', 'parquet']) AS file_format,
    * REPLACE (make_timestamp(epoch_us(first_error_time)) AS first_error_time)
FROM ({BALANCE_SYNC_REPORT})
"""

CASE_LINES = f"""
WITH history AS ({HISTORY}), lines AS (
    SELECT user_id, kind, timestamp AS time, request_id, id, currency, amount,
        new_balance AS subscription_balance, payment_balance
    FROM (
        SELECT *, 'failed_transaction' AS kind FROM history WHERE has_failed
        UNION ALL SELECT *, 'overdraft' FROM history WHERE is_overdrawn
    )
    UNION ALL BY NAME SELECT DISTINCT *, 'sync_mismatch' AS kind FROM ({SIGNED_SYNC_ERRORS})
)
SELECT * FROM lines WHERE user_id IN (SELECT user_id FROM history WHERE has_failed)
"""

QUARANTINED_TRANSACTIONS = """
SELECT id, request_id, user_id, timestamp, concat_ws(',',
    CASE WHEN id = '' THEN 'missing_id' END,
    CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user' END,
    CASE WHEN coalesce(request_id, '') = '' THEN 'missing_request' END,
    CASE WHEN timestamp IS NULL THEN 'missing_time' END,
    CASE WHEN coalesce(type, '') NOT IN ('DEBIT', 'CREDIT') THEN 'bad_type' END,
    CASE WHEN NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}') THEN 'bad_currency' END,
    CASE WHEN coalesce(amount, -1) < 0 THEN 'bad_amount' END,
    CASE WHEN new_balance::DECIMAL(38, 3) - old_balance
        <> (amount::DECIMAL(38, 3) - coalesce(vat, 0))
            * CASE type WHEN 'CREDIT' THEN 1 WHEN 'DEBIT' THEN -1 END
        THEN 'bad_arithmetic' END
) AS reasons
FROM payment_transactions WHERE reasons <> ''
"""

DAILY_VOLUMES = f"""
SELECT {day("time")} AS day, count(*) AS record_count,
    count(*) FILTER ({IS_TRANSACTION}) AS transaction_count,
    count(*) FILTER ({IS_ERROR}) AS error_count, count(DISTINCT source_file) AS file_count
FROM ({PARSED_RECORDS}) GROUP BY ALL
"""

# SQL cannot read the archives, so this query expects ``log_records`` to contain their records.
MERGED_DELIVERIES = f"""
SELECT id, timestamp, request_id, user_id, currency, amount, payment_balance, new_balance,
    CASE WHEN batch = 0 THEN 'kept' WHEN min(batch) OVER (PARTITION BY id) = 0 THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (
    SELECT *, 0 AS batch FROM payment_transactions
    UNION ALL BY NAME SELECT *, 1 AS batch FROM ({SIGNED_TRANSACTIONS})
)
WHERE id <> '' AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, batch, request_id, user_id, currency, amount,
        payment_balance, new_balance
) = 1
"""


def _build_report_before_sql(cutoff_time: str) -> str:
    load_filter = f"loaded_at < TIMESTAMPTZ '{cutoff_time}'"
    transactions_subquery = f"(SELECT * FROM payment_transactions WHERE {load_filter})"
    return build_report_sql(transactions_subquery, f"{SYNC_ERRORS} AND {load_filter}")


RUNNING_REPORT = f"""
WITH reports AS (
    SELECT 1 AS load_no, * FROM ({_build_report_before_sql("2024-01-01 00:00:00+00")})
    UNION ALL SELECT 2, * FROM ({_build_report_before_sql("2024-05-01 00:00:00+00")})
    UNION ALL SELECT 3, * FROM ({BALANCE_SYNC_REPORT})
), changes AS (
    SELECT * FROM reports EXCEPT SELECT * REPLACE (load_no + 1 AS load_no) FROM reports
)
SELECT * EXCLUDE (load_no)
FROM reports JOIN (
    SELECT user_id, min(load_no) AS added_in, max(load_no) AS changed_in FROM changes GROUP BY ALL
) USING (user_id)
WHERE load_no = 3
"""
