"""DuckDB SQL for the queries in ``losses``."""

from ledgerlog.queries.inputs_sql import (
    HISTORY,
    SIGNED_SYNC_ERRORS,
    SYNC_ERRORS,
    month_sql,
    build_sync_errors_sql,
    total,
)
from ledgerlog.queries.ledger_sql import FAILED_TRANSACTIONS

_DEBITS = total("amount", "type = 'DEBIT'")
_CREDITS = total("amount", "type = 'CREDIT'")


def build_report_sql(transactions_table: str, sync_errors_sql: str) -> str:
    """Build SQL for the per-user report from a transactions table and a sync error query."""
    return f"""
SELECT * FROM (
    SELECT user_id, count(*) AS total_transactions,
        coalesce(
            first(currency ORDER BY timestamp, id, currency) FILTER (currency IS NOT NULL), '0'
        ) AS currency
    FROM {transactions_table} GROUP BY user_id
) JOIN (
    SELECT user_id, count(*) AS total_error_transactions, {_DEBITS} AS total_debit_loss,
        {_CREDITS} AS total_credit_loss, min(e.time) AS first_error_time
    FROM {transactions_table} t JOIN ({sync_errors_sql}) e USING (request_id, user_id) GROUP BY user_id
) USING (user_id)
"""


BALANCE_SYNC_REPORT = build_report_sql("payment_transactions", SYNC_ERRORS)

LOSS_BY_CURRENCY = f"""
SELECT currency, sum(total_debit_loss) AS total_debit_loss,
    sum(total_credit_loss) AS total_credit_loss
FROM ({BALANCE_SYNC_REPORT}) GROUP BY currency
"""

TOP_LOSS_USERS = f"""
SELECT currency,
    CAST(row_number() OVER (PARTITION BY currency ORDER BY loss DESC, user_id) AS INT) AS place,
    user_id, loss, loss::DOUBLE / (sum(loss) OVER (PARTITION BY currency))::DOUBLE AS share
FROM (SELECT *, total_debit_loss + total_credit_loss AS loss FROM ({BALANCE_SYNC_REPORT}))
WHERE loss > 0
QUALIFY place <= 10
"""

LOSS_BRIDGE = f"""
WITH reports AS (
    SELECT 'reported' AS measure, * FROM ({BALANCE_SYNC_REPORT})
    UNION ALL SELECT 'signed', * FROM ({build_report_sql("payment_transactions", SIGNED_SYNC_ERRORS)})
), losses AS (
    SELECT measure, currency, 'DEBIT' AS type, total_debit_loss AS loss FROM reports
    UNION ALL SELECT measure, currency, 'CREDIT', total_credit_loss FROM reports
    UNION ALL SELECT 'distinct', coalesce(currency, '0'), type, amount
    FROM ({FAILED_TRANSACTIONS}) WHERE type IN ('DEBIT', 'CREDIT')
)
SELECT currency, type, {total("loss", "measure = 'reported'")} AS reported_loss,
    {total("loss", "measure = 'signed'")} AS signed_loss,
    {total("loss", "measure = 'distinct'")} AS distinct_loss,
    reported_loss - distinct_loss AS overstatement
FROM losses GROUP BY currency, type
HAVING reported_loss <> 0 OR signed_loss <> 0 OR distinct_loss <> 0
"""

MONTH_CLOSE_RESTATEMENT = f"""
WITH pairs AS (
    SELECT {month_sql("e.time")} AS month, coalesce(currency, '0') AS currency,
        CASE WHEN type IN ('DEBIT', 'CREDIT') THEN amount END AS amount,
        {month_sql("greatest(t.loaded_at, e.loaded_at)")} <= {month_sql("e.time")} AS was_known
    FROM payment_transactions t
    JOIN ({build_sync_errors_sql("([0-9]+)", ", loaded_at")}) e USING (request_id, user_id)
    WHERE e.time IS NOT NULL
)
SELECT month, currency, count(*) FILTER (was_known) AS closed_failures, count(*) AS final_failures,
    {total("amount", "was_known")} AS closed_loss, {total("amount")} AS final_loss,
    final_loss - closed_loss AS restated_by
FROM pairs GROUP BY month, currency
"""

LOSS_PIVOT = f"""
SELECT {month_sql("timestamp")} AS month, type,
    {total("amount", "currency = 'AED'")} AS aed, {total("amount", "currency = 'EGP'")} AS egp,
    {total("amount", "currency = 'JOD'")} AS jod, {total("amount", "currency = 'OMR'")} AS omr,
    {total("amount", "currency = 'TND'")} AS tnd,
    count(*) FILTER (coalesce(currency, '') NOT IN ('AED', 'EGP', 'JOD', 'OMR', 'TND'))
        AS other_transactions
FROM ({FAILED_TRANSACTIONS}) WHERE type IN ('DEBIT', 'CREDIT') GROUP BY ALL
"""

LOSS_CUBE = f"""
SELECT currency, CAST(grouping(month, source, action) AS INT) AS rolled_up, month, source, action,
    count(*) AS failed, count(DISTINCT user_id) AS affected_users, {_DEBITS} AS debit_loss,
    {_CREDITS} AS credit_loss
FROM (SELECT * REPLACE (coalesce(currency, '0') AS currency) FROM ({HISTORY}) WHERE has_failed)
GROUP BY currency, CUBE (month, source, action)
"""
