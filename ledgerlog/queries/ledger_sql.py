"""DuckDB SQL for the queries in ``ledger``."""

from ledgerlog.queries.inputs_sql import (
    HISTORY,
    IS_OVERDRAWN,
    LEDGER,
    SIGNED_SYNC_ERRORS,
    difference_sql,
    month_sql,
    total,
)

FAILED_TRANSACTIONS = f"""
SELECT id, user_id, request_id, timestamp, type, action, currency, amount,
    count(*) OVER (PARTITION BY id) AS error_count, e.time AS error_time,
    {difference_sql("e.payment_balance", "e.subscription_balance")} AS gap
FROM ({LEDGER}) l JOIN (SELECT DISTINCT * FROM ({SIGNED_SYNC_ERRORS})) e USING (request_id, user_id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY e.time, e.subscription_balance, e.payment_balance
) = 1
"""

UNMATCHED_SYNC_ERRORS = f"""
SELECT *,
    CASE WHEN request_id IS NULL THEN 'no_request_id'
        WHEN request_id IN (SELECT request_id FROM payment_transactions) THEN 'user_not_in_request'
        ELSE 'unknown_request' END AS reason
FROM (SELECT *, count(*) AS copies FROM ({SIGNED_SYNC_ERRORS}) GROUP BY ALL) e
WHERE NOT EXISTS (
    SELECT 1 FROM payment_transactions t WHERE t.request_id = e.request_id AND t.user_id = e.user_id
)
"""

FAILURE_TIMELINE = f"""
SELECT user_id, row_number() OVER w AS failure_no, id, error_time,
    (epoch_us(error_time) - epoch_us(lag(error_time) OVER w)) // 1000 AS ms_since_previous,
    coalesce(sum(amount) FILTER (type = 'DEBIT') OVER w, 0) AS running_debit_loss,
    coalesce(sum(amount) FILTER (type = 'CREDIT') OVER w, 0) AS running_credit_loss
FROM ({FAILED_TRANSACTIONS})
WINDOW w AS (PARTITION BY user_id ORDER BY error_time, id)
"""

CHAIN_BREAKS = f"""
SELECT id, user_id, timestamp, old_balance, lag(id) OVER w AS previous_id,
    lag(new_balance) OVER w AS expected_balance,
    {difference_sql("old_balance", "lag(new_balance) OVER w")} AS jump,
    CASE WHEN currency <> lag(currency) OVER w THEN 'currency_change'
        WHEN old_balance = lag(old_balance) OVER w THEN 'stale_read'
        ELSE 'unexplained' END AS kind
FROM ({LEDGER})
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)
QUALIFY old_balance <> expected_balance
"""

OPEN_GAPS = f"""
WITH gaps AS (
    SELECT user_id, currency, timestamp,
        {difference_sql("payment_balance", "new_balance")} AS gap,
        row_number() OVER newest_first AS age,
        bool_and(payment_balance <> new_balance) OVER newest_first AS is_open
    FROM ({LEDGER})
    WHERE payment_balance IS NOT NULL AND new_balance IS NOT NULL
    WINDOW newest_first AS (PARTITION BY user_id ORDER BY timestamp DESC, id DESC)
)
SELECT user_id, max(currency) FILTER (age = 1) AS currency, max(gap) FILTER (age = 1) AS gap,
    max(timestamp) AS as_of, min(timestamp) AS open_since, count(*) AS transactions,
    max(abs(gap)) AS widest_gap
FROM gaps WHERE is_open GROUP BY user_id
"""

DOUBLE_CHARGES = f"""
WITH charges AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS document
    FROM ({LEDGER}) WHERE type = 'DEBIT' AND action = 'ORDER_CHARGE'
), numbered AS (
    SELECT *, json_extract_string(document, '$.orderRef') AS order_ref,
        row_number() OVER (PARTITION BY user_id, order_ref ORDER BY timestamp, id) AS n
    FROM charges WHERE json_type(document, '$.orderRef') = 'VARCHAR'
)
SELECT user_id, order_ref, count(*) AS charges, max(id) FILTER (n = 1) AS first_id,
    min(timestamp) AS first_time, max(timestamp) AS last_time,
    {total("amount", "n > 1")} AS excess_amount
FROM numbered WHERE order_ref <> '' GROUP BY ALL HAVING count(*) > 1
"""

REDELIVERY_GROUPS = """
WITH RECURSIVE deliveries AS (
    SELECT DISTINCT id, request_id FROM payment_transactions
    WHERE id <> '' AND request_id IS NOT NULL
), links AS (
    SELECT id, a.request_id, b.request_id AS other
    FROM deliveries a JOIN deliveries b USING (id) WHERE a.request_id <> b.request_id
), reach AS (
    SELECT request_id, request_id AS reached FROM links
    UNION SELECT r.request_id, l.other FROM reach r JOIN links l ON l.request_id = r.reached
), members AS (
    SELECT request_id, min(reached) AS group_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT request_id) AS group_requests,
        count(DISTINCT id) AS group_redelivered
    FROM members JOIN links USING (request_id) GROUP BY ALL
)
SELECT request_id, group_id, group_requests, group_redelivered
FROM members JOIN sizes USING (group_id)
"""

BALANCE_LINEAGE = f"""
WITH RECURSIVE history AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY timestamp, id) AS n FROM ({HISTORY})
), parents AS MATERIALIZED (
    SELECT c.id, c.user_id, p.id AS parent_id, p.has_failed
    FROM history c
    LEFT JOIN history p ON p.user_id = c.user_id AND p.new_balance = c.old_balance AND p.n < c.n
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.n DESC) = 1
), lineage AS (
    SELECT id, user_id, parent_id, id AS root_id, 0::BIGINT AS depth, 0::BIGINT AS failed_ancestors
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, c.user_id, c.parent_id, root_id, depth + 1, failed_ancestors + c.has_failed::INT
    FROM parents c JOIN lineage p ON p.id = c.parent_id
)
SELECT * FROM lineage
"""

WALLET_ROWS = f"SELECT * REPLACE (coalesce(currency, '0') AS currency) FROM ({LEDGER})"

GAPS = f"""
SELECT id, user_id, timestamp, currency, {difference_sql("payment_balance", "new_balance")} AS gap
FROM ({WALLET_ROWS}) WHERE gap IS NOT NULL
"""

WALLET_WINDOW = "(PARTITION BY user_id, currency ORDER BY timestamp, id)"

GAP_CHANGES = f"""
SELECT *, lag(gap, 1, 0) OVER {WALLET_WINDOW} AS gap_before, gap - gap_before AS change,
    CASE WHEN gap_before = 0 THEN 'opened' WHEN gap = 0 THEN 'closed'
        WHEN sign(gap) <> sign(gap_before) THEN 'reversed'
        WHEN abs(gap) < abs(gap_before) THEN 'narrowed' ELSE 'widened' END AS kind
FROM ({GAPS})
QUALIFY gap <> gap_before
"""

GAP_EPISODES = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (gap = 0) OVER {WALLET_WINDOW} - (gap = 0)::INT AS run FROM ({GAPS})
)
SELECT user_id, currency, first(id ORDER BY timestamp, id) AS opened_by,
    min(timestamp) AS opened_at, first(gap ORDER BY timestamp, id) AS opening_gap,
    max(id) FILTER (gap = 0) AS repaired_by, max(timestamp) FILTER (gap = 0) AS repaired_at,
    (epoch_us(repaired_at) - epoch_us(opened_at)) // 1000 AS repair_ms
FROM runs GROUP BY user_id, currency, run HAVING opening_gap <> 0
"""

GAP_REPAIR_TIMES = f"""
SELECT {month_sql("opened_at")} AS month, currency, count(*) AS opened, count(repair_ms) AS repaired,
    opened - repaired AS still_open,
    list(repair_ms ORDER BY repair_ms)[(repaired * 50 + 99) // 100] AS p50_ms,
    list(repair_ms ORDER BY repair_ms)[(repaired * 90 + 99) // 100] AS p90_ms,
    avg(repair_ms) AS mean_ms, max(repair_ms) AS max_ms
FROM ({GAP_EPISODES}) GROUP BY 1, 2
"""

REPLAYED_BALANCES = f"""
WITH moves AS (
    SELECT *, coalesce(
        {difference_sql("amount", "coalesce(vat, 0)")}
            * CASE type WHEN 'CREDIT' THEN 1 WHEN 'DEBIT' THEN -1 END,
        {difference_sql("new_balance", "old_balance")}, 0
    ) AS movement
    FROM ({WALLET_ROWS}) QUALIFY count(old_balance) OVER {WALLET_WINDOW} > 0
), replayed AS (
    SELECT *, first(old_balance) OVER {WALLET_WINDOW} AS opening_balance,
        opening_balance + sum(movement) OVER {WALLET_WINDOW} AS balance,
        balance < 0 AND NOT {IS_OVERDRAWN} AS is_hidden
    FROM moves
)
SELECT user_id, currency, opening_balance, count(*) AS transactions,
    last(balance ORDER BY timestamp, id) AS replayed_balance,
    last(new_balance - balance ORDER BY timestamp, id) AS subscription_diff,
    last(payment_balance - balance ORDER BY timestamp, id) AS payment_diff,
    count(*) FILTER (is_hidden) AS hidden_overdrafts,
    min(timestamp) FILTER (is_hidden) AS first_hidden_time
FROM replayed GROUP BY ALL
"""

SYNC_ERROR_COVERAGE = f"""
SELECT month, count(*) FILTER (payment_balance <> new_balance) AS mismatches,
    count(*) FILTER (payment_balance <> new_balance AND NOT has_failed) AS unreported,
    count(*) FILTER (payment_balance = new_balance AND has_failed) AS false_alarms,
    avg(has_failed::INT) FILTER (payment_balance <> new_balance) AS coverage
FROM ({HISTORY}) GROUP BY month
"""

CONFLICTING_REDELIVERIES = f"""
SELECT id, count(*) AS copies, min(timestamp) AS first_time, max(timestamp) AS last_time,
    concat_ws(',',
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [type]) > 1 THEN 'type' END,
        CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [payment_balance]) > 1 THEN 'payment_balance' END,
        CASE WHEN count(DISTINCT [old_balance]) > 1 THEN 'old_balance' END,
        CASE WHEN count(DISTINCT [new_balance]) > 1 THEN 'new_balance' END
    ) AS conflicts,
    {difference_sql("max(payment_balance)", "min(payment_balance)")} AS payment_balance_spread
FROM payment_transactions WHERE id <> '' AND user_id <> '' AND timestamp IS NOT NULL
GROUP BY id HAVING conflicts <> ''
"""


def build_failure_sessions_sql(sync_errors_sql: str) -> str:
    """Build SQL that sessionizes sync errors per user, with a 48-hour inactivity timeout."""
    return f"""
WITH marked AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY user_id ORDER BY time) AS gap
    FROM ({sync_errors_sql}) WHERE time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 172800000000) OVER (PARTITION BY user_id ORDER BY time) AS n
    FROM marked
)
SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(*) AS error_count,
    coalesce(bool_or(subscription_balance < 0 OR payment_balance < 0), false) AS went_negative
FROM numbered GROUP BY user_id, n
"""


FAILURE_SESSIONS = build_failure_sessions_sql(SIGNED_SYNC_ERRORS)
