"""DuckDB SQL for the queries in ``overdrafts``."""

from ledgerlog.queries.inputs_sql import (
    HISTORY,
    IS_OVERDRAWN,
    LEDGER,
    SIGNED_SYNC_ERRORS,
    day,
    difference_sql,
)
from ledgerlog.queries.ledger_sql import GAP_EPISODES

OVERDRAFT_EVENTS = f"""
SELECT id, user_id, timestamp, type, currency, amount,
    CASE WHEN payment_balance < 0 AND new_balance < 0 THEN 'both'
        WHEN payment_balance < 0 THEN 'payment' ELSE 'subscription' END AS side,
    -least(payment_balance, new_balance) AS depth
FROM ({LEDGER}) WHERE {IS_OVERDRAWN}
"""

OVERDRAFT_ONSETS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY timestamp, id) AS n FROM ({HISTORY})
), marked AS (
    SELECT *, min(n) FILTER (is_overdrawn) OVER (PARTITION BY user_id) AS onset FROM numbered
)
SELECT user_id, max(id) FILTER (n = onset) AS onset_id,
    max(timestamp) FILTER (n = onset) AS onset_time,
    count(*) FILTER (is_overdrawn) AS overdraft_count,
    count(*) FILTER (has_failed AND n <= onset) AS failures_until_onset,
    count(*) FILTER (has_failed AND n > onset) AS failures_after_onset,
    min(timestamp) FILTER (has_failed) AS first_failure_time,
    failures_until_onset >= 2 AS after_repeated_failures
FROM marked WHERE onset IS NOT NULL GROUP BY user_id
"""

OVERDRAFT_EPISODES = f"""
WITH marked AS (
    SELECT *, {IS_OVERDRAWN} AS is_overdrawn, lead(timestamp) OVER w AS next_time,
        NOT lag({IS_OVERDRAWN}, 1, false) OVER w AS opens,
        NOT lead({IS_OVERDRAWN}, 1, false) OVER w AS closes
    FROM ({LEDGER}) WHERE coalesce(payment_balance, new_balance) IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp, id) AS episode_no
    FROM marked WHERE is_overdrawn
)
SELECT user_id, episode_no, min(timestamp) AS start_time, max(timestamp) AS last_time,
    count(*) AS transactions, -min(least(payment_balance, new_balance)) AS max_depth,
    max(next_time) FILTER (closes) AS recovered_time
FROM numbered GROUP BY ALL
"""

PRECEDING_SYNC_ERRORS = f"""
SELECT id, o.user_id, timestamp, depth, e.time AS error_time, request_id AS error_request_id,
    {difference_sql("payment_balance", "subscription_balance")} AS error_gap,
    (epoch_us(timestamp) - epoch_us(e.time)) // 1000 AS lag_ms
FROM ({OVERDRAFT_EVENTS}) o
LEFT JOIN ({SIGNED_SYNC_ERRORS}) e ON e.user_id = o.user_id AND e.time < o.timestamp
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY e.time DESC, request_id, subscription_balance, payment_balance
) = 1
"""

DAILY_EXPOSURE = f"""
WITH ledger AS (
    SELECT *, {day("timestamp")} AS since,
        lead({day("timestamp")}) OVER (PARTITION BY user_id ORDER BY timestamp, id) AS replaced_on
    FROM ({LEDGER})
), days AS (
    SELECT CAST(unnest(generate_series(min(since), max(since), INTERVAL 1 DAY)) AS DATE) AS day
    FROM ledger
)
SELECT day, coalesce(currency, '0') AS currency, count(*) AS overdrawn_users,
    sum(-least(payment_balance, new_balance)) AS exposure
FROM ledger JOIN days ON day >= since AND day < coalesce(replaced_on, DATE 'infinity')
WHERE {IS_OVERDRAWN} GROUP BY ALL
"""

RULES = """
SELECT rule_id, rule_name, json_extract_string(rule, '$.field') AS field,
    TRY_CAST(json_extract_string(rule, '$.below') AS DOUBLE) AS below,
    json_extract_string(rule, '$.currency') AS only_currency,
    json_extract_string(rule, '$.type') AS only_type
FROM (SELECT *, CASE WHEN json_valid(rule_json) THEN rule_json END AS rule FROM overdraft_rules)
WHERE field IN ('payment_balance', 'old_balance', 'new_balance')
    AND json_type(rule, '$.below') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(rule, '$.currency'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(rule, '$.type'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(CAST(json_extract(rule, '$.enabled') AS VARCHAR), 'null') IN ('null', 'true')
"""


def build_rule_hits_sql(transactions_sql: str) -> str:
    """Build SQL that matches the rows of a transactions query against the active rules."""
    return f"""
SELECT rule_id, rule_name, id, user_id, timestamp, balance
FROM (UNPIVOT ({transactions_sql}) ON payment_balance, old_balance, new_balance
    INTO NAME field VALUE balance)
JOIN ({RULES}) USING (field)
WHERE balance < below AND (only_currency IS NULL OR only_currency = currency)
    AND (only_type IS NULL OR only_type = type)
"""


RULE_HITS = build_rule_hits_sql(LEDGER)

GAP_OVERDRAFT_OVERLAPS = f"""
SELECT user_id, opened_by AS gap_id, currency, episode_no,
    greatest(opened_at, start_time) AS overlap_start,
    least(repaired_at, recovered_time) AS overlap_end,
    (epoch_us(overlap_end) - epoch_us(overlap_start)) // 1000 AS overlap_ms,
    CASE WHEN opened_at < start_time THEN 'gap' WHEN opened_at > start_time THEN 'overdraft'
        ELSE 'together' END AS began_first
FROM ({GAP_EPISODES}) JOIN ({OVERDRAFT_EPISODES}) USING (user_id)
WHERE overlap_end IS NULL OR overlap_start < overlap_end
"""
