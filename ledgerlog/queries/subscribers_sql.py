"""DuckDB SQL for the queries in ``subscribers``."""

from ledgerlog.queries.errors_sql import ERRORS_OVER_TIME
from ledgerlog.queries.inputs_sql import HISTORY, total

MONTHLY_STATEMENTS = f"""
SELECT user_id, month, coalesce(currency, '0') AS currency,
    first(old_balance ORDER BY timestamp, id) FILTER (old_balance IS NOT NULL) AS opening_balance,
    last(new_balance ORDER BY timestamp, id) FILTER (new_balance IS NOT NULL) AS closing_balance,
    count(*) AS transactions, {total("amount", "type = 'DEBIT'")} AS debits,
    {total("amount", "type = 'CREDIT'")} AS credits, {total("vat")} AS vat,
    count(*) FILTER (has_failed) AS failed, count(*) FILTER (is_overdrawn) AS overdrawn
FROM ({HISTORY}) GROUP BY ALL
"""

STATE_TRANSITIONS = f"""
WITH history AS ({HISTORY}), spans AS (
    SELECT user_id, date_trunc('month', min(day)) AS first_month, max(max(day)) OVER () AS last_day
    FROM history GROUP BY user_id
), calendar AS (
    SELECT user_id,
        strftime(unnest(generate_series(first_month, last_day, INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM spans
), states AS (
    SELECT user_id, month,
        CASE WHEN count(id) = 0 THEN 'inactive' WHEN bool_or(is_overdrawn) THEN 'overdrawn'
            WHEN bool_or(has_failed) THEN 'failing' ELSE 'healthy' END AS to_state
    FROM calendar LEFT JOIN history USING (user_id, month) GROUP BY user_id, month
)
SELECT month, from_state, to_state, count(*) AS users
FROM (
    SELECT *, lag(to_state, 1, 'new') OVER (PARTITION BY user_id ORDER BY month) AS from_state
    FROM states
) GROUP BY ALL
"""

FAILURE_COHORTS = f"""
WITH history AS ({HISTORY}), cohorts AS (
    SELECT user_id, min(month) AS cohort_month, date_trunc('month', min(day)) AS cohort_start,
        count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM history WHERE has_failed GROUP BY user_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_start, day) AS INT) AS months_since,
    cohort_users, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (has_failed) AS failing_users,
    count(DISTINCT user_id) FILTER (is_overdrawn) AS overdrawn_users
FROM history JOIN cohorts USING (user_id) WHERE month >= cohort_month GROUP BY ALL
"""

EXECUTIVE_SUMMARY = f"""
WITH history AS (
    SELECT *, min(month) FILTER (has_failed) OVER (PARTITION BY user_id) AS first_failing_month
    FROM ({HISTORY})
), months AS (
    SELECT month, coalesce(max(error_count), 0) AS error_count, count(id) AS transactions,
        count(DISTINCT user_id) AS active_users, count(*) FILTER (has_failed) AS failed,
        count(DISTINCT user_id) FILTER (has_failed) AS affected_users,
        count(DISTINCT user_id) FILTER (month = first_failing_month) AS newly_affected_users,
        count(DISTINCT user_id) FILTER (is_overdrawn) AS overdrawn_users,
        failed / nullif(transactions, 0) AS failure_rate
    FROM history FULL JOIN ({ERRORS_OVER_TIME}) USING (month) GROUP BY month
)
SELECT m.*, earlier.failure_rate AS previous_failure_rate
FROM months m LEFT JOIN months earlier
    ON strptime(earlier.month, '%Y-%m') + INTERVAL 1 MONTH = strptime(m.month, '%Y-%m')
"""
