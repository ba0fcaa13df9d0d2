"""DuckDB reference SQL for the queries in ``errors``."""

from ledgerlog.queries.inputs_sql import HISTORY, SPACE, month_sql

ERRORS_OVER_TIME = f"""
SELECT {month_sql("time")} AS month, count(*) AS error_count
FROM error_records WHERE time IS NOT NULL GROUP BY ALL
"""

MONTHLY_SPIKES = f"""
WITH counts AS ({ERRORS_OVER_TIME}), calendar AS (
    SELECT strftime(unnest(generate_series(
        strptime(min(month), '%Y-%m'), strptime(max(month), '%Y-%m'), INTERVAL 1 MONTH
    )), '%Y-%m') AS month
    FROM counts
), months AS (
    SELECT month, coalesce(error_count, 0) AS error_count
    FROM calendar LEFT JOIN counts USING (month)
)
SELECT month, error_count,
    CASE WHEN count(*) OVER w >= 3 THEN avg(error_count) OVER w END AS baseline_mean,
    CASE WHEN count(*) OVER w >= 3 THEN stddev_samp(error_count) OVER w END AS baseline_deviation,
    (error_count - baseline_mean) / nullif(baseline_deviation, 0) AS z_score,
    coalesce(error_count - baseline_mean > 3 * baseline_deviation, false) AS is_spike
FROM months
WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ERROR_SIGNATURES = r"""
SELECT
    split_part(message, chr(10), 1)
        .regexp_replace('[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}', '<id>', 'g')
        .regexp_replace('''[^'']*''', '<text>', 'g')
        .regexp_replace('-?[0-9]+(\.[0-9]+)?(e[+-][0-9]+)?', '<n>', 'g') AS signature,
    count(*) AS error_count, count(DISTINCT request_id) AS requests, min(time) AS first_time,
    max(time) AS last_time
FROM error_records GROUP BY ALL
"""

ERROR_REASONS = """
SELECT action, count(*) AS error_count
FROM error_records JOIN payment_transactions USING (request_id)
WHERE action IS NOT NULL GROUP BY action
"""

SAME_USER_ERROR_REASONS = f"""
SELECT action, count(*) AS error_count
FROM error_records JOIN payment_transactions USING (request_id)
WHERE action IS NOT NULL
    AND regexp_extract(message, 'userId:{SPACE}*''([^'']+)''', 1) IN ('', user_id)
GROUP BY action
"""

ERRORS_BY_TYPE_AND_REASON = """
SELECT
    CASE grouping(type, action) WHEN 0 THEN 'action' WHEN 1 THEN 'type' ELSE 'total' END AS grain,
    type, action, count(*) AS pair_count, count(DISTINCT error_no) AS error_count
FROM (SELECT request_id, row_number() OVER () AS error_no FROM error_records)
LEFT JOIN payment_transactions USING (request_id)
GROUP BY ROLLUP (type, action) HAVING count(*) > 0
"""

FAILURE_INCIDENTS = f"""
WITH history AS ({HISTORY}), days AS (
    SELECT day, count(*) AS n, count(*) FILTER (has_failed) AS failed FROM history GROUP BY day
), bad_days AS (
    SELECT day FROM days
    QUALIFY failed > 0 AND failed * sum(n) OVER () >= 2 * n * sum(failed) OVER ()
), incidents AS (
    SELECT min(day) AS start_day, max(day) AS end_day
    FROM (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INT) AS run FROM bad_days)
    GROUP BY run
), during AS (
    SELECT *, count(*) FILTER (has_failed) OVER (PARTITION BY start_day, action) AS action_failures
    FROM incidents JOIN history ON day BETWEEN start_day AND end_day
)
SELECT start_day, end_day, count(*) AS transactions, count(*) FILTER (has_failed) AS failed,
    count(DISTINCT user_id) FILTER (has_failed) AS affected_users,
    first(action ORDER BY action_failures DESC, action) FILTER (has_failed AND action IS NOT NULL)
        AS top_action
FROM during GROUP BY start_day, end_day
"""

SYSTEMIC_OR_USER_FAILURES = f"""
SELECT user_id, count(*) FILTER (has_failed AND start_day IS NOT NULL) AS incident_failures,
    count(*) FILTER (has_failed AND start_day IS NULL) AS calm_failures,
    count(*) FILTER (start_day IS NULL) AS calm_transactions,
    calm_failures / nullif(calm_transactions, 0) AS calm_failure_rate,
    CASE WHEN calm_failures = 0 THEN 'systemic' WHEN incident_failures = 0 THEN 'user_specific'
        ELSE 'mixed' END AS verdict
FROM ({HISTORY}) LEFT JOIN ({FAILURE_INCIDENTS}) ON day BETWEEN start_day AND end_day
GROUP BY user_id HAVING bool_or(has_failed)
"""

CAUSE_PATTERNS = f"""
WITH history AS (
    SELECT *, count(*) OVER () AS all_rows, count(*) FILTER (has_failed) OVER () AS all_failed
    FROM ({HISTORY})
)
SELECT source, action, currency, update_payment_balance, count(*) AS transactions,
    count(*) FILTER (has_failed) AS failed, failed / transactions AS failure_rate,
    failure_rate / (all_failed / all_rows) AS lift
FROM history
GROUP BY all_rows, all_failed, CUBE (source, action, currency, update_payment_balance)
HAVING grouping(source, action, currency, update_payment_balance) < 15
    AND grouping(source) = (source IS NULL)::INT AND grouping(action) = (action IS NULL)::INT
    AND grouping(currency) = (currency IS NULL)::INT
    AND grouping(update_payment_balance) = (update_payment_balance IS NULL)::INT
    AND failed > 0 AND 100 * failed >= all_failed
    AND 2 * failed * all_rows >= 3 * transactions * all_failed
"""
