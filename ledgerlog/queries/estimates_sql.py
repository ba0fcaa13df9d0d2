"""DuckDB reference SQL for the ground truth of ``estimates``: exact values, samples and labels."""

from ledgerlog.queries.errors_sql import FAILURE_INCIDENTS
from ledgerlog.queries.inputs_sql import (
    HISTORY,
    SIGNED_SYNC_ERRORS,
    day,
    difference_sql,
    month_sql,
)

AFFECTED_USERS = f"""
SELECT coalesce(day::VARCHAR, month, 'all') AS period, count(*) AS error_count,
    count(DISTINCT user_id) AS affected_users, count(DISTINCT request_id) AS affected_requests
FROM (SELECT *, {day("time")} AS day, {month_sql("time")} AS month FROM ({SIGNED_SYNC_ERRORS}))
WHERE time IS NOT NULL GROUP BY ROLLUP (month, day)
"""

SHARED_INCIDENT_USERS = f"""
WITH hit AS (
    SELECT start_day, list(DISTINCT user_id) AS users
    FROM ({FAILURE_INCIDENTS}) JOIN ({HISTORY}) ON day BETWEEN start_day AND end_day
    WHERE has_failed GROUP BY start_day
)
SELECT e.start_day AS earlier_start, l.start_day AS later_start,
    list_unique(e.users || l.users) AS combined_users,
    len(list_intersect(e.users, l.users)) AS shared_users
FROM hit e JOIN hit l ON e.start_day < l.start_day
"""

SORTED_GAPS = f"""
SELECT coalesce(currency, '0') AS currency, month,
    list_sort(list(abs({difference_sql("payment_balance", "new_balance")}))) AS gaps
FROM ({HISTORY}) WHERE payment_balance <> new_balance GROUP BY ALL
"""

HELD_OUT_TRANSACTIONS = f"""
SELECT id, has_failed AS failed FROM ({HISTORY}) WHERE day >= '2024-06-01'
"""

HELD_OUT_RISK_CASES = f"""
WITH history AS ({HISTORY})
SELECT user_id, month, EXISTS (
    SELECT 1 FROM history later WHERE later.user_id = h.user_id AND later.is_overdrawn
        AND date_diff('month', h.day, later.day) = 1
) AS overdrawn_next_month
FROM history h WHERE month >= '2024-05' AND month < (SELECT max(month) FROM history)
QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY timestamp DESC, id DESC) = 1
    AND NOT is_overdrawn
"""

SUBSCRIBER_BEHAVIOUR = f"""
SELECT user_id, count(*) AS transactions,
    count(*) FILTER (type = 'CREDIT') / count(*) AS credit_share,
    avg(has_failed::INT) AS failed_share, avg(is_overdrawn::INT) AS overdrawn_share
FROM ({HISTORY}) GROUP BY user_id
"""

DAILY_ERRORS = f"""
SELECT {day("time")} AS day, count(*) AS error_count
FROM error_records WHERE time IS NOT NULL GROUP BY ALL
"""
