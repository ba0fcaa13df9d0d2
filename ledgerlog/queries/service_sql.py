"""DuckDB SQL for the queries in ``service``."""

from ledgerlog.queries.inputs_sql import (
    IS_ERROR,
    IS_SYNC_ERROR,
    IS_TRANSACTION,
    day,
    month_sql,
)

_RECORDS = "(SELECT DISTINCT * FROM log_records)"

REQUEST_SUMMARIES = f"""
SELECT coalesce(req_id, secondary_req_id) AS request_id, count(*) AS record_count,
    min(time) AS first_time, max(time) AS last_time,
    count(*) FILTER (category = 'START') AS start_count,
    count(*) FILTER (category = 'END') AS end_count,
    count(*) FILTER ({IS_TRANSACTION}) AS transaction_count,
    count(*) FILTER ({IS_ERROR}) AS error_count,
    CASE WHEN start_count = 0 THEN 'no_start' WHEN end_count < start_count THEN 'unfinished'
        WHEN start_count > 1 THEN 'retried' ELSE 'complete' END AS status
FROM {_RECORDS} WHERE request_id IS NOT NULL GROUP BY request_id
"""

QUEUE_ITEM_OUTCOMES = f"""
WITH marked AS (
    SELECT *, max(record_no) FILTER (starts_with(message, 'Handling queue item '))
        OVER (PARTITION BY source_file, secondary_req_id ORDER BY record_no) AS opening
    FROM {_RECORDS} WHERE secondary_req_id IS NOT NULL
)
SELECT source_file, opening AS record_no, secondary_req_id AS request_id,
    first(substr(split_part(message, chr(10), 1), 21) ORDER BY marked.record_no) AS item_id,
    first(regexp_extract(message, 'id: ''([^'']*)''', 1) ORDER BY marked.record_no)
        FILTER ({IS_TRANSACTION}) AS transaction_id,
    count(*) FILTER ({IS_ERROR}) AS error_count,
    CASE WHEN bool_or({IS_ERROR} AND {IS_SYNC_ERROR}) THEN 'out_of_sync'
        WHEN error_count > 0 THEN 'error' WHEN transaction_id IS NOT NULL THEN 'synced'
        ELSE 'skipped' END AS outcome
FROM marked WHERE opening IS NOT NULL GROUP BY source_file, opening, secondary_req_id
"""

FILLED_REQUEST_IDS = f"""
SELECT source_file, record_no, time,
    (last_value(CASE WHEN category IN ('START', 'END', 'REPORT')
        THEN [CASE WHEN category = 'START' THEN req_id END] END IGNORE NULLS) OVER earlier)[1]
        AS request_id,
    {IS_ERROR} AS is_error
FROM {_RECORDS}
WINDOW earlier AS (
    PARTITION BY source_file ORDER BY record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY req_id IS NULL AND secondary_req_id IS NULL
"""

ERROR_CONTEXT = f"""
WITH places AS (
    SELECT *, {IS_ERROR} AS is_error,
        row_number() OVER (PARTITION BY source_file ORDER BY record_no) AS place
    FROM {_RECORDS}
)
SELECT source_file, e.record_no AS error_record_no, CAST(r.place - e.place AS INT) AS distance,
    r.record_no, r.time, r.level, r.message
FROM places e JOIN places r USING (source_file)
WHERE e.is_error AND abs(r.place - e.place) <= 3
"""

ERROR_RATE_BY_VERSION = f"""
WITH starts AS (
    SELECT req_id, time, ver FROM log_records WHERE category = 'START' AND req_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY time, ver) = 1
), failing AS (
    SELECT secondary_req_id AS req_id, bool_or({IS_SYNC_ERROR}) AS out_of_sync
    FROM log_records WHERE {IS_ERROR} GROUP BY secondary_req_id
)
SELECT ver, count(*) AS requests, min(time) AS first_seen, max(time) AS last_seen,
    count(out_of_sync) AS failing_requests, count(*) FILTER (out_of_sync) AS out_of_sync_requests,
    failing_requests / requests AS error_rate
FROM starts LEFT JOIN failing USING (req_id) GROUP BY ver
"""

RUNTIME_PROFILE = rf"""
WITH reports AS (
    SELECT {day("time")} AS day, message,
        TRY_CAST(regexp_extract(message, '^: ([0-9]+(\.[0-9]+)?) ms', 1) AS DOUBLE) AS duration
    FROM {_RECORDS} WHERE category = 'REPORT' AND time IS NOT NULL AND duration IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY day ORDER BY duration)
        // count(*) OVER (PARTITION BY day) AS reached
    FROM reports
)
SELECT day, count(*) AS reports,
    count(*) FILTER (contains(message, 'Init Duration:')) AS cold_starts,
    min(duration) FILTER (reached >= 50) AS p50_ms, min(duration) FILTER (reached >= 95) AS p95_ms,
    min(duration) FILTER (reached >= 99) AS p99_ms,
    sum(TRY_CAST(regexp_extract(message, 'Billed Duration: ([0-9]+) ms', 1) AS BIGINT))::BIGINT
        AS billed_ms,
    max(TRY_CAST(regexp_extract(message, 'Max Memory Used: ([0-9]+) MB', 1) AS BIGINT))
        AS max_memory_mb
FROM ranked GROUP BY day
"""

METRIC_DOCUMENTS = f"""
SELECT source_file, record_no, {day("time")} AS day,
    CASE WHEN json_valid(category || ' ' || message) THEN category || ' ' || message END AS document
FROM {_RECORDS} WHERE time IS NOT NULL AND starts_with(category, '{{')
"""

METRIC_COVERAGE = f"""
SELECT day, count(*) AS documents, count(*) - count(document) AS invalid_documents
FROM ({METRIC_DOCUMENTS}) GROUP BY day
"""

METRIC_TOTALS = f"""
WITH names AS (
    SELECT DISTINCT *, unnest(json_extract(document, '$.meta.metrics[*].name')) AS name
    FROM ({METRIC_DOCUMENTS})
), readings AS (
    SELECT day, json_extract_string(name, '$') AS metric,
        CASE WHEN json_type(document, '$.service') = 'VARCHAR'
            THEN json_extract_string(document, '$.service') END AS service,
        json_extract(document, '/' || replace(replace(metric, '~', '~0'), '/', '~1')) AS reading
    FROM names WHERE json_type(name) = 'VARCHAR'
)
SELECT day, service, metric, count(*) AS readings, sum(reading::DOUBLE) AS total,
    max(reading::DOUBLE) AS peak
FROM readings WHERE json_type(reading) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL
"""

PAYLOAD_KEY_DRIFT = f"""
WITH payloads AS (
    SELECT source_file, record_no, message, {month_sql("time")} AS month,
        count(*) OVER (PARTITION BY {month_sql("time")}) AS month_size
    FROM {_RECORDS} WHERE time IS NOT NULL AND contains(message, 'transaction: {{')
), lines AS (
    SELECT *, unnest(string_split(message, chr(10))) AS line FROM payloads
), entries AS (
    SELECT *, regexp_extract(line, '[A-Za-z]+') AS payload_key,
        regexp_replace(substr(line, length(payload_key) + 7), ',$', '') AS value
    FROM lines WHERE regexp_matches(line, '^    [A-Za-z]+: ')
)
SELECT month, payload_key,
    CASE WHEN starts_with(value, '''') THEN 'text' WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN value IN ('null', 'undefined') THEN 'missing'
        WHEN starts_with(value, '-') THEN 'negative'
        WHEN regexp_full_match(value, '[0-9]+') THEN 'whole'
        WHEN regexp_matches(value, '^[0-9]') THEN 'fraction' ELSE 'other' END AS value_kind,
    count(DISTINCT (source_file, record_no)) AS payloads,
    count(DISTINCT (source_file, record_no)) / max(month_size) AS share
FROM entries GROUP BY ALL
"""
