"""DuckDB SQL for the queries in ``logs``."""

from ledgerlog.queries.inputs_sql import (
    IS_ERROR,
    IS_TRANSACTION,
    NOT_SPACE,
    NUMBER,
    SPACE,
    WORD_CHARACTERS,
)

_TIME = r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}T[0-9:.]+Z"
_WORD = f"[{WORD_CHARACTERS}]+"
_ID = f"[{WORD_CHARACTERS}-]+"

_STANDARD_HEADER = (
    rf"^({_TIME})(?:{SPACE}+({NOT_SPACE}+))?(?:{SPACE}+RequestId:{SPACE}*({_ID}))?"
    rf"(?:{SPACE}+Version:{SPACE}*({NOT_SPACE}+))?(?:\t({_TIME}))?(?:\t({_ID}))?(?:\t({_WORD}))?"
)

_KEYWORD_HEADER = (
    rf"^({_TIME})(?:{SPACE}([A-Z_]+)\b)?(?:{SPACE}RequestId:{SPACE}({_ID}))?"
    rf"(?:{SPACE}Version:{SPACE}({NOT_SPACE}+))?(?:{SPACE}({_TIME})\t({_ID})\t({_WORD}))?"
)


def _build_split_sql(files_table: str) -> str:
    return rf"""
WITH files AS (
    SELECT row_number() OVER () AS copy, source_file,
        regexp_extract_all(regexp_replace(text, '\r\n?', chr(10), 'g'), '[^\n]*\n|[^\n]+') AS lines
    FROM {files_table}
), numbered AS (
    SELECT copy, source_file, unnest(lines) AS line, unnest(range(len(lines))) AS n FROM files
), marked AS (
    SELECT *, count_if(regexp_matches(line, '^{_TIME}'))
        OVER (PARTITION BY copy ORDER BY n) AS starts
    FROM numbered
), chunks AS (
    SELECT copy, source_file, starts, string_agg(line, '' ORDER BY n) AS chunk
    FROM marked GROUP BY ALL
)
SELECT source_file, row_number() OVER (PARTITION BY copy ORDER BY starts) AS record_no,
    regexp_replace(
        regexp_replace(chunk, '[\v\f\x1c-\x1e\x85\x{{2028}}\x{{2029}}]', chr(10), 'g'), '\n$', ''
    ) AS record_text
FROM chunks
WHERE regexp_matches(chunk, '{NOT_SPACE}')
"""


def _build_parse_sql(files_table: str, header_regex: str) -> str:
    def extract_group(index: int) -> str:
        return f"nullif(regexp_extract(head, '{header_regex}', {index}), '')"

    def parse_timestamp(index: int) -> str:
        time_regex = r"^(.{10}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?Z$"
        return rf"""CASE WHEN regexp_matches({extract_group(index)}, '{time_regex}')
        THEN TRY_CAST(regexp_replace({extract_group(index)}, '{time_regex}', '\1\2Z') AS TIMESTAMPTZ) END"""

    return f"""
SELECT {parse_timestamp(1)} AS time, {extract_group(2)} AS category, {extract_group(3)} AS req_id, {extract_group(4)} AS ver,
    {parse_timestamp(5)} AS secondary_time, {extract_group(6)} AS secondary_req_id, {extract_group(7)} AS level,
    CASE WHEN regexp_matches(head, '{header_regex}')
        THEN regexp_replace(regexp_replace(head, '{header_regex}', ''), '^{SPACE}+|{SPACE}+$', '', 'g')
            || substr(record_text, length(head) + 1)
        ELSE record_text END AS message,
    source_file, record_no
FROM (SELECT *, split_part(record_text, chr(10), 1) AS head FROM ({_build_split_sql(files_table)}))
"""


def build_transactions_sql(
    records_table: str,
    balance_regex: str = "([0-9]+)",
    amount_regex: str = r"([0-9]+\.?[0-9]*)",
) -> str:
    """Build SQL that extracts transactions using the given balance and amount patterns."""

    def extract_field(key: str, value_regex: str = "''([^'']*)''") -> str:
        return f"regexp_extract_all(message, '{key}: {value_regex}', 1)[1]"

    def extract_decimal(key: str, value_regex: str) -> str:
        return f"TRY_CAST({extract_field(key, value_regex)} AS DECIMAL(18, 3))"

    return f"""
SELECT {extract_field("id")} AS id, {extract_field("type")} AS type, {extract_field("source")} AS source,
    {extract_field("action")} AS action, {extract_field("userId")} AS user_id,
    {extract_decimal("paymentBalance", balance_regex)} AS payment_balance,
    {extract_field("updatePaymentBalance", "(true|false)")} = 'true' AS update_payment_balance,
    {extract_field("metadata")} AS metadata, {extract_field("currency")} AS currency,
    {extract_decimal("amount", amount_regex)} AS amount, {extract_decimal("vat", amount_regex)} AS vat,
    {extract_decimal("oldBalance", balance_regex)} AS old_balance, {extract_decimal("newBalance", balance_regex)} AS new_balance,
    secondary_req_id AS request_id, time AS timestamp
FROM {records_table}
WHERE {IS_TRANSACTION}
"""


def build_errors_sql(records_table: str) -> str:
    """Build SQL that selects the errors from a table of log records."""
    return f"SELECT time, secondary_req_id AS request_id, message FROM {records_table} WHERE {IS_ERROR}"


SPLIT_RECORDS = f"""
SELECT *, len(string_split(record_text, chr(10))) AS line_count FROM ({_build_split_sql("log_files")})
"""

PARSED_RECORDS = _build_parse_sql("log_files", _STANDARD_HEADER)

KEYWORD_HEADER_RECORDS = _build_parse_sql("log_files", _KEYWORD_HEADER)

ASSEMBLED_RECORDS = _build_parse_sql(
    """(
    SELECT source_file, string_agg(line || chr(10), '' ORDER BY line_no) AS text
    FROM (SELECT DISTINCT * FROM log_lines) GROUP BY ALL
)""",
    _STANDARD_HEADER,
)

RECORDS_IN_TIME_ORDER = f"""
SELECT row_number() OVER (ORDER BY time, source_file, record_no, origin) AS position, *
FROM (
    SELECT 'log_files' AS origin, * FROM ({PARSED_RECORDS})
    UNION ALL SELECT 'log_records', * FROM log_records
)
"""

TRANSACTIONS = build_transactions_sql("log_records")

SIGNED_TRANSACTIONS = build_transactions_sql("log_records", NUMBER, NUMBER)

ERRORS = build_errors_sql("log_records")
