"""Explicit schemas, so that empty and populated tables have the same columns."""

MONEY = "decimal(18,3)"
MONEY_DIFFERENCE = "decimal(19,3)"
MONEY_TOTAL = "decimal(38,3)"

LOG_ARCHIVES = "source_file string, modified_at timestamp, content binary"

LOG_FILES = "source_file string, text string"

LOG_LINES = "source_file string, line_no bigint, line string"

LOG_RECORDS = """
    time timestamp, category string, req_id string, ver string, secondary_time timestamp,
    secondary_req_id string, level string, message string, source_file string, record_no bigint
"""

FILE_STATUS = """
    source_file string, status string, size_bytes bigint, record_count bigint,
    first_time timestamp, last_time timestamp, detail string
"""

TRANSACTIONS = f"""
    id string, type string, source string, action string, user_id string,
    payment_balance {MONEY}, update_payment_balance boolean, metadata string, currency string,
    amount {MONEY}, vat {MONEY}, old_balance {MONEY}, new_balance {MONEY},
    request_id string, timestamp timestamp
"""

ERRORS = "time timestamp, request_id string, message string"

OVERDRAFT_RULES = "rule_id bigint, rule_name string, rule_json string"

INPUT_TABLES = {
    "log_archives": LOG_ARCHIVES,
    "appended_archives": LOG_ARCHIVES,
    "log_files": LOG_FILES,
    "log_lines": LOG_LINES,
    "log_records": LOG_RECORDS,
    "payment_transactions": f"{TRANSACTIONS}, loaded_at timestamp",
    "error_records": f"{ERRORS}, loaded_at timestamp",
    "overdraft_rules": OVERDRAFT_RULES,
}
