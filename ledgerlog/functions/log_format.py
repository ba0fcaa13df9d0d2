"""Regular expressions and character sets for parsing the service's log format."""

# The timestamp that starts a record. Only its format is checked, not its validity.
TIMESTAMP = r"\d{4}-\d{2}-\d{2}T[0-9:.]+Z"

# The newline that separates two records.
RECORD_BOUNDARY = rf"\n(?={TIMESTAMP})"

# The fields of a record's first line, in the order of a header pattern's capture groups.
HEADER_FIELDS = (
    "time",
    "category",
    "req_id",
    "ver",
    "secondary_time",
    "secondary_req_id",
    "level",
)

# The standard header. Any token after the timestamp is captured as the category, whether it is a
# platform keyword, an application line's secondary timestamp or the start of a metric document.
STANDARD_HEADER = (
    rf"^({TIMESTAMP})"
    r"(?:\s+(\S+))?"
    r"(?:\s+RequestId:\s*([\w-]+))?"
    r"(?:\s+Version:\s*(\S+))?"
    rf"(?:\t({TIMESTAMP}))?"
    r"(?:\t([\w-]+))?"
    r"(?:\t(\w+))?"
)

# A stricter header. Only an uppercase keyword is a category, so secondary timestamps are captured
# in their own field, and report lines and metric documents stay intact in the message.
KEYWORD_HEADER = (
    rf"^({TIMESTAMP})"
    r"(?:\s([A-Z_]+)\b)?"
    r"(?:\sRequestId:\s([\w-]+))?"
    r"(?:\sVersion:\s(\S+))?"
    rf"(?:\s({TIMESTAMP})\t([\w-]+)\t(\w+))?"
)

# Transaction payload fields, as (payload key, column name, value type).
PAYLOAD_FIELDS = (
    ("id", "id", "text"),
    ("type", "type", "text"),
    ("source", "source", "text"),
    ("action", "action", "text"),
    ("userId", "user_id", "text"),
    ("paymentBalance", "payment_balance", "balance"),
    ("updatePaymentBalance", "update_payment_balance", "flag"),
    ("metadata", "metadata", "text"),
    ("currency", "currency", "text"),
    ("amount", "amount", "amount"),
    ("vat", "vat", "amount"),
    ("oldBalance", "old_balance", "balance"),
    ("newBalance", "new_balance", "balance"),
)

# Payload value patterns. The default rules parse balances as whole numbers and amounts as unsigned
# numbers; the signed rules parse both with their sign, fraction and exponent.
QUOTED_TEXT = r"'([^']*)'"
FLAG = r"(true|false)"
WHOLE_NUMBER = r"([0-9]+)"
UNSIGNED_NUMBER = r"([0-9]+\.?[0-9]*)"
SIGNED_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"

# The user id in an error message, and the three fields that identify a sync error.
USER_ID_PATTERN = r"userId:\s*'([^']+)'"
SYNC_ERROR = (
    USER_ID_PATTERN + r".*?subscriptionBalance:\s*{number}.*?paymentBalance:\s*{number}"
)

# Characters other than CR and LF that end a line inside a record: VT, FF, the file, group and
# record separators, NEL, and the Unicode line and paragraph separators.
OTHER_LINE_BREAKS = "\x0b\x0c\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
