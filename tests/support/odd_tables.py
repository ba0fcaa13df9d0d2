"""Small synthetic input tables that consist mostly of edge cases.

Values are sampled from short lists, so that nulls, ties, duplicates and near matches occur in
every combination. The data is skewed: one user, one request and one file each hold a large share
of the rows.
"""

import gzip
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlog.schemas import INPUT_TABLES
from tests.support import brute_force

EMOJI = "\N{GREEN SALAD}"
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"

USERS = ["hot"] * 8 + [f"u{n}" for n in range(9)]
USERS += ["U1", " u1", 'a,"b"\nc', EMOJI, FULLWIDTH_A, "", None]
TYPES = ["DEBIT"] * 4 + ["CREDIT", "CREDIT", "debit", "HOLD", "", None]
ACTIONS = ["ORDER_CHARGE"] * 4 + [
    "REFUND",
    "ORDER_CHARGE ",
    EMOJI,
    FULLWIDTH_A,
    "",
    None,
]
CURRENCIES = ["AED"] * 3 + ["OMR", "aed", "AED\n", "0", "", None]
MAX_AMOUNT = "999999999999999.999"
AMOUNTS = [
    "0",
    "5",
    "5",
    "10",
    "10",
    "12.345",
    "-5",
    "-0.001",
    MAX_AMOUNT,
    f"-{MAX_AMOUNT}",
    None,
]
NUMBERS = [
    "0",
    "5",
    "10",
    "12.75",
    "-5",
    "12.299999999999997",
    "6.1235",
    "-6.1235",
    "1.25e+3",
    "7.",
]
NUMBERS += [
    "-3.5e-15",
    "1e+21",
    "1234567890123456789012",
    "007",
    "undefined",
    "null",
    "",
]
METADATA = [
    *(f'{{"orderRef": "o{n}"}}' for n in (1, 1, 1, 2, 3)),
    '{"orderRef": "o1"} and more',
    '{"orderRef": "o1"}, "seal": 0}',
    '{"orderRef": "o1", "cut": ',
    '{"orderRef": 1}',
    '{"orderRef": ""}',
    '{"orderref": "o1"}',
    '{"inner": {"orderRef": "o1"}}',
    '[{"orderRef": "o1"}]',
    "{'orderRef': 'o1'}",
    "",
    None,
]
NOISE_MESSAGES = [
    "0 errors",
    "TypeError",
    "error_code=1",
    "gateway-error",
    "pr\N{LATIN SMALL LETTER E WITH ACUTE}error",
    f"{BOLD_A}error",
    f"{EMOJI}ERROR: card 'a 1' refused after -1.5e+3 ms",
    "lost 3F2504E0-4F89-11D3-9A0C-0305E82C3301\n  at handler (app.js:1:2)\n  Error\n",
    "trace { uuid: 'x' }",
    "paging { userId: 'hot' }",
    "\N{NO-BREAK SPACE} padded\t",
    "broken\N{LINE SEPARATOR}2024-01-01T00:00:00.000Z line\x0c",
    "until\n  2024-01-01T00:00:00.000Z",
    "",
]
METRICS = [
    '{"meta":{"metrics":[{"name":"a"},{"name":"a"},{"name":"B"}]},"service":"s","a":1,"B":2.5}',
    '{"meta":{"metrics":[{"name":"a.b"},{"name":"A"}]},"service":"s 2","a.b":-1e2,"a":3}',
    '{"meta":{"metrics":[{"name":"a"},{"name":1},"a",null]},"service":7,"a":4,"1":4}',
    '{"meta":{"metrics":[{"name":"a"},{"name":"b"},{"name":"c"}]},"a":"1","b":null,"c":true}',
    '{"meta":{"metrics":{"name":"a"}},"a":1}',
    '{"meta":{"metrics":[{"name":"a"}]},"x":{"k":1,"k":2},"a":1}',
    '{"meta":{"metrics":[{"name":"a"}]},"a":1} trailing',
    '{"meta":{"metrics":[{"name":"a"}]},"a":1',
    "{}",
]
RULES = [
    '{"field": "payment_balance", "below": 0}',
    '{"field": "new_balance", "below": 5.0001, "currency": "AED", "type": "DEBIT", "by": [1]}',
    '{"field": "old_balance", "below": -1e-3, "currency": null, "enabled": true}',
    '{"field": "old_balance", "below": 1e30, "currency": "", "enabled": null}',
    '{"field": "new_balance", "below": 0, "enabled": false}',
    '{"field": "new_balance", "below": 0, "enabled": "true"}',
    '{"field": "new_balance", "below": "0"}',
    '{"field": "new_balance", "below": 0, "currency": 0}',
    '{"field": "new_balance", "below": 0}}',
    '{"field": "amount", "below": 0}',
    '[{"field": "new_balance", "below": 0}]',
    "null",
    None,
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self) -> datetime:
        """Return a random timestamp, biased toward day and month boundaries, skipping February."""
        year, month = self.pick(
            [(2023, 10), (2023, 12), (2024, 1), (2024, 4), (2024, 5), (2024, 6)]
        )
        days = self.pick([0, 0, 1, 2, 4, 30 * (month == 6)])
        micros = self.pick(
            [0, 0, -1, 1, 1_500, 900_000_000, 900_000_001, 43_200_000_000]
        )
        return datetime(year, month, 1, tzinfo=UTC) + timedelta(
            days=days, microseconds=micros
        )

    def times(self) -> tuple[datetime | None, datetime]:
        event_time = self.moment()
        delay = self.pick(
            [0, 0, 0, 60, 60, 80_000, 86_400, 86_400.000001, -1, 4_000_000]
        )
        return self.pick([event_time] * 15 + [None]), event_time + timedelta(
            seconds=delay
        )

    def request(self) -> str | None:
        return self.pick(
            [f"r{self.random.randrange(150)}"] * 16 + ["busy"] * 2 + ["", None]
        )

    def money(self) -> Decimal | None:
        return None if (amount := self.pick(AMOUNTS)) is None else Decimal(amount)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 3
        return self.random.sample(rows, len(rows))

    def transaction(self) -> tuple:
        return (
            self.pick([f"t{self.random.randrange(1500)}"] * 30 + [""]),
            self.pick(TYPES),
            self.pick(["APP", "WEB", None]),
            self.pick(ACTIONS),
            self.pick(USERS),
            self.money(),
            self.pick([True, False, None]),
            self.pick(METADATA),
            self.pick(CURRENCIES),
            *(self.money() for _ in range(4)),
            self.request(),
            *self.times(),
        )

    def sync_message(self) -> str:
        whitespace = self.pick([" ", " ", "", "\n    ", "\N{NO-BREAK SPACE}"])
        fields = [
            f"userId:{whitespace}'{self.pick(USERS) or ''}'",
            f"subscriptionBalance:{whitespace}{self.pick(NUMBERS)}",
            f"paymentBalance:{whitespace}{self.pick(NUMBERS)}",
        ]
        fields = self.pick(
            [fields] * 8 + [fields[::-1], [*fields, "userId: 'u1', paymentBalance: 1"]]
        )
        return "Balances differ {\n  " + ",\n  ".join(fields) + "\n}"

    def error(self) -> tuple:
        event_time, loaded_at = self.times()
        message = self.pick([self.sync_message()] * 3 + [self.pick(NOISE_MESSAGES)])
        return event_time, self.request(), message, loaded_at

    def payload(self) -> str:
        string_fields = {
            "id": ["t1", "t2", "t3", ""],
            "type": TYPES,
            "action": ACTIONS,
            "userId": USERS,
        }
        string_fields |= {
            "currency": CURRENCIES,
            "source": ["APP"],
            "metadata": ['{"note": "amount: 1"}'],
        }
        entries = [
            f"{key}: '{self.pick(values) or ''}'"
            for key, values in string_fields.items()
        ]
        numeric_fields = (
            "paymentBalance",
            "amount",
            "vat",
            "oldBalance",
            "newBalance",
            "amount",
        )
        entries += [f"{key}: {self.pick(NUMBERS)}" for key in numeric_fields]
        entries.append(f"updatePaymentBalance: {self.pick(['true', 'false', 'True'])}")
        sampled_entries = [entry for entry in entries if self.random.random() < 0.9]
        return (
            "Sync started {\n  transaction: {\n    "
            + ",\n    ".join(sampled_entries)
            + "\n  }\n}"
        )

    def record(self) -> str:
        event_time = self.moment()
        timestamps = [f"{event_time:%Y-%m-%dT%H:%M:%S.%f}Z"] * 12 + [
            f"{event_time:%Y-%m-%dT%H:%M:%S}Z"
        ]
        timestamps += [
            "2024-13-01T00:00:00.000Z",
            "2024-01-01T00:00Z",
            "2024-01-01T00:00:00.123456789Z",
        ]
        timestamp = self.pick(timestamps)
        request_id = f"r{self.random.randrange(12)}"
        messages = [
            self.payload(),
            self.sync_message(),
            self.pick(NOISE_MESSAGES),
            "Handling queue item q 1",
        ]
        app_prefix = f"{timestamp}\t{request_id}\t{self.pick(['INFO', 'INFO', 'ERROR', 'error'])}\t"
        report = f"Duration: {self.pick(['1', '2.5', '2.50', '80.01', 'x'])} ms"
        report += self.pick(
            ["", "\tBilled Duration: 3 ms\tMax Memory Used: 70 MB\tInit Duration: 1"]
        )
        lines = [app_prefix + self.pick(messages)] * 7 + [
            f"APP\t{app_prefix}{self.pick(messages)}",
            f"START RequestId: {request_id}{self.pick(['', ' Version: $LATEST', ' Version: 7'])}",
            f"END RequestId: {request_id}",
            f"REPORT RequestId: {request_id}\t{report}",
            self.pick(METRICS),
            self.pick(["Runtime error: exit 1", "START", "END", ""]),
        ]
        return f"{timestamp} {self.pick(lines)}" + self.pick(["\n\n"] * 5 + ["\n"])

    def text(self, n_records: int) -> str:
        preamble = self.pick(
            ["", "", "\n", " \n\n", "left over\n", "\n an error \n", "\N{BOM}"]
        )
        text = preamble + "".join(self.record() for _ in range(n_records))
        text = text[: len(text) - self.pick([0, 0, 1, 2, 30])]
        return text.replace("\n", self.pick(["\n", "\n", "\r\n", "\r"]))

    def archives(self, texts: list[str]) -> list[tuple]:
        gzipped = [gzip.compress(text.encode()) for text in texts]
        files = {
            f"export-1/day [$LATEST]{n}/0.gz": content
            for n, content in enumerate(gzipped)
        }
        files |= {
            "export-2/day [$LATEST]0/0.gz": gzip.compress(texts[0][:9000].encode()),
            "export-3/day [$LATEST]1/0.gz": gzipped[1] * 2,
            f"export-3/a+b %20{{c}}#?{EMOJI}/*.gz": gzipped[2],
            "top.gz": gzipped[3],
            "export-4/T10:00/10:05.gz": gzipped[4],
            "_export/_hidden.gz": gzipped[5] + bytes(3) + gzipped[6] + bytes(2),
            ".export/.hidden.gz": gzipped[5],
            "bad/truncated.gz": gzipped[0][:-400],
            "bad/checksum.gz": gzipped[1][:-8] + bytes(4) + gzipped[1][-4:],
            "bad/plain.gz": texts[1].encode(),
            "bad/text.gz": gzip.compress(texts[2].encode() + b"\xff"),
            "bad/both.gz": gzip.compress(b"\xff" + texts[0].encode())[:-1],
            "bad/zero.gz": b"",
            "other/000000": texts[3].encode(),
            "other/upper.GZ": gzipped[2],
        }
        return [(path, self.moment(), content) for path, content in files.items()]

    def flushed(self, text: str) -> bytes:
        """Gzip text as members split at random offsets, with empty members and padding between."""
        data = text.encode()
        split_offsets = sorted(
            self.random.choices(range(len(data) + 1), k=len(data) // 150 + 2)
        )
        return b"".join(
            gzip.compress(data[start:end])
            + self.pick([b"", b"", bytes(3), gzip.compress(b"")])
            for start, end in pairwise([0, *split_offsets, len(data)])
        )

    def appended_archives(self, texts: list[str]) -> list[tuple]:
        files = {
            f"day [$LATEST]/{n}.gz": self.flushed(text) for n, text in enumerate(texts)
        }
        prefix = self.flushed(texts[1])
        suffix = self.flushed(texts[2])
        files |= {
            "plain": texts[0].encode(),
            "bad/truncated.gz": prefix
            + gzip.compress(texts[3].encode())[:-20]
            + suffix,
            "bad/stray.gz": prefix + b"stray" + suffix,
            "bad/text.gz": prefix + gzip.compress(b"\xff") + suffix,
        }
        return [(path, self.moment(), content) for path, content in files.items()]

    def tables(self) -> dict[str, list[tuple]]:
        texts = [
            self.text(n_records)
            for n_records in (300, 60, 60, 40, 40, 30, 20, 5, 1, 1, 0, 0, 0)
        ]
        files = [(f"export/log {n}.gz", text) for n, text in enumerate(texts)]
        # Line and record numbers have gaps, and some exceed 32 bits.
        lines = [
            (path, n * step, line)
            for (path, text), step in zip(files, [1, 700, 2**33] * len(files))
            for n, line in enumerate(text.split("\n"))
            if self.random.random() < 0.98
        ]
        records = [
            (*record[:-1], record.record_no * step)
            for (path, text), step in zip(files, [3, 1, 2**33] * len(files))
            for record in brute_force.parse(path, text)
        ]
        return {
            "log_archives": self.archives(texts),
            "log_files": files + files[1:3],
            "log_lines": self.with_copies(lines),
            "log_records": self.with_copies(records),
            "payment_transactions": self.with_copies(
                [self.transaction() for _ in range(700)]
            ),
            "error_records": self.with_copies([self.error() for _ in range(300)]),
            "overdraft_rules": [
                (n, self.pick(["low", None]), rule) for n, rule in enumerate(RULES)
            ],
            "appended_archives": self.appended_archives(texts),
        }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet, leaving omitted ones empty. Requires an active session."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
