"""Tests for splitting log text into records and parsing them. All log lines are synthetic."""

import pytest

from ledgerlog import schemas
from ledgerlog.functions.log_format import KEYWORD_HEADER, TIMESTAMP
from ledgerlog.operators.line_assembly import assemble_records
from ledgerlog.operators.records import parse_records, split_records
from ledgerlog.queries import logs_sql
from ledgerlog.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.rows import utc_time, table

T = "2024-02-01T00:00:00.050Z"
TIME = utc_time("02-01 00:00:00.050")


def create_single_file_df(spark, text: str):
    return table(spark, "log_files", {"source_file": "f", "text": text})


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ("", []),
        (" \n\N{NO-BREAK SPACE}\n", []),
        (f"{T} a\n\n{T} b\n\n", [f"{T} a\n", f"{T} b\n"]),
        (f"{T} a\r\n\r\n{T} b\r\r", [f"{T} a\n", f"{T} b\n"]),
        (f"\n \n{T} a", [f"{T} a"]),
        (f"\n lead\n{T} a", ["\n lead", f"{T} a"]),
        (f"\N{BOM}{T} a\n{T} b", [f"\N{BOM}{T} a", f"{T} b"]),
        (f"{T} until {T}\n  {T}\n", [f"{T} until {T}\n  {T}"]),
        (f"{T} a\N{LINE SEPARATOR}{T} b\x0c", [f"{T} a\n{T} b"]),
    ],
)
def test_splits_text_into_records(spark, text, records):
    actual = collect_rows(
        split_records(create_single_file_df(spark, text)), "record_no", "record_text"
    )
    assert actual == list(enumerate(records, start=1))


@pytest.mark.parametrize(
    ("line", "fields", "message"),
    [
        (
            "INIT_START Runtime Version: 9",
            {"category": "INIT_START"},
            "Runtime Version: 9",
        ),
        (
            "START RequestId: r1 Version: $LATEST",
            {"category": "START", "req_id": "r1", "ver": "$LATEST"},
            "",
        ),
        (
            f"{T}\tr1\tINFO\t hello ",
            {"category": T, "secondary_req_id": "r1", "level": "INFO"},
            "hello",
        ),
        (
            f"APP\t{T}\tr1\terror\thello",
            {
                "category": "APP",
                "secondary_time": TIME,
                "secondary_req_id": "r1",
                "level": "error",
            },
            "hello",
        ),
        ('{"service":"a b"}', {"category": '{"service":"a'}, 'b"}'),
        (
            "REPORT RequestId: r1\tDuration: 1.5 ms\t",
            {"category": "REPORT", "req_id": "r1", "secondary_req_id": "Duration"},
            ": 1.5 ms",
        ),
    ],
)
def test_parses_each_header_type(spark, line, fields, message):
    (record,) = (
        parse_records(create_single_file_df(spark, f"{T} {line}\n\n"))
        .toArrow()
        .to_pylist()
    )
    non_null_fields = {
        name: value for name, value in record.items() if value is not None
    }
    assert non_null_fields == {
        "time": TIME,
        **fields,
        "message": f"{message}\n",
        "source_file": "f",
        "record_no": 1,
    }


def test_parses_each_timestamp_independently(spark):
    expected_timestamps = {
        "2024-02-01T00:00:01Z": utc_time("02-01 00:00:01"),
        "2024-02-01T00:00:01.1234569Z": utc_time("02-01 00:00:01.123456"),
        "2024-13-01T00:00:01.000Z": None,
        "2024-02-30T00:00:01.000Z": None,
        "2024-02-01T24:00:00.000Z": None,
        "2024-02-01T00:00Z": None,
        "2024-02-01T00:00:01.Z": None,
        "0000-02-01T00:00:01Z": None,
    }
    parsed = parse_records(create_single_file_df(spark, "\n".join(expected_timestamps)))
    assert collect_rows(parsed, "time") == [
        (timestamp,) for timestamp in expected_timestamps.values()
    ]


def test_keyword_header_preserves_report_and_metric_messages(spark):
    text = f'{T} {T}\tr1\tINFO\thi\n{T} REPORT RequestId: r1\tDuration: 1 ms\n{T} {{"a": 1}}'
    parsed = parse_records(create_single_file_df(spark, text), KEYWORD_HEADER)
    assert collect_rows(
        parsed, "category", "secondary_time", "secondary_req_id", "message"
    ) == [
        (None, TIME, "r1", "hi"),
        ("REPORT", None, None, "Duration: 1 ms"),
        (None, None, None, '{"a": 1}'),
    ]


def test_accepts_named_groups_in_any_order(spark):
    pattern = (
        rf"(?P<time>{TIMESTAMP}) \[(?P<level>\w+)\]( )(?P<secondary_req_id>\w+)"
        r"(?P<category>!)?(?P<req_id>!)?(?P<ver>!)?(?P<secondary_time>!)?"
    )
    parsed = parse_records(
        create_single_file_df(spark, f"{T} [WARN] r1 hi\n{T} other"), pattern
    )
    assert collect_rows(parsed, "time", "level", "secondary_req_id", "message") == [
        (TIME, "WARN", "r1", "hi"),
        (None, None, None, f"{T} other"),
    ]


@pytest.mark.parametrize(
    "pattern", ["(a)" * 6, "(a)" * 8, "(?P<time>a)" + "(a)" * 6, "(a"]
)
def test_rejects_invalid_header_patterns(spark, pattern):
    with pytest.raises(ValueError, match="header pattern"):
        parse_records(create_single_file_df(spark, ""), pattern)


def test_parsing_matches_brute_force(spark):
    generator = EdgeCaseTableGenerator(seed=2)
    files = [(f"file-{n}", generator.text(n % 12)) for n in range(150)]
    assert_same_rows(
        collect_rows(parse_records(spark.createDataFrame(files, schemas.LOG_FILES))),
        (record for path, text in files for record in brute_force.parse(path, text)),
    )


@pytest.mark.parametrize("lines_per_block", [1, 2, 25])
def test_record_assembly_is_independent_of_block_size(spark, odd_dir, lines_per_block):
    records = assemble_records(
        read_table(spark, odd_dir, "log_lines"), lines_per_block=lines_per_block
    )
    assert_matches_sql(records, logs_sql.ASSEMBLED_RECORDS, odd_dir)
