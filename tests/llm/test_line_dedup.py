"""Tests for deduplicating lines shared by many documents. All lines here are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgerlog.llm import line_dedup, queries, queries_sql
from ledgerlog.session import using_settings
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured

NOTICE = "All rights reserved by the Example Company"
CLASHING_COLUMNS = (
    "line lines position dropped salt keeper hash_1 variant n_lines".split()
)


def brute_force_line_dedup(
    rows: list[tuple], min_chars: int, min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, lines in docs:
        for line in map(normalize, lines):
            if len(line) >= min_chars:
                doc_ids_by_line[line].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, lines in docs:
        keep_mask = [
            max_doc_id_by_line.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        cleaned_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        results.append(
            (
                doc_id,
                len(lines),
                [i for i, keep in enumerate(keep_mask) if not keep],
                cleaned_text,
            )
        )
    return sorted(results)


def test_query_matches_reference_sql_without_python_execution(spark, any_corpus):
    with measured(spark) as metrics:
        actual = collect_rows(queries.common_line_dedup(spark, any_corpus))
    assert_same_rows(
        actual,
        brute_force.collect_sql_rows(queries_sql.COMMON_LINE_DEDUP_SQL, any_corpus),
    )
    assert not re.search("Python|InArrow|Pandas|ExistingRDD", "".join(metrics.plans))


def test_removes_expected_common_lines(spark):
    short_line = "é" * 39
    accented_line = "É" + NOTICE
    texts = {
        1: f"{NOTICE}\n{short_line}\n\t{NOTICE.upper()} \r\n",
        2: NOTICE,
        3: f"{short_line}\n{accented_line}\n{NOTICE}\n{NOTICE}",
        -4: f"{accented_line}\n{accented_line.lower()}\n{short_line}\n\N{NO-BREAK SPACE}{NOTICE}",
        -5: accented_line.lower(),
        6: None,
    }
    result_df = line_dedup.remove_common_lines(
        create_documents_df(spark, texts), min_documents=3
    )
    assert sorted(collect_rows(result_df)) == [
        (-5, 1, [], texts[-5]),
        (-4, 4, [], texts[-4]),
        (1, 4, [0, 2], f"{short_line}\n"),
        (2, 1, [0], ""),
        (3, 4, [], texts[3]),
        (6, 1, [], ""),
    ]


@pytest.mark.parametrize(("min_chars", "min_documents"), [(0, 1), (3, 5), (40, 12)])
def test_edge_case_and_duplicate_rows_match_brute_force(
    spark, min_chars, min_documents
):
    rng, lines = random.Random(0), [text or "" for text in EDGE_CASE_TEXTS]
    lines += [f" {line.upper()}\v" for line in lines]
    rows = [(i % 50, "\n".join(rng.choices(lines, k=i % 9))) for i in range(60)]
    rows += [*rows[:20], (None, lines[-1]), (2**62, None)]
    docs = create_documents_df(spark, rows).withColumns(
        {name: lit("x") for name in CLASHING_COLUMNS}
    )
    actual = collect_rows(
        line_dedup.remove_common_lines(docs, min_chars, min_documents)
    )
    assert sorted(actual) == brute_force_line_dedup(rows, min_chars, min_documents)


def test_handles_many_lines_and_multi_megabyte_lines(spark):
    multiline_text = "\n".join(f"{NOTICE} {i % 2 * i}" for i in range(200_000))
    rows = [
        (1, multiline_text),
        (2, f"{NOTICE} 0"),
        (3, "Äb " * 2_000_000),
        (4, "ÄB " * 2_000_000),
    ]
    actual = collect_rows(
        line_dedup.remove_common_lines(
            create_documents_df(spark, rows), min_documents=2
        )
    )
    assert sorted(actual) == brute_force_line_dedup(rows, 40, 2)


def test_line_shared_by_all_documents_does_not_skew_partitions(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(NOTICE).alias("text")
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, settings):
        dropped_df = line_dedup.find_lines_to_drop(line_dedup.line_digests(docs, 40), 5)
        partition_sizes = [
            size
            for _, size in collect_rows(
                dropped_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) < 20_000 / 5


def test_cleans_rows_preserving_schema_and_lists_common_lines(spark):
    uppercase_notice = f" {NOTICE.upper()}"
    texts = [
        (1, f"é\n{NOTICE}\nend"),
        (2, f"{NOTICE}\n "),
        (3, f"x\n{uppercase_notice}\n{NOTICE}"),
    ]
    texts += [*texts, (4, None), (5, ""), (None, NOTICE)]
    extra_columns = {name: lit(name) for name in [*CLASHING_COLUMNS, "row", "kept"]}
    docs = create_documents_df(spark, texts).withColumns(
        {"n_chars": lit(-1)} | extra_columns
    )
    cleaned_df = line_dedup.without_common_lines(docs, min_documents=3)
    expected = [(1, "é\nend", 5), (*texts[2], -1)] * 2 + [(4, None, -1), (5, "", -1)]
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(cleaned_df), ((*row, *extra_columns) for row in expected)
    )
    assert collect_rows(line_dedup.common_lines(docs, min_documents=3)) == [
        (uppercase_notice, 3, 3)
    ]
    for operator in (line_dedup.without_common_lines, line_dedup.common_lines):
        assert collect_rows(operator(docs.limit(0))) == []


def test_long_text_is_split_once_regardless_of_retained_line_count(spark):
    multiline_text = "\n".join(f"{NOTICE} {i}" for i in range(50_000))
    docs = create_documents_df(
        spark,
        [
            (1, f"{multiline_text}\n{multiline_text.replace('rights', 'lefts')}"),
            (2, multiline_text),
        ],
    )
    assert line_dedup.common_lines(docs, min_documents=2).count() == 50_000
    actual = collect_rows(line_dedup.without_common_lines(docs, min_documents=2))
    assert sorted(actual) == [
        (1, multiline_text.replace("rights", "lefts")),
        (2, multiline_text),
    ]
