"""End-to-end and per-stage tests for the corpus pipeline."""

from pathlib import Path

import pytest

import corpus_pipeline
from ledgerlog.llm import queries
from ledgerlog.llm.corpus import DOC_KEY, keyed_texts, exclude_documents
from ledgerlog.llm.tasks import materialize
from ledgerlog.operators.lookup import MAX_BROADCAST_ROWS
from ledgerlog.workspace import get_shared_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    create_documents_df,
    build_edge_case_tables,
    generate_text,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured

PASSAGE = generate_text(500, 60)
ITEM = generate_text(501, 25)

# Synthetic documents: 60 clean ones, plus one or two for each stage to detect.
TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
    60: generate_text(60, 4000),
    61: f"{generate_text(61, 40)} {PASSAGE}",
    100: " $$$ ".join(generate_text(100, 150).split()),
    200: generate_text(5, 150),
    201: f"{generate_text(60, 4000)} the",
    300: f"{generate_text(300, 40)} wor {PASSAGE}",
    400: f"{generate_text(400, 100)} {ITEM}",
}


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    tables = {
        "documents": [
            (doc_id, text, "en", None, len(text)) for doc_id, text in TEXTS.items()
        ],
        "labels": [(doc_id, 1, 0) for doc_id in range(0, 62, 2)],
        "benchmark": [(1, ITEM)],
    }
    corpus_dir = write_tables(tmp_path, tables, CLASHING_COLUMNS)
    docs, expected = queries.read_corpus_table(spark, corpus_dir), dict(TEXTS)
    changes = [
        {100: None},
        {200: None, 201: None},
        {300: f"{generate_text(300, 40)} wor "},
        {400: None},
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES[:-1], changes, strict=True):
        result_df = materialize(stage(spark, docs, corpus_dir), name)
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert result_df.dtypes == docs.dtypes
        assert sorted(collect_rows(result_df)) == [
            (doc_id, text, "en", None, len(text), *CLASHING_COLUMNS)
            for doc_id, text in expected.items()
        ]
        docs = result_df

    encode = brute_force.load_reference_bpe(queries.BYTE_RANKS).encode_ordinary
    actual = dict(
        collect_rows(corpus_pipeline.encode(spark, docs, corpus_dir), "doc_id", "ids")
    )
    assert actual == {doc_id: encode(text) for doc_id, text in expected.items()}


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_duplicates_and_empty_tables(
    spark, tmp_path, is_empty
):
    tables = {
        name: [*rows, *rows, (None, *rows[-1][1:])]
        for name, rows in build_edge_case_tables().items()
    }
    corpus_dir = write_tables(tmp_path, {} if is_empty else tables, CLASHING_COLUMNS)
    ids = [
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    ]
    assert None not in ids and len(set(ids)) == len(ids)
    assert not ids if is_empty else len(ids) > 15


@pytest.mark.parametrize(
    ("number", "staying"),
    [(0, [60, 60, 62]), (1, [60, 61, 62]), (2, [60, 60, 61, 62]), (3, [60, 60, 61])],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_each_filter_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, number, staying
):
    texts = {doc_id: TEXTS[doc_id] for doc_id in range(61)} | {
        61: None,
        62: TEXTS[400],
        None: TEXTS[0],
    }
    rows = {
        doc_id: (doc_id, text, None, None, text and len(text))
        for doc_id, text in texts.items()
    }
    tables = {
        "documents": [*rows.values(), rows[60]],
        "labels": [
            *((doc_id, 1, None) for doc_id in range(61)),
            (None, 1, 1),
            (61, None, None),
        ],
        "benchmark": [(1, ITEM), (1, ITEM), (None, None)],
    }
    corpus_dir = write_tables(tmp_path, tables, CLASHING_COLUMNS)
    _, stage = corpus_pipeline.STAGES[number]
    actual = collect_rows(
        stage(spark, queries.read_corpus_table(spark, corpus_dir), corpus_dir)
    )
    assert_same_rows(
        actual,
        ((*rows[doc_id], *CLASHING_COLUMNS) for doc_id in [*range(60), *staying]),
    )


def test_drop_near_duplicates_broadcasts_only_small_exclusion_list(spark):
    docs = create_documents_df(
        spark, {doc_id: TEXTS[doc_id] for doc_id in (5, 60, 200, 201)}
    )
    with measured(spark) as metrics:
        actual = collect_rows(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert_same_rows(actual, [(5, TEXTS[5]), (60, TEXTS[60])])
    assert metrics.broadcast_joins() == {"LeftAnti"}


def test_passage_dedup_uses_no_broadcast_joins(spark):
    docs = create_documents_df(spark, {doc_id: TEXTS[doc_id] for doc_id in (61, 300)})
    with measured(spark) as metrics:
        actual = collect_rows(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
    assert_same_rows(actual, [(61, TEXTS[61]), (300, f"{generate_text(300, 40)} wor ")])
    assert metrics.broadcast_joins() == set()


def test_large_exclusion_list_is_not_broadcast(spark):
    docs = spark.range(MAX_BROADCAST_ROWS + 2).selectExpr(
        "id AS doc_id", "'copy' AS text"
    )
    dropped_df = materialize(
        keyed_texts(docs).filter("doc_id > 0").select(*DOC_KEY), "dropped"
    )
    with measured(spark) as metrics:
        assert collect_rows(exclude_documents(docs, dropped_df)) == [(0, "copy")]
    assert metrics.broadcast_joins() == set()


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return materialize(docs, "only-for-the-first-stage").select("doc_id")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return (
            docs.selectExpr("int(raise_error('stopped')) AS n")
            if len(stage_calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    assert stage_calls == ["first", "second", "second"]
    assert resumed_df.count() == queries.read_corpus_table(spark, odd_corpus).count()
    assert not list(
        Path(get_shared_dir(spark).removeprefix("file:")).glob("only-for-the-first-*")
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, write_tables(tmp_path, {}), str(tmp_path))
