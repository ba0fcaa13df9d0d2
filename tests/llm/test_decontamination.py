"""Tests for benchmark contamination detection using winnowing."""

import random

import pytest

from ledgerlog.llm import queries, queries_sql
from ledgerlog.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured


def create_items_df(spark, rows):
    return create_documents_df(spark, rows).toDF("item_id", "text")


def test_query_matches_reference_sql(spark, any_corpus):
    expected = brute_force.collect_sql_rows(
        queries_sql.BENCHMARK_CONTAMINATION_SQL, any_corpus
    )
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, any_corpus)), expected
    )


@pytest.mark.parametrize(("gram", "filter_bytes"), [(1, 8), (8, 1024), (13, 1024)])
def test_finds_all_shared_windows_regardless_of_ngram_and_filter_size(
    spark, gram, filter_bytes
):
    rng = random.Random(gram)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "_", ".\n"]) for _ in range(n_words)
        )

    texts = {doc_id: generate_random_text(rng.randrange(120)) for doc_id in range(25)}
    items = list(
        enumerate(
            map(generate_random_text, [0, 6, 8, 9, 12, 13, 14, 30, 60, 60, 60, 60])
        )
    )
    actual = find_contamination(
        create_documents_df(spark, texts),
        create_items_df(spark, items),
        gram=gram,
        filter_bytes=filter_bytes,
    )
    actual = collect_rows(actual, "doc_id", "n_words", "spans", "item_ids")
    assert sorted(actual) == brute_force.contamination(texts, items, 13)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(1, 13)
    null_id_item = generate_text(2, 13)
    rows = [
        (1, f"{item} {generate_text(3, 247)}"),
        (2, f"{item} {generate_text(3, 248)}"),
        (3, item.rpartition(" ")[0]),
        *[(4, null_id_item)] * 2,
        (None, item),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_items_df(spark, [(7, item), (None, null_id_item)]),
    )
    assert sorted(
        collect_rows(result_df, "doc_id", "n_hit", "item_ids", "contaminated")
    ) == [
        (1, 13, ["7"], True),
        (2, 13, ["7"], False),
        (3, 0, [], False),
        *[(4, 13, [], True)] * 2,
    ]


def test_templated_item_ids_are_aggregated_only_for_report(spark):
    template = generate_text(1, 20)
    items = create_items_df(
        spark, [(item_id, f"{template} q{item_id}") for item_id in range(2000)]
    )
    docs = create_documents_df(
        spark, {1: f"{template} and " * 50, 2: generate_text(2, 40)}
    )
    actual = collect_rows(
        find_contamination(docs, items), "doc_id", "n_hit", "item_ids"
    )
    assert sorted(actual) == [(1, 1000, sorted(map(str, range(2000)))), (2, 0, [])]
    with measured(spark) as metrics:
        assert collect_rows(drop_contaminated(docs, items), "doc_id") == [(2,)]
    assert "collect_set(item_id" not in "".join(metrics.plans)
