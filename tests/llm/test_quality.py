"""Tests for document selection by importance resampling."""

import math
import random
import re
import struct
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from ledgerlog.llm import quality, queries
from ledgerlog.llm.hashing import gram_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_texts,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_selection_agrees_with_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    resampled_df = quality.resample(docs, labels.filter("doc_id % 2 = 0"))
    grouped_by_label = resampled_df.join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    selection_rates = dict(
        collect_rows(grouped_by_label.agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[1] >= 0.99 and selection_rates[0] <= 0.1


@pytest.mark.parametrize("by_share", [False, True])
def test_rejects_empty_short_and_unspaced_junk(spark, data_dir, by_share):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    # Synthetic low-quality documents.
    junk = [None, "", " \n", "$$$ ### !!!", "x" * 5_000_000, "#" * 5000]
    junk.append(random.Random(0).randbytes(10_000).hex())
    docs = docs.select("doc_id", "text").union(
        create_documents_df(spark, dict(enumerate(junk, -len(junk))))
    )
    settings = quality.Settings(
        sample_share=quality.positive_label_rate(labels) if by_share else None
    )
    resampled_df = quality.resample(docs, labels, settings)
    assert collect_rows(resampled_df.filter("doc_id < 0"), "selected") == [
        (False,)
    ] * len(junk)


def get_feature_buckets(text: str | None, bucket_bits: int) -> list[int]:
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", (text or "").encode()
    )
    token_hashes = [
        xxh64_intdigest(word, 42) * (word != prev)
        for prev, word in pairwise([b"", *words])
    ]
    char_classes = rb"[a-z\x80-\xff]", rb"[^0-9A-Za-z\x80-\xff]", rb"[0-9]", rb"[A-Z]"
    word_shapes = [
        len(word).bit_length() << 4
        | sum(1 << i for i in range(4) if re.search(char_classes[i], word))
        for word in words
    ]
    return [
        feature_type << bucket_bits
        | int(gram_hashes(np.array(ngram, np.uint64), len(ngram))[0])
        >> (64 - bucket_bits)
        for feature_type, values in enumerate((token_hashes, word_shapes))
        for ngram in [*zip(values), *pairwise([1, *values, 1])]
    ]


def test_weights_and_ranks_match_brute_force(spark):
    texts = dict(
        enumerate([*(generate_text(i, 3 * i) for i in range(1, 21)), *EDGE_CASE_TEXTS])
    )
    buckets_by_doc = {
        doc_id: get_feature_buckets(text, 8) for doc_id, text in texts.items()
    }
    raw_counts = Counter(
        bucket
        for buckets in [range(512), *buckets_by_doc.values()]
        for bucket in buckets
    )
    target_counts = Counter(
        bucket for doc_id in range(12) for bucket in buckets_by_doc[doc_id]
    )

    def log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + 512 * raw_prob)
            / (target_counts.total() + 512)
            / raw_prob
        )

    def gumbel_noise(doc_id: int) -> float:
        doc_hash = xxh64_intdigest(
            struct.pack("<q", doc_id), xxh64_intdigest(bytes(4), 42)
        )
        return -math.log(-math.log(((doc_hash >> 12) + 0.5) / 2**52))

    log_weights = {
        doc_id: 64 * sum(map(log_ratio, buckets)) / len(buckets)
        for doc_id, buckets in buckets_by_doc.items()
    }
    ranked = enumerate(
        sorted(texts, key=lambda doc_id: -log_weights[doc_id] - gumbel_noise(doc_id)), 1
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 12)) for doc_id in texts], "doc_id long, quality int"
    )
    settings = quality.Settings(bucket_bits=8, sample_share=0.5)
    resampled_df = quality.resample(
        create_documents_df(spark, texts), labels, settings
    ).drop("variant")
    expected = [
        (doc_id, len(buckets_by_doc[doc_id]), log_weights[doc_id], rank, rank <= 18)
        for rank, doc_id in ranked
    ]
    assert_same_rows(collect_rows(resampled_df), expected)


def test_ranks_all_documents_and_keeps_top_ranked(spark, any_corpus):
    rows = sorted(
        collect_rows(
            queries.quality_selection(spark, any_corpus), "rank", "keep", "doc_id"
        )
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[1] for row in rows] == sorted((row[1] for row in rows), reverse=True)
    assert sorted(row[2] for row in rows) == sorted(read_texts(any_corpus))


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weights = spark.range(100_000).selectExpr(
        "id AS doc_id", "0 AS variant", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_rows = collect_rows(
        quality.gumbel_top_k(weights, 2000).filter("selected"), "doc_id"
    )
    assert len(sampled_rows) == 2000
    assert sum(doc_id % 2 for (doc_id,) in sampled_rows) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(30)] * 2 + [
        (None, "no id")
    ]
    edge_case_labels = [(1, 1), (1, 1), (None, 1), (2, None)]
    labels = spark.createDataFrame(edge_case_labels, "doc_id int, quality int")
    single_partition_df, multi_partition_df = (
        quality.resample(
            create_documents_df(spark, rows, n_partitions),
            labels,
            quality.Settings(sample_size=7),
        )
        for n_partitions in (1, 5)
    )
    assert_same_rows(
        collect_rows(single_partition_df), collect_rows(multi_partition_df)
    )
    assert_same_rows(
        collect_rows(single_partition_df.groupBy("selected").count()),
        [(True, 14), (False, 46)],
    )


def test_keeps_all_documents_when_no_labels_are_positive(spark):
    docs = create_documents_df(
        spark, {1: "$$$ " * 50, 2: None, 3: generate_text(3, 50)}
    )
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    assert_same_rows(
        collect_rows(quality.drop_rejected(docs, labels)), collect_rows(docs)
    )
