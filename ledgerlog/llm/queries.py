"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

They apply an operator to a whole table, and report digests in place of long texts and id lists.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    when,
)

from ledgerlog.llm import (
    alignment,
    byte_bpe,
    chunk_dedup,
    decontamination,
    hard_negatives,
    language_model,
    line_dedup,
    link_counts,
    quality,
    simhash,
    spans,
    suffix_dedup,
    vectors,
)
from ledgerlog.llm.token_store import TokenStore
from ledgerlog.llm.toxicity import ToxicityModel
from ledgerlog.llm.vector_search import VectorIndex
from ledgerlog.sources.tables import read_table
from ledgerlog.workspace import new_scratch_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return read_table(spark, data_dir, name, as_stored=True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _removal_report(deduped_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        spans.total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        *extra_cols,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report removals per document."""
    deduped_df = suffix_dedup.remove_repeats(
        read_corpus_table(spark, data_dir), width=100
    )
    return _removal_report(deduped_df, sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    contamination_df = decontamination.find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing long passages that duplicate earlier text."""
    return _removal_report(
        chunk_dedup.remove_passages(read_corpus_table(spark, data_dir)), "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under models trained on 90% of the documents."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), _in_fold(0, 10)
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset and checksum."""
    store = TokenStore.write(
        read_corpus_table(spark, data_dir),
        output_dir or new_scratch_dir(spark, "tokens"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and keep flag, sampling at the positive label rate."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    settings = quality.Settings(sample_share=quality.positive_label_rate(labels))
    resampled_df = quality.resample(docs, labels, settings)
    return resampled_df.drop("variant").withColumnRenamed("selected", "keep")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance <= 3."""
    clusters_df = simhash.cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle=3, max_distance=3
    )
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters_df.select("doc_id", fingerprint_hex, "component_id")


def round_trip_digests(encoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every text with byte-level BPE, and decode it again."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir)
    return round_trip_digests(byte_bpe.encode_documents(docs, ranks, decode=True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, holding out a third of the documents' labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector."""
    vectors_df = vectors.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return VectorIndex.build(vectors_df).top_k(
        vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def mined_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every 50th labelled vector."""
    vectors_df = vectors.quantize(embeddings, 256, "label")
    index = hard_negatives.AngularIndex.build(vectors_df)
    return hard_negatives.mine_hard_negatives(
        index, vectors_df.filter("vec_id % 50 = 0")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score links by corpus frequency."""
    paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_cuts"}
    aligned_df = alignment.align_documents(
        read_corpus_table(spark, data_dir), *paths
    ).select(
        "doc_id",
        *(
            size(array_col).cast("long").alias(name)
            for name, array_col in size_cols.items()
        ),
        when(size("a_cuts") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "links",
    )
    return link_counts.score_links(aligned_df).select(
        "doc_id", *size_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def common_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents and report removals per document."""
    docs = read_corpus_table(spark, data_dir)
    return line_dedup.remove_common_lines(docs, min_chars=40, min_documents=5).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )
