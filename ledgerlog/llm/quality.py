"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted on hashed features: one for the *target* (positively labelled
documents) and one for the *raw* corpus. A document's importance weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log weights and taking the top k samples
without replacement in proportion to the weights (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023).

The paper uses fixed-length examples. To avoid length bias here too, each document's log weight is
normalized to that of a fixed-length example with the same n-gram distribution.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlog.llm.arrays import offsets_to_row_indices
from ledgerlog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    keyed_texts,
    labelled_texts,
    exclude_documents,
)
from ledgerlog.llm.hashing import gram_hashes
from ledgerlog.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_text_batches,
    materialize,
    sum_partitions,
)
from ledgerlog.llm.texts import (
    PUNCTUATION,
    WHITE_SPACE,
    WORDS_AND_PUNCTUATION,
    Texts,
    build_byte_class_table,
)
from ledgerlog.operators.running import with_position

_REPEAT_MARKER = np.uint64(0)
_END_MARKER = np.uint64(1)

# One bit each for punctuation, digits, uppercase letters and all other letters.
_KIND_BITS = bytes(
    1 << byte_class >> 1
    for byte_class in build_byte_class_table(
        WHITE_SPACE, PUNCTUATION, digits.encode(), ascii_uppercase.encode()
    )
)


@dataclass(frozen=True)
class Settings:
    """Configuration for the n-gram models and the sample size.

    Attributes:
        bucket_bits: Hash width in bits, for both token n-grams and word shape n-grams.
        max_labelled: Maximum number of positive documents used to fit the target model. The raw
            model is fitted on all documents.
        prior_per_bucket: Pseudocounts per bucket that smooth the target towards the raw
            distribution, so an n-gram is not penalized just because the target is small.
        example_ngrams: Example length, in n-grams, that log weights are normalized to.
        sample_size: Number of documents to select (k).
        sample_share: If ``sample_size`` is unset, k is this fraction of the documents, rounded up.
        min_log_weight: If neither is set, k is the number of documents at or above this log weight.
            This suits filtering, which should remove nothing from a clean corpus.
        seed: Seed for the Gumbel noise.
    """

    bucket_bits: int = 14
    max_labelled: int = 50_000
    prior_per_bucket: float = 1.0
    example_ngrams: int = 64
    sample_size: int | None = None
    sample_share: float | None = None
    min_log_weight: float = -16.0
    seed: int = 0


def _extract_features(
    batch: pa.RecordBatch, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets for the unigrams and bigrams of tokens and word shapes.

    Tokens are words and runs of punctuation. A shape encodes a token's character classes and rough
    length. Shapes have low cardinality and separate buckets, so a rare one is informative even in a
    single-token text. Bigrams include the start and end markers, so empty texts also have features.
    """
    texts = Texts.of(batch["text"])
    words = texts.words(WORDS_AND_PUNCTUATION)
    tokens = words.hashes()
    rows = offsets_to_row_indices(words.offsets)
    # Replace consecutive repeats with one marker, so repetition is the same feature for any word.
    tokens[1:][(rows[1:] == rows[:-1]) & (tokens[1:] == tokens[:-1])] = _REPEAT_MARKER
    class_bits = np.bitwise_or.reduceat(texts.translated(_KIND_BITS), words.starts)
    _, length_bits = np.frexp(words.ends - words.starts)
    shapes = (length_bits << 4 | class_bits).astype(np.uint64)

    bigram_rows = offsets_to_row_indices(words.offsets + np.arange(len(words.offsets)))
    for feature_type, values in enumerate((tokens, shapes)):
        padded = np.insert(values, words.offsets, _END_MARKER)
        for ngram_rows, hashes in [
            (rows, gram_hashes(values, 1)),
            (bigram_rows, gram_hashes(padded, 2)),
        ]:
            yield ngram_rows, feature_type << bits | (hashes >> (64 - bits)).view(
                np.int64
            )


def _count_features(texts_df: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 << bits)
        for batch in rebatch_by_text_size(batches):
            for _, buckets in _extract_features(batch, bits):
                counts += np.bincount(buckets, minlength=len(counts))
        return counts

    return sum_partitions(texts_df.select("text"), count_partition, (2 << bits,))


def log_ratios(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each hash bucket."""
    target_df = labelled_texts(
        docs, labels.filter("quality > 0"), "quality", settings.max_labelled
    )
    raw_freqs = _count_features(keyed_texts(docs), settings.bucket_bits) + 1
    raw_freqs /= raw_freqs.sum()
    target_counts = _count_features(target_df, settings.bucket_bits)
    prior = settings.prior_per_bucket * len(raw_freqs)
    return np.log((target_counts / raw_freqs + prior) / (target_counts.sum() + prior))


def _compute_batch_weights(ratios: Broadcast, bits: int, batch: pa.RecordBatch) -> list:
    n_ngrams = np.zeros(len(batch), np.int64)
    log_ratio = np.zeros(len(batch))
    for rows, buckets in _extract_features(batch, bits):
        n_ngrams += np.bincount(rows, minlength=len(batch))
        log_ratio += np.bincount(rows, ratios.value[buckets], len(batch))
    return [*batch.select(DOC_KEY).columns, n_ngrams, log_ratio]


def importance_weights(
    docs: DataFrame, ratios: np.ndarray, example_ngrams: int
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``n_ngrams`` and ``log_weight`` under ``log_ratios``."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    weight_fn = partial(
        _compute_batch_weights, broadcast_ratios, len(ratios).bit_length() - 2
    )
    totals_df = map_text_batches(
        keyed_texts(docs),
        weight_fn,
        f"{DOC_KEY_SCHEMA}, n_ngrams long, log_weight double",
    )
    return totals_df.withColumn(
        "log_weight", col("log_weight") / col("n_ngrams") * example_ngrams
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the seed and ``doc_id``, so retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def gumbel_top_k(weights_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by Gumbel-perturbed log weight, and flag the top ``k`` as ``selected``."""
    perturbed = col("log_weight") + _gumbel_noise(seed)
    ranked_df = with_position(weights_df, [perturbed.desc(), *DOC_KEY], "rank")
    return ranked_df.select(
        *weights_df.columns, "rank", (col("rank") <= k).alias("selected")
    )


def positive_label_rate(labels: DataFrame) -> float | None:
    """Return the fraction of ``quality`` labels that are positive, or None without labels."""
    return labels.agg(avg((col("quality") > 0).cast("int"))).first()[0]


def _sample_size(weights_df: DataFrame, settings: Settings) -> int:
    if settings.sample_size is not None:
        return settings.sample_size
    if settings.sample_share is not None:
        return math.ceil(settings.sample_share * weights_df.count())
    return weights_df.filter(col("log_weight") >= settings.min_log_weight).count()


def resample(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute importance weights and sample documents resembling those with ``quality`` label 1.

    Null and blank texts are treated as empty, so they are rejected unless positive documents are
    also empty. With no positive labels, all log weights are 0. Ties go to the smaller id. Duplicate
    rows are sampled as one and share the result. Null labels are skipped, rows without an id are
    dropped, and other columns are ignored.

    Returns:
        ``DOC_KEY``, ``n_ngrams``, ``log_weight``, the sampling ``rank``, and ``selected``.
    """
    weights_df = importance_weights(
        docs, log_ratios(docs, labels, settings), settings.example_ngrams
    )
    weights_df = materialize(
        weights_df.groupBy(*weights_df.columns).count(), "importance-weights"
    )
    k = _sample_size(weights_df, settings)
    copies = explode(sequence(lit(1), "count"))
    return (
        gumbel_top_k(weights_df, k, settings.seed)
        .withColumn("count", copies)
        .drop("count")
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows selected by ``resample``, preserving all columns."""
    return exclude_documents(
        docs, resample(docs, labels, settings).filter("NOT selected")
    )
