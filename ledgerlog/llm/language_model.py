"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence (EOS)
token.

The vocabulary grows with the corpus, so it is kept as a DataFrame and joined. States emit a fixed
number of *symbols*: each frequent token has its own, and other tokens are bucketed by suffix. A
symbol then emits a token in proportion to its smoothed count. Out-of-vocabulary (OOV) tokens count
as one extra word with its unigram probability in every state, so HMM and unigram scores are
comparable.

Documents are processed in blocks, each dictionary-encoded separately. Aggregations and joins then
need one row per block and distinct token instead of one per occurrence, so frequent words do not
become hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from ledgerlog.filesystem import escape_glob
from ledgerlog.llm.arrays import list_array, lengths_to_offsets
from ledgerlog.llm.corpus import keyed_texts
from ledgerlog.llm.hashing import xxh64
from ledgerlog.llm.hmm import SEGMENT_SYMBOLS, HiddenMarkov
from ledgerlog.llm.parameters import read_parameters, write_parameters
from ledgerlog.llm.tasks import (
    Batches,
    map_partitions,
    map_text_batches,
    materialize,
    sum_partitions,
)
from ledgerlog.llm.texts import NON_WHITESPACE, WHITE_SPACE, Texts, binary_array
from ledgerlog.operators.lookup import lookup_join

SMOOTHING_PSEUDOCOUNT = 0.1

_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class Settings:
    """Model size and training configuration.

    Attributes:
        states: Number of hidden states.
        iterations: Number of Baum-Welch iterations, each over all training tokens.
        frequent_tokens: Number of top tokens that get their own symbol; ties go by byte order.
        frequent_token_bytes: Maximum length of a frequent token, which bounds the broadcast size.
        ending_classes: Number of suffix buckets shared by all other tokens.
        segment_tokens: Segment length for processing long texts. Does not affect results.
        unigram_share: Interpolation weight of the unigram model in each state's emissions.
        block_bytes: Bytes of text per block.
        seed: Random seed for model initialization.
    """

    states: int = 8
    iterations: int = 5
    frequent_tokens: int = 8192
    frequent_token_bytes: int = 1024
    ending_classes: int = 4096
    segment_tokens: int = SEGMENT_SYMBOLS
    unigram_share: float = 0.02
    block_bytes: int = 1 << 23
    seed: int = 0


class Alphabet(NamedTuple):
    """Token-to-symbol mapping: frequent tokens first, then suffix buckets, then the OOV symbol."""

    frequent: pa.Array
    ending_classes: int

    @property
    def unseen(self) -> int:
        """The id of the OOV symbol, which is the last one."""
        return len(self.frequent) + self.ending_classes

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map in-vocabulary tokens to symbol ids."""
        data, offsets = Texts.of(tokens)
        suffix_hashes = xxh64(
            data, np.maximum(offsets[1:] - _SUFFIX_BYTES, offsets[:-1]), offsets[1:]
        )
        suffix_ids = len(self.frequent) + (suffix_hashes % self.ending_classes).astype(
            np.int64
        )
        frequent_ids = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_ids < 0, suffix_ids, frequent_ids)


def _encode_block(batch: pa.RecordBatch) -> list:
    texts = Texts.of(batch["text"])
    words = texts.words(NON_WHITESPACE)
    token_bytes = texts.data.tobytes().translate(bytes(range(256)).lower(), WHITE_SPACE)
    # EOS is the empty token, which cannot collide with a real word.
    sizes = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    encoded = binary_array(
        np.frombuffer(token_bytes, np.uint8), lengths_to_offsets(sizes)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = np.diff(words.offsets) + 1
    train_mask = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(codes[train_mask], minlength=len(encoded.dictionary))
    list_columns = [
        batch["doc_id"],
        batch["held_out"],
        lengths,
        encoded.dictionary,
        counts,
    ]
    # Group bytes of the same significance for better compression.
    byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return [
        *(list_array(np.array([0, len(values)]), values) for values in list_columns),
        [byte_planes],
    ]


def tokenize(
    docs: DataFrame, held_out: Column, settings: Settings = Settings()
) -> DataFrame:
    """Materialize token blocks for training and scoring. A null ``held_out`` counts as false."""
    schema = """doc_ids array<long>, held_out array<boolean>, lengths array<int>,
        tokens array<binary>, counts array<int>, codes binary"""
    texts_df = keyed_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    blocks_df = map_text_batches(texts_df, _encode_block, schema, settings.block_bytes)
    return materialize(
        blocks_df.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )


class _Block(NamedTuple):
    row: pa.StructScalar
    codes: np.ndarray
    offsets: np.ndarray


def _decode_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_struct_array():
            byte_planes = np.frombuffer(row["codes"].as_buffer(), np.uint8).reshape(
                4, -1
            )
            codes = np.stack(byte_planes, axis=1).view("<i4").ravel()
            yield _Block(
                row, codes, lengths_to_offsets(row["lengths"].values.to_numpy())
            )


def _count_symbols(alphabet: Alphabet, batches: Batches) -> np.ndarray:
    """Count the total and distinct training tokens for each symbol."""
    counts = np.zeros((2, alphabet.unseen + 1))
    for batch in batches:
        symbols = alphabet.symbols(batch["token"])
        counts[0] += np.bincount(symbols, batch["count"].to_numpy(), counts.shape[1])
        counts[1] += np.bincount(symbols, minlength=counts.shape[1])
    return counts


def _as_hmm_view(packed: np.ndarray) -> HiddenMarkov:
    """Split a matrix with one row per state into initial, transition and emission views."""
    return HiddenMarkov(
        packed[:, 0], packed[:, 1 : len(packed) + 1], packed[:, len(packed) + 1 :]
    )


def _expected_counts(shared: Broadcast, segment: int, batches: Batches) -> np.ndarray:
    frequent_tokens, n_suffix_buckets, hmm_params = shared.value
    alphabet = Alphabet(frequent_tokens, n_suffix_buckets)
    hmm = _as_contiguous_hmm(hmm_params)
    counts = np.zeros_like(hmm_params)
    for row, codes, offsets in _decode_blocks(batches):
        symbols = alphabet.symbols(row["tokens"].values)[codes]
        train_mask = ~row["held_out"].values.to_numpy(zero_copy_only=False)
        starts = offsets[:-1][train_mask]
        lengths = np.diff(offsets)[train_mask]
        hmm.add_expected_counts(symbols, starts, lengths, _as_hmm_view(counts), segment)
    return counts


def _as_contiguous_hmm(packed: np.ndarray) -> HiddenMarkov:
    return HiddenMarkov(*map(np.ascontiguousarray, _as_hmm_view(packed)))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(
        weights.sum(axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _m_step(
    counts: np.ndarray, unigram: np.ndarray, unigram_share: float
) -> np.ndarray:
    """Run the M-step, smoothing every distribution so that no path has zero probability."""
    initial, transitions, emissions = _as_hmm_view(counts)
    in_vocab_probs = _normalize_weights(emissions[:, :-1] + unigram[:-1]) * (
        1 - unigram[-1]
    )
    emissions = np.column_stack(
        [in_vocab_probs, np.full(len(in_vocab_probs), unigram[-1])]
    )
    emissions += unigram_share * (unigram - emissions)
    return np.column_stack(
        [
            _normalize_weights(initial + 1),
            _normalize_weights(transitions + 1),
            emissions,
        ]
    )


def _random_initial_counts(unigram: np.ndarray, settings: Settings) -> np.ndarray:
    """Return initial counts with random emissions and strong self-transitions to mimic topics."""
    noise = np.random.default_rng(settings.seed).lognormal(
        size=(settings.states, len(unigram))
    )
    self_transitions = 100 * settings.states * np.eye(settings.states)
    return np.column_stack(
        [np.zeros(settings.states), self_transitions, 1e6 * unigram * noise]
    )


def _score_blocks(shared: Broadcast, mass: float, batches: Batches) -> Iterator[list]:
    frequent_tokens, n_suffix_buckets, hmm_params, unigram = shared.value
    alphabet = Alphabet(frequent_tokens, n_suffix_buckets)
    hmm = _as_contiguous_hmm(hmm_params)
    for row, codes, offsets in _decode_blocks(batches):
        tokens = row["tokens"].values
        counts = np.zeros(len(tokens))
        if row["known"].is_valid:
            known_codes, known_counts = row["known"].values.flatten()
            counts[known_codes.to_numpy()] = known_counts.to_numpy()
        symbols = np.where(counts > 0, alphabet.symbols(tokens), alphabet.unseen)
        token_probs = (counts + SMOOTHING_PSEUDOCOUNT) / mass
        n_known, base_score, token_given_symbol_score = (
            np.add.reduceat(values[codes], offsets[:-1])
            for values in (
                (counts > 0).astype(np.int64),
                np.log10(token_probs),
                np.log10(token_probs / unigram[symbols]),
            )
        )
        score = (
            hmm.log10_likelihoods(symbols[codes], offsets) + token_given_symbol_score
        )
        doc_columns = row["doc_ids"].values, row["held_out"].values
        yield [*doc_columns, np.diff(offsets), n_known, base_score, score]


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    Attributes:
        vocabulary: Every training ``token`` with its ``count``.
        train_tokens: Total number of training tokens.
        distinct_tokens: Vocabulary size.
        alphabet: Maps tokens to symbols.
        unigram: Each symbol's probability under the smoothed unigram model.
        chain: The hidden Markov model over symbols.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    unigram: np.ndarray
    chain: HiddenMarkov

    @classmethod
    def train(cls, blocks_df: DataFrame, settings: Settings = Settings()) -> Self:
        """Train on the output of ``tokenize``, excluding held-out documents."""
        vocabulary_df = materialize(
            blocks_df.select(inline(arrays_zip("tokens", "counts")))
            .filter("counts > 0")
            .groupBy(col("tokens").alias("token"))
            .agg(F.sum("counts").alias("count")),
            "vocabulary",
        )
        frequent_df = (
            vocabulary_df.filter(length("token") <= settings.frequent_token_bytes)
            .orderBy(desc("count"), "token")
            .limit(settings.frequent_tokens)
        )
        alphabet = Alphabet(
            frequent_df.toArrow()["token"].combine_chunks(), settings.ending_classes
        )
        count_fn = partial(_count_symbols, alphabet)
        counts, distinct_counts = sum_partitions(
            vocabulary_df, count_fn, (2, alphabet.unseen + 1)
        )
        unigram = _normalize_weights(
            counts + SMOOTHING_PSEUDOCOUNT * np.append(distinct_counts[:-1], 1)
        )

        sequences_df = blocks_df.select("held_out", "lengths", "tokens", "codes")
        hmm_params = _m_step(
            _random_initial_counts(unigram, settings), unigram, settings.unigram_share
        )
        for _ in range(settings.iterations):
            model_broadcast = blocks_df.sparkSession.sparkContext.broadcast(
                (*alphabet, hmm_params)
            )
            e_step = partial(_expected_counts, model_broadcast, settings.segment_tokens)
            expected_counts = sum_partitions(sequences_df, e_step, hmm_params.shape)
            hmm_params = _m_step(expected_counts, unigram, settings.unigram_share)
        sizes = int(counts.sum()), int(distinct_counts.sum())
        return cls(
            vocabulary_df, *sizes, alphabet, unigram, _as_contiguous_hmm(hmm_params)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, storing the vocabulary as a Parquet table."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        frequent_tokens = Texts.of(self.alphabet.frequent)
        write_parameters(
            spark,
            path,
            sizes=[
                self.train_tokens,
                self.distinct_tokens,
                self.alphabet.ending_classes,
            ],
            frequent_bytes=frequent_tokens.data,
            frequent_offsets=frequent_tokens.offsets,
            unigram=self.unigram,
            chain=np.column_stack(self.chain),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        params = read_parameters(spark, path)
        vocabulary_df = spark.read.parquet(escape_glob(f"{path}/vocabulary"))
        *sizes, n_suffix_buckets = params["sizes"].tolist()
        frequent_tokens = binary_array(
            params["frequent_bytes"], params["frequent_offsets"]
        )
        alphabet = Alphabet(frequent_tokens, n_suffix_buckets)
        return cls(
            vocabulary_df,
            *sizes,
            alphabet,
            params["unigram"],
            _as_contiguous_hmm(params["chain"]),
        )

    def score(self, blocks_df: DataFrame) -> DataFrame:
        """Score all documents from ``tokenize``. See ``score_documents`` for the output columns."""
        block_tokens_df = blocks_df.select(
            "block", posexplode("tokens").alias("code", "token")
        )
        known_tokens_df = materialize(
            lookup_join(block_tokens_df, self.vocabulary, ["token"], "inner")
            .groupBy("block")
            .agg(collect_list(struct("code", "count")).alias("known")),
            "known-tokens",
        )
        params = (*self.alphabet, np.column_stack(self.chain), self.unigram)
        model_broadcast = blocks_df.sparkSession.sparkContext.broadcast(params)
        smoothed_total = self.train_tokens + SMOOTHING_PSEUDOCOUNT * (
            self.distinct_tokens + 1
        )
        counts_schema = "doc_id long, held_out boolean, n_tokens long, n_known long"
        scored_df = map_partitions(
            blocks_df.drop("counts").join(known_tokens_df, "block", "left"),
            partial(_score_blocks, model_broadcast, smoothed_total),
            f"{counts_schema}, base_score double, score double",
        )
        train_tokens = lit(self.train_tokens).cast("long").alias("train_tokens")
        return scored_df.select(
            *scored_df.columns[:-2], train_tokens, *scored_df.columns[-2:]
        )


def score_documents(
    docs: DataFrame, held_out: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    A null or blank text consists of only the EOS token. Duplicate rows each count in training and
    each produce an output row. With no training documents, every token is OOV and both scores are
    0. Rows with a null id are dropped, and other columns are ignored.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
        ``train_tokens`` (total training tokens), and the text's log10 probability under the unigram
        model (``base_score``) and the hidden Markov model (``score``).
    """
    blocks_df = tokenize(docs, held_out, settings)
    return LanguageModel.train(blocks_df, settings).score(blocks_df)
