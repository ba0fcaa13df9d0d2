"""Score toxicity with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult combined with a
group name can score higher than the two do separately, at any distance. Each term is hashed to a
row of parameters and scaled by how reliably it separates the classes, alone or in a pair. With this
scaling, a few dozen toxic examples suffice and a two-word signal is detectable in a long text.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): one task per shard runs
mini-batch SGD from the same initial parameters, and the results are averaged.
"""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, xxhash64

from ledgerlog.llm.arrays import (
    list_array,
    offsets_to_row_indices,
    run_offsets,
    flatten_list_array,
)
from ledgerlog.llm.corpus import keyed_texts, labelled_texts
from ledgerlog.llm.factorization import SparseRows, gradient, predict_probabilities
from ledgerlog.llm.hashing import xxh64
from ledgerlog.llm.parameters import read_parameters, write_parameters
from ledgerlog.llm.tasks import Batches, map_text_batches, materialize, sum_partitions
from ledgerlog.llm.term_evidence import compute_term_evidence
from ledgerlog.llm.texts import LETTERS_AND_DIGITS, Texts
from ledgerlog.workspace import cached

_PREFIX_BYTES = 4
_SCALE_PER_EVIDENCE = 10


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    Attributes:
        hash_bits: Number of bits in a term hash.
        pair_support: Minimum fraction of toxic examples that must contain a pair for it to
            contribute to its terms' scales. The model still weights all pairs.
        factors: Dimension of the latent vectors used for pairwise interactions.
        max_labelled: Maximum number of labelled documents to train on.
        shard_examples: Approximate number of examples per shard.
        mixings: Number of parameter averaging rounds.
        steps: Minimum SGD steps per round. Each shard always makes at least one full pass.
        step_examples: Mini-batch size.
        learning_rate: SGD step size.
        decay: L2 regularization strength.
        seed: Random seed for factor initialization and example order.
    """

    hash_bits: int = 19
    pair_support: float = 0.005
    factors: int = 4
    max_labelled: int = 50_000
    shard_examples: int = 8192
    mixings: int = 4
    steps: int = 256
    step_examples: int = 32
    learning_rate: float = 0.5
    decay: float = 1e-4
    seed: int = 0


def _extract_term_features(texts: Texts, bits: int) -> SparseRows:
    """Return each text's distinct hashed terms, weighted by ``sqrt(term count / word count)``.

    Each word yields two terms: the word itself and its prefix, which approximates its stem.
    """
    words = texts.lower().words(LETTERS_AND_DIGITS)
    stems = ~xxh64(
        words.data, words.starts, np.minimum(words.starts + _PREFIX_BYTES, words.ends)
    )
    hashes = (np.stack([words.hashes(), stems]) >> (64 - bits)).view(np.int64)
    keys = np.sort(offsets_to_row_indices(words.offsets) << bits | hashes, axis=None)
    run_bounds = run_offsets(keys)
    row_indices, terms = np.divmod(keys[run_bounds[:-1]], 1 << bits)
    term_freqs = np.diff(run_bounds) / np.diff(words.offsets)[row_indices]
    return SparseRows(
        np.searchsorted(run_bounds, 2 * words.offsets), terms, np.sqrt(term_freqs)
    )


def _featurize_examples(bits: int, batch: pa.RecordBatch) -> list:
    offsets, terms, values = _extract_term_features(Texts.of(batch["text"]), bits)
    feature_columns = list_array(offsets, terms), list_array(
        offsets, values.astype(np.float32)
    )
    return [batch["digest"], batch["label"], *feature_columns]


def _scale_features(rows: SparseRows, scales: np.ndarray) -> SparseRows:
    return rows._replace(values=rows.values * scales[rows.features])


def _descend(
    start: Broadcast, class_weights: np.ndarray, settings: Settings, batches: Batches
) -> np.ndarray:
    """Run SGD on one shard and return the parameter delta multiplied by its example count."""
    round_idx, scales, initial_params = start.value
    if not (batches := list(batches)):
        return np.zeros_like(initial_params)
    shard = pa.concat_batches(batches).sort_by(
        [("digest", "ascending"), ("label", "ascending")]
    )
    (offsets, terms), labels = (
        flatten_list_array(shard["terms"]),
        shard["label"].to_numpy(),
    )
    rows = SparseRows(offsets, terms.to_numpy(), shard["values"].flatten().to_numpy())
    rows = _scale_features(rows, scales)
    params = initial_params.copy()
    order = np.random.default_rng([settings.seed, round_idx]).permutation(len(shard))
    n_steps = max(settings.steps, -(-len(shard) // settings.step_examples))
    for indices in np.resize(order, (n_steps, settings.step_examples)):
        # Sparse update: only touch the parameter rows for this mini-batch's terms and the bias.
        batch = rows.take(indices)
        active, inverse = np.unique(
            np.append(batch.features, len(params) - 1), return_inverse=True
        )
        weights = class_weights[labels[indices]] / len(indices)
        step_params = params[active]
        grad = gradient(
            step_params, batch._replace(features=inverse[:-1]), labels[indices], weights
        )
        grad /= max(np.linalg.norm(grad), 1)
        params[active] = step_params - settings.learning_rate * (
            grad + settings.decay * step_params
        )
    return (params - initial_params) * len(shard)


def _score_batch(model: Broadcast, bits: int, batch: pa.RecordBatch) -> list:
    scales, params = model.value
    rows = _scale_features(
        _extract_term_features(Texts.of(batch["text"]), bits), scales
    )
    return [batch["doc_id"], predict_probabilities(params, rows)]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with feature ``scales`` and a parameter ``table`` for all hashed terms."""

    hash_bits: int
    scales: np.ndarray
    table: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
    ) -> Self:
        """Train a model to predict ``labels.toxic`` from text alone, with balanced class weights.

        Texts are deduplicated and null labels are ignored. With no labels, every score is 0.5.
        """
        spark = docs.sparkSession
        bits = settings.hash_bits
        labelled = labelled_texts(docs, labels, "toxic", settings.max_labelled)
        examples = map_text_batches(
            labelled.withColumn("digest", xxhash64("text")),
            partial(_featurize_examples, bits),
            "digest long, label int, terms array<int>, values array<float>",
        )
        examples = materialize(
            examples.dropDuplicates(["digest", "label"]), "toxicity-examples"
        )
        counts = np.array(
            examples.agg(*(count_if(col("label") == n) for n in (0, 1))).first()
        )
        evidence = compute_term_evidence(
            examples, counts, 1 << bits, settings.pair_support
        )
        scales = (1 + _SCALE_PER_EVIDENCE * evidence).astype(np.float32)

        params = np.zeros((len(scales) + 1, 1 + settings.factors), np.float32)
        params[:-1, 1:] = np.random.default_rng(settings.seed).normal(
            0, 0.01, params[:-1, 1:].shape
        )
        initial_params = params.copy()
        class_weights = counts.mean() / np.maximum(counts, 1)
        n_shards = int(counts.sum()) // settings.shard_examples + 1
        with cached(examples.repartition(n_shards, "digest")) as shards:
            for round_idx in range(settings.mixings):
                round_state = spark.sparkContext.broadcast((round_idx, scales, params))
                train_shard = partial(_descend, round_state, class_weights, settings)
                params += sum_partitions(shards, train_shard, params.shape) / max(
                    counts.sum(), 1
                )
                round_state.unpersist()
        # Zero out terms unseen in training so their random initial factors do not affect scores.
        params[(params == initial_params).all(axis=1)] = 0
        return cls(bits, scales, params)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory."""
        write_parameters(spark, folder, **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        saved = read_parameters(spark, folder)
        return cls(int(saved.pop("hash_bits")), **saved)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score`` from 0 to 1, without a shuffle.

        A null or blank text is scored using only the bias. Duplicate rows are each scored, rows
        with a null id are dropped, and other columns are ignored.
        """
        model = docs.sparkSession.sparkContext.broadcast((self.scales, self.table))
        score_fn = partial(_score_batch, model, self.hash_bits)
        return map_text_batches(
            keyed_texts(docs), score_fn, "doc_id long, score double"
        )
