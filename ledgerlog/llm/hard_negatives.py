"""Mine hard negatives for contrastive training: high-scoring rows with a different label.

A negative that scores as high as the positive is often mislabelled, and one far below it gives no
training signal. Negatives are therefore selected from a score window defined as percentages of each
positive's score (Moreira et al., "NV-Retriever", 2024).

Both positives and negatives are found by exact top-k search within a window (see ``angular``). Only
the cones and the sample are broadcast, and both are bounded in size. Anchors are shuffled to the
shards they need to search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from ledgerlog.filesystem import escape_glob
from ledgerlog.llm import vectors
from ledgerlog.llm.angular import (
    Cones,
    Shard,
    WindowSearch,
    normalize_vectors,
    nearest_angles,
)
from ledgerlog.llm.parameters import read_parameters, write_parameters
from ledgerlog.llm.tasks import Batches, map_partitions, map_with_tables, materialize
from ledgerlog.llm.texts import Texts, binary_array
from ledgerlog.llm.vectors import (
    MAX_SCORE,
    SHARD_COMPONENTS,
    ShardLayout,
    split_batches,
    matrix_to_list_array,
)

_ROW_SCHEMA = "vec_id long, vector array<double>, label string"
_ANGLE_FIELDS = {
    "norm": "double",
    "cell": "int",
    "nearest": "array<int>",
    "angles": "array<float>",
}


@dataclass(frozen=True)
class Settings:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of positives per anchor: the top-scoring other rows with its label.
        negatives: Number of negatives per positive: the top-scoring rows in its score window.
        least_percent: Minimum score of a negative, as a percentage of the positive's score.
        most_percent: Maximum score of a negative, as a percentage of the positive's score.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95


def _filter_labelled(df: DataFrame) -> DataFrame:
    label = col("label")
    return df.filter(label.isNotNull()).select("vec_id", "vector", label.cast("string"))


def _with_angles(references: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    embeddings = vectors.matrix(batch["vector"], references.shape[1])
    norms, nearest, angles = nearest_angles(references, embeddings)
    angle_columns = (
        norms,
        nearest[:, 0],
        matrix_to_list_array(nearest),
        matrix_to_list_array(angles),
    )
    return pa.record_batch(
        [*batch.columns, *angle_columns], [*batch.column_names, *_ANGLE_FIELDS]
    )


def _assign_cells(references: Broadcast, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches):
        yield _with_angles(references.value, batch).columns


def _route_to_shards(
    directory: Broadcast, search: partial, batches: Batches
) -> Iterator[list]:
    """Tighten the score windows using the sample, and list shards that may have better matches."""
    cones, sample, layout = directory.value
    for anchors in split_batches(batches):
        (sample_search := search(cones, anchors)).read(sample)
        shards = layout.shards_of(sample_search.open_cones())
        yield [
            *anchors.drop_columns("lows").columns,
            matrix_to_list_array(sample_search.lows),
            shards,
        ]


def _search_shard(
    directory: Broadcast, search: partial, shard: Shard, batch: pa.RecordBatch
) -> Iterator:
    for anchors in split_batches([batch]):
        (shard_search := search(directory.value[0], anchors)).read(shard)
        yield shard_search.found()


@dataclass(frozen=True)
class AngularIndex:
    """Vector index: materialized ``entries`` with angles, and broadcast cones, sample and layout."""

    entries: DataFrame
    directory: Broadcast

    @classmethod
    def build(cls, df: DataFrame, shard_components: int = SHARD_COMPONENTS) -> Self:
        """Build an index over the rows from ``quantize`` that have a non-null ``label``."""
        broadcast = df.sparkSession.sparkContext.broadcast
        profile = vectors.VectorProfile.of(_filter_labelled(df))
        _, unit_vectors = normalize_vectors(
            vectors.matrix(profile.sample["vector"], profile.width)
        )
        references = vectors.select_farthest_centres(unit_vectors)
        schema = ", ".join([_ROW_SCHEMA, *map(" ".join, _ANGLE_FIELDS.items())])
        entries_df = map_partitions(
            profile.vectors, partial(_assign_cells, broadcast(references)), schema
        )
        entries_df = materialize(entries_df, "angles")
        bounds = F.max(col("angles")[0]), F.min("norm"), F.max("norm")
        cell_sizes, *bounds = vectors.aggregate_by_cell(
            entries_df, len(references), count("*"), *bounds
        )
        layout = ShardLayout.of(cell_sizes, profile.width, shard_components)
        sample = Shard.of(references, _with_angles(references, profile.sample))
        directory = Cones(references, *bounds), sample, layout
        return cls(entries_df.withColumn("shard", layout.shard()), broadcast(directory))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory for reuse with other anchors or score windows."""
        cones, sample, layout = self.directory.value
        labels = Texts.of(sample.labels.dictionary_decode().cast(pa.binary()))
        arrays = (
            cones._asdict()
            | sample._replace(labels=labels.data)._asdict()
            | layout._asdict()
        )
        self.entries.write.parquet(f"{path}/entries")
        write_parameters(spark, path, label_offsets=labels.offsets, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        params = read_parameters(spark, path)
        labels = binary_array(params["labels"], params["label_offsets"]).cast(
            pa.string()
        )
        params |= {
            "labels": labels.dictionary_encode(),
            "shard_rows": int(params["shard_rows"]),
        }
        directory = tuple(
            part_cls(*map(params.get, part_cls._fields))
            for part_cls in (Cones, Shard, ShardLayout)
        )
        entries_df = spark.read.parquet(escape_glob(f"{path}/entries"))
        return cls(entries_df, spark.sparkContext.broadcast(directory))

    def route(self, anchors_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return one row per anchor and ``shard`` to search."""
        search = partial(WindowSearch, k=k, same_label=same_label)
        routed_df = map_partitions(
            anchors_df.select("vec_id", "vector", "label", "highs", "lows"),
            partial(_route_to_shards, self.directory, search),
            f"{_ROW_SCHEMA}, highs array<long>, lows array<long>, shard array<int>",
        )
        return routed_df.withColumn("shard", explode("shard"))

    def best_in_windows(
        self, anchors_df: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Find the top ``k`` rows per score window, for anchors in ``WindowSearch`` input format.

        Returns:
            ``anchor_id``, ``window`` (0-based), ``vec_id``, ``score`` and ``rank`` (1-based).
        """
        directory = self.directory
        search = partial(WindowSearch, k=k, same_label=same_label)
        candidates_df = map_with_tables(
            self.entries,
            self.route(anchors_df, k, same_label),
            "shard",
            lambda rows: Shard.of(directory.value[0].references, rows),
            partial(_search_shard, directory, search),
            "anchor_id long, window int, vec_id long, score long",
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _score_window(settings: Settings) -> list[Column]:
    """Return the integer window bounds as percentages of ``score``, avoiding overflow."""
    score = col("score").cast("decimal(19,0)")
    low = ceil(score * settings.least_percent / 100)
    high = floor(score * settings.most_percent / 100)
    # The true value of a clamped score may be arbitrarily large, and so may its upper bound.
    high = when(score < MAX_SCORE, high).otherwise(MAX_SCORE)
    return [
        greatest(least(bound, lit(MAX_SCORE)), lit(-MAX_SCORE)).cast("long").alias(name)
        for name, bound in [("low", low), ("high", high)]
    ]


def mine_hard_negatives(
    index: AngularIndex, anchors_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Find the positives for each anchor and the hard negatives for each positive.

    Anchors are rows from ``quantize`` with a ``label``. Scores are integer inner products with the
    anchor, ranked in descending order with ties broken by the smaller id. The shorter of two
    vectors is zero-padded.

    A positive with a score below zero has an empty window and produces no rows, as does an anchor
    without positives or an empty table. Rows with a null label are skipped, and rows are
    deduplicated by id, keeping the smallest. Other columns are ignored. The job fails if an output
    score overflows 64 bits.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's ``rank`` (1-based), ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    anchors_df = materialize(
        vectors.deduplicate_by_id(_filter_labelled(anchors_df)), "anchors"
    )
    full_range = {"lows": lit([-MAX_SCORE]), "highs": lit([MAX_SCORE])}
    positives_df = materialize(
        index.best_in_windows(
            anchors_df.withColumns(full_range), settings.positives, same_label=True
        )
        .select(
            "anchor_id",
            struct("vec_id", "score", *_score_window(settings)).alias("positive"),
        )
        .filter("positive.low <= positive.high")
        .groupBy("anchor_id")
        .agg(collect_list("positive").alias("positives")),
        "positives",
    )
    queries_df = anchors_df.join(
        positives_df, col("vec_id") == col("anchor_id")
    ).withColumns({"lows": col("positives.low"), "highs": col("positives.high")})
    positive = col("positives")[col("window")]
    return (
        index.best_in_windows(queries_df, settings.negatives, same_label=False)
        .join(positives_df, "anchor_id")
        .withColumns(
            {"positive_score": positive["score"], "negative_score": col("score")}
        )
        .select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            "rank",
            col("vec_id").alias("negative_id"),
            vectors.fail_on_overflow("positive_score"),
            vectors.fail_on_overflow("negative_score"),
        )
    )
