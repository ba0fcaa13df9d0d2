"""On-disk token store with one wavelet matrix per shard.

A store is a directory with two Parquet tables:

* ``shards`` has one compressed, single-row file per shard: the ``shard`` id, the ``doc_ids`` and
  token ``lengths`` of its documents, ``n_tokens``, and the bit ``planes`` with their rank
  directories. Documents are sorted by ``doc_id`` both across and within shards.
* ``manifest`` maps each ``shard`` to its ``start`` offset in the global token sequence.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from ledgerlog.filesystem import escape_glob
from ledgerlog.llm.arrays import list_array, lengths_to_offsets
from ledgerlog.llm.cached_tokenizer import CachedTokenizer
from ledgerlog.llm.corpus import DOC_KEY, keyed_texts
from ledgerlog.llm.tasks import Batches, WorkerCache, map_partitions, map_text_batches
from ledgerlog.llm.texts import Texts, binary_array
from ledgerlog.llm.wavelet import BitPlane, WaveletMatrix
from ledgerlog.operators.lookup import broadcast_if_small
from ledgerlog.operators.running import with_running_columns

SHARD_TEXT_BYTES = 1 << 23

_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, n_tokens long, planes array<binary>"
)
_MANIFEST_SCHEMA = "shard long, start long, n_tokens long"


def _pack_shard(encoder: WorkerCache, end_id: int, batch: pa.RecordBatch) -> list:
    offsets, token_ids = encoder.get().encode(Texts.of(batch["text"]))
    n_bits = max(encoder.get().max_id, end_id, 1).bit_length()
    matrix = WaveletMatrix.of(np.insert(token_ids, offsets[1:], end_id), n_bits)
    single_row_offsets = np.array([0, len(batch)])
    return [
        list_array(single_row_offsets, batch["doc_id"]),
        list_array(single_row_offsets, np.diff(offsets) + 1),
        [matrix.size],
        [[plane.to_bytes() for plane in matrix.planes]],
    ]


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> list:
        """Map shard-local positions to global ``position``, ``doc_id`` and document ``offset``."""
        doc_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return [
            self.start + positions,
            self.doc_ids[doc_idx],
            positions - self.offsets[doc_idx],
        ]


def _open_shards(batches: Batches) -> Iterator[_Shard]:
    for batch in batches:
        for row in batch.to_struct_array():
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            planes = [BitPlane.from_bytes(plane) for plane in row["planes"].as_py()]
            matrix = WaveletMatrix(int(offsets[-1]), planes)
            yield _Shard(
                row["start"].as_py(), row["doc_ids"].values.to_numpy(), offsets, matrix
            )


@dataclass(frozen=True)
class TokenStore:
    """A token store located in ``folder``. Each query runs one task per group of shards."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int = 1,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> Self:
        """Tokenize the documents, append ``end_id`` to each, and write them to a new directory.

        Each shard holds whole documents totalling about ``shard_text_bytes``. A null or empty text
        is stored as just ``end_id``. Duplicate rows are kept and stored adjacently, rows with a
        null id are dropped, and other columns are ignored.
        """
        store = cls(docs.sparkSession, folder)
        tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
        encoder = WorkerCache(store.spark, CachedTokenizer, tokenizer_config)
        sorted_docs = keyed_texts(docs).orderBy(*DOC_KEY)
        (
            map_text_batches(
                sorted_docs,
                partial(_pack_shard, encoder, end_id),
                _SHARD_SCHEMA,
                shard_text_bytes,
            )
            .withColumn("shard", monotonically_increasing_id())
            .write.option("maxRecordsPerFile", 1)
            .parquet(f"{folder}/shards", compression="zstd")
        )
        sizes = store._shards().select("shard", "n_tokens")
        end_offsets = with_running_columns(
            sizes, [], ["shard"], totals={"end": col("n_tokens")}
        )
        end_offsets.selectExpr(
            "shard", "end - n_tokens AS start", "n_tokens"
        ).write.parquet(f"{folder}/manifest")
        return store

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{table_name}")
        )

    def _shards(self) -> DataFrame:
        return self._read("shards", f"shard long, {_SHARD_SCHEMA}")

    def manifest(self) -> DataFrame:
        """Return the ``start`` offset and ``n_tokens`` of each ``shard``."""
        return self._read("manifest", _MANIFEST_SCHEMA)

    def _ask(
        self,
        query_fn: Callable[[_Shard], list],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        start_offsets = broadcast_if_small(self.manifest().drop("n_tokens"))
        shards = self._shards().filter(predicate).join(start_offsets, "shard")
        return map_partitions(
            shards, lambda batches: map(query_fn, _open_shards(batches)), schema
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_shard(shard: _Shard) -> list:
            id_bytes = shard.matrix.decode().astype("<u4").view(np.uint8)
            starts = shard.start + shard.offsets[:-1]
            lengths = np.diff(shard.offsets)
            return [
                shard.doc_ids,
                starts,
                lengths,
                binary_array(id_bytes, 4 * shard.offsets),
            ]

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._ask(decode_shard, schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token`` for ``[start, end)``."""

        def read_range(shard: _Shard) -> list:
            bounds = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.size
            )
            positions = np.arange(*bounds)
            return [*shard.locate(positions), shard.matrix.access(positions)]

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        # A simple range predicate lets Parquet skip all other files using footer statistics.
        shard_range = (
            self.manifest().filter(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        schema = "position long, doc_id long, offset long, token int"
        return self._ask(read_range, schema, col("shard").between(*shard_range))

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` without decoding any shard."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> list:
            return [tokens, [shard.matrix.count(token) for token in tokens]]

        shard_counts = self._ask(count_tokens, "token int, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and document ``offset`` of each occurrence of a token."""

        def find_occurrences(shard: _Shard) -> list:
            return shard.locate(shard.matrix.occurrences(token))

        return self._ask(find_occurrences, "position long, doc_id long, offset long")
