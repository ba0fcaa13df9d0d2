"""Executor-side steps of the message index: building trigram posting lists and fetching rows.

A record is identified by its Parquet ``file`` and ``row`` index. Spark's reader cannot seek by row
index, so tasks fetch candidates with PyArrow and read only the row groups that contain them.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from ledgerlog.sources.storage import Storage

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each posting list covers one block of a file's rows, bounding its size even for frequent trigrams.
POSTINGS_SCHEMA = pa.schema(
    {
        "trigram": pa.int32(),
        "file": pa.string(),
        "block": pa.int32(),
        "rows": pa.list_(pa.int32()),
    }
)
BLOCK_ROWS = 1 << 14

_TILE_BYTES = 1 << 21

Batches = Iterator[pa.RecordBatch]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _build_block_postings(block: pa.RecordBatch) -> Batches:
    """Build a block's posting lists in fixed-size chunks of text, regardless of message length."""
    messages = block["message"].cast(pa.large_binary())
    rows = block["row"].to_numpy()
    block_key = block["file"][0], rows[0] // BLOCK_ROWS
    _, offsets, text = messages.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(messages) + 1, 8 * messages.offset)
    for chunk_start in range(offsets[0], offsets[-1] - 2, _TILE_BYTES):
        chunk_end = min(chunk_start + _TILE_BYTES + 2, offsets[-1])
        data = np.frombuffer(
            text[chunk_start:chunk_end].to_pybytes().lower(), np.uint8
        ).astype(np.int64)
        row_ids = np.repeat(rows, np.diff(offsets.clip(chunk_start, chunk_end)))
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        packed_pairs = np.sort(
            (trigrams << 32 | row_ids[2:])[row_ids[:-2] == row_ids[2:]]
        )
        trigrams, row_ids = np.divmod(packed_pairs[_run_starts(packed_pairs)], 1 << 32)
        starts = _run_starts(trigrams)
        posting_lists = pa.ListArray.from_arrays(
            np.append(starts, len(row_ids)), row_ids.astype(np.int32)
        )
        key_columns = (pa.repeat(value, len(starts)) for value in block_key)
        yield pa.record_batch(
            [trigrams[starts], *key_columns, posting_lists], schema=POSTINGS_SCHEMA
        )


def list_trigrams(batches: Batches) -> Batches:
    """Convert rows of ``file``, ``row`` and binary ``message`` to ``POSTINGS_SCHEMA`` batches."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy().astype(np.int64)
        starts = _run_starts(file_ids << 32 | batch["row"].to_numpy() // BLOCK_ROWS)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield from _build_block_postings(batch[start:end])


def _fetch_block(file: pq.ParquetFile, candidates: pa.StructArray) -> Batches:
    group_sizes = [
        file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
    ]
    group_offsets = np.cumsum([0, *group_sizes])
    row_lists = candidates.field("rows")
    row_ids = row_lists.flatten().to_numpy()
    pattern_numbers = np.repeat(
        candidates.field("pattern_no").to_numpy(), row_lists.value_lengths().to_numpy()
    )
    row_groups = np.searchsorted(group_offsets, row_ids, "right") - 1
    for group in np.unique(row_groups):
        mask = row_groups == group
        records = file.read_row_group(group, use_threads=False).take(
            row_ids[mask] - group_offsets[group]
        )
        yield from records.append_column(
            "pattern_no", [pattern_numbers[mask]]
        ).to_batches()


def fetch_rows(storage: Storage, folder: str, batches: Batches) -> Batches:
    """Read the ``rows`` listed in ``wanted`` from each ``file``, tagged with ``pattern_no``."""
    for batch in batches:
        for file_name, candidates in zip(batch["file"].to_pylist(), batch["wanted"]):
            with storage.open(f"{folder}/{file_name}") as stream:
                yield from _fetch_block(pq.ParquetFile(stream), candidates.values)
