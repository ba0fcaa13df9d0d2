"""Align the tokens that two tokenizers, A and B, produce for the same text.

A *cut* is a token boundary (byte offset) shared by both, and a *group* is the span between adjacent
cuts: the shortest runs of A and B tokens that decode to the same bytes. Distillation between models
with different vocabularies compares groups. A *link* is an A and a B token whose bytes overlap.

Groups are found by divide and conquer. An interval is split at the cut nearest its midpoint, found
by binary search for A's boundaries among B's, and an interval without a cut is a group. Splits are
vectorized across all intervals at one depth, so Python overhead is per depth rather than per token.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, when

from ledgerlog.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from ledgerlog.llm.corpus import keyed_texts
from ledgerlog.llm.lossless_tokenizers import LosslessTokenizer, make_tokenizer_loader
from ledgerlog.llm.tasks import WorkerCache, map_text_batches
from ledgerlog.llm.texts import Texts, binary_array

# A pair packs an A id and a B id into one integer. A document's links are records of this dtype.
ID_BITS = 21
LINK_DTYPE = np.dtype([("pair", "<i8"), ("times", "<i4")])

_BATCH_BYTES = 3 << 19
_SCHEMA = """doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>,
    groups string, links binary"""

# When serializing groups, each token is a separator and up to seven digits, padded with NUL bytes.
_CELL = np.dtype("S8")


class _Tokens(NamedTuple):
    """The tokens of concatenated texts. Token ``n`` spans bytes ``edges[n]`` to ``edges[n + 1]``."""

    offsets: np.ndarray
    ids: np.ndarray
    edges: np.ndarray


def _find_midpoint_cuts(
    a_edges: np.ndarray, b_edges: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Find the interior cut nearest the midpoint of each interval of A tokens, or 0 if it has none."""
    cuts = np.zeros(len(lows), np.int64)
    midpoints = (lows + highs) // 2
    n_probed = 0
    pending = np.flatnonzero(highs - lows > 1)
    while len(pending):
        # Probes alternate around the midpoint and double each round, as the nearest cut may be far.
        probes = np.arange(n_probed, n_probed := 2 * n_probed + 1)
        candidates = midpoints[pending, None] + (probes + 1) // 2 * np.where(
            probes % 2, 1, -1
        )
        candidates = candidates.clip(lows[pending, None] + 1, highs[pending, None] - 1)
        byte_offsets = a_edges[candidates]
        is_shared = b_edges[np.searchsorted(b_edges, byte_offsets)] == byte_offsets
        has_cut = is_shared.any(axis=1)
        cuts[pending[has_cut]] = candidates[has_cut, is_shared[has_cut].argmax(axis=1)]
        pending = pending[~has_cut]
        pending = pending[highs[pending] - lows[pending] - 1 > n_probed]
    return cuts


def group_ends(
    a_edges: np.ndarray, b_edges: np.ndarray, a_offsets: np.ndarray
) -> np.ndarray:
    """Return each group's exclusive end index in A's tokens, for texts starting at ``a_offsets``."""
    bounds = np.unique(a_offsets)
    lows = bounds[:-1]
    highs = bounds[1:]
    is_group_end = np.zeros(len(a_edges), bool)
    while len(lows):
        cuts = _find_midpoint_cuts(a_edges, b_edges, lows, highs)
        is_group_end[highs[cuts == 0]] = True
        splits = np.column_stack([lows, cuts, highs])[cuts > 0]
        lows = splits[:, :2].ravel()
        highs = splits[:, 1:].ravel()
    return np.flatnonzero(is_group_end)


def _count_links(a: _Tokens, b: _Tokens, a_cuts: np.ndarray) -> pa.Array:
    """Return each text's distinct linked pairs in sorted order, with their occurrence counts."""
    # An A token's first overlapping B token is the previous A token's last, except across a cut.
    b_ends = np.searchsorted(b.edges, a.edges)
    b_starts = np.maximum(b_ends - 1, 0)
    b_starts[a_cuts] += 1
    n_overlaps = b_ends[1:] - b_starts[:-1]
    a_keys = (offsets_to_row_indices(a.offsets) << ID_BITS | a.ids) << ID_BITS
    link_keys = np.sort(
        np.repeat(a_keys, n_overlaps) | b.ids[concat_ranges(b_starts[:-1], n_overlaps)]
    )

    run_bounds = run_offsets(link_keys)
    links = np.empty(len(run_bounds) - 1, LINK_DTYPE)
    row_indices, links["pair"] = np.divmod(link_keys[run_bounds[:-1]], 1 << 2 * ID_BITS)
    links["times"] = np.diff(run_bounds)
    offsets = np.searchsorted(row_indices, np.arange(len(a.offsets)))
    return binary_array(links.view(np.uint8), offsets * LINK_DTYPE.itemsize)


class _Aligner:
    """Aligns batches of texts."""

    def __init__(self, *loaders):
        self._tokenizers: list[LosslessTokenizer] = [load() for load in loaders]
        vocab_size = max(len(tokenizer.spellings) for tokenizer in self._tokenizers)
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have {1 << ID_BITS} ids at most")
        self._cells = np.array(
            [f",{token_id}" for token_id in range(vocab_size)], _CELL
        )

    def _tokenize(self, texts: Texts) -> list[_Tokens]:
        encoded = [
            (tokenizer, *tokenizer.encode(texts)) for tokenizer in self._tokenizers
        ]
        is_lossless = np.logical_and(
            *(tokenizer.spells(texts, *encoding) for tokenizer, *encoding in encoded)
        )
        tokenized = []
        for tokenizer, offsets, ids in encoded:
            ids = ids[np.repeat(is_lossless, np.diff(offsets))]
            counts = np.diff(offsets) * is_lossless
            tokenized.append(
                _Tokens(
                    lengths_to_offsets(counts),
                    ids,
                    lengths_to_offsets(tokenizer.sizes(ids)),
                )
            )
        return tokenized

    def _notation(
        self, a: _Tokens, b: _Tokens, a_cuts: np.ndarray, b_cuts: np.ndarray
    ) -> pa.Array:
        run_lengths = np.diff(
            np.column_stack([a_cuts, b_cuts]), axis=0, prepend=0
        ).ravel()
        is_b_token = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        cells = np.empty(len(is_b_token), _CELL)
        cells[~is_b_token], cells[is_b_token] = self._cells[a.ids], self._cells[b.ids]
        separators = cells.view(np.uint8)[:: _CELL.itemsize]
        run_starts = lengths_to_offsets(run_lengths)[:-1]
        separators[run_starts[0::2]], separators[run_starts[1::2]] = ord(";"), ord("|")
        cells_by_text = np.split(cells, (a.offsets + b.offsets)[1:-1])
        return pa.array(
            [
                text_cells.tobytes().translate(None, b"\0")[1:]
                for text_cells in cells_by_text
            ],
            pa.binary(),
        )

    def align(self, texts: Texts) -> list[pa.Array]:
        a, b = self._tokenize(texts)
        a_cuts = group_ends(a.edges, b.edges, a.offsets)
        b_cuts = np.searchsorted(b.edges, a.edges[a_cuts])
        offsets = np.searchsorted(a_cuts, a.offsets, "right")
        row_indices = offsets_to_row_indices(offsets)
        return [
            list_array(a.offsets, a.ids),
            list_array(b.offsets, b.ids),
            list_array(offsets, (a_cuts - a.offsets[row_indices]).astype(np.int32)),
            list_array(offsets, (b_cuts - b.offsets[row_indices]).astype(np.int32)),
            self._notation(a, b, a_cuts, b_cuts).view(pa.string()),
            _count_links(a, b, a_cuts),
        ]


def _align_batch(aligner: WorkerCache, batch: pa.RecordBatch) -> list:
    return [batch["doc_id"], *aligner.get().align(Texts.of(batch["text"]))]


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Prefix each text with a space, run both tokenizers and align the tokens, without a shuffle.

    Each path points to a byte-level ``.json`` model or a SentencePiece ``.model``. Null or empty
    text yields no tokens, as does text that either tokenizer cannot round-trip, such as text with
    U+2581 or invalid UTF-8. Duplicate rows each produce a result, rows with a null id are dropped,
    and other columns are ignored.

    Returns:
        ``doc_id``; the token ids ``a_ids`` and ``b_ids``; ``a_cuts`` and ``b_cuts``, the cumulative
        token counts at the end of each group; the serialized ``groups``, e.g. ``a1,a2|b1;a3|b2,b3``;
        and the packed ``links``, which ``link_counts`` reads.
    """
    aligner = WorkerCache(
        docs.sparkSession,
        _Aligner,
        make_tokenizer_loader(a_path),
        make_tokenizer_loader(b_path),
    )
    text = col("text")
    prefixed_text = when(length(text) > 0, concat(lit(b" "), text)).otherwise(text)
    texts_df = keyed_texts(docs).select("doc_id", prefixed_text.alias("text"))
    return map_text_batches(
        texts_df, partial(_align_batch, aligner), _SCHEMA, _BATCH_BYTES
    )
