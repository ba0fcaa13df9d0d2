"""Byte-level BPE as a tree reduction over a monoid of token sequences.

The encoding of ``a + b`` is computed from the encodings of ``a`` and ``b`` by an associative join
whose identity is the empty sequence. Each match of the split pattern is recursively halved down to
a few bytes, then joined bottom-up. Halves repeat far more often than words, so they are memoised.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if the
same holds for every adjacent pair. (The first merge across a boundary would also happen with only
those two tokens present, since it takes priority over every merge pending inside them.) The join
re-encodes a window around the boundary, doubling it until its outer tokens form valid pairs with
their neighbours. All other adjacent pairs are already valid, so they cannot change.
"""

import base64
import heapq
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlog.llm.arrays import list_array, flatten_list_array
from ledgerlog.llm.corpus import keyed_texts
from ledgerlog.llm.fragments import FragmentCache
from ledgerlog.llm.split_pattern import split_pattern
from ledgerlog.llm.tasks import WorkerCache, map_partitions, map_text_batches
from ledgerlog.llm.texts import Texts

_BATCH_BYTES = 1 << 20
_CACHED_FRAGMENTS = 1 << 18
_LEAF_BYTES = 4
_LEAF_TOKENS = 512
_MEMO_BYTES = 32
_MEMO_ENTRIES = 1 << 17

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class TokenMonoid:
    """BPE encoder and decoder for a rank table, which must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spelling = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._spelling[rank] = token
        self._spellings = np.array([*self._spelling, b""], object)
        self._memo: dict[bytes, Tokens] = {}

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        if len(data) <= _MEMO_BYTES and len(self._memo) < _MEMO_ENTRIES:
            self._memo[data] = tokens
        return tokens

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-rank pair, leftmost first."""
        if cached := self._memo.get(data):
            return cached
        ranks, size = self._ranks, len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((ranks.get(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := ranks.get(data[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        tokens = tuple(ranks[data[start:end]] for start, end in enumerate(ends) if end)
        return self._remember(data, tokens)

    def _stay_apart(self, left: int, right: int) -> bool:
        return self.merge(self._spelling[left] + self._spelling[right]) == (left, right)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right or self._stay_apart(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            boundary_tokens = left[-n_left:] + right[:n_right]
            window = self.merge(
                b"".join([self._spelling[token] for token in boundary_tokens])
            )
            if n_left < len(left) and not self._stay_apart(
                left[-n_left - 1], window[0]
            ):
                n_left *= 2
            elif n_right < len(right) and not self._stay_apart(
                window[-1], right[n_right]
            ):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def _half(self, data: bytes) -> Tokens:
        return self._memo.get(data) or self._remember(data, self.reduce(data))

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        # Repeated-character tokens have round lengths, so a 64-byte-aligned split suits long runs.
        middle = len(data) // 128 * 64 or len(data) // 2
        return self.join(self._half(data[:middle]), self._half(data[middle:]))

    def encode(self, match: bytes) -> Tokens:
        """Encode one match of the split pattern. A match that is already a token is not split."""
        rank = self._ranks.get(match)
        return self.reduce(match) if rank is None else (rank,)

    def decode(self, ids: np.ndarray) -> bytes:
        """Recursively decode token ids to bytes, skipping out-of-vocabulary ids."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(
                self._spellings[np.clip(ids, -1, len(self._spelling))].tolist()
            )
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class _Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._monoid = TokenMonoid(ranks)
        self._matches = re.compile(pattern).findall
        self.encode = FragmentCache(self._encode_fragments, _CACHED_FRAGMENTS).encode

    def _encode_fragments(self, fragments: Sequence[str]) -> pa.Array:
        encode = self._monoid.encode
        ids = (
            [
                token
                for match in self._matches(fragment)
                for token in encode(match.encode())
            ]
            for fragment in fragments
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[bytes]:
        return [
            self._monoid.decode(ids[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]


def _encode_batch(codec: WorkerCache, decode: bool, batch: pa.RecordBatch) -> list:
    offsets, ids = codec.get().encode(Texts.of(batch["text"]))
    columns = [batch["doc_id"], list_array(offsets, ids)]
    return [*columns, codec.get().decode(offsets, ids)] if decode else columns


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and token ``ids``, with no special tokens and no shuffle.

    If ``decode`` is set, the same pass decodes the ids into a binary ``decoded`` column. Null or
    empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are
    preserved, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    codec = WorkerCache(docs.sparkSession, _Codec, ranks, split_pattern())
    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return map_text_batches(
        keyed_texts(docs), partial(_encode_batch, codec, decode), schema, _BATCH_BYTES
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id`` and a binary ``decoded`` column.

    Null lists, null token ids and out-of-vocabulary ids all decode to empty bytes.
    """
    codec = WorkerCache(encoded.sparkSession, _Codec, ranks, split_pattern())

    def decode_batch(batch: pa.RecordBatch) -> list:
        offsets, ids = flatten_list_array(batch["ids"])
        return [
            batch["doc_id"],
            codec.get().decode(offsets, ids.fill_null(-1).to_numpy()),
        ]

    token_ids = encoded.select("doc_id", "ids")
    return map_partitions(
        token_ids, partial(map, decode_batch), "doc_id long, decoded binary"
    )
