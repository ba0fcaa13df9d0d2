"""A common interface to lossless tokenizers from the ``tokenizers`` and SentencePiece libraries.

Both expect texts with a leading space, because SentencePiece would add one. Where the model allows,
texts are split at boundaries that no token can span, and each fragment is encoded once and cached.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlog.llm.fragments import FragmentCache, fragment_offsets
from ledgerlog.llm.texts import Texts, binary_array

_CACHED_FRAGMENTS = 1 << 18
_FRAGMENTS_PER_CALL = 64
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_ID_LIST_TYPE = pa.list_(pa.int32())

# Synthetic text for detecting normalization: any common normalizer would change it.
_PROBE_TEXT = (
    "Two  spaces,\ta \N{LATIN SMALL LIGATURE FI}ne e\N{COMBINING ACUTE ACCENT}\r\n "
)


class LosslessTokenizer(NamedTuple):
    """``encode`` returns per-text offsets and flat token ids; ``spellings`` maps ids to bytes."""

    encode: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    spellings: pa.Array

    def spells(self, texts: Texts, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return whether each text's tokens decode to exactly its original bytes."""
        data, token_offsets = Texts.of(self.spellings.take(ids))
        decoded = binary_array(data, token_offsets[offsets])
        return pc.equal(decoded, binary_array(*texts)).to_numpy(zero_copy_only=False)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token."""
        return pc.binary_length(self.spellings).to_numpy()[ids]


def _whole_text_offsets(texts: Texts) -> np.ndarray:
    return np.unique(texts.offsets)


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode: space and non-printable Latin-1."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(escaped_bytes, start=256))


def byte_level(definition: bytes) -> LosslessTokenizer:
    """Load a byte-level ``tokenizers`` model. Special token strings are encoded as plain text."""
    # Each task has one core, so the library's threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()

    def encode_texts(texts: Sequence[str]) -> pa.Array:
        batches = batched(texts, _FRAGMENTS_PER_CALL)
        encoded = (
            model.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for encoding in chain.from_iterable(encoded)), _ID_LIST_TYPE
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_into_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and all(token["special"] for token in config["added_tokens"])
    )
    split_fn = fragment_offsets if splits_into_words else _whole_text_offsets
    alphabet = _byte_level_alphabet()
    n_ids = max(model.get_vocab().values()) + 1
    tokens = (model.id_to_token(token_id) or "" for token_id in range(n_ids))
    token_bytes = [
        token.translate(alphabet).encode("latin-1", "replace") for token in tokens
    ]
    cache = FragmentCache(encode_texts, _CACHED_FRAGMENTS, split_fn)
    return LosslessTokenizer(cache.encode, pa.array(token_bytes, pa.binary()))


def _safe_split_offsets(spanned: np.ndarray, texts: Texts) -> np.ndarray:
    """Return text boundaries and the ``fragment_offsets`` that split a byte pair no piece has."""
    inner_offsets = fragment_offsets(texts)[1:-1]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[inner_offsets] = ~spanned[
        texts.data[inner_offsets - 1], texts.data[inner_offsets]
    ]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def sentence_piece(definition: bytes) -> LosslessTokenizer:
    """Load a SentencePiece model that adds a prefix space and uses byte fallback."""
    model = SentencePieceProcessor(model_proto=definition)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()

    def encode_texts(texts: Sequence[str]) -> pa.Array:
        return pa.array([model.encode(text[1:]) for text in texts], _ID_LIST_TYPE)

    def encode_fragments(fragments: Sequence[str]) -> pa.Array:
        """Encode with a leading newline to absorb the prefix space, then drop the ids of both."""
        ids = model.encode([f"\n{fragment}" for fragment in fragments], num_threads=1)
        return pc.list_slice(pa.array(ids, _ID_LIST_TYPE), len(model.encode("\n")))

    token_bytes = list(map(decode_token, range(model.get_piece_size())))
    spanned = np.zeros((256, 256), bool)
    for byte_pair in {pair for piece in token_bytes for pair in zip(piece, piece[1:])}:
        spanned[byte_pair] = True
    decoded_probe = b"".join(
        token_bytes[token_id] for token_id in model.encode(_PROBE_TEXT)
    )
    if decoded_probe == f" {_PROBE_TEXT}".encode() and not spanned[ord("\n")].any():
        split_fn = partial(_safe_split_offsets, spanned)
        cache = FragmentCache(encode_fragments, _CACHED_FRAGMENTS, split_fn)
    else:
        cache = FragmentCache(encode_texts, 0, _whole_text_offsets)
    return LosslessTokenizer(cache.encode, pa.array(token_bytes, pa.binary()))


def make_tokenizer_loader(path: str) -> Callable[[], LosslessTokenizer]:
    """Read a ``.json`` or ``.model`` file on the driver; return a tokenizer factory for tasks."""
    factory = byte_level if path.endswith(".json") else sentence_piece
    return partial(factory, Path(path).read_bytes())
