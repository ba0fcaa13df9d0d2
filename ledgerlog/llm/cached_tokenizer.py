"""A caching wrapper for ``tokenizers`` models that encodes each distinct word only once."""

import json
import os
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerlog.llm.arrays import list_array, flatten_list_array
from ledgerlog.llm.fragments import FragmentCache
from ledgerlog.llm.texts import WHITE_SPACE, Texts, binary_array

_WORDS_PER_CALL = 256
_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()

# In UTF-8, every combining mark starts with this byte or a greater one.
_FIRST_MARK_BYTE = 0xCC

# Synthetic text used to check whether a model ignores case and whitespace.
_PROBE_TEXT = (
    "Plain words,  it's 12.5%! Tabs\tand\n\nLINES:\r\v\f a.b,c (x)\xa0 中文 end.\n\nI# "
)


def _ids(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class CachedTokenizer:
    """Produces the same ids as the library, without added special tokens, truncation or padding.

    Per-word caching (``works_by_word``) is enabled if the model has an end-of-word suffix and
    ignores case and whitespace. Other models fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # A task has a single core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Lowercase ASCII words can skip normalisation, which is much of the encoding cost.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())

        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ()
        self._ends_word = np.zeros(self.max_id + 1, bool)
        self._ends_word[
            [id_ for text, id_ in vocabulary.items() if text.endswith(suffix)]
        ] = True
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = [
            token.encode().translate(_NORMALIZATION_TABLE) for token in special_tokens
        ]
        self._cache = FragmentCache(self._encode_words)
        probes = (
            Texts.of(pa.array([text]))
            for text in (_PROBE_TEXT, " ".join(special_tokens))
        )
        self.works_by_word = bool(suffix) and all(
            np.array_equal(self._by_word(probe)[1], self._whole(probe)[1])
            for probe in probes
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the per-text offsets and the flat token ids."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = [
            raw.decode(errors="replace") for raw in binary_array(*texts).to_pylist()
        ]
        offsets, ids = flatten_list_array(self._encode_each(strings))
        return offsets, ids.to_numpy()

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode by word, normalising case and whitespace so that variants share a cache entry.

        Case still matters in special tokens, and can affect whether a letter combines with a mark.
        """
        normalized = bytearray(texts.data).translate(_NORMALIZATION_TABLE)
        if any(
            token[0] in normalized and token in normalized for token in self._special
        ):
            return self._cache.encode(texts)
        data = np.frombuffer(normalized, np.uint8)
        before_mark = np.flatnonzero(data[1:] >= _FIRST_MARK_BYTE)
        data[before_mark] = texts.data[before_mark]
        return self._cache.encode(Texts(data, texts.offsets))

    def _encode_each(self, texts: Sequence[str]) -> pa.Array:
        batches = batched(texts, _WORDS_PER_CALL)
        ids = chain.from_iterable(_ids(self._tokenizer, batch) for batch in batches)
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_together(self, words: Sequence[str]) -> pa.Array:
        """Encode words in one call and split the result at end-of-word tokens.

        Every word yields at least one such token. If there are extras, encode each word separately.
        """
        text = " ".join(words)
        tokenizer = self._bare if text.isascii() and text.islower() else self._tokenizer
        ids = np.array(_ids(tokenizer, [text])[0], np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return list_array(np.append(0, word_ends), ids)

    def _encode_words(self, fragments: Sequence[str]) -> pa.Array:
        words = np.array([fragment.lstrip(" ") for fragment in fragments], object)
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        is_ascii = np.fromiter(map(str.isascii, words), bool)
        order = np.lexsort((is_ascii, is_alpha))
        other_words, alpha_words = np.split(words[order], [np.count_nonzero(~is_alpha)])
        alpha_ids = map(self._encode_together, batched(alpha_words, _WORDS_PER_CALL))
        ids = pa.concat_arrays([self._encode_each(other_words), *alpha_ids])
        return ids.take(np.argsort(order, kind="stable"))
