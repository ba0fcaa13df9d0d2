"""Tests for wavelet matrices and the token store built on them."""

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlog.llm import queries
from ledgerlog.llm.arrays import list_array
from ledgerlog.llm.cached_tokenizer import CachedTokenizer
from ledgerlog.llm.texts import Texts
from ledgerlog.llm.token_store import TokenStore
from ledgerlog.llm.wavelet import BitPlane, WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_texts,
)
from tests.support.compare import assert_same_rows, collect_rows


def get_reference_token_ids(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("size", "n_bits"), [(0, 3), (1, 1), (512, 8), (1025, 17), (70_000, 16)]
)
def test_wavelet_matrix_queries_match_plain_array(size, n_bits):
    ids = np.random.default_rng(size).zipf(1.2, size) * 7919 % 2**n_bits
    planes = [
        BitPlane.from_bytes(plane.to_bytes())
        for plane in WaveletMatrix.of(ids, n_bits).planes
    ]
    matrix = WaveletMatrix(size, planes)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token in [-1, 0, 2**n_bits - 1, 2**n_bits, *ids[:5].tolist()]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token, size // 3, size // 2) == sum(
            ids[size // 3 : size // 2] == token
        )


@pytest.mark.parametrize("special", ["", "<|endoftext|>", "<|EndOfText|>"])
def test_word_cache_preserves_token_ids(special):
    rng = random.Random(0)
    symbols = [
        *"asJTI  \n\t\r\v.,!'1éÉİΣ中😀\x1c\x85\xa0\u2028\u030c\u0307\u1dca",
        "'LL",
        special,
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(40))) for _ in range(3000)]
    tokenizer = CachedTokenizer(
        Path(queries.tokenizer_file(queries.WORD_TOKENIZER)).read_text()
    )
    assert tokenizer.works_by_word
    for batch in (texts[:2000], texts[1000:]):
        actual = list_array(*tokenizer.encode(Texts.of(pa.array(batch)))).to_pylist()
        assert [[*ids, 1] for ids in actual] == get_reference_token_ids(
            queries.WORD_TOKENIZER, batch
        )


def test_token_shards_match_reference_tokenizer(spark, any_corpus):
    texts = dict(sorted(read_texts(any_corpus).items()))
    expected, start = [], 0
    for doc_id, ids in zip(
        texts, get_reference_token_ids(queries.WORD_TOKENIZER, texts.values())
    ):
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(collect_rows(queries.token_shards(spark, any_corpus)), expected)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_sharded_store_reads_as_single_sequence(spark, tmp_path, name):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(20))])
    )
    rows.append(rows[-1])
    store_dir = str(tmp_path / "store [1]")
    docs_df = create_documents_df(spark, [(None, "no id"), *rows[::-1]])
    TokenStore.write(
        docs_df, store_dir, queries.tokenizer_file(name), shard_text_bytes=4000
    )
    store = TokenStore(spark, store_dir)
    assert (
        len(list(Path(store_dir, "shards").glob("*.zstd.parquet")))
        == store.manifest().count()
        > 5
    )

    tokens = [
        (doc_id, offset, token)
        for (doc_id, _), ids in zip(
            rows, get_reference_token_ids(name, [text for _, text in rows])
        )
        for offset, token in enumerate(ids)
    ]
    tokens, target_token = [
        (position, *rest) for position, rest in enumerate(tokens)
    ], tokens[-9][2]
    occurrences = [row[:3] for row in tokens if row[3] == target_token]
    assert sorted(collect_rows(store.tokens(2, len(tokens) - 700))) == tokens[2:-700]
    assert sorted(collect_rows(store.occurrences(target_token))) == occurrences
    counts = dict(collect_rows(store.counts([target_token, 10**6])))
    assert counts == {target_token: len(occurrences), 10**6: 0}
