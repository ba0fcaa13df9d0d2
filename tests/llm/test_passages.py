"""Tests that vectorized span extension matches a per-text brute-force reference."""

import random
import re
from itertools import batched
from os.path import commonprefix

import pyarrow as pa
import pytest

from ledgerlog.llm.passages import find_passage_spans

EDGES = pa.list_(pa.struct({"place": pa.int32(), "beyond": pa.binary()}))
REST_OF_WORD = re.compile(rb"(?<!\S)|\S{0,32}\s|[\x80-\xbf]*")
START_OF_WORD = re.compile(rb"(?<=\s)\S{0,32}\Z")


def snap_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    start = REST_OF_WORD.match(text, start).end()
    if end < len(text) and not text[end : end + 1].isspace():
        if partial_word := START_OF_WORD.search(text, max(start, end - 32), end):
            return start, partial_word.start()
        while end > start and text[end] & 0xC0 == 0x80:
            end -= 1
    return start, end


def brute_force_passages(text: bytes, edges: list[tuple], min_bytes: int) -> list[dict]:
    mask = bytearray(len(text))
    for (start, left_context), (end, right_context) in batched(edges, 2):
        start -= len(commonprefix([text[:start][::-1], left_context[::-1]]))
        end += len(commonprefix([text[end:], right_context]))
        mask[start:end] = b"x" * (end - start)
    spans = (
        snap_to_word_boundaries(text, *run.span())
        for run in re.finditer(b"x{%d,}" % min_bytes, mask)
    )
    return [{"start": start, "end": end} for start, end in spans if start < end]


def generate_random_row(rng: random.Random) -> tuple[bytes, list[tuple]]:
    alphabet = rng.choice(["ab ", "aö中😀", "abcdefghö中" * 3 + " ", "a \n"])
    text = "".join(rng.choices(alphabet, k=rng.choice([0, 3, 10, 60, 300]))).encode()
    offsets = rng.sample(
        range(len(text) + 1), 2 * rng.randint(0, min(len(text) // 2, 4))
    )
    edges = []
    for start, end in batched(sorted(offsets), 2):
        left_context = text[:start][-rng.randint(1, 30) :]
        right_context = text[end:][: rng.randint(0, 30)]
        edges += [
            (start, b"a" * rng.randint(0, 2) + left_context),
            (end, right_context + b"a"),
        ]
    return text, edges


@pytest.mark.parametrize("min_bytes", [1, 8, 50])
def test_passage_spans_match_brute_force(min_bytes):
    rng = random.Random(min_bytes)
    texts, edges = zip(*(generate_random_row(rng) for _ in range(3000)))
    actual = find_passage_spans(
        pa.array(texts)[5:], pa.array(edges, EDGES)[5:], min_bytes
    )
    expected = [brute_force_passages(*row, min_bytes) for row in zip(texts, edges)][5:]
    assert actual.to_pylist() == expected and sum(map(len, expected)) > 500


@pytest.mark.parametrize("rows", [0, 2])
def test_batch_without_edges_returns_no_passages(rows):
    actual = find_passage_spans(pa.nulls(rows, pa.binary()), pa.nulls(rows, EDGES), 1)
    assert actual.to_pylist() == [[]] * rows
