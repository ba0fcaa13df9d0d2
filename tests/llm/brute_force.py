"""Plain Python reference implementations of the corpus operators, independent of ledgerlog."""

import base64
import hashlib
import math
import os
import re
from collections import Counter
from itertools import combinations, groupby
from pathlib import Path

import duckdb
import tiktoken
import xxhash


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def remove_duplicate_substrings(texts: dict[int, str], window_size: int) -> list[tuple]:
    """Return each document's id, byte length, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data, duplicate_positions = (text or "").encode(), set()
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated = bytes(
            byte
            for offset, byte in enumerate(data)
            if offset not in duplicate_positions
        )
        rows.append(
            (doc_id, len(data), positions_to_spans(duplicate_positions), deduplicated)
        )
    return rows


def contamination(
    texts: dict[int, str], benchmark_items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return each document's id, word count, contaminated spans and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in benchmark_items:
        size = min(ngram_size, len(item_words := tokenize(text)))
        for start in range(len(item_words) - size + 1 if item_words else 0):
            ngram_index.setdefault(item_words[start : start + size], set()).add(
                str(item_id)
            )
    rows = []
    for doc_id, text in texts.items():
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_words) - size + 1):
                if ids := ngram_index.get(doc_words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        rows.append(
            (
                doc_id,
                len(doc_words),
                positions_to_spans(matched_positions),
                sorted(matched_ids),
            )
        )
    return rows


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def compute_unigram_scores(texts: dict[int, str], held_out: set[int]) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens_by_doc.items()
    ]


def load_reference_bpe(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
