"""Tests that indexed search matches a full scan. All edge-case messages are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    struct,
)

from ledgerlog.evidence.message_index import MessageIndex
from ledgerlog.evidence.trigrams import required_trigrams
from ledgerlog.queries.evidence import SAVED_SEARCH_PATTERNS
from ledgerlog.queries.inputs import Inputs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import table
from tests.support.work import measured

MESSAGES = [
    *(
        "",
        "a",
        "ab",
        "abc",
        "ABC abc",
        "xab",
        "cxx",
        "ac",
        "abbbbbc",
        "a.c",
        "ab\nc",
        "ab\vc",
    ),
    *(
        "größe GRÖSSE GRÖßE",
        "\N{KELVIN SIGN}elvin",
        "玄関😀",
        "1234 ١٢٣٤",
        "a]c",
        "b&c abd",
    ),
    "filler " * 700_000 + "needle",
]

# Most of these Java regexes have different semantics in Python or are unsupported there.
PATTERNS = [
    *(
        "abc",
        "(?i)aBc",
        "ab(?i)C",
        "ab?c",
        "ab*c",
        "ab+c",
        "ab{2,}c",
        "ab{5}c",
        "a(b|)c",
        "ab",
        "",
    ),
    *(
        "(?s)ab.c",
        r"\Qa.c\E",
        r"ab\vc",
        r"ab\nc",
        "(?x) a b c",
        "ab[c[d]]",
        "ab[a-d&&[^c]]",
    ),
    *(
        "(?i)größe",
        "(?iu)größe",
        "(?iu)kelvin",
        "gr[öo]ße",
        r"玄関\x{1F600}",
        r"玄関😀",
    ),
    *(
        r"\d{4}",
        r"(?U)\d{4}",
        r"\p{Alpha}bc",
        "a[]]c",
        "(?!xyz)abc",
        r"\0141bc",
        r"\x61bc",
    ),
    *("needle$", "filler needle", "^abc$|^xab$", "abc|.", "never there"),
]


def brute_force_search(records, patterns) -> list[tuple]:
    match_structs = [
        struct(
            lit(pattern_no).alias("pattern_no"),
            *("source_file", "record_no", "time", "level"),
            regexp_count("message", lit(pattern)).alias("count"),
            regexp_extract("message", pattern, 0).alias("first"),
        )
        for pattern_no, pattern in enumerate(patterns, start=1)
    ]
    return collect_rows(
        records.distinct().select(inline(array(match_structs))).filter("count > 0")
    )


def generate_random_pattern(rng: random.Random, depth: int = 2) -> str:
    def generate_atom() -> str:
        if depth and rng.random() < 0.25:
            branches = (
                generate_random_pattern(rng, depth - 1)
                for _ in range(rng.randint(1, 2))
            )
            return f"({'|'.join(branches)})"
        return rng.choice([*"aaabbbBé", "[ab]", "[aé]", "[^a]", ".", r"\d"])

    quantifiers = (
        [""] * 9 + ["?", "{2}", "{1,2}", "{0}"] + ["*", "+", "{4}"] * (depth == 2)
    )
    return "".join(
        generate_atom() + rng.choice(quantifiers) for _ in range(rng.randint(1, 5))
    )


def test_matching_text_always_contains_required_trigrams():
    rng, n_checked = random.Random(0), 0
    texts = ["".join(rng.choices("aaabbbBé1", k=rng.randint(0, 9))) for _ in range(400)]
    for _ in range(1500):
        pattern = rng.choice(["", "(?i)"]) + generate_random_pattern(rng)
        if trigram_query := required_trigrams(pattern):
            for text in filter(re.compile(pattern).search, texts):
                encoded = text.encode().lower()
                trigrams = {
                    int.from_bytes(encoded[i : i + 3]) for i in range(len(encoded) - 2)
                }
                assert any(
                    all(trigrams & alternatives for alternatives in branch)
                    for branch in trigram_query
                ), (pattern, text)
                n_checked += 1
    assert n_checked > 2000


def test_indexed_search_matches_full_scan_across_regex_features(spark, tmp_path):
    rows = [
        {
            "source_file": "f",
            "record_no": n,
            "message": text,
            "time": "01-01" if n % 2 else None,
        }
        for n, text in enumerate(MESSAGES, start=2**33)
    ]
    records = table(spark, "log_records", *rows, *rows[:5])
    result = MessageIndex.write(
        records, str(tmp_path / "a [b] 100%"), group_rows=4
    ).search(PATTERNS)
    assert_same_rows(
        collect_rows(result.matches), brute_force_search(records, PATTERNS)
    )
    examined_counts = dict(collect_rows(result.effort, "pattern", "examined"))
    assert [examined_counts[pattern] for pattern in ("abc", "never there", "ab")] == [
        2,
        0,
        len(MESSAGES),
    ]


def test_persisted_index_prunes_records_for_new_patterns(spark, data_root, tmp_path):
    records = Inputs(spark, str(data_root / "sf0.1")).records
    MessageIndex.write(records, str(tmp_path))
    index = MessageIndex.open(spark, str(tmp_path))
    with measured(spark) as metrics:
        matches, search_stats = index.search(SAVED_SEARCH_PATTERNS)
        actual = collect_rows(matches)
    assert metrics.scans_of("message") == 0
    assert_same_rows(actual, brute_force_search(records, SAVED_SEARCH_PATTERNS))
    examined_fractions = dict(collect_rows(search_stats, "pattern_no", "share"))
    assert max(examined_fractions[pattern_no] for pattern_no in (1, 2, 3, 4, 6)) < 0.05


@pytest.mark.parametrize("patterns", [[], ["fine", "unclosed ("]])
def test_rejects_empty_pattern_list_or_invalid_regex(spark, tmp_path, patterns):
    index = MessageIndex.write(table(spark, "log_records"), str(tmp_path))
    with pytest.raises(ValueError):
        index.search(patterns)
