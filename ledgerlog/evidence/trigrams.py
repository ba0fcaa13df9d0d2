"""Derive the trigrams that a text must contain to match a regular expression.

A trigram is three consecutive UTF-8 bytes, ASCII-lowercased and packed into one integer. Based on
Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are executed by Java but
analyzed with Python's parser, so no trigrams are required wherever the two dialects may differ.
"""

import re
from itertools import product
from re import _constants as syntax
from re import _parser

# A text is a candidate if, for some alternative, it contains a trigram from each of its sets.
Requirement = list[set[frozenset[int]]]

# The allowed bytes at each position of a match. An empty entry is a wildcard of any length.
_ByteSequence = list[bytes]
_ANY_TEXT: list[_ByteSequence] = [[b""]]

# Subpatterns over these limits become wildcards. This adds false positives but no false negatives.
_MAX_ALTERNATIVES = 32
_MAX_CLASS_SIZE = 10

_SHARED_ESCAPES = set("dDsSwWbBAZtnrfx")
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[\^?\]?[^]]*\[|\(\?[a-z-]*[ux]|\{g\}")


def _is_python_compatible(pattern: str) -> bool:
    """Return whether a pattern has no Java-specific escapes, nested classes or flags."""
    escapes = {char for char in re.findall(r"(?s)\\(.)", pattern) if char.isalnum()}
    return escapes <= _SHARED_ESCAPES and not _JAVA_ONLY_SYNTAX.search(
        re.sub(r"(?s)\\.", "_", pattern)
    )


def _expand_character(codepoint: int) -> list[_ByteSequence]:
    # Java decodes any invalid UTF-8 bytes as this character.
    if chr(codepoint) == "\N{REPLACEMENT CHARACTER}":
        return _ANY_TEXT
    return [[bytes([byte]) for byte in chr(codepoint).encode().lower()]]


def _expand_character_class(members: list) -> list[_ByteSequence]:
    codepoints = set()
    for member in members:
        match member:
            case syntax.LITERAL, codepoint:
                codepoints.add(codepoint)
            case syntax.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
                codepoints.update(range(low, high + 1))
            case syntax.CATEGORY, syntax.CATEGORY_DIGIT:
                codepoints.update(b"0123456789")
            case _:
                return _ANY_TEXT
    if len(codepoints) > _MAX_CLASS_SIZE:
        return _ANY_TEXT
    if chr(max(codepoints)).isascii():
        return [[bytes(codepoints).lower()]]
    return [
        expansion
        for codepoint in codepoints
        for expansion in _expand_character(codepoint)
    ]


def _expand_item(item: tuple) -> list[_ByteSequence]:
    match item:
        case syntax.LITERAL, codepoint:
            return _expand_character(codepoint)
        case syntax.IN, members:
            return _expand_character_class(members)
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _expand_sequence(body)
        case syntax.BRANCH, (_, branches):
            return [
                expansion
                for branch in branches
                for expansion in _expand_sequence(branch)
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ):
            # A trigram overlaps at most three repetitions at either end.
            required_items = [*body] * min(min_count, 3)
            if min_count == max_count <= 3:
                return _expand_sequence(required_items)
            if max_count == 1:
                return [[], *_expand_sequence(body)]
            return _expand_sequence(
                [*required_items, (syntax.ANY, None), *required_items]
            )
    return _ANY_TEXT


def _expand_sequence(items) -> list[_ByteSequence]:
    expansions = [[]]
    for item in items:
        suffixes = _expand_item(item)
        if len(expansions) * len(suffixes) > _MAX_ALTERNATIVES:
            suffixes = _ANY_TEXT
        expansions = [
            expansion + suffix for expansion in expansions for suffix in suffixes
        ]
    return expansions


def _trigram_sets(spelling: _ByteSequence) -> set[frozenset[int]]:
    windows = filter(all, zip(spelling, spelling[1:], spelling[2:]))
    return {frozenset(map(int.from_bytes, product(*window))) for window in windows}


def required_trigrams(pattern: str) -> Requirement | None:
    """Return the trigrams required to match a Java pattern, or None if no text can be ruled out."""
    if not _is_python_compatible(pattern):
        return None
    try:
        alternatives = list(
            map(_trigram_sets, _expand_sequence(_parser.parse(pattern)))
        )
    except (re.error, UnicodeError):
        return None
    return alternatives if all(alternatives) else None
