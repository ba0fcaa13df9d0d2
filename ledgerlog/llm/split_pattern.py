"""The pre-tokenization regex that splits text into pieces for byte-level BPE to encode separately.

Which characters count as letters or numbers depends on the Unicode version. Python's built-in
tables are older than the tokenizer libraries' and the ``regex`` module's are newer, so either would
change tokenization around thousands of characters. The character classes are therefore derived
from the ``tokenizers`` regex engine.
"""

import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ledgerlog.llm.arrays import TILE, run_offsets

# The GPT-2 family's split pattern, with placeholders for letters, numbers and whitespace.
_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_FIRST_SURROGATE = 0xD800
_AFTER_SURROGATES = 0xE000


def _expand_char_class(name: str) -> str:
    """Expand a named character class into explicit code point ranges."""
    filter_chars = Replace(Regex(f"[^{name}]+"), "").normalize_str
    code_points = np.r_[
        :_FIRST_SURROGATE, _AFTER_SURROGATES : sys.maxunicode + 1
    ].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    matched = "".join(
        filter_chars(all_chars[i : i + TILE]) for i in range(0, len(code_points), TILE)
    )
    members = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    offsets = run_offsets(members - np.arange(len(members)))
    ranges = zip(members[offsets[:-1]], members[offsets[1:] - 1])
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)


@cache
def split_pattern() -> str:
    """Return the pattern for Python's ``re``. Matches cover all input; no token spans two."""
    return _PATTERN.format_map(
        {key: _expand_char_class(name) for key, name in _CLASSES.items()}
    )
