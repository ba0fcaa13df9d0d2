"""String helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    substring_index,
    translate,
    when,
)


def first_capture(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, or null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether any substring occurs. Much faster than a character class for a small set."""
    return reduce(or_, map(text.contains, substrings))


def first_line(text: Column) -> Column:
    """Return the text before the first LF."""
    return substring_index(text, "\n", 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse an expensive expression's result.

    Spark pushes a filter below a plain projection by inlining the projected expression at every
    reference. It does not inline generators, so the value is wrapped in a single-row ``explode``.
    """
    return explode(array(value))
