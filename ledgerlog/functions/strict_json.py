"""Strict JSON parsing that accepts only complete, standard documents and preserves value types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "'"


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse text as ``schema`` if it is exactly one JSON object, else return null.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the text is exactly one value.
    """
    sentinel = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        envelope, f"items array<{schema}>, malformed string", _STANDARD_JSON
    )

    def is_valid(result: Column) -> Column:
        second_item = get(result["items"], 1)
        return result["malformed"].isNull() & (
            second_item["_seal"].cast("string") == sentinel
        )

    return get(F.filter(array(parsed), is_valid), 0)["items"][0]


def parse_object(text: Column, *keys: str) -> Column:
    """Parse the given top-level keys of a JSON object into a struct of variants; null if invalid."""
    fields = ", ".join(f"`{key}` variant" for key in (*keys, "_seal"))
    return _parse_strict(text, f"struct<{fields}>")


def parse_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into a map for ``member``; null for any other text.

    JSON allows duplicate keys, but variants do not. Values are therefore kept as text, and every
    string is first prefixed with a tag to distinguish it from a number or a nested value.
    """
    tagged = regexp_replace(text, _STRING, f'"{_STRING_TAG}$1"')
    return _parse_strict(tagged, "map<string, string>")


def member(members: Column, key: Column | str) -> Column:
    """Look up a key in a ``parse_members`` map, returning the first value for a duplicate key."""
    return members[concat(lit(_STRING_TAG), lit(key))]


def member_as_object(value: Column) -> Column:
    """Return a ``member`` as a map if it is a JSON object, else null."""
    return when(value.startswith("{"), from_json(value, "map<string, string>"))


def member_as_list(value: Column) -> Column:
    """Return the elements of a ``member`` if it is a JSON array, else null."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def member_as_string(value: Column) -> Column:
    """Return a ``member`` without its tag if it is a JSON string, else null."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(2)))


def member_as_number(value: Column) -> Column:
    """Return a numeric ``member`` as a double, else null. Overflowing values arrive as "Infinity"."""
    return btrim(value, lit('"')).try_cast("double")


def is_present(value: Column) -> Column:
    """Return whether a member is present and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def _cast_if_type(value: Column, target_type: str, *variant_types: str) -> Column:
    type_matches = substring_index(schema_of_variant(value), "(", 1).isin(
        *variant_types
    )
    return when(type_matches, try_variant_get(value, "$", target_type))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return _cast_if_type(value, "string", "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return _cast_if_type(value, "boolean", "BOOLEAN")


def as_number(value: Column) -> Column:
    """Return the value if it is a JSON number, else null."""
    return _cast_if_type(value, "double", "BIGINT", "DECIMAL", "DOUBLE")
