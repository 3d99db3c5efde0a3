"""Unicode-aware string normalization and lookups in small static mappings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    btrim,
    lit,
    lower,
    replace,
    sort_array,
    translate,
    url_decode,
    when,
)

# All code points with the Unicode White_Space property. By default, Spark's trim only removes ASCII spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string so that variants of the same title or skill compare equal."""
    return lower(strip(text))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a header name, replacing each space with an underscore."""
    return translate(normalize_text(name), " ", "_")


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded file name or path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def map_values(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a mapping of literals or expressions. Unmapped keys give null."""
    (first_key, first_value), *remaining_items = mapping.items()
    result = when(key == first_key, first_value)
    for other_key, value in remaining_items:
        result = result.when(key == other_key, value)
    return result


def sorted_array_except(names: Column, excluded: Column) -> Column:
    """Return the distinct elements of the array ``names`` that are not in ``excluded``, sorted by code point."""
    return sort_array(array_except(names, excluded))
