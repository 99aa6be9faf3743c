"""Strict parsing of string columns that may contain truncated or invalid JSON."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_objects(text: Column | str, path: str, fields: str) -> Column:
    """Parse the array of objects at `path` (such as `$` or `$.items`) into structs with `fields`.

    Returns null unless the text is exactly one JSON value and the path points to an array of
    objects only. Missing or mistyped fields are null, and duplicate fields take the last value.
    Other keys are ignored, regardless of their values or how often they appear.
    """

    def wrap_in_json_array(*values: Column | str) -> Column:
        return concat(lit("["), concat_ws(",", *values), lit("]"))

    # Spark ignores trailing content after the first JSON value, so append a hash as a sentinel.
    # In [text, hash of text], the hash is the second element only if the text is a single value.
    sentinel = xxhash64(text).cast("string")
    is_single_value = (
        get(
            from_json(
                wrap_in_json_array(text, sentinel),
                "array<string>",
                _STRICT_JSON_OPTIONS,
            ),
            1,
        )
        == sentinel
    )

    keys = path.split(".")[1:]
    schema = f"array<struct<{fields}>>"
    for key in reversed(keys):
        schema = f"struct<{key}: {schema}>"
    items = get(
        from_json(wrap_in_json_array(text), f"array<{schema}>", _STRICT_JSON_OPTIONS), 0
    )
    for key in keys:
        items = items[key]
    return when(
        is_single_value, _keep_if(items, lambda array: forall(array, isnotnull))
    )


def json_integer(variant: Column | str) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits; null for 5.0, "5" and true."""
    return _variant_get_strict(variant, "BIGINT")


def json_is_false(variant: Column | str) -> Column:
    """Return true only for JSON `false`, not for 0, "false" or a missing value."""
    return _variant_get_strict(variant, "BOOLEAN").eqNullSafe(False)


def _variant_get_strict(variant: Column | str, type_name: str) -> Column:
    return when(
        schema_of_variant(variant) == type_name, variant_get(variant, "$", type_name)
    )


def _keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Like `when(predicate(value), value)`, but evaluates an expensive expression only once."""
    return get(F.filter(F.array(value), predicate), 0)
