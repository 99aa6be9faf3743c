"""Union DataFrames by column name, with strict schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starkeep.errors import SchemaMismatch


def validate_schema(
    actual: StructType, expected: StructType, source_name: str, extras: bool = False
) -> None:
    """Raise `SchemaMismatch` on unexpected column names or types, ignoring column order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"lacks column {name}" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"has extra column {name}"
        for name in actual_types
        if name not in expected_types and not extras
    ]
    errors += [
        f"has column {name} as {actual_types[name]} instead of {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{source_name} {', '.join(errors)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and the first input's column order.

    Spark would silently widen mismatched types, or fail hours later on the first value it
    cannot cast. Validating the schemas up front fails fast, before any data is read.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("At least one feed is needed")
    for position, df in enumerate(dfs[1:], start=2):
        validate_schema(df.schema, dfs[0].schema, f"Feed {position}")
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(
    sources: Mapping[object, DataFrame], source_column: str
) -> DataFrame:
    """Like `union_by_name`, but prepend a `source_column` identifying each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_column), "*") for name, df in sources.items()
    )


def union_with_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
