"""Column expressions for keys, counts and monetary amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY_TYPE = "decimal(20,2)"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, treating dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    """Convert a column or column name to a Column, as built-in Spark functions do."""
    return col(column) if isinstance(column, str) else column


def all_not_null(key: Iterable[str]) -> Column:
    """Return true where all key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(key)))


def hash_key(key: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the key columns.

    Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide.
    To prevent this, each column is followed by a null indicator.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in quote_identifiers(key))
    return expr(f"xxhash64({int(seed)}L, {hash_args})")


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    return when(F.abs(value) < float("inf"), value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_money(column: Column | str) -> Column:
    """Compute the exact sum of monetary amounts, treating nulls as 0."""
    return total(column).cast(MONEY_TYPE)
