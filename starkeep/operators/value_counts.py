"""Compute exact row counts and value counts for many tables and columns in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit
from pyspark.sql.types import DataType

from starkeep.functions.columns import quote_identifiers, quote_identifier
from starkeep.operators.union import union_with_source, union_with_missing_columns
from starkeep.sources.literal import create_literal_df

_VALUE_COLUMN_PREFIX = "_value_"


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row `count` for each `table_name` without reading any columns."""
    ones_df = union_with_source(
        {name: df.selectExpr("1L") for name, df in tables.items()}, "name"
    )
    zero_counts = [(name, 0) for name in tables]
    counts_df = create_literal_df(
        ones_df.sparkSession, zero_counts, "table_name string, count bigint"
    ).union(ones_df)
    return counts_df.groupBy("table_name").agg(F.sum("count").alias("count"))


def value_counts(
    tables: Mapping[str, DataFrame], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` for each `table_name`, `column_name` and value, including null.

    Each table is scanned once, and all tables share a single shuffle. Columns in `sum_columns`
    are summed per value instead of having their own values counted.

    Values keep their types, since casting to a common type would collapse distinct values.
    There is one value column per type (see `get_value_columns`); each row uses the matching one.
    Each source column also gets a zero-count row, so it appears even if its table is empty.
    """
    columns = [
        (name, field)
        for name, df in tables.items()
        for field in df.schema
        if field.name not in sum_columns
    ]
    data_types = list(dict.fromkeys(field.dataType for _, field in columns))
    value_columns = [
        f"{_VALUE_COLUMN_PREFIX}{index}" for index in range(len(data_types))
    ]

    def unpivot_table(name: str) -> DataFrame:
        fields_by_index = {
            index: field
            for index, (table, field) in enumerate(columns)
            if table == name
        }
        when_clauses: dict[str, str] = {}
        for index, field in fields_by_index.items():
            column = value_columns[data_types.index(field.dataType)]
            when_clauses[column] = (
                f"{when_clauses.get(column, '')} WHEN {index} THEN {quote_identifier(field.name)}"
            )
        index_expr = expr(
            f"explode(sequence({min(fields_by_index)}, {max(fields_by_index)}))"
        )
        value_exprs = [
            f"CASE _column {clauses} END AS {column}"
            for column, clauses in when_clauses.items()
        ]
        exploded_df = tables[name].withColumn("_column", index_expr)
        return exploded_df.selectExpr(
            "_column", *value_exprs, *quote_identifiers(sum_columns)
        )

    name_pairs = [(table, field.name) for table, field in columns]
    counts_df = (
        union_with_missing_columns(unpivot_table(name) for name in tables)
        .groupBy("_column", *value_columns)
        .agg(
            count("*").alias("count"),
            *[F.sum(quote_identifier(name)).alias(name) for name in sum_columns],
        )
        .withColumn(
            "table_name", get(lit([table for table, _ in name_pairs]), "_column")
        )
        .withColumn(
            "column_name", get(lit([column for _, column in name_pairs]), "_column")
        )
        .drop("_column")
    )
    all_columns_df = create_literal_df(
        counts_df.sparkSession, name_pairs, "table_name string, column_name string"
    )
    return union_with_missing_columns(
        [counts_df, all_columns_df.selectExpr("*", "0L AS count")]
    )


def get_value_columns(counts_df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the value columns of a `value_counts` result, optionally filtered by `data_types`."""
    return [
        field.name
        for field in counts_df.schema
        if field.name.startswith(_VALUE_COLUMN_PREFIX)
        and isinstance(field.dataType, data_types or DataType)
    ]


def cast_value(
    counts_df: DataFrame, target_type: str, *data_types: type[DataType]
) -> Column:
    """Cast the value of a `value_counts` row. If `data_types` are given, other types yield null."""
    cast_exprs = [
        f"CAST({column} AS {target_type})"
        for column in (*get_value_columns(counts_df, *data_types), "NULL")
    ]
    return expr(f"coalesce({', '.join(cast_exprs)})")


def has_value(counts_df: DataFrame) -> Column:
    """Return a predicate matching the `value_counts` rows whose value is not null."""
    return expr(
        " OR ".join(f"{column} IS NOT NULL" for column in get_value_columns(counts_df))
    )
