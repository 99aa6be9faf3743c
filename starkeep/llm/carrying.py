"""Pass input columns through an operator in a struct to avoid column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

ROW_COLUMN = "row"


def wrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in the `ROW_COLUMN` struct and add `extra_columns` alongside it."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(c.alias(name) for name, c in extra_columns.items()),
    )


def unwrap_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten `ROW_COLUMN` and append `extra_columns`, which replace fields of the same name."""
    input_columns = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_columns), *extra_columns
    )
