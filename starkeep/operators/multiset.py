"""Compare DataFrames as multisets, using null-safe whole-row equality and counting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starkeep.functions.columns import quote_identifiers
from starkeep.operators.union import union_with_source

# Maximum number of copies of a row generated from one chunk.
_COPIES_PER_CHUNK = 100_000


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts, `left_copies` and `right_copies`, differ."""
    return (
        union_with_source({True: left, False: right}, "_is_left")
        .groupBy(*quote_identifiers(left.columns))
        .agg(
            expr("count_if(_is_left) AS left_copies"),
            expr("count_if(NOT _is_left) AS right_copies"),
        )
        .filter("left_copies <> right_copies")
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference `left` minus `right`.

    Equivalent to `exceptAll`, which builds all copies of a row in a single task's memory.
    This version first splits them into chunks and distributes those across the cluster.
    """
    columns = quote_identifiers(left.columns)
    chunks = (
        diff_row_counts(left, right)
        .selectExpr(*columns, "left_copies - right_copies AS _copies")
        .filter("_copies > 0")
        .withColumn(
            "_first", expr(f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK}L))")
        )
    )
    copy_indices = expr(
        f"explode(sequence(_first, least(_copies, _first + {_COPIES_PER_CHUNK - 1})))"
    )
    return (
        chunks.repartition("_first", *columns)
        .withColumn("_copy", copy_indices)
        .selectExpr(*columns)
    )
