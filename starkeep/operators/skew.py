"""Detect hot keys and compute how many salt buckets are needed to spread them across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count

from starkeep.functions.columns import quote_identifiers
from starkeep.operators.sizing import is_small

SALT_BUCKETS_COLUMN = "_ways"

# Expected sample count for a key exactly at the share threshold. Keys with at least half as many
# hits are reported, so by the Chernoff bound the false negative probability is below exp(-25).
_EXPECTED_SAMPLE_HITS = 200

# Target size of a salt bucket, as a fraction of the average shuffle partition.
_BUCKET_TASK_FRACTION = 0.25

# Minimum share of rows for a key to count as hot. This bounds the number of hot keys at any scale.
_MIN_HOT_SHARE = 2e-5


def find_frequent_keys(
    df: DataFrame, key: Sequence[str], min_share: float, row_count: int
) -> DataFrame:
    """Return keys with at least `min_share` of the rows, with `estimated_rows`. Nulls are equal.

    Keys down to half that share may also appear, so there are at most about 2 / min_share results.
    Only a sample is shuffled, and its size depends on `min_share` alone.
    """
    sample_fraction = min(1.0, _EXPECTED_SAMPLE_HITS / min_share / max(row_count, 1))
    sample = df.selectExpr(*quote_identifiers(key)).sample(sample_fraction, seed=1)
    key_counts = sample.groupBy(*quote_identifiers(key)).agg(
        (count("*") / sample_fraction).alias("estimated_rows")
    )
    return key_counts.filter(col("estimated_rows") >= row_count * min_share / 2)


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return keys too large for one task, with a `SALT_BUCKETS_COLUMN` count, or None if none exist.

    Every returned key occurs more than once. The result is small enough to collect and broadcast
    at any table size, so nothing is written to disk.
    """
    row_count = df.count()
    if is_small(df, row_count):
        return None
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = find_frequent_keys(
        df, key, max(1 / num_partitions, _MIN_HOT_SHARE), row_count
    )
    rows_per_bucket = max(1.0, _BUCKET_TASK_FRACTION * row_count / num_partitions)
    hot_keys = (
        frequent_keys.withColumn(
            SALT_BUCKETS_COLUMN,
            ceil(col("estimated_rows") / rows_per_bucket).cast("int"),
        )
        .filter(col(SALT_BUCKETS_COLUMN) > 1)
        .drop("estimated_rows")
    )
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )
