"""Skew-aware joins that stay balanced when one key accounts for much of a table.

Adaptive query execution (AQE) doesn't split a skewed join whose other side comes directly from an
aggregate on the same key. Lookup joins have this shape, so hot keys are handled explicitly here.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from starkeep.functions.columns import quote_identifiers, hash_key, quote_identifier
from starkeep.operators.sizing import (
    is_small,
    materialize_if_expensive,
    get_small_row_limit,
)
from starkeep.operators.skew import SALT_BUCKETS_COLUMN, find_hot_keys

SALT_COLUMN = "_salt"

# The two bits that a key's hash sets in its 64-bit word of a Bloom filter.
_KEY_BITMASK_EXPR = (
    "shiftleft(1L, int(_hash >> 58 & 63)) | shiftleft(1L, int(_hash >> 52 & 63))"
)


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns. With `null_safe`, null keys match each other.

    The result has the left columns in their original order, followed by the right non-key columns.
    """
    key_aliases = {name: f"_right_{name}" for name in key}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quote_identifier(a)} {equality_op} {quote_identifier(b)}"
        for a, b in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    if how == "full":
        coalesced_keys = {
            a: expr(f"coalesce({quote_identifier(a)}, {quote_identifier(b)})")
            for a, b in key_aliases.items()
        }
        joined = joined.withColumns(coalesced_keys)
    return joined.drop(*key_aliases.values())


def join_many_to_one(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df`, which may have duplicate keys, to a `lookup` with at most one match per key.

    A small `lookup` is broadcast. Otherwise both sides are shuffled: any hot keys in `df` are
    salted across several tasks, and the matching lookup rows are replicated for each salt value.
    """
    if is_small(lookup):
        return join_on(df, broadcast(lookup), key, how, null_safe)
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return join_on(df, lookup, key, how, null_safe)
    salted = with_salt(df, key, hot_keys).drop(SALT_BUCKETS_COLUMN)
    salt_values = explode(sequence(lit(0), coalesce(SALT_BUCKETS_COLUMN, lit(1)) - 1))
    replicated = join_on(
        lookup, broadcast(hot_keys), key, "left", null_safe
    ).withColumn(SALT_COLUMN, salt_values)
    return join_on(salted, replicated, [*key, SALT_COLUMN], how, null_safe).drop(
        SALT_COLUMN, SALT_BUCKETS_COLUMN
    )


def split_by_keys(
    df: DataFrame, key: Sequence[str], lookup: DataFrame, null_safe: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with and without a matching key in `lookup`, without shuffling it.

    The distinct keys of `lookup` are broadcast, so it must be small or contain only hot keys.
    """
    lookup_keys = broadcast_keys(lookup, key)
    return join_on(df, lookup_keys, key, "semi", null_safe), join_on(
        df, lookup_keys, key, "anti", null_safe
    )


def prefilter_by_keys(
    df: DataFrame, key: Sequence[str], lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible null-safe key matches in `lookup` and definite non-matches.

    Neither output is shuffled, and only the first needs an exact join. The broadcast Bloom filter
    has a bounded size, so additional keys only increase the false positive rate.
    """
    num_words = max(1, min(lookup.count(), get_small_row_limit(df.sparkSession)))

    def add_hash_columns(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_hash", hash_key(key))
        return hashed.withColumn("_word", pmod("_hash", lit(num_words)))

    lookup_keys = lookup.select(
        *[col(quote_identifier(c)).cast(df.schema[c].dataType).alias(c) for c in key]
    )
    bloom_filter = (
        add_hash_columns(lookup_keys)
        .groupBy("_word")
        .agg(expr(f"bit_or({_KEY_BITMASK_EXPR}) AS _bits"))
    )
    probed = join_on(
        add_hash_columns(df),
        broadcast(materialize_if_expensive(bloom_filter, "key-filter")),
        ["_word"],
        "left",
    )
    might_match = expr(f"(({_KEY_BITMASK_EXPR}) & ~coalesce(_bits, 0L)) = 0")
    columns = quote_identifiers(df.columns)
    return probed.filter(might_match).selectExpr(*columns), probed.filter(
        ~might_match
    ).selectExpr(*columns)


def broadcast_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys with a broadcast hint.

    Spark optimizes away a plain `distinct` below a semi or anti join and broadcasts the duplicates.
    Filtering on the count forces it to keep the aggregate.
    """
    key_counts = df.groupBy(*quote_identifiers(key)).agg(count("*").alias("_copies"))
    return broadcast(key_counts.filter("_copies > 0").drop("_copies"))


def with_salt(
    df: DataFrame, key: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Add `SALT_COLUMN` to split hot keys, and `SALT_BUCKETS_COLUMN`, which is null for other keys.

    The salt is derived from the input partition ID. Unlike a random number it is stable across
    task retries, and unlike a row hash it also separates identical rows.
    """
    if hot_keys is None:
        return df.withColumns(
            {SALT_BUCKETS_COLUMN: lit(None).cast("int"), SALT_COLUMN: lit(0)}
        )
    flagged = join_on(df, broadcast(hot_keys), key, "left", null_safe=True)
    return flagged.withColumn(
        SALT_COLUMN, spark_partition_id() % coalesce(SALT_BUCKETS_COLUMN, lit(1))
    )
