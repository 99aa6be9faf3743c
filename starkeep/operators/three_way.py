"""Three-way merge, by key, of two tables that have diverged from a common base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from starkeep.functions.columns import quote_identifiers
from starkeep.operators.joins import join_many_to_one, prefilter_by_keys, split_by_keys
from starkeep.operators.sizing import is_small
from starkeep.operators.skew import find_hot_keys
from starkeep.operators.union import union_with_source, union_with_missing_columns

# Origin of a key's change: unchanged, one side only, both sides identically, or a conflict.
BASE = "base"
BRANCH = "branch"
CURATED = "curated"
BOTH = "both"
CONFLICT = "conflict"


def find_changed_keys(
    base_df: DataFrame,
    branch_df: DataFrame | None,
    curated_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return each key that changed on either side, with the `origin` of the change.

    Keys are matched null-safely and compared on all their rows, including duplicates. The
    comparison counts each distinct row per side, so a hot key is never collected into one task.
    Pass None for `branch_df` if the branch equals the base, so the base is scanned only once.
    """
    sides = {BASE: base_df, BRANCH: branch_df, CURATED: curated_df}
    combined_df = union_with_source(
        {name: df for name, df in sides.items() if df is not None}, "_side"
    )
    source_by_side = {
        BASE: BASE,
        BRANCH: BASE if branch_df is None else BRANCH,
        CURATED: CURATED,
    }
    origin_expr = f"""
        CASE WHEN NOT _by_curated THEN '{BRANCH}' WHEN NOT _by_branch THEN '{CURATED}'
             WHEN _apart THEN '{CONFLICT}' ELSE '{BOTH}' END AS origin"""

    def classify_changes(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*quote_identifiers(base_df.columns))
            .agg(
                *[
                    count_if(col("_side") == source_by_side[side]).alias(f"_{side}")
                    for side in sides
                ]
            )
            .filter("_branch <> _base OR _curated <> _base")
            .groupBy(*quote_identifiers(key))
            .agg(
                expr("bool_or(_branch <> _base) AS _by_branch"),
                expr("bool_or(_curated <> _base) AS _by_curated"),
                expr("bool_or(_branch <> _curated) AS _apart"),
            )
            .selectExpr(*quote_identifiers(key), origin_expr)
        )

    # Map-side aggregation only helps hot keys. Other rows rarely repeat within a file, so it would
    # just spill. Repartitioning those rows by key first also avoids a second shuffle.
    hot_dfs = []
    if (hot_keys := find_hot_keys(combined_df, key)) is not None:
        hot_df, combined_df = split_by_keys(combined_df, key, hot_keys)
        hot_dfs.append(hot_df)
    return union_with_missing_columns(
        map(
            classify_changes,
            [combined_df.repartition(*quote_identifiers(key)), *hot_dfs],
        )
    )


def with_origin(
    df: DataFrame, changed_keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each key's `origin` from `find_changed_keys`, defaulting to 'base' for unchanged keys."""
    candidates_df, *unchanged_dfs = (
        [df]
        if is_small(changed_keys_df)
        else prefilter_by_keys(df, key, changed_keys_df)
    )
    joined_df = join_many_to_one(candidates_df, changed_keys_df, key, null_safe=True)
    return union_with_missing_columns([joined_df, *unchanged_dfs]).fillna(
        {"origin": BASE}
    )
