"""Replay a sequence of batch merges against a table in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from starkeep.functions.columns import quote_identifiers, all_not_null, quote_identifier
from starkeep.operators.merge import INSERT, KEEP, UPDATE, MergeRule
from starkeep.operators.union import union_by_name


def replay_batches(
    target: DataFrame, batches: DataFrame, batch_count: int, rule: MergeRule
) -> DataFrame:
    """Return the full row version history that merging the batches sequentially would produce.

    `batches` has the target columns plus `batch_no`, from 1 to `batch_count`; each batch is
    deduplicated. Keys are independent, so this folds over each key's versions (at most one per
    batch) instead of joining the growing table once per batch.
    Matchable keys must be unique in `target`, which holds for any table built this way.

    Adds `batch_no` (0 for existing rows), `action`, and `replaced_in`: the batch that replaced the
    version, or null for rows in the final table.
    """
    key_cols = quote_identifiers(rule.key)
    value_cols = quote_identifiers(
        name for name in target.columns if name not in rule.key
    )
    can_match = lit(True) if rule.null_safe else all_not_null(rule.key)
    target = target.withColumn("batch_no", lit(0))

    versions_by_key = (
        union_by_name([target.filter(can_match), batches])
        .selectExpr(
            *key_cols, "batch_no", f"struct({', '.join(value_cols)}, batch_no) AS _row"
        )
        .groupBy(*key_cols)
        .agg(expr(f"array_compact(array({_max_per_batch_sql(batch_count)})) AS _sent"))
    )
    applied_versions = expr(f"""aggregate(
            slice(_sent, 2, {batch_count}), slice(_sent, 1, 1),
            (done, next) -> if({rule.changed("element_at(done, -1)", "next")},
                               array_append(done, next), done))""")
    versions = (
        versions_by_key.withColumn("_matches", can_match)
        .withColumn("_all", when(can_match, applied_versions).otherwise(col("_sent")))
        .selectExpr(*key_cols, "_matches", "_all", "posexplode(_all) AS (_place, _row)")
    )
    history = versions.selectExpr(
        *[
            (
                quote_identifier(name)
                if name in rule.key
                else f"_row.{quote_identifier(name)}"
            )
            for name in target.columns
        ],
        f"""CASE WHEN _row.batch_no = 0 THEN '{KEEP}'
                 WHEN _matches AND _place > 0 THEN '{UPDATE}'
                 ELSE '{INSERT}' END AS action""",
        "if(_matches, get(_all, _place + 1).batch_no, NULL) AS replaced_in",
    )
    return history.union(target.filter(~can_match).selectExpr("*", f"'{KEEP}'", "NULL"))


def _max_per_batch_sql(batch_count: int) -> str:
    return ", ".join(
        f"max(_row) FILTER (WHERE batch_no = {n})" for n in range(batch_count + 1)
    )
