"""Conditional upsert: update changed rows, insert new rows and keep the rest.

By default, nulls follow SQL MERGE semantics. A key containing a null never matches, so its row is
inserted on every run, and a compared column counts as changed only if both values are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from starkeep.errors import AmbiguousMerge
from starkeep.functions.columns import quote_identifiers, quote_identifier
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import join_many_to_one, join_on, split_by_keys
from starkeep.operators.sizing import is_small_relative_to, materialize_if_expensive
from starkeep.operators.skew import find_hot_keys
from starkeep.operators.union import validate_schema, union_with_missing_columns
from starkeep.parallel import run_concurrently

# Merge actions: the row is inserted, updated, matched but unchanged, or absent from the source.
INSERT = "insert"
UPDATE = "update"
NOOP = "noop"
KEEP = "keep"

# Change types for the before and after images of an update in a change feed.
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"

_IS_INSERT_OR_UPDATE = f"_action IN ('{INSERT}', '{UPDATE}')"


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows are matched against target rows.

    key: the merge key columns. Put a selective column first to speed up sort comparisons.
    compared: the change detection columns. If any differs, the whole target row is replaced.
    dedupe: keep only the greatest source row per key, ordered by the target's non-key columns.
        If disabled, a duplicate source key that matches a target row fails the merge.
    null_safe: use null-safe comparisons for the key and the compared columns.
    """

    key: tuple[str, ...]
    compared: tuple[str, ...]
    dedupe: bool = False
    null_safe: bool = False

    def __post_init__(self) -> None:
        if not self.key or not self.compared or set(self.key) & set(self.compared):
            raise ValueError(
                "A merge needs key columns and, apart from them, compared columns"
            )

    def changed(self, old: str, new: str) -> str:
        """Return a SQL predicate for whether structs `old` and `new` differ in a compared column."""
        inequality_op = "IS DISTINCT FROM" if self.null_safe else "<>"
        return " OR ".join(
            f"{old}.{c} {inequality_op} {new}.{c}"
            for c in quote_identifiers(self.compared)
        )


def match_rows(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Full outer join the target and source on the merge key, and assign each row an action.

    Returns the key, the non-key columns as structs `_old` and `_new`, and `_action`.
    Raises `AmbiguousMerge` if deduplication is off and multiple source rows match a target row.

    No row is shuffled twice, because the join reuses the ordering from deduplication. Spark can
    neither split nor broadcast a full outer join, so two sets of rows bypass it without a shuffle:
    rows with hot keys, and target rows whose keys are absent from a small source.
    """
    validate_schema(source.schema, target.schema, "The feed")
    source = source.selectExpr(*quote_identifiers(target.columns))
    key = rule.key
    null_safe = rule.null_safe
    bypassed = []
    is_small_source = is_small_relative_to(source, target)

    def prepare_target(df: DataFrame) -> DataFrame:
        return _prepare_join_side(df, "_old", rule)

    def prepare_source(df: DataFrame) -> DataFrame:
        return _prepare_join_side(
            deduplicate_by_key(df, key) if rule.dedupe else df, "_new", rule
        )

    def find_source_hot_keys() -> DataFrame | None:
        return None if rule.dedupe else find_hot_keys(source, key)

    target_hot_keys, source_hot_keys, _ = run_concurrently(
        target.sparkSession,
        lambda: find_hot_keys(target, key),
        find_source_hot_keys,
        lambda: _validate_unambiguous_merge(target, source, rule),
    )
    if source_hot_keys is not None:
        # The ambiguity check passed, so these duplicate keys have no match in the target.
        unmatched_source, source = split_by_keys(source, key, source_hot_keys)
        bypassed.append(prepare_source(unmatched_source))
    if target_hot_keys is not None:
        # Each hot key matches at most one source row, so the matches are safe to broadcast.
        hot_target, target = split_by_keys(target, key, target_hot_keys)
        matched_source, source = split_by_keys(source, key, target_hot_keys, null_safe)
        bypassed.append(
            join_on(
                prepare_target(hot_target),
                broadcast(prepare_source(matched_source)),
                key,
                "left",
                null_safe,
            )
        )
    if is_small_source:
        target, unmatched_target = split_by_keys(target, key, source, null_safe)
        bypassed.append(prepare_target(unmatched_target))
    joined = join_on(
        prepare_target(target), prepare_source(source), key, "full", null_safe
    )
    return _with_action(
        union_with_missing_columns([joined, *bypassed]), target.columns, rule
    )


def classify_changes(
    target: DataFrame, source: DataFrame, rule: MergeRule, action_col: str = "action"
) -> DataFrame:
    """Return the merged rows, with each row's merge action in `action_col`."""
    pairs = match_rows(target, source, rule)
    return pairs.selectExpr(
        *_merged_column_exprs(target.columns, rule),
        f"_action AS {quote_identifier(action_col)}",
    )


def upsert(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of merging `source` into `target`."""
    return match_rows(target, source, rule).selectExpr(
        *_merged_column_exprs(target.columns, rule)
    )


def build_change_feed(
    target: DataFrame, source: DataFrame, rule: MergeRule, before_images: bool = True
) -> DataFrame:
    """Return the merge's changes with a `change_type` column: one row per insert, two per update.

    Without `before_images`, only the key and compared columns are read from the target.
    """
    change_types = {"_new": f"if(_action = '{INSERT}', '{INSERT}', '{UPDATE_AFTER}')"}
    if before_images:
        change_types["_old"] = f"if(_action = '{UPDATE}', '{UPDATE_BEFORE}', NULL)"
    images = [
        f"struct({side} AS _image, {type_expr} AS _type)"
        for side, type_expr in change_types.items()
    ]
    select_exprs = [
        quote_identifier(c) if c in rule.key else f"_image.{quote_identifier(c)}"
        for c in target.columns
    ]
    return (
        match_rows(target, source, rule)
        .filter(_IS_INSERT_OR_UPDATE)
        .selectExpr(*quote_identifiers(rule.key), f"inline(array({', '.join(images)}))")
        .filter("_type IS NOT NULL")
        .selectExpr(*select_exprs, "_type AS change_type")
    )


def apply_updates(target: DataFrame, updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Apply `updates`, which must be unique by key, to the target without inserting rows.

    If the updates are small, as they are in most refreshes, the target is not shuffled.
    """
    old = _prepare_join_side(target, "_old", rule)
    new = _prepare_join_side(updates, "_new", rule)
    joined = join_many_to_one(old, new, rule.key, "left", rule.null_safe)
    return _with_action(joined, target.columns, rule).selectExpr(
        *_merged_column_exprs(target.columns, rule)
    )


def _validate_unambiguous_merge(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> None:
    """Raise `AmbiguousMerge` if deduplication is off and a duplicate source key matches the target.

    Feeds have few duplicate keys, if any, so this rarely needs to shuffle the target keys.
    """
    if rule.dedupe:
        return
    key_cols = quote_identifiers(rule.key)
    key_counts = source.groupBy(*key_cols).agg(count("*").alias("_copies"))
    duplicate_keys = materialize_if_expensive(
        key_counts.filter("_copies > 1"), "repeated-keys"
    )
    conflicts = join_on(
        target.selectExpr(*key_cols), duplicate_keys, rule.key, "inner", rule.null_safe
    )
    if conflict := conflicts.first():
        formatted_key = ", ".join(f"{name}={conflict[name]!r}" for name in rule.key)
        raise AmbiguousMerge(
            f"{conflict['_copies']} feed rows match the stored key {formatted_key}"
        )


def _prepare_join_side(df: DataFrame, side: str, rule: MergeRule) -> DataFrame:
    """Select the key, the non-key columns prefixed with `side`, and a presence flag.

    Columns stay flat until after the shuffle so that unused ones can be pruned from the scans.
    """
    value_exprs = [
        f"{quote_identifier(c)} AS {quote_identifier(f'{side}_{c}')}"
        for c in df.columns
        if c not in rule.key
    ]
    return df.selectExpr(
        *quote_identifiers(rule.key), *value_exprs, f"true AS _has{side}"
    )


def _with_action(
    joined: DataFrame, columns: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Project the joined rows to the key, the structs `_old` and `_new`, and `_action`."""

    def struct_sql(side: str) -> str:
        fields = [
            f"{quote_identifier(f'{side}_{c}')} AS {quote_identifier(c)}"
            for c in columns
            if c not in rule.key
        ]
        return f"struct({', '.join(fields)}) AS {side}"

    key_cols = quote_identifiers(rule.key)
    action_expr = f"""
        CASE WHEN _has_old IS NULL THEN '{INSERT}'
             WHEN _has_new IS NULL THEN '{KEEP}'
             WHEN {rule.changed("_old", "_new")} THEN '{UPDATE}'
             ELSE '{NOOP}' END AS _action"""
    pairs = joined.selectExpr(
        *key_cols, struct_sql("_old"), struct_sql("_new"), "_has_old", "_has_new"
    )
    return pairs.selectExpr(*key_cols, "_old", "_new", action_expr)


def _merged_column_exprs(columns: Sequence[str], rule: MergeRule) -> list[str]:
    """Return expressions for `columns`, using `_new` for inserts and updates, otherwise `_old`."""

    def merged_value_sql(name: str) -> str:
        return f"if({_IS_INSERT_OR_UPDATE}, _new.{name}, _old.{name}) AS {name}"

    return [
        quote_identifier(c) if c in rule.key else merged_value_sql(quote_identifier(c))
        for c in columns
    ]
