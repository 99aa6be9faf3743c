"""Cluster intervals with similar start and end times, without pairwise comparisons.

Each interval is a 2D point (start, end). On a grid with a cell width equal to the tolerance, all
points in a cell are linked, and a cell can only be linked to its eight neighbours. The cost
therefore stays linear even if a third of all points fall within the same few seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from starkeep.functions.clock import MICROS_PER_SECOND, epoch_micros
from starkeep.functions.columns import all_not_null
from starkeep.operators.components import connected_components
from starkeep.operators.joins import SALT_COLUMN, join_many_to_one, with_salt
from starkeep.operators.skew import SALT_BUCKETS_COLUMN, find_hot_keys
from starkeep.sources.scratch import materialize

# Width, in cells, of the square tiles used to filter out isolated points.
_CELLS_PER_TILE = 720

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def find_proximity_groups(
    df: DataFrame,
    match_cols: Sequence[str],
    start_col: str,
    end_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Return the distinct, non-null (`match_cols`, `start_col`, `end_col`) rows that have a link.

    Two rows are linked if they agree on `match_cols` and both timestamps are within the tolerance,
    inclusive. Each group is a connected component of these links. Adds `group_start` and
    `group_end`, the timestamps of the group's earliest member, and `group_size`.
    """
    if tolerance_seconds <= 0:
        raise ValueError("The tolerance must be positive")
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    key = [*match_cols, start_col, end_col]
    points = _find_candidate_runs(
        df.select(*key).filter(all_not_null(key)),
        match_cols,
        start_col,
        end_col,
        tolerance_micros,
    )
    cells = points.withColumns(
        {
            "_cell_x": _floor_to_multiple("_x", tolerance_micros),
            "_cell_y": _floor_to_multiple("_y", tolerance_micros),
        }
    )
    edges = _build_intra_cell_edges(cells, match_cols).union(
        _build_inter_cell_edges(cells, match_cols, tolerance_micros)
    )

    labels = connected_components(edges).toDF("_run", "_group")
    members = join_many_to_one(points, labels, ["_run"]).select(
        *key, coalesce("_group", "_run").alias("_group")
    )
    members = materialize(members, "members")
    groups = (
        members.groupBy("_group")
        .agg(
            F.min(struct(start_col, end_col)).alias("first"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
        .select("_group", "first.*", "group_size")
        .toDF("_group", "group_start", "group_end", "group_size")
    )
    return join_many_to_one(members, groups, ["_group"], "inner").drop("_group")


def _floor_to_multiple(column: str, width: int) -> Column:
    return col(column) - pmod(column, lit(width))


def _find_candidate_runs(
    df: DataFrame,
    match_cols: Sequence[str],
    start_col: str,
    end_col: str,
    tolerance_micros: int,
) -> DataFrame:
    """Return the distinct points (`_x`, `_y`) that may have a link, each with a `_run` ID.

    A single sort filters out clearly isolated points, which are the vast majority, and assigns
    consecutive linked points to the same run. A typical chain of retries becomes a single run,
    leaving little work for the exact matching steps.
    """
    tile_width = tolerance_micros * _CELLS_PER_TILE
    tile_key = ["_tile_x", "_tile_y", *match_cols]

    def with_coordinates(intervals: DataFrame) -> DataFrame:
        return intervals.withColumns(
            {"_x": epoch_micros(start_col), "_y": epoch_micros(end_col)}
        ).withColumns(
            {
                "_tile_x": _floor_to_multiple("_x", tile_width),
                "_tile_y": _floor_to_multiple("_y", tile_width),
            }
        )

    points = with_salt(
        with_coordinates(df.distinct()),
        tile_key,
        find_hot_keys(with_coordinates(df), tile_key),
    )
    tile_window = Window.partitionBy(*tile_key, SALT_COLUMN).orderBy("_x", "_y")

    def is_within_tolerance(axis: str, offset: int) -> Column:
        return (
            F.abs(lag(axis, offset).over(tile_window) - col(axis)) <= tolerance_micros
        )

    def is_near_boundary(axis: str) -> Column:
        return ~pmod(axis, lit(tile_width)).between(
            tolerance_micros, tile_width - tolerance_micros - 1
        )

    may_link_across_partitions = (
        is_near_boundary("_x")
        | is_near_boundary("_y")
        | col(SALT_BUCKETS_COLUMN).isNotNull()
    )
    is_run_start = ~(
        is_within_tolerance("_x", 1) & is_within_tolerance("_y", 1)
    ).eqNullSafe(True)
    running_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        points.withColumns(
            {
                "_keep": is_within_tolerance("_x", 1)
                | is_within_tolerance("_x", -1)
                | may_link_across_partitions,
                "_opens": is_run_start,
            }
        )
        .filter("_keep")
        .withColumn("_id", when(col("_opens"), monotonically_increasing_id()))
        .withColumn("_run", last("_id", ignorenulls=True).over(running_window))
        .select(*df.columns, "_x", "_y", "_run")
    )
    return materialize(runs, "runs")


def _build_intra_cell_edges(cells: DataFrame, match_cols: Sequence[str]) -> DataFrame:
    """Build an edge from every run in a cell to that cell's lowest run ID."""
    cell_key = ["_cell_x", "_cell_y", *match_cols]
    run_bounds = cells.groupBy(*cell_key).agg(
        F.min("_run").alias("b"), F.max("_run").alias("last")
    )
    linked = join_many_to_one(cells, run_bounds.filter("b < last"), cell_key, "inner")
    return linked.selectExpr("_run AS a", "b")


def _build_inter_cell_edges(
    cells: DataFrame, match_cols: Sequence[str], tolerance_micros: int
) -> DataFrame:
    """Build one edge for each pair of adjacent cells that contains a linked pair of points.

    Each point is expressed as an offset (u, v) from its own cell's corner, oriented from cell a to
    cell b. Two points are within the tolerance if and only if b's u and v are no greater than a's,
    so a running minimum ordered by u checks all pairs at once.
    """
    side_structs = ", ".join(
        f"""named_struct(
            'x', _cell_x - {dx * tolerance_micros * is_b}, 'y', _cell_y - {dy * tolerance_micros * is_b},
            'direction', {direction}, 'is_b', {is_b},
            'u', {dx} * (_x - _cell_x), 'v', {dy} * (_y - _cell_y))"""
        for direction, (dx, dy) in enumerate(_NEIGHBOUR_OFFSETS)
        for is_b in (False, True)
    )
    cell_pair_key = ["x", "y", "direction", *match_cols]
    # Pre-aggregating by u bounds the window size by the cell width, not by the number of points.
    running_window = Window.partitionBy(*cell_pair_key).orderBy("u")
    return (
        cells.select(*match_cols, "_run", expr(f"inline(array({side_structs}))"))
        .groupBy(*cell_pair_key, "u")
        .agg(
            expr("max(v) FILTER (WHERE NOT is_b) AS a_v"),
            expr("min(v) FILTER (WHERE is_b) AS b_v"),
            expr("min(_run) FILTER (WHERE NOT is_b) AS a"),
            expr("min(_run) FILTER (WHERE is_b) AS b"),
        )
        .withColumn("linked", F.min("b_v").over(running_window) <= col("a_v"))
        .groupBy(*cell_pair_key)
        .agg(
            F.min("a").alias("a"),
            F.min("b").alias("b"),
            bool_or("linked").alias("linked"),
        )
        .filter("linked")
        .select("a", "b")
    )
