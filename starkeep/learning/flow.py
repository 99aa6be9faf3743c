"""Estimate the stationary distribution of vehicles across zones using trip-weighted PageRank.

Teleporting restarts the random walk at a uniformly chosen zone. A zone's PageRank is therefore its
share of one walk's expected visits before teleporting, so no all-pairs teleport edges are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from starkeep.functions.columns import all_not_null, total
from starkeep.model import ZONE_COLUMNS
from starkeep.operators.extrapolation import extrapolate
from starkeep.operators.union import union_with_missing_columns
from starkeep.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 8


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's PageRank `score`, `departures` and `arrivals`.

    The walk follows a random outgoing trip with probability `damping`. Otherwise, or if there is
    none, it teleports to a random zone. The score is the zone's stationary probability. Trips are
    scanned once and aggregated into route counts. Iteration runs on those counts until another
    step would change the visit vector by less than `tolerance` in total.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The probability of following a trip must be from 0 to under 1"
        )
    route_counts = (
        trips.filter(all_not_null(ZONE_COLUMNS)).groupBy(*ZONE_COLUMNS).count()
    )
    routes = materialize(route_counts.toDF("zone", "next", "trips"), "routes")
    zones = materialize(_aggregate_zone_traffic(routes), "zones")
    visits = _compute_expected_visits(
        zones, materialize(_moves(routes, zones, damping), "moves"), tolerance
    )
    (total_visits,) = visits.agg(total("visits")).first()
    return zones.join(visits, "zone").select(
        col("zone").alias("location_id"),
        (col("visits") / total_visits).alias("score"),
        "departures",
        "arrivals",
    )


def _aggregate_zone_traffic(routes: DataFrame) -> DataFrame:
    """Count `departures`, `arrivals` and intra-zone trips (`inside`) for each zone in `routes`."""
    departures = routes.selectExpr(
        "zone", "trips AS departures", "if(zone = next, trips, 0) AS inside"
    )
    arrivals = routes.selectExpr("next AS zone", "trips AS arrivals")
    agg_exprs = [
        total(name).alias(name) for name in ("departures", "arrivals", "inside")
    ]
    return (
        union_with_missing_columns([departures, arrivals])
        .groupBy("zone")
        .agg(*agg_exprs)
    )


def _moves(routes: DataFrame, zones: DataFrame, damping: float) -> DataFrame:
    """Compute `zone` to `next` transition probabilities (`chance`). Every zone has a self-loop."""
    edges = routes.filter("zone <> next").union(zones.select("zone", "zone", "inside"))
    probability = damping * col("trips") / greatest("departures", lit(1))
    return edges.join(zones, "zone").select("zone", "next", probability.alias("chance"))


def _compute_expected_visits(
    zones: DataFrame, transitions: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the expected `visits` to each `zone` during a single random walk."""
    start_probability = 1 / max(zones.count(), 1)
    visits = zones.select("zone", lit(start_probability).alias("visits"))
    residual = float("inf")
    while residual >= tolerance:
        iterates = _run_power_iterations(visits, transitions, start_probability)
        estimate, residual = extrapolate(iterates, iterates.columns[1:])
        visits = iterates.select("zone", estimate.alias("visits"))
    return visits


def _run_power_iterations(
    visits: DataFrame, transitions: DataFrame, start_probability: float
) -> DataFrame:
    """Return each zone's current visit estimate, plus one column per power iteration.

    A zone's visits are its start probability plus contributions from incoming edges. Self-loops
    carry earlier columns forward, so each iteration reads the previous result only once.
    """
    iterates = visits.toDF("zone", "step_0")
    for step in range(1, _STEPS_PER_CHECKPOINT + 1):
        previous_columns = iterates.columns[1:]
        # Join fan-out is bounded: at most one edge per zone pair, regardless of trip volume.
        outgoing_edges = transitions.join(iterates, "zone")
        iterates = outgoing_edges.groupBy(col("next").alias("zone")).agg(
            *[
                expr(f"sum({name}) FILTER (WHERE zone = next) AS {name}")
                for name in previous_columns
            ],
            expr(
                f"{start_probability!r}d + sum({previous_columns[-1]} * chance) AS step_{step}"
            ),
        )
    return materialize(iterates, "steps")
