"""Cluster pickup zones by their hourly demand profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, hour, lit

from starkeep.errors import StarkeepError
from starkeep.sources.scratch import materialize

_MAX_ITERATIONS = 1000
_SEEDS = range(1, 21)


def build_demand_profiles(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return the `trips` count and hourly distribution (`profile`) of zones meeting `min_trips`."""
    hourly_counts = (
        trips.filter("pickup_location_id IS NOT NULL AND pickup_date IS NOT NULL")
        .groupBy("pickup_location_id", hour("pickup_date").alias("hour"))
        .count()
    )
    return (
        hourly_counts.groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("trips"),
            expr("map_from_entries(collect_list(struct(hour, count))) AS counts"),
        )
        .filter(col("trips") >= min_trips)
        .selectExpr(
            "pickup_location_id",
            "trips",
            "transform(sequence(0, 23), hour -> nvl(counts[hour], 0) / trips) AS profile",
        )
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the profiles and return each zone's `cluster_no` and centroid `distance`.

    Clusters are numbered from 1, ordered by their smallest zone ID. Fewer than `num_clusters`
    are returned only if there are not enough distinct profiles.
    """
    profiles = build_demand_profiles(trips).sortWithinPartitions("pickup_location_id")
    profiles = materialize(profiles, "profiles")
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.drop("profile").selectExpr(
            "*", "1 AS cluster_no", "0d AS distance"
        )

    features = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        # A tolerance of 0 iterates until every centroid is exactly the mean of its assigned zones.
        model = KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS).fit(
            features
        )
        min_zone_ids = (
            model.transform(features).groupBy("prediction").min("pickup_location_id")
        )
        label_order = [
            label for label, _ in sorted(min_zone_ids.collect(), key=lambda row: row[1])
        ]
        if len(label_order) == num_clusters:
            return _assign_clusters(features, model, label_order)
    raise StarkeepError(
        f"No start of k-means led to {num_clusters} clusters that all have zones"
    )


def _assign_clusters(
    features: DataFrame, model: KMeansModel, label_order: list[int]
) -> DataFrame:
    centroids = ", ".join(
        f"array({', '.join(f'{share!r}d' for share in centroid.tolist())})"
        for centroid in model.clusterCenters()
    )
    squared_diffs = f"zip_with(profile, array({centroids})[prediction], (a, b) -> (a - b) * (a - b))"
    return model.transform(features).select(
        "pickup_location_id",
        "trips",
        array_position(lit(label_order), col("prediction"))
        .cast("int")
        .alias("cluster_no"),
        expr(
            f"sqrt(aggregate({squared_diffs}, 0d, (sum, gap) -> sum + gap)) AS distance"
        ),
    )
