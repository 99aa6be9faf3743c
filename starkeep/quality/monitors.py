"""Monitor feed deliveries for late arrivals, volume anomalies and amount drift.

Every function takes the union of all feeds' trips, with a `feed` column identifying the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    sequence,
    sort_array,
    unix_date,
)

from starkeep.functions.clock import day_of, truncate_to_month

# Buckets for the ingestion lag between a trip's dropoff time and its load time.
_LAG_CLASSES = {
    "unknown_lag": "lag IS NULL",
    "early": "lag < INTERVAL 0 DAYS",
    "on_time": "lag >= INTERVAL 0 DAYS AND lag < INTERVAL 1 DAY",
    "late": "lag >= INTERVAL 1 DAY AND lag < INTERVAL 7 DAYS",
    "very_late": "lag >= INTERVAL 7 DAYS",
}

# Amount histogram bins: null, negative, twenty of width 5 starting at 0, and 100 or more.
_BIN_COUNT = 23
_AMOUNT_BIN = """
    CASE WHEN total_amount IS NULL THEN 0
         WHEN total_amount < 0 THEN 1
         ELSE 2 + least(int(total_amount) DIV 5, 20) END AS bin"""


def count_late_arrivals(trips: DataFrame) -> DataFrame:
    """Count the rows in each lag bucket and the distinct pickup days, per feed and load day."""
    per_pickup_day = (
        trips.withColumn("lag", col("loaded_at") - col("dropoff_date"))
        .groupBy(
            "feed",
            day_of("loaded_at").alias("load_day"),
            day_of("pickup_date").alias("day"),
        )
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _LAG_CLASSES.items()
            ]
        )
    )
    return per_pickup_day.groupBy("feed", "load_day").agg(
        *[F.sum(name).alias(name) for name in _LAG_CLASSES],
        count("day").alias("pickup_days"),
    )


def compute_volume_alerts(trips: DataFrame) -> DataFrame:
    """Compare each feed's daily row count with that weekday's median over the previous four weeks.

    `alert` is 'low' below half of the baseline and 'high' above twice the baseline. Days with
    no rows are included, since a feed outage is the most important failure to detect.
    """
    # The window runs over daily aggregates, so partition size scales with days rather than trips.
    feed_window = Window.partitionBy("feed").orderBy("load_day")
    fill_until = coalesce(lead("load_day").over(feed_window) - 1, "load_day")
    daily_counts = (
        trips.filter("loaded_at IS NOT NULL")
        .groupBy("feed", day_of("loaded_at").alias("load_day"))
        .count()
        .withColumn("until", fill_until)
        .withColumn("day", explode(sequence(unix_date("load_day"), unix_date("until"))))
        .selectExpr(
            "feed",
            "date_from_unix_date(day) AS load_day",
            "if(day = unix_date(load_day), count, 0) AS row_count",
        )
    )
    prior_counts = array(
        *[lag("row_count", 7 * week).over(feed_window) for week in (1, 2, 3, 4)]
    )
    return (
        daily_counts.withColumn("weeks", sort_array(prior_counts))
        .withColumn(
            "baseline", expr("if(weeks[0] IS NULL, NULL, (weeks[1] + weeks[2]) / 2)")
        )
        .selectExpr(
            *daily_counts.columns,
            "baseline",
            """CASE WHEN row_count < baseline / 2 THEN 'low'
                    WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END AS alert""",
        )
    )


def compute_amount_drift(trips: DataFrame, baseline_trips: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of amounts per feed and load month.

    `baseline_trips` provides the reference distribution. Add-one smoothing gives empty bins a
    nonzero proportion.
    """
    group_cols = ["feed", "load_month"]
    monthly_trips = trips.withColumn("load_month", truncate_to_month("loaded_at"))
    feed_counts = monthly_trips.groupBy(*group_cols, expr(_AMOUNT_BIN)).count()
    baseline_counts = baseline_trips.groupBy(expr(_AMOUNT_BIN)).agg(
        count("*").alias("stored")
    )
    smoothed_counts = (
        feed_counts.groupBy(*group_cols)
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .withColumn("bin", expr(f"explode(sequence(0L, {_BIN_COUNT - 1}L))"))
        .join(broadcast(baseline_counts), "bin", "left")
        .selectExpr(
            *group_cols,
            "nvl(counts[bin], 0) + 1 AS sent",
            "nvl(stored, 0) + 1 AS stored",
        )
    )
    month_window = Window.partitionBy(*group_cols)
    proportions = smoothed_counts.withColumns(
        {
            "p": col("sent") / F.sum("sent").over(month_window),
            "q": col("stored") / F.sum("stored").over(month_window),
        }
    )
    return proportions.groupBy(*group_cols).agg(
        expr("sum(sent - 1) AS row_count"), expr("sum((p - q) * ln(p / q)) AS drift")
    )
