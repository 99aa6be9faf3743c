"""Group sets by their rarest elements so that every similar pair shares a group.

Implements the prefix and positional filters of Xiao, Wang, Lin and Yu (WWW 2008). With elements
sorted by ascending frequency, the overlap of two sets is bounded by each set's suffix length
(`reach`) from their first common element. A set joins an element's group only if this bound can
meet the similarity threshold with the group's smallest set. Pages that share only a template are
therefore grouped by it only if the template alone makes them similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, struct

from starkeep.sources.scratch import materialize


def group_by_rare_elements(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate groups (`leader`, `doc_id`, `size`) from `doc_id` and distinct `elements`.

    Any two sets with Jaccard similarity of at least `threshold_pct` percent share a group. Each
    group's leader is its smallest set, which is the most likely to match the others. A group has
    at least one id besides its leader. An id may have multiple sets.
    """
    prefixes = materialize(_extract_prefixes(sets, threshold_pct), "prefixes")
    smallest_sets = prefixes.groupBy("element").agg(
        F.min(struct("size", "doc_id")).alias("least")
    )
    can_match = (100 + threshold_pct) * col("reach") >= threshold_pct * (
        col("size") + col("least.size")
    )
    return (
        prefixes.join(materialize(smallest_sets, "smallest-sets"), "element")
        .filter(can_match & (col("doc_id") != col("least.doc_id")))
        .selectExpr(
            "least.doc_id AS leader", "inline(array(least, struct(size, doc_id)))"
        )
        .select("leader", "doc_id", "size")
        .distinct()
    )


def _extract_prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: every `element` that could be the first shared with a similar set."""
    entries = sets.selectExpr(
        "doc_id",
        "xxhash64(elements) AS version",
        "bigint(size(elements)) AS size",
        "elements",
    ).selectExpr("doc_id", "version", "size", "explode(elements) AS element")
    # Materialize the counts so adaptive query execution can split skewed elements in the join.
    shared_elements = materialize(
        entries.groupBy("element").count().filter("count > 1"), "shared-elements"
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "element"
    )
    suffix_length = dense_rank().over(frequency_window).cast("long")
    return (
        entries.join(shared_elements, "element")
        .select("element", "doc_id", "size", suffix_length.alias("reach"))
        .filter(100 * col("reach") >= threshold_pct * col("size"))
    )
