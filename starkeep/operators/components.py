"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starkeep.sources.scratch import materialize


def connected_components(edges: DataFrame, ordered_steps: int = 0) -> DataFrame:
    """Label each non-isolated `node` in edges (`a`, `b`) with a representative of its `component`.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
    This shrinks any graph by a constant factor on average, so even a chain of n nodes converges
    in about log n iterations, each on less data than the last.

    The first `ordered_steps` iterations use the lowest node ID instead. This barely shortens a
    sorted chain, but contracts a star of any size in one step if its centre has the lowest ID.
    """
    edges = _simplify_graph(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            _moves(edges, seed=None if len(mappings) < ordered_steps else len(mappings))
        )
        edges = _simplify_graph(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    while mappings:
        labels = materialize(
            _relabel_nodes(mappings.pop(), "component", labels), "components"
        )
    return labels


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    normalized_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized_edges.distinct(), "edges")


def _moves(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank_sql(column: str) -> str:
        return column if seed is None else f"xxhash64({seed}, {column})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_sql('a')} <= {rank_sql('b')}, a, b) AS offer",
    )
    representatives = candidates.groupBy("node").agg(
        expr(f"min_by(offer, {rank_sql('offer')}) AS component")
    )
    return materialize(representatives, "moves")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unlabelled nodes unchanged.

    The labels are materialized, so AQE can split partitions skewed by high-degree nodes.
    """
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)
