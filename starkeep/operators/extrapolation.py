"""Accelerate convergence with reduced rank extrapolation (Sidi, Comput. Math. Appl. 56, 2008).

Each iteration costs a Spark job. A weighted mean of the last few iterates, with weights chosen so
that their deltas cancel, is usually much closer to the limit than the latest iterate. Computing it
takes two aggregations and a linear system with one equation per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def extrapolate(df: DataFrame, iterate_cols: Sequence[str]) -> tuple[Column, float]:
    """Return the estimated limit of `iterate_cols` and the L1 norm of its residual.

    The estimate is never worse than the latest iterate, so convergence is preserved.
    """
    deltas = [
        f"({current} - {previous})" for previous, current in pairwise(iterate_cols)
    ]
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    upper_indices = np.triu_indices(len(deltas))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = _collect_sums(
        df, [f"{a} * {b}" for a, b in combinations_with_replacement(deltas, 2)]
    )
    last_iterate_weights = np.eye(len(deltas))[-1]
    candidates = [last_iterate_weights, _min_norm_weights(gram_matrix)]
    residuals = _collect_sums(
        df, [f"abs({_weighted_mean_sql(weights, deltas)})" for weights in candidates]
    )
    return expr(
        _weighted_mean_sql(candidates[np.argmin(residuals)], iterate_cols[1:])
    ), min(residuals)


def _min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 for the minimum-norm mean of vectors with this Gram matrix."""
    identity = np.eye(len(gram_matrix))
    base_weights = identity[-1]
    directions = identity[:-1] - identity[-1]
    normal_equations = (
        directions @ gram_matrix @ directions.T,
        -directions @ gram_matrix @ base_weights,
    )
    coefficients, *_ = np.linalg.lstsq(*normal_equations, rcond=None)
    return base_weights + coefficients @ directions


def _collect_sums(df: DataFrame, terms: Sequence[str]) -> list[float]:
    return list(df.selectExpr(*[f"zeroifnull(sum({term}))" for term in terms]).first())


def _weighted_mean_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{weight!r}d * {term}" for weight, term in zip(weights.tolist(), terms)
    )
