"""Sparse logistic regression with a logit pairing penalty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starkeep.llm import ragged

_NUM_ITERATIONS = 600


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _SparseBinaryMatrix:
    """A sparse binary matrix, built from the non-zero column indices of each row."""

    def __init__(self, column_indices: pa.ChunkedArray, num_columns: int) -> None:
        self._columns = pc.list_flatten(column_indices).to_numpy().astype(np.int64)
        self._rows = ragged.segment_ids(
            ragged.bounds_from_lengths(pc.list_value_length(column_indices).to_numpy())
        )
        self._height = len(column_indices)
        self._width = num_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self._height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._width)


def fit_paired_logistic(
    examples: pa.Table,
    pairs: pa.Table,
    l2_penalty: np.ndarray,
    l1_penalty: float,
    pair_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights w and a bias that minimise

        log loss + sum(l1_penalty * w + l2_penalty * w**2 / 2) + pair_penalty * sum(d**2)

    where `l2_penalty` has one value per feature and d is the logit difference within a pair.
    `examples` has `label`, `held` (active features) and `copies` (sample weight). `pairs` has
    `lost` and `gained` (features removed and added between its two inputs) and `copies`. The solver
    is accelerated projected gradient descent, with per-weight step sizes from a curvature bound.
    """
    num_features = len(l2_penalty)
    features = _SparseBinaryMatrix(examples["held"], num_features)
    removed = _SparseBinaryMatrix(pairs["lost"], num_features)
    added = _SparseBinaryMatrix(pairs["gained"], num_features)
    labels = examples["label"].to_numpy()
    sample_weights = examples["copies"].to_numpy()
    pair_weights = 2 * pair_penalty * pairs["copies"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        residuals = sample_weights * (sigmoid(bias + features.times(weights)) - labels)
        pair_residuals = pair_weights * (removed.times(weights) - added.times(weights))
        pair_grad = removed.transposed_times(pair_residuals) - added.transposed_times(
            pair_residuals
        )
        weight_grad = (
            features.transposed_times(residuals)
            + pair_grad
            + l1_penalty
            + l2_penalty * weights
        )
        # An empty pseudo-example with label 0 determines the bias when there is no data.
        return np.append(weight_grad, residuals.sum() + sigmoid(bias))

    ones = np.ones(num_features)
    example_bounds = sample_weights * (features.times(ones) + 1) / 4
    pair_bounds = pair_weights * (removed.times(ones) + added.times(ones))
    pair_curvature = removed.transposed_times(pair_bounds) + added.transposed_times(
        pair_bounds
    )
    weight_curvature = (
        features.transposed_times(example_bounds) + pair_curvature + l2_penalty
    )
    curvature = np.append(weight_curvature, example_bounds.sum() + 1)

    params = lookahead = np.zeros(num_features + 1)
    for step in range(_NUM_ITERATIONS):
        next_params = lookahead - compute_gradient(lookahead) / curvature
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
