"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector, and ``P(grade > j) = sigmoid(weights . x - thresholds[j])``. The thresholds
are parameterized as the first threshold and the log gaps between consecutive ones, which keeps them ordered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from farelake.llm.arrays import row_sums

# Typical second derivative of a row's loss with respect to its score once most rows fit well; it never exceeds 0.5.
_ROW_CURVATURE = 0.02

# Matrix products process about this many values at a time to avoid a temporary array as large as the matrix.
_BLOCK_VALUES = 1 << 16

# Prior standard deviation of the scale factor that calibration applies to all weights.
_SCALE_PRIOR_STD = 10.0


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. Row i is ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        sums = np.zeros(len(self.bounds) - 1)
        for row_slice, block in self.blocks():
            sums[row_slice] = row_sums(
                weights.take(block.columns) * block.values, block.bounds
            )
        return sums

    def transposed_times(self, factors: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transpose by a vector with one factor per row."""
        sums = np.zeros(num_columns)
        for row_slice, block in self.blocks():
            np.add.at(
                sums,
                block.columns,
                np.repeat(factors[row_slice], np.diff(block.bounds)) * block.values,
            )
        return sums

    def squared(self) -> SparseRows:
        """Return the element-wise square of the matrix."""
        return replace(self, values=np.square(self.values))

    def blocks(self) -> Iterator[tuple[slice, SparseRows]]:
        """Yield blocks of whole rows, each as a row slice and a zero-copy view of those rows."""
        block_starts = np.searchsorted(
            self.bounds, np.arange(0, self.bounds[-1], _BLOCK_VALUES)
        )
        for start, stop in pairwise(
            np.union1d(block_starts, [0, len(self.bounds) - 1])
        ):
            bounds = self.bounds[start : stop + 1]
            value_slice = slice(bounds[0], bounds[-1])
            yield slice(start, stop), SparseRows(
                self.columns[value_slice], self.values[value_slice], bounds - bounds[0]
            )


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model with the training ``grades`` in ascending order and a threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of every grade for each input row."""
        p_above = _sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        return -np.diff(p_above, prepend=1.0, append=0.0)


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, prior_stds: np.ndarray, steps: int
) -> OrdinalModel:
    """Fit the maximum a posteriori (MAP) model under a normal prior with a separate standard deviation per weight."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(len(prior_stds))
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)
    active = np.flatnonzero(prior_stds)
    num_thresholds = len(grades) - 1
    interior_counts = np.bincount(levels)[1:-1]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights[active] = params[num_thresholds:] * prior_stds[active]
        return (
            np.cumsum(np.append(params[0], np.exp(params[1:num_thresholds]))),
            weights,
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        gaps = np.exp(params[1:num_thresholds])
        # A grade's probability is a difference of two sigmoids. Writing it as three factors avoids cancellation to 0.
        loss = (
            np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above)
        ).sum() - _dot(interior_counts, np.log(-np.expm1(-gaps)))
        p_below = _sigmoid(logit_below)
        p_above = _sigmoid(logit_above)
        cutpoint_grad = np.bincount(levels, p_below, num_thresholds + 2) - np.bincount(
            levels + 1, p_above, num_thresholds + 2
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
        gap_grad[1:] = gaps * (gap_grad[1:] - interior_counts / np.expm1(gaps))
        weight_grad = (
            features.transposed_times(p_above - p_below, len(weights))[active]
            * prior_stds[active]
            + params[num_thresholds:]
        )
        return loss + _dot(
            params[num_thresholds:], params[num_thresholds:]
        ) / 2, np.append(gap_grad, weight_grad)

    # Common features have much higher curvature than rare ones, so apply diagonal preconditioning.
    squared_norms = (
        features.squared().transposed_times(np.ones(len(ratings)), len(weights))[active]
        * prior_stds[active] ** 2
    )
    scales = (
        1
        + _ROW_CURVATURE
        * np.append(np.full(num_thresholds, len(ratings)), squared_norms)
    ) ** -0.5

    def scaled_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        # A trial step may overflow a threshold gap; the line search then backtracks.
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            loss, grad = loss_and_grad(params * scales)
        return loss, grad * scales

    return OrdinalModel(
        grades,
        *unpack(scales * _minimize(scaled_loss_and_grad, np.zeros(len(scales)), steps)),
    )


def calibrate(
    model: OrdinalModel,
    features: SparseRows,
    ratings: np.ndarray,
    prior_stds: np.ndarray,
) -> OrdinalModel:
    """Refit the weight scale and thresholds on approximate leave-one-out scores of the training rows.

    Training overfits each row's rare features, pushing its score well inside its own grade, especially for minority
    grades. Unseen rows do not benefit, so the original thresholds misclassify too many of them as an adjacent grade.
    The model is returned unchanged if its leave-one-out scores do not increase with the grades.
    """
    if len(model.grades) < 2:
        return model
    scores = approximate_loo_scores(model, features, ratings, prior_stds)
    score_matrix = SparseRows(
        np.zeros(len(scores), np.intp), scores, np.arange(len(scores) + 1)
    )
    refitted = fit_ordinal(
        score_matrix, ratings, np.array([_SCALE_PRIOR_STD]), steps=100
    )
    (scale,) = refitted.weights
    return replace(refitted, weights=scale * model.weights) if scale > 0 else model


def approximate_loo_scores(
    model: OrdinalModel,
    features: SparseRows,
    ratings: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Approximate each training row's leave-one-out score using one Newton step with a diagonal Hessian.

    See Rahnama Rad and Maleki, "A Scalable Estimate of the Out-of-Sample Prediction Error via Approximate
    Leave-One-Out Cross-Validation" (2020).
    """
    levels = np.searchsorted(model.grades, ratings)
    scores = features.times(model.weights)
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    squared_features = features.squared()
    p_below = _sigmoid(cutpoints[levels] - scores)
    p_above = _sigmoid(scores - cutpoints[levels + 1])
    curvatures = p_below * (1 - p_below) + p_above * (1 - p_above)
    hessian_diag = squared_features.transposed_times(curvatures, len(prior_stds))
    for row_slice, block in squared_features.blocks():
        variances = prior_stds[block.columns] ** 2
        loo_hessian = (
            hessian_diag[block.columns]
            - np.repeat(curvatures[row_slice], np.diff(block.bounds)) * block.values
        )
        leverages = row_sums(
            block.values * variances / (1 + variances * loo_hessian), block.bounds
        )
        scores[row_slice] += (p_above[row_slice] - p_below[row_slice]) * leverages
    return scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute an inner product whose result, unlike with BLAS, does not depend on the thread count."""
    return (a * b).sum()


def _minimize(loss_and_grad: Callable, params: np.ndarray, steps: int) -> np.ndarray:
    """Minimize with L-BFGS and a backtracking line search, stopping early once the improvement is negligible."""
    history = deque(maxlen=10)
    loss, grad = loss_and_grad(params)
    for _ in range(steps):
        param_delta = -_newton_step(grad, history)
        while not (trial := loss_and_grad(params + param_delta))[
            0
        ] <= loss + 1e-4 * _dot(grad, param_delta):
            param_delta /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - grad
        params, (loss, grad) = params + param_delta, trial
        if improvement <= 1e-6 * loss:
            break
        if _dot(param_delta, grad_delta) > 0:
            history.append((param_delta, grad_delta))
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(_dot(grad, grad) ** 0.5, 1.0)
    step, alphas = grad.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (
            alpha - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
        ) * param_delta
    return step
