"""Full-batch multinomial logistic regression over hashed features.

Spark aggregates the loss and gradient over blocks of examples, and L-BFGS updates the parameters. The model is
equivalent to `LogisticRegression` without standardization. That implementation stores 12 bytes per feature of each
example and computes probabilities row by row, which is too slow for training on every token of a large corpus.
"""

from collections import deque
from collections.abc import Callable
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# L-BFGS history size and maximum number of line search trials per iteration.
_MEMORY, _TRIALS = 10, 20


class ExampleBlock(NamedTuple):
    """A batch of examples. Each has a column of indices in `features`, which may repeat, and a label in `classes`."""

    features: np.ndarray
    classes: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit(
    blocks: RDD, num_classes: int, num_features: int, iterations: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights (one row per class) and intercepts. Cache `blocks`, as every pass reads them all."""
    totals = blocks.map(
        lambda block: _compute_block_stats(block, num_classes, num_features)
    ).treeReduce(add)
    sums, sums_of_squares, class_counts = np.split(
        totals, [num_features, 2 * num_features]
    )
    num_examples = class_counts.sum()
    means = sums / num_examples
    stddevs = np.sqrt(
        np.maximum(sums_of_squares - sums * means, 0) / max(num_examples - 1, 1)
    )
    scales = np.divide(1, stddevs, out=np.zeros(num_features), where=stddevs > 0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the parameter vector to weights and intercepts in the original feature space.

        The optimizer works on centred and scaled features, so that rare features converge as fast as common ones.
        """
        weights = params[num_classes:].reshape(num_classes, num_features) * scales
        return weights, params[:num_classes] - (weights * means).sum(axis=1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercepts = unpack_params(params)
        broadcast_weights = blocks.context.broadcast((weights, intercepts))
        loss_and_grad = blocks.map(
            lambda block: _loss_and_gradient(block, *broadcast_weights.value)
        ).treeReduce(add)
        broadcast_weights.destroy()
        (loss,), intercept_grad, weight_grad = np.split(
            loss_and_grad, [1, 1 + num_classes]
        )
        weight_grad = (
            weight_grad.reshape(weights.shape)
            - np.outer(intercept_grad, means)
            + penalty * weights
        ) * scales
        return (loss + penalty / 2 * _dot(weights, weights)) / num_examples, np.append(
            intercept_grad, weight_grad
        ) / num_examples

    log_priors = np.log1p(class_counts)
    return unpack_params(
        _minimise_lbfgs(
            objective,
            np.append(
                log_priors - log_priors.mean(), np.zeros(num_classes * num_features)
            ),
            iterations,
        )
    )


def _compute_block_stats(
    block: ExampleBlock, num_classes: int, num_features: int
) -> np.ndarray:
    """Return the per-feature sums of counts, the sums of squared counts and the class counts as one flat array."""
    sorted_features = np.sort(block.features.T.astype(np.int32, order="C"))
    run_starts = np.flatnonzero(np.diff(sorted_features, prepend=-1))
    feature_ids = sorted_features.ravel()[run_starts]
    counts = np.diff(run_starts, append=sorted_features.size)
    moments = [
        np.bincount(feature_ids, counts**power, num_features) for power in (1, 2)
    ]
    return np.concatenate(
        [*moments, np.bincount(block.classes, minlength=num_classes)], dtype=np.float64
    )


def _loss_and_gradient(
    block: ExampleBlock, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Return the block's cross-entropy loss, intercept gradient and weight gradient as one flat array."""
    features = block.features.astype(np.intp)
    target_idx = (block.classes, np.arange(len(block.classes)))
    logits = (
        np.array(
            [class_weights.take(features).sum(axis=0) for class_weights in weights]
        )
        + intercepts[:, None]
    )
    logits -= logits.max(axis=0)
    errors = np.exp(logits)
    normalizers = errors.sum(axis=0)
    errors /= normalizers
    errors[target_idx] -= 1
    weight_grad = [
        np.bincount(features.ravel(), np.tile(error, len(features)), weights.shape[1])
        for error in errors
    ]
    return np.concatenate(
        [
            [(np.log(normalizers) - logits[target_idx]).sum()],
            errors.sum(axis=1),
            *weight_grad,
        ]
    )


def _minimise_lbfgs(
    objective: Objective, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise the objective with L-BFGS (Nocedal and Wright, Numerical Optimization, algorithms 7.4 and 7.5)."""
    (loss, gradient), history = objective(params), deque(maxlen=_MEMORY)
    for _ in range(iterations):
        if np.sqrt(_dot(gradient, gradient)) <= max(1e-6 * loss, 1e-8):
            break
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            direction *= curvature / _dot(grad_delta, grad_delta)
        else:
            direction /= np.sqrt(_dot(direction, direction))
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step

        trial = _wolfe_line_search(
            objective,
            params,
            direction,
            _LineSearchTrial(0, loss, _dot(gradient, direction), gradient),
        )
        if trial is None:
            if not history:
                break
            history.clear()
            continue
        step = trial.length * direction
        grad_delta = trial.gradient - gradient
        history.append((step, grad_delta, _dot(step, grad_delta)))
        params = params + step
        loss = trial.loss
        gradient = trial.gradient
    return params


def _wolfe_line_search(
    objective: Objective,
    params: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
) -> _LineSearchTrial | None:
    """Return a step along `direction` that satisfies the strong Wolfe conditions, or None if the search fails."""
    best, bound, step_length = start, None, 1.0
    for _ in range(_TRIALS):
        loss, gradient = objective(params + step_length * direction)
        trial = _LineSearchTrial(step_length, loss, _dot(gradient, direction), gradient)
        if loss > start.loss + 1e-4 * step_length * start.slope or loss >= best.loss:
            bound = trial
        elif abs(trial.slope) <= 0.9 * abs(start.slope):
            return trial
        else:
            if trial.slope * (bound.length - best.length if bound else 1) >= 0:
                bound = best
            best = trial
        step_length = (
            _interpolate_cubic(
                *sorted((best, bound), key=lambda endpoint: endpoint.length)
            )
            if bound
            else 1.5 * step_length
        )
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step length minimising the cubic through two trials, clipped to the middle 80% of the interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the inner product without BLAS, whose threads would compete with Spark tasks."""
    return (left * right).sum()
