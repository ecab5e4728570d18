"""Gradient descent for linear models over sparse binary features."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from burnish.llm.batches import RaggedArray

# Adam's decay rates for the first and second moment estimates of the gradient.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Weights:
    """The feature weights and bias of a linear model."""

    features: np.ndarray
    bias: float

    def scores(self, rows: RaggedArray) -> np.ndarray:
        """Return a score between 0 and 1 for each row of feature indices."""
        logits = np.full(len(rows), self.bias)
        non_empty_rows = np.flatnonzero(rows.lengths())
        logits[non_empty_rows] += np.add.reduceat(
            self.features.take(rows.values), rows.offsets[non_empty_rows]
        )
        return sigmoid(logits)


def minimize_with_adam(
    rows: RaggedArray,
    initial_weights: Weights,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
    l2: float,
    num_steps: int,
    learning_rate: float,
    lowest: float = -np.inf,
) -> Weights:
    """Minimise a loss with Adam. `loss_grad_fn` maps row scores to the loss gradient with respect to the logits."""
    # Cast the feature indices once; NumPy would otherwise upcast them on every step.
    rows = RaggedArray(rows.values.astype(np.intp), rows.offsets)
    params = np.append(initial_weights.features, initial_weights.bias)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        logit_grad = loss_grad_fn(Weights(params[:-1], params[-1]).scores(rows))
        weight_grad = (
            np.bincount(
                rows.values,
                logit_grad.repeat(rows.lengths()),
                len(initial_weights.features),
            )
            + l2 * params[:-1]
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETA2) * (gradient**2 - second_moment)
        params -= (
            learning_rate
            * first_moment
            / (1 - _ADAM_BETA1**step)
            / (np.sqrt(second_moment / (1 - _ADAM_BETA2**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], lowest)
    return Weights(params[:-1], float(params[-1]))
