"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

import math
from dataclasses import dataclass

import numpy as np

from pulseloom.llm.columnar import offsets, segment_indices

TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    batch_rows: int = 16
    epochs: int = 3
    min_steps: int = 300

    def fit(
        self,
        row_sizes: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        n_classes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit on sparse rows of ``row_sizes`` entries. Return the features with nonzero weights, and those weights."""
        feature_ids = np.unique(features)
        row_offsets = offsets(row_sizes)
        z, grad_sq_sum = np.zeros((2, len(feature_ids), n_classes), np.float32)
        rng = np.random.default_rng(0)
        n_batches = math.ceil(len(row_sizes) / self.batch_rows)
        for _ in range(max(self.epochs, math.ceil(self.min_steps / n_batches))):
            for batch in np.array_split(rng.permutation(len(row_sizes)), n_batches):
                entry_indices = segment_indices(row_offsets[batch], row_sizes[batch])
                batch_features, column_indices = np.unique(
                    features[entry_indices], return_inverse=True
                )
                inputs = np.zeros((len(batch), len(batch_features)), np.float32)
                inputs[
                    np.repeat(np.arange(len(batch)), row_sizes[batch]), column_indices
                ] = values[entry_indices]
                active = np.searchsorted(feature_ids, batch_features)

                old_sq_sum = grad_sq_sum[active]
                weights = self._weights(z[active], old_sq_sum)
                errors = softmax(inputs @ weights)
                errors[np.arange(len(batch)), labels[batch]] -= 1
                gradient = inputs.T @ errors
                grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
                z[active] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        weights = self._weights(z, grad_sq_sum)
        is_nonzero = weights.any(axis=1)
        return feature_ids[is_nonzero], weights[is_nonzero].T

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss on held-out rows, or 1 if there are none.

    Labels are smoothed with one pseudo-observation to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_classes = logits.shape[1]
    targets = (np.eye(n_classes)[labels] * len(labels) + 1 / n_classes) / (
        len(labels) + 1
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
