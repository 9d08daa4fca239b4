"""Training one small random forest per user.

Spark aggregates each user's history into counts of at most 4 * 5**7 distinct examples, then trains
the forests in parallel tasks. One MLlib fit per user would process the users sequentially.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulseloom import schemas
from pulseloom.execution import repartition_across_cores
from pulseloom.functions.activities import ACTIVITIES, activity_code
from pulseloom.models.forest import SLOT_COUNT, VALUE_COUNT, filled_slots
from pulseloom.operators.predictions import VECTOR_SLOTS


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Training is deterministic for a given seed and input."""

    trees: int = 15
    max_depth: int = 6
    slots_per_split: int = 3
    seed: int = 7


def fit_user_forests(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a forest on each user's vectors to predict ``true_activity``, and return the nodes."""

    def fit_forest(pdf: pd.DataFrame) -> pd.DataFrame:
        user_id = pdf["user_id"].iloc[0]
        data = pdf[[*VECTOR_SLOTS, "label", "count"]].to_numpy(np.int64)
        data = data[np.lexsort(data.T)]
        rng = np.random.default_rng([settings.seed, zlib.crc32(user_id.encode())])
        levels = _grow_levels(
            data[:, :SLOT_COUNT], data[:, -2], data[:, -1], settings, rng
        )
        tree_no, node_no, is_split, slot, threshold, class_code = map(
            np.concatenate, zip(*levels)
        )
        return pd.DataFrame(
            {
                "user_id": user_id,
                "tree_no": tree_no,
                "node_no": node_no,
                "slot": pd.arrays.IntegerArray(slot, ~is_split),
                "threshold": np.where(is_split, threshold + 0.5, np.nan),
                "class_code": pd.arrays.IntegerArray(class_code, is_split),
            }
        )

    label = activity_code("true_activity").alias("label")
    counts = vectors.groupBy("user_id", *filled_slots(), label).count()
    return (
        repartition_across_cores(counts, "user_id")
        .groupBy("user_id")
        .applyInPandas(fit_forest, schemas.FOREST_NODES)
    )


def _grow_levels(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Grow all trees level by level, each on its own bootstrap sample of the weighted examples."""
    bootstrap_counts = rng.multinomial(
        counts.sum(), counts / counts.sum(), settings.trees
    )
    tree, example = bootstrap_counts.nonzero()
    node = np.ones_like(tree)
    for depth in range(settings.max_depth + 1):
        node_keys, node_index = np.unique(
            node * settings.trees + tree, return_inverse=True
        )
        histogram = np.zeros((len(node_keys), SLOT_COUNT, VALUE_COUNT, len(ACTIVITIES)))
        bin_indices = (
            node_index[:, None],
            np.arange(SLOT_COUNT),
            features[example],
            labels[example, None],
        )
        np.add.at(histogram, bin_indices, bootstrap_counts[tree, example, None])
        is_split, slot, threshold = _best_splits(
            histogram, settings.slots_per_split, rng
        )
        is_split &= depth < settings.max_depth
        majority_class = histogram[:, 0].sum(axis=1).argmax(axis=1)
        yield node_keys % settings.trees, node_keys // settings.trees, is_split, slot, threshold, majority_class
        if not is_split.any():
            return
        node = 2 * node + (features[example, slot[node_index]] > threshold[node_index])
        tree, example, node = (
            column[is_split[node_index]] for column in (tree, example, node)
        )


def _best_splits(
    histogram: np.ndarray, slots_per_split: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether to split each node, and the slot and threshold with the best Gini gain among sampled slots."""

    def weighted_purity(weights: np.ndarray) -> np.ndarray:
        return (weights**2).sum(axis=-1) / np.maximum(weights.sum(axis=-1), 1)

    cumulative = histogram.cumsum(axis=2)
    left = cumulative[:, :, :-1]
    total = cumulative[:, :, -1:]
    gain = (weighted_purity(left) + weighted_purity(total - left)) / weighted_purity(
        total
    ) - 1
    has_gain = gain.max(axis=2) > 1e-9
    random_keys = np.where(has_gain, rng.random(has_gain.shape), np.inf)
    is_sampled = random_keys.argsort(axis=1).argsort(axis=1) < slots_per_split
    best_index = (
        np.where(is_sampled[:, :, None], gain, -1).reshape(len(gain), -1).argmax(axis=1)
    )
    return has_gain.any(axis=1), *np.divmod(best_index, VALUE_COUNT - 1)
