"""Reliability of the main classifiers, estimated from their agreement alone.

Uses the expectation-maximisation method of Dawid and Skene (1979). Rows with the same three
predictions are equivalent, so Spark aggregates any history into counts of at most 125 patterns in
one pass, and the iterations run on those on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from pulseloom.functions.activities import ACTIVITIES
from pulseloom.operators.predictions import MAIN_SENSORS

ITERATIONS = 10

_SCHEMA = "sensor string, true_activity string, answer string, prior double, probability double"


def estimate_reliability(fused: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Estimate the ``probability`` of each sensor's predictions given the true activity, and the class ``prior``.

    Only rows where at least two sensors produced their own prediction are used.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    eligible = fused.filter("NOT was_empty").dropna(thresh=2, subset=list(MAIN_SENSORS))
    patterns = sorted(eligible.groupBy(*MAIN_SENSORS).count().collect(), key=str)

    num_classes = len(ACTIVITIES)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    one_hot = np.array(
        [
            [pattern[sensor] == name for sensor in MAIN_SENSORS for name in ACTIVITIES]
            for pattern in patterns
        ],
        float,
    ).reshape(-1, len(MAIN_SENSORS), num_classes)
    posterior = one_hot.sum(axis=1)
    for _ in range(iterations):
        weight = counts[:, None] * posterior / posterior.sum(axis=1, keepdims=True)
        prior = (1 + weight.sum(axis=0)) / (num_classes + counts.sum())
        expected_counts = np.einsum("pc,psa->sca", weight, one_hot)
        probability = (1 + expected_counts) / (
            num_classes + expected_counts.sum(axis=2, keepdims=True)
        )
        posterior = prior * np.exp(
            np.einsum("psa,sca->pc", one_hot, np.log(probability))
        )

    rows = [
        (
            MAIN_SENSORS[sensor],
            ACTIVITIES[actual],
            ACTIVITIES[predicted],
            float(prior[actual]),
            float(value),
        )
        for (sensor, actual, predicted), value in np.ndenumerate(probability)
    ]
    return fused.sparkSession.createDataFrame(rows, _SCHEMA)
