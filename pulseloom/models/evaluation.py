"""Evaluation of classifiers and ensembles against labelled sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import activity_name
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.labels import with_labels
from pulseloom.operators.predictions import VECTOR_WINDOW_MS

HOLD_OUT_EVERY = 5


def held_out(window_ms: int = VECTOR_WINDOW_MS) -> Column:
    """Return a predicate matching every fifth window. These are excluded from training and form the test set."""
    return F.expr(f"window_ms div {window_ms} % {HOLD_OUT_EVERY} = 0")


def confusion_matrix(latest_predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled predictions per sensor, true class and predicted class, with row and column proportions.

    On the diagonal, ``share_of_true`` is recall and ``share_of_predicted`` is precision.
    """
    predictions = latest_predictions.select(
        "user_id", "time_stamp", "sensor", "result_code"
    )
    share_template = "predictions / sum(predictions) OVER (PARTITION BY sensor, {})"
    return (
        with_labels(predictions, labels)
        .filter("true_activity IS NOT NULL")
        .groupBy(
            "sensor",
            "true_activity",
            activity_name("result_code").alias("predicted_activity"),
        )
        .agg(F.count("*").alias("predictions"))
        .repartition("sensor")
        .selectExpr(
            "*",
            f"{share_template.format('true_activity')} AS share_of_true",
            f"{share_template.format('predicted_activity')} AS share_of_predicted",
        )
    )


def accuracy(
    predictions_by_algorithm: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Compute per-user accuracy of each algorithm's predictions (``user_id``, ``time_stamp``, ``activity``)."""
    tagged_dfs = [
        df.select("user_id", "time_stamp", "activity", F.lit(name).alias("algorithm"))
        for name, df in predictions_by_algorithm.items()
    ]
    return (
        with_labels(merge_feeds(*tagged_dfs), labels)
        .groupBy("user_id", "algorithm")
        .agg(
            F.count("*").alias("verdicts"),
            F.count("true_activity").alias("labelled"),
            F.expr("count_if(activity = true_activity) AS correct"),
        )
        .filter("labelled > 0")
        .withColumn("accuracy", F.expr("correct / labelled"))
    )
