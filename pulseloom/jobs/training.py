"""Training jobs. Each saves its models and produces its results from the saved copy, to match production."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize, run_concurrently
from pulseloom.models import bayes_training
from pulseloom.models.evaluation import held_out
from pulseloom.models.fleet_forest import PARTITIONS, apply_forest, train_forest
from pulseloom.models.forest import ForestScorer, filled_slots
from pulseloom.models.forest_training import ForestSettings, fit_user_forests
from pulseloom.models.motion import motion_windows, to_prediction_messages
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.labels import with_labels
from pulseloom.operators.predictions import MAIN_SENSORS
from pulseloom.sinks.tables import Output

_TRAINING_FILTER = "true_activity IS NOT NULL AND NOT held_out"
_PREDICTION_COLUMNS = ("user_id", "window_ms", "true_activity", "held_out", "activity")


def train_bayes(
    features: DataFrame, labels: DataFrame, models: str, alpha: float = 1.0
) -> DataFrame:
    """Fit per-user naive Bayes models, save them to the ensemble's model directory and return them."""
    fitted = bayes_training.fit(bayes_training.training_rows(features, labels), alpha)
    return Output(models).write_table("bayes_models.parquet", fitted)


def train_user_forests(
    vectors: DataFrame,
    labels: DataFrame,
    models: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest per user, save it to the model directory and score those users' labelled vectors."""
    labelled = materialize(
        _labelled_vectors(vectors, labels).filter("true_activity IS NOT NULL")
    )
    forests = fit_user_forests(labelled.filter(_TRAINING_FILTER), settings)
    saved_forests = Output(models).write_table("forest_nodes.parquet", forests)
    return (
        ForestScorer(saved_forests)
        .predict(labelled)
        .filter("activity IS NOT NULL")
        .select(*_PREDICTION_COLUMNS)
    )


def train_shared_forest(
    vectors: DataFrame, labels: DataFrame, models: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Fit a fallback forest for users without their own, save it as ``shared_forest`` and score every vector."""
    rows = materialize(
        _labelled_vectors(vectors, labels).withColumn(
            "inputs", F.array(*filled_slots())
        )
    )
    # Each aggregated sample represents many rows, so bootstrapping would leave frequent samples out of a tree.
    location = Output(models).place("shared_forest")
    return _train_and_predict(rows, location, partitions, bootstrap=False).select(
        *_PREDICTION_COLUMNS
    )


def train_sensor_classifiers(
    events: DataFrame, output: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Fit a forest per main sensor on raw readings and score every window with it.

    Writes ``models/<sensor>`` and ``predictions``, the messages that feed the ensemble.
    """
    out = Output(output)
    windows = materialize(motion_windows(events).withColumn("held_out", held_out()))
    training_jobs = [
        partial(
            _train_and_predict,
            windows.filter(F.col("sensor") == sensor),
            out.place(f"models/{sensor}"),
            partitions,
        )
        for sensor in MAIN_SENSORS
    ]
    predictions = materialize(
        merge_feeds(*run_concurrently(events.sparkSession, training_jobs)).drop(
            "inputs"
        )
    )
    out.write_messages("predictions", to_prediction_messages(predictions))
    return predictions


def _labelled_vectors(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    return with_labels(vectors, labels, "last_time_stamp").withColumn(
        "held_out", held_out()
    )


def _train_and_predict(
    rows: DataFrame, location: str, partitions: int, **parameters
) -> DataFrame:
    if train_forest(rows.filter(_TRAINING_FILTER), location, partitions, **parameters):
        return apply_forest(rows, location)
    return rows.withColumn("activity", F.lit(None).cast("string"))
