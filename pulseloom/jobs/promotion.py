"""Retrain the per-user naive Bayes models and promote candidates that outperform the stored models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom import schemas, storage
from pulseloom.execution import materialize
from pulseloom.functions.times import time_bucket_start
from pulseloom.models import bayes_training
from pulseloom.models.bayes import BayesScorer, validate_models
from pulseloom.models.evaluation import held_out
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.predictions import VECTOR_WINDOW_MS
from pulseloom.sinks.tables import Output
from pulseloom.sources.models import ModelStore

_DECISION = """CASE WHEN stored_correct IS NULL THEN 'added'
                    WHEN candidate_correct > stored_correct THEN 'replaced' ELSE 'kept' END"""


def promote_models(
    features: DataFrame, labels: DataFrame, current_dir: str, output: str
) -> DataFrame:
    """Write each user's best model to a new model directory and return the ``decisions`` table saved with it.

    Candidates are trained with every fifth window held out. A candidate replaces the stored model only if it
    predicts strictly more held-out labels correctly. ``current_dir`` is never modified.
    """
    spark, out = features.sparkSession, Output(output)
    if storage.qualify(spark, current_dir) == storage.qualify(spark, output):
        raise ValueError("the new model folder must differ from the current one")
    labelled = bayes_training.training_rows(features, labels)
    windowed = labelled.withColumn(
        "window_ms", time_bucket_start("time_stamp", VECTOR_WINDOW_MS)
    )
    rows = materialize(windowed.withColumn("held_out", held_out()))
    variants = {
        "candidate": materialize(bayes_training.fit(rows.filter("NOT held_out"))),
        "stored": validate_models(ModelStore(spark, current_dir).bayes_models()).filter(
            "sound"
        ),
    }

    splits = rows.selectExpr(
        "user_id",
        "bigint(NOT held_out) AS training_rows",
        "bigint(held_out) AS held_out_rows",
    )
    scores = [
        _evaluate_models(models, rows.filter("held_out"), f"{name}_correct")
        for name, models in variants.items()
    ]
    metrics = merge_feeds(splits, *scores)
    totals = metrics.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )
    evaluated = totals.dropna(
        "all", subset=[f"{name}_correct" for name in variants]
    ).fillna(0, splits.columns[1:])
    decisions = materialize(evaluated.withColumn("decision", F.expr(_DECISION)))

    all_models = merge_feeds(
        *[models.withColumn("rival", F.lit(name)) for name, models in variants.items()]
    )
    selected = decisions.selectExpr(
        "user_id", "IF(decision = 'kept', 'stored', 'candidate') AS rival"
    )
    best = shuffle_join(all_models, selected, ["user_id", "rival"]).select(
        StructType.fromDDL(schemas.BAYES_MODELS).names
    )
    out.write_table("bayes_models.parquet", best)
    class_counts = (
        ModelStore(spark, output)
        .bayes_models()
        .groupBy("user_id")
        .agg(F.count("*").alias("classes"))
    )
    return out.write_table(
        "decisions", shuffle_join(decisions, class_counts, ["user_id"])
    )


def _evaluate_models(models: DataFrame, test_rows: DataFrame, name: str) -> DataFrame:
    """Return a 1 per correct prediction and a 0 per model row, so every user with a model gets a score."""
    predictions = BayesScorer(models).predict(
        test_rows.withColumnRenamed("activity", "label")
    )
    correct = predictions.filter("activity = label").selectExpr(
        "user_id", f"1L AS {name}"
    )
    return correct.union(models.selectExpr("user_id", "0L"))
