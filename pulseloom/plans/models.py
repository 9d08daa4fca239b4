"""Queries that inspect stored models and use them for scoring."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.execution import materialize, run_concurrently
from pulseloom.models import bayes, catalog, forest
from pulseloom.plans.common import quarantine_unscored
from pulseloom.plans.predictions import (
    bayes_features,
    ensemble_vectors,
    sensor_alignment,
)
from pulseloom.sources.models import ModelStore
from pulseloom.sources.tables import load


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model path for each user and sensor."""
    return catalog.build_local_catalog(ModelStore(spark, data_dir).listing())


def model_catalog_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model path for each user and sensor from the legacy long-format listing."""
    return catalog.build_legacy_catalog(ModelStore(spark, data_dir).listing())


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which users have predictions but no models, and which have models but no predictions."""
    store = ModelStore(spark, data_dir)
    archive = load(spark, data_dir, "sensor_predictions")
    return catalog.coverage(
        archive,
        model_catalog(spark, data_dir),
        store.bayes_models(),
        store.forest_nodes(),
    )


def model_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid components in each stored model."""
    store = ModelStore(spark, data_dir)
    return catalog.summarize_model_health(
        bayes.validate_models(store.bayes_models()),
        forest.validate_trees(store.forest_nodes()),
    )


def forest_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one decision rule per leaf from each stored tree."""
    return forest.extract_leaf_rules(ModelStore(spark, data_dir).forest_nodes())


def forest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature vector with its user's forest. Unscored vectors have a null prediction."""
    scorer, vectors = run_concurrently(
        spark,
        [
            lambda: forest.ForestScorer(ModelStore(spark, data_dir).forest_nodes()),
            lambda: materialize(ensemble_vectors(spark, data_dir)),
        ],
    )
    return scorer.predict(vectors)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest prediction per user and window, quarantining vectors that cannot be scored."""
    scored = quarantine_unscored(forest_verdicts(spark, data_dir))
    return scored.select(
        "user_id", "window_ms", "class_code", "activity", "votes", "trees", "n_tied"
    )


def forest_verdict_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one activity per user from each sensor's latest aligned prediction; null if no tree votes."""
    scorer = forest.ForestScorer(ModelStore(spark, data_dir).forest_nodes())
    vectors = materialize(
        forest.last_pick_vectors(sensor_alignment(spark, data_dir), ["user_id"])
    )
    return scorer.predict(vectors).select(
        "user_id", "picks", "activity", "votes", "trees", "n_tied"
    )


def bayes_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature row with its user's naive Bayes model. Unscored rows have a null prediction."""
    scorer = bayes.BayesScorer(ModelStore(spark, data_dir).bayes_models())
    scored = scorer.predict(bayes_features(spark, data_dir))
    return scored.select("user_id", "time_stamp", "activity", "log_score")


def bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes prediction per user and timestamp, quarantining rows with no valid model."""
    return quarantine_unscored(bayes_verdicts(spark, data_dir))


def fused_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted activity per user and timestamp, materialized for downstream queries."""
    return materialize(bayes_verdicts(spark, data_dir).drop("log_score")).filter(
        "activity IS NOT NULL"
    )
