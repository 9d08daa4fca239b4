"""Queries that train and evaluate models on the labelled sessions."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.execution import run_concurrently
from pulseloom.functions.times import DAY_MS, time_bucket_start
from pulseloom.jobs import training
from pulseloom.jobs.loads import BayesModelHistory, split_by_day
from pulseloom.jobs.promotion import promote_models
from pulseloom.jobs.recognition import recognize_activities
from pulseloom.models import bayes_training, evaluation
from pulseloom.models.reliability import estimate_reliability
from pulseloom.models.voting import vote_per_anchor
from pulseloom.operators.envelope import kept_events
from pulseloom.plans import models, predictions
from pulseloom.plans.intake import checked_envelopes
from pulseloom.sources.tables import load
from pulseloom.storage import make_work_folder


def bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one naive Bayes model per user and return the models as stored for scoring."""
    features = predictions.bayes_features(spark, data_dir)
    return training.train_bayes(
        features, _load_labels(spark, data_dir), make_work_folder(spark, "models")
    )


def bayes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily version of the naive Bayes models, after one load per day and a replay of the last."""
    history = BayesModelHistory(spark, make_work_folder(spark, "model-history"))
    training_df = _load_training_rows(spark, data_dir).withColumn(
        "day_ms", time_bucket_start("time_stamp", DAY_MS)
    )
    daily_loads = split_by_day(bayes_training.count_features(training_df, "day_ms"))
    for day_ms, counts in daily_loads + daily_loads[-1:]:
        history.load(day_ms, counts)
    return history.versions()


def bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three smoothing values and return each user's accuracies and best value."""
    return bayes_training.cross_validate(_load_training_rows(spark, data_dir))


def forest_fit_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled vector with a random forest trained on the same user's other windows."""
    vectors = predictions.ensemble_vectors(spark, data_dir)
    return training.train_user_forests(
        vectors, _load_labels(spark, data_dir), make_work_folder(spark, "models")
    )


def forest_fit_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vector with a single random forest trained across all users."""
    vectors = predictions.ensemble_vectors(spark, data_dir)
    return training.train_shared_forest(
        vectors, _load_labels(spark, data_dir), make_work_folder(spark, "models")
    )


def sensor_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-sensor classifiers and score every window of raw motion and pressure readings."""
    events = kept_events(checked_envelopes(spark, data_dir))
    return training.train_sensor_classifiers(
        events, make_work_folder(spark, "classifiers")
    )


def motion_to_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every motion window with the three classifiers' predictions and the user's fused activity."""
    return recognize_activities(
        kept_events(checked_envelopes(spark, data_dir)),
        make_work_folder(spark, "recognition"),
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's retrained naive Bayes model with the stored one and report which was published."""
    features = predictions.bayes_features(spark, data_dir)
    return promote_models(
        features,
        _load_labels(spark, data_dir),
        data_dir,
        make_work_folder(spark, "models"),
    )


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's confusion matrix, with recall and precision."""
    return evaluation.confusion_matrix(
        predictions.predictions_latest(spark, data_dir), _load_labels(spark, data_dir)
    )


def ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user accuracy for voting, random forest and naive Bayes."""
    aligned_df, forest_df, bayes_df = run_concurrently(
        spark,
        [
            lambda: predictions.sensor_alignment(spark, data_dir),
            lambda: models.forest_verdicts(spark, data_dir).filter(
                "activity IS NOT NULL"
            ),
            lambda: models.fused_activities(spark, data_dir),
        ],
    )
    voting_df = (
        vote_per_anchor(aligned_df)
        .select("user_id", "anchor_ms", "activity")
        .distinct()
    )
    predictions_by_method = {
        "voting": voting_df.withColumnRenamed("anchor_ms", "time_stamp"),
        "randomforest": forest_df.withColumnRenamed("last_time_stamp", "time_stamp"),
        "naivebayes": bayes_df,
    }
    return evaluation.accuracy(predictions_by_method, _load_labels(spark, data_dir))


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each main classifier's prediction distribution per true activity, without labels."""
    return estimate_reliability(predictions.fused_sensor_rows(spark, data_dir))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "activity_labels")


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes_training.training_rows(
        predictions.bayes_features(spark, data_dir), _load_labels(spark, data_dir)
    )
