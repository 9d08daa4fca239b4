"""Ensemble job that predicts one activity per user and timestamp from classifier and control messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize, materialize_partitioned, run_concurrently
from pulseloom.functions.activities import metric_value
from pulseloom.functions.values import deterministic_uuid
from pulseloom.models.bayes import BayesScorer, encode_predictions
from pulseloom.models.catalog import catalog_users, build_local_catalog
from pulseloom.models.forest import ForestScorer, last_pick_vectors, with_anchor_vector
from pulseloom.models.voting import DEFAULT_WEIGHTS, vote_per_anchor, vote_totals
from pulseloom.operators.alignment import AlignmentRules, align
from pulseloom.operators.batchwise import align_batchwise
from pulseloom.operators.control import BATCH_MS, FUSION_PROCESSOR, gate
from pulseloom.operators.lookup import UserLookup
from pulseloom.operators.messages import (
    classify_messages,
    select_commands,
    select_predictions,
    select_unusable_messages,
)
from pulseloom.operators.predictions import (
    MAIN_SENSORS,
    fuse_by_time,
    deduplicate_predictions,
)
from pulseloom.sinks.activities import STANDARD_SINKS, Sink, fan_out
from pulseloom.sinks.tables import Output
from pulseloom.sources.models import ModelStore
from pulseloom.sources.tables import read_messages
from pulseloom.sources.topics import CONTROL_TOPIC, subscribe

VOTING, FOREST, BAYES = ALGORITHMS = ("voting", "randomforest", "naivebayes")


@dataclass(frozen=True)
class EnsembleSettings:
    """Ensemble configuration. Invalid or missing settings raise an error before any data is read.

    Attributes:
        algorithm: Exactly ``voting``, ``randomforest`` or ``naivebayes``.
        topics: The data topics, separated by semicolons, or ``*``. The control topic is always included.
        models: The directory containing the model tables.
        reference_sensor: The sensor whose first prediction starts a user's alignment windows.
        window_ms: The interval between alignment window starts.
        weights: The voting weight of each class, indexed by class code.
        processor: The processor name used to receive control commands and publish results.
        batch_ms: The duration of a logical batch; a control command applies to its entire batch.
        sinks: The sinks for fused activities, keyed by name.
        sensors: The sensors required to align a user's historical data. The slowest one provides the
            anchor timestamps. ``None`` means all observed sensors.
    """

    algorithm: str
    topics: str
    models: str
    reference_sensor: str = AlignmentRules.reference_sensor
    window_ms: int = AlignmentRules.window_ms
    weights: tuple[float, ...] = DEFAULT_WEIGHTS
    processor: str = FUSION_PROCESSOR
    control_topic: str = CONTROL_TOPIC
    batch_ms: int = BATCH_MS
    sinks: Mapping[str, Sink] = field(default_factory=lambda: STANDARD_SINKS)
    sensors: tuple[str, ...] | None = MAIN_SENSORS

    def __post_init__(self):
        missing = [
            name
            for name, value in vars(self).items()
            if not value and name != "sensors"
        ]
        if missing:
            raise ValueError(f"missing setting: {', '.join(missing)}")
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"unknown algorithm {self.algorithm!r}; use one of {', '.join(ALGORITHMS)}"
            )


class Ensemble:
    """An ensemble algorithm and its loaded models, shared by the batch and streaming jobs.

    Voting and random forests score aligned predictions, and only for users in the model catalog. Naive Bayes
    scores predictions grouped by exact timestamp. In both cases, rows that cannot be scored get a null activity.
    """

    def __init__(self, spark: SparkSession, settings: EnsembleSettings):
        self.settings = settings
        self.rules = AlignmentRules(
            settings.reference_sensor, settings.window_ms, settings.sensors
        )
        store = ModelStore(spark, settings.models)
        self.aligns = settings.algorithm != BAYES
        self._users = (
            UserLookup(catalog_users(build_local_catalog(store.listing())))
            if self.aligns
            else None
        )
        self._forests = (
            ForestScorer(store.forest_nodes()) if settings.algorithm == FOREST else None
        )
        self._bayes = None if self.aligns else BayesScorer(store.bayes_models())

    def classify(self, messages: DataFrame) -> DataFrame:
        """Parse and classify messages from the subscribed topics."""
        return classify_messages(
            subscribe(messages, self.settings.topics, self.settings.control_topic)
        )

    def hear(self, classified: DataFrame) -> DataFrame:
        """Return predictions received while the processor is active. Alignment also requires a non-null class."""
        settings = self.settings
        active = gate(
            select_predictions(classified),
            select_commands(classified),
            settings.processor,
            settings.batch_ms,
        )
        return active.filter("result_code IS NOT NULL") if self.aligns else active

    def admit(self, predictions: DataFrame) -> DataFrame:
        """Filter predictions to users in the model catalog if the algorithm uses alignment."""
        return self._users.attach(predictions) if self.aligns else predictions

    def decide_on_picks(self, aligned: DataFrame) -> DataFrame:
        """Label each aligned row with its anchor's predicted activity, preserving its event ID and timestamp."""
        if self._forests is None:
            results = vote_per_anchor(aligned, self.settings.weights)
        else:
            results = self._forests.predict(materialize(with_anchor_vector(aligned)))
        return results.select(
            "user_id",
            "anchor_ms",
            "sensor",
            "event_id",
            "time_stamp",
            "activity",
            "n_tied",
        )

    def decide_per(self, aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group aligned predictions by ``keys``, such as user and batch or day, and predict one activity per group."""
        if self._forests is None:
            results = vote_totals(aligned, keys, {VOTING: self.settings.weights})
        else:
            results = self._forests.predict(
                materialize(last_pick_vectors(aligned, keys))
            )
        return results.select(*keys, "picks", "activity", "n_tied")

    def decide_on_moments(
        self, predictions: DataFrame, within: tuple[str, ...] = ()
    ) -> DataFrame:
        """Predict one activity per user, timestamp and ``within`` group, and assign it a new event ID."""
        scored = self._bayes.predict(
            encode_predictions(fuse_by_time(predictions, within))
        )
        return with_event_ids(scored, within)

    def publish(self, results: DataFrame, output: Output) -> DataFrame:
        """Write the ``verdicts`` and ``unscored`` tables, publish the scored rows to the sinks and return them."""
        saved_results = output.write_table(
            "verdicts", results.withColumn("metric_value", metric_value("activity"))
        )
        scored = saved_results.filter("activity IS NOT NULL")
        activities = scored.withColumn("processor_name", F.lit(self.settings.processor))
        run_concurrently(
            saved_results.sparkSession,
            [
                lambda: fan_out(activities, output, self.settings.sinks),
                lambda: output.write_table(
                    "unscored", saved_results.filter("activity IS NULL")
                ),
            ],
        )
        return scored


def with_event_ids(scored: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Add a deterministic event ID to each per-timestamp prediction and use its timestamp as the anchor."""
    keys = [*within, "user_id", "time_stamp"]
    return scored.select(
        *keys,
        deterministic_uuid(*keys).alias("event_id"),
        "activity",
        F.col("time_stamp").alias("anchor_ms"),
    )


def run_ensemble(
    spark: SparkSession, source: str, output: str, settings: EnsembleSettings
) -> DataFrame:
    """Run the ensemble on the full message history, then publish and return the predicted activities.

    Writes ``verdicts``, ``unscored`` and ``quarantine``; the standard sinks add ``topic``,
    ``activities`` and ``metrics``.
    """
    out = Output(output)
    ensemble = Ensemble(spark, settings)
    classified = materialize_partitioned(
        ensemble.classify(read_messages(spark, source, schemas.TOPIC_MESSAGES)), "kind"
    )

    def score_and_publish() -> DataFrame:
        eligible = ensemble.admit(ensemble.hear(classified))
        if ensemble.aligns:
            results = ensemble.decide_on_picks(
                align(deduplicate_predictions(eligible), ensemble.rules)
            )
        else:
            results = ensemble.decide_on_moments(eligible)
        return ensemble.publish(results, out)

    published, _ = run_concurrently(
        spark,
        [
            score_and_publish,
            lambda: out.write_table("quarantine", select_unusable_messages(classified)),
        ],
    )
    return published


def replay_batchwise(
    spark: SparkSession,
    source: str,
    settings: EnsembleSettings,
    *,
    shared_sensors: bool = False,
) -> DataFrame:
    """Align batch by batch and predict one activity per user and batch, using voting or a random forest.

    Nothing is published; the output is for comparison with results that were published batch by batch. If
    no sensors are configured, each user requires all sensors observed for that user. With ``shared_sensors``, they
    require all sensors observed for any user, as with a single shared processor, which blocks users missing any of them.
    """
    if settings.algorithm == BAYES:
        raise ValueError(
            f"{BAYES} does not align; replay it through the continuous ensemble"
        )
    ensemble = Ensemble(spark, settings)
    classified = materialize_partitioned(
        ensemble.classify(read_messages(spark, source, schemas.TOPIC_MESSAGES)), "kind"
    )
    predictions = ensemble.hear(classified)
    aligned = align_batchwise(
        ensemble.admit(predictions),
        ensemble.rules,
        heard=predictions if shared_sensors else None,
    )
    return ensemble.decide_per(aligned, ["user_id", "batch_ms"])
