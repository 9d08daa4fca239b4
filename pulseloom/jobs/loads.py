"""Tables maintained by daily incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.execution import materialize, materialize_partitioned
from pulseloom.functions.activities import activity_code, activity_name
from pulseloom.models.bayes_training import merge_counts, with_parameters
from pulseloom.schemas import MESSAGE_ORDER
from pulseloom.sinks.keyed import KeyedTable


def split_by_day(df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split a DataFrame by its ``day_ms`` column, oldest day first. The input is scanned once."""
    partitioned = materialize_partitioned(df, "day_ms")
    days = sorted(day for (day,) in partitioned.select("day_ms").distinct().collect())
    return [(day, partitioned.filter(F.col("day_ms") == day)) for day in days]


class AnswerTable(KeyedTable):
    """Classifier predictions keyed by event id. For duplicate ids, the latest arrival is kept."""

    SCHEMA = (
        "event_id string, user_id string, time_stamp bigint, activity string, "
        "received_ms bigint, message_id bigint"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, self.SCHEMA, ["event_id"], MESSAGE_ORDER)

    def load(self, archive: DataFrame) -> None:
        """Upsert archived predictions that have an event id, a user id, a positive timestamp and a valid activity."""
        self.upsert(
            archive.filter(
                "event_id IS NOT NULL AND user_id IS NOT NULL AND time_stamp > 0"
            )
            .withColumn("activity", activity_name(activity_code("result_text")))
            .filter("activity IS NOT NULL")
        )


class BayesModelHistory(KeyedTable):
    """Daily versions of the per-user naive Bayes models, including their training counts.

    Each version adds the day's counts to those of the previous version, so old training rows and older
    versions are never reread. Days must be loaded in chronological order; loads are idempotent.
    """

    SCHEMA = (
        "user_id string, day_ms bigint, activity string, training_rows bigint, "
        "feature_counts array<bigint>, log_prior double, log_theta array<double>"
    )

    def __init__(self, spark: SparkSession, location: str, alpha: float = 1.0):
        super().__init__(
            spark, location, self.SCHEMA, ["user_id", "day_ms", "activity"]
        )
        self.alpha = alpha
        self._current = KeyedTable(
            spark,
            f"{self.location}/_current",
            self.SCHEMA,
            ["user_id", "activity"],
            ["day_ms"],
        )

    def load(self, day_ms: int, counts: DataFrame) -> None:
        """Add a model version for each user in one day's ``count_features`` output."""
        columns = ["user_id", "activity", "training_rows", "feature_counts"]
        per_user = "OVER (PARTITION BY user_id)"
        combined = (
            self._current.read()
            .select(*columns, "day_ms")
            .unionByName(counts.select(columns), allowMissingColumns=True)
            .selectExpr(
                "*",
                f"max(day_ms) {per_user} AS last_ms",
                f"bool_or(day_ms IS NULL) {per_user} AS is_loaded",
            )
            .filter(f"is_loaded AND (last_ms IS NULL OR last_ms < {day_ms})")
        )
        version = with_parameters(merge_counts(combined), self.alpha).withColumn(
            "day_ms", F.lit(day_ms).cast("bigint")
        )
        # Write the history first: if the load fails between the upserts, a retry writes the same version.
        materialized = materialize(version)
        self.upsert(materialized)
        self._current.upsert(materialized)

    def versions(self) -> DataFrame:
        """Return all model versions, with ``is_current`` marking each user's latest."""
        is_current = "day_ms = max(day_ms) OVER (PARTITION BY user_id) AS is_current"
        return self.read().selectExpr("* EXCEPT (feature_counts)", is_current)
