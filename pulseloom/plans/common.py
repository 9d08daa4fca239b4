"""Shared query helpers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import table_location
from pulseloom.streaming.base import StreamJob
from pulseloom.streaming.replay import replay


def create_scratch_output(spark: SparkSession, label: str) -> Output:
    """Create a temporary output location in the shared directory."""
    return Output(storage.make_work_folder(spark, label))


def run_stream_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
    **options,
) -> DataFrame:
    """Replay a table through a new streaming job and return the job's result."""
    job = job_factory(spark, storage.make_work_folder(spark, "stream"))
    replay(job, table_location(data_dir, table), **options)
    return job.result()


def quarantine_unscored(predictions: DataFrame) -> DataFrame:
    """Write predictions, copy rows with a null activity to a quarantine table, and return the rest."""
    output = create_scratch_output(predictions.sparkSession, "scoring")
    stored_predictions = output.write_table("verdicts", predictions)
    output.write_table("unscored", stored_predictions.filter("activity IS NULL"))
    return stored_predictions.filter("activity IS NOT NULL")
