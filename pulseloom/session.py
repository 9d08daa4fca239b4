"""SparkSession builders and the library's default Spark configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams checkpoint intermediate rows in every micro-batch; clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An ensemble micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def get_session(name: str = "pulseloom") -> SparkSession:
    """Return a session whose master, resources and shared folder come from ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int | str = "*", memory: str = "4g", partitions: int = 8
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("pulseloom")
    return builder.config(map=SETTINGS | local_settings).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. A lock serializes overrides across threads."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
