"""Access to trained models stored as tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.sources.tables import load, table_location


@dataclass(frozen=True)
class ModelStore:
    """Reads model tables, failing fast with the table's path if one is missing."""

    spark: SparkSession
    location: str

    def listing(self) -> DataFrame:
        """Return the file listings of the per-sensor model folders."""
        return self._read("model_files")

    def bayes_models(self) -> DataFrame:
        """Return the Naive Bayes parameters, one row per user and class."""
        return self._read("bayes_models")

    def forest_nodes(self) -> DataFrame:
        """Return the random forest nodes, one row per user, tree and node."""
        return self._read("forest_nodes")

    def _read(self, name: str) -> DataFrame:
        location = table_location(self.location, name)
        if not storage.glob_paths(self.spark, location):
            raise FileNotFoundError(f"model location does not exist: {location}")
        return load(self.spark, self.location, name)
