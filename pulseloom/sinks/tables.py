"""Named tables and message folders under a job's output location."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import run_concurrently
from pulseloom.operators.feeds import merge_feeds


@dataclass(frozen=True)
class Output:
    """A job's output location. Each write overwrites the named dataset, so reruns are idempotent.

    With a ``batch`` number, each write goes to that micro-batch's partition of the dataset, and a retried
    micro-batch overwrites only its own rows. Every write returns a lazy DataFrame over the written data.
    """

    location: str
    batch: int | None = None

    def __post_init__(self):
        if not self.location:
            raise ValueError("missing setting: the output location")

    def place(self, name: str) -> str:
        """Return the output path for the dataset ``name``."""
        folder = f"{self.location.rstrip('/')}/{name}"
        return folder if self.batch is None else f"{folder}/batch={self.batch}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet."""
        df.write.parquet(self.place(name), mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(self.place(name))

    def write_messages(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as JSON Lines, including null fields."""
        df.write.json(self.place(name), mode="overwrite", ignoreNullFields=False)
        return df.sparkSession.read.schema(df.schema).json(self.place(name))

    def write_routes(
        self, df: DataFrame, route_column: str, routes: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Route each row to the table named in ``route_column``, selecting that table's columns.

        ``df`` is filtered once per table, so it should be cached or partitioned by ``route_column``.
        """

        def write_route(name: str) -> DataFrame:
            written_df = self.write_table(
                name, df.filter(F.col(route_column) == name).select(*routes[name])
            )
            return written_df.withColumn(route_column, F.lit(name))

        return merge_feeds(
            *run_concurrently(
                df.sparkSession, [partial(write_route, name) for name in routes]
            )
        )
