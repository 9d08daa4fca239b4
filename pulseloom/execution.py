"""Execution helpers for materializing shared inputs and running independent writes concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import storage

MAX_CONCURRENT_ACTIONS = 8

# Limit expensive columns per projection so that codegen stays within the JVM's method size limit.
COLUMNS_PER_STEP = 4

Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, so it is computed once and survives executor loss."""
    storage.get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, partitioned by ``partition_col`` to enable partition pruning."""
    spark = rows.sparkSession
    path = f"{storage.make_work_folder(spark, 'split')}/rows"
    rows.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def with_columns_no_inline(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse the computed values.

    With a plain projection, predicate pushdown inlines the expression into every filter that references it,
    which would parse the same text once per check. A generator acts as an optimization barrier.
    """
    for batch in batched(columns.items(), COLUMNS_PER_STEP):
        rows = rows.select(
            "*",
            F.inline(F.array(F.struct(*[value.alias(name) for name, value in batch]))),
        )
    return rows


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so AQE does not coalesce CPU-heavy work into few tasks."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
