"""Assign row numbers per key without sorting all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.operators.joins import SideTable


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Number each key's rows from 1, sorted by ``order_by``, which must be unique within a key.

    Rows are range-partitioned evenly, so a skewed key, or a burst within it, is spread across
    many tasks. See ``number_runs`` for the columns added.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_runs(partitioned, keys, F.spark_partition_id(), name)


def number_runs(
    df: DataFrame, keys: Sequence[str], run_index: Column, name: str
) -> DataFrame:
    """Number pre-sorted rows that form contiguous runs of a key within their partitions.

    ``run_index`` orders the runs of a key. Adds the row number as ``name`` and its maximum per key as
    ``last_<name>``. If column ``name`` already exists, each key's numbering resumes from its minimum
    value, so rows carried over from an earlier batch keep their numbers.
    """
    resume_from = F.min(name) if name in df.columns else F.lit(None)
    # The generated ids depend on partitioning, so materialize them before two branches read them.
    indexed = materialize(
        df.withColumns({"_run": run_index, "_place": F.monotonically_increasing_id()})
    )
    key_window = f"PARTITION BY {', '.join(keys)}"
    base_offset = f"coalesce(min(_resume) OVER ({key_window}) - 1, 0)"
    run_offsets = (
        indexed.groupBy(*keys, "_run")
        .agg(
            F.max("_place").alias("_end"),
            F.count("*").alias("_size"),
            resume_from.alias("_resume"),
        )
        .selectExpr(
            *keys,
            "_run",
            f"{base_offset} + sum(_size) OVER ({key_window} ORDER BY _run) - _end AS _shift",
            f"{base_offset} + sum(_size) OVER ({key_window}) AS last_{name}",
        )
    )
    joined = SideTable(run_offsets).join_to(indexed, [*keys, "_run"], "left")
    return joined.withColumn(name, F.expr("_place + _shift")).drop(
        "_run", "_place", "_shift"
    )
