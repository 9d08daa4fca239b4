"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key, breaking ties on the other columns.

    This uses an aggregation, so duplicates of a key are combined map-side before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # The aggregation sorts by its keys, and sorting is about twice as fast with a numeric leading key.
    dtypes = dict(df.dtypes)
    group_keys = sorted(keys, key=lambda key: dtypes[key] == "string")
    latest = df.groupBy(*group_keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.selectExpr(
        *[name if name in keys else f"_latest.{name} AS {name}" for name in df.columns]
    )
