"""Union multiple feeds into one DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates. Missing columns are null."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )
