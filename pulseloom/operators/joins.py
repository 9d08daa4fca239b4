"""Join strategy selection: broadcast or sort-merge.

By default, Spark broadcasts a table based on its estimated size. That estimate comes from compressed
files and ignores growth from parsing and exploding, so it can be many times too small. Every join in
the library therefore sets its strategy explicitly, and a table is broadcast only after it is measured.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames. Use this when both sides grow with the data volume."""
    return left.join(right.hint("merge"), list(on), how)


class SideTable:
    """A typically small table, materialized and measured once for reuse across joins."""

    def __init__(
        self, df: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    ):
        self.rows = materialize(df)
        size_bytes = self.rows.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        self.is_small = size_bytes <= broadcast_limit_bytes

    def join_to(
        self, left: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table as the right side: broadcast if within the size limit, otherwise sort-merge."""
        if self.is_small:
            return left.join(F.broadcast(self.rows), list(on), how)
        return shuffle_join(left, self.rows, on, how)
