"""Enrich events with per-user data, such as the user's model."""

from pyspark.sql import DataFrame

from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.series import span_index


class UserLookup(SideTable):
    """A lookup table with one row per user.

    A small table is broadcast. Otherwise each row is replicated for every time span in which its user
    has events and joined on user and span, which avoids data skew from very active accounts.
    """

    def attach(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to ``events``, which must have ``user_id`` and ``time_stamp``.

        An ``inner`` join drops events from unknown users; a ``left`` join keeps them with nulls.
        """
        if self.is_small:
            return self.join_to(events, ["user_id"], how)
        events_with_span = events.withColumn("_span", span_index("time_stamp"))
        replicated = self.join_to(
            events_with_span.select("user_id", "_span").distinct(), ["user_id"]
        )
        return shuffle_join(
            events_with_span, replicated, ["_span", "user_id"], how
        ).drop("_span")
