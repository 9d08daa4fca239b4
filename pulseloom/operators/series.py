"""Skew-resistant window functions that avoid processing a key's full history in a single task.

Each key's history is partitioned into time spans. One window runs within each span, and a second
window over one summary row per span carries values across span boundaries. A hot key is therefore
spread across as many tasks as it has spans, and the results match a single window over its history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE_MS
from pulseloom.operators.joins import shuffle_join

# A series with one row per millisecond has at most 600,000 rows per span, and 144 spans a day.
SPAN_MS = 10 * MINUTE_MS


def span_index(time_column: str, span_ms: int = SPAN_MS) -> Column:
    """Return the index of the span that contains the value of ``time_column``."""
    return F.expr(f"{time_column} div {span_ms}")


def repartition_by_span(
    df: DataFrame, keys: Sequence[str], time_column: str, span_ms: int = SPAN_MS
) -> DataFrame:
    """Add ``_span`` and repartition by span and key, with one shuffle shared by all downstream branches.

    Spark reuses an exchange only if it is identical in every branch, and column pruning for a summary
    would make it differ. Passing the rows through a generator keeps all columns in all branches.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("_span", F.coalesce(span_index(time_column, span_ms), F.lit(0)))
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .repartition("_span", *keys)
        .selectExpr(
            "_span", *keys, f"inline(array(struct({', '.join(non_key_columns)})))"
        )
    )


def with_series_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    span_ms: int = SPAN_MS,
) -> DataFrame:
    """Add lag, lead and running-sum columns per key. Each mapping is from output name to input expression.

    Args:
        keys: Non-null columns that identify a series.
        order_by: Sort columns. The first is the non-null time column used to assign spans.
        previous: The last non-null value among all preceding rows.
        following: The first non-null value among all following rows.
        running: The cumulative sum of an integer, including the current row.
    """
    previous = previous or {}
    following = following or {}
    running = running or {}
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    sort_key = order_sql if len(order_by) == 1 else f"struct({order_sql})"
    local_window = f"PARTITION BY _span, {keys_sql} ORDER BY {order_sql}"
    cross_span_window = f"PARTITION BY {keys_sql} ORDER BY _span"

    local_exprs = []
    summary_exprs = []
    cross_span_exprs = []
    output_exprs = []
    for names, offset_func, agg_func in (
        (previous, "lag", "max_by"),
        (following, "lead", "min_by"),
    ):
        for name in names:
            local_exprs.append(
                f"{offset_func}({name}) IGNORE NULLS OVER ({local_window}) AS _inside_{name}"
            )
            summary_exprs.append(
                f"{agg_func}({name}, IF({name} IS NULL, NULL, {sort_key})) AS {name}"
            )
            cross_span_exprs.append(
                f"{offset_func}({name}) IGNORE NULLS OVER ({cross_span_window}) AS _beyond_{name}"
            )
            output_exprs.append(f"coalesce(_inside_{name}, _beyond_{name}) AS {name}")
    for name in running:
        local_exprs.append(
            f"sum({name}) OVER ({local_window} ROWS UNBOUNDED PRECEDING) AS _inside_{name}"
        )
        summary_exprs.append(f"coalesce(sum({name}), 0) AS {name}")
        cross_span_exprs.append(
            f"sum({name}) OVER ({cross_span_window}) - {name} AS _beyond_{name}"
        )
        output_exprs.append(f"coalesce(_inside_{name}, 0) + _beyond_{name} AS {name}")

    partitioned = repartition_by_span(df, keys, order_by[0], span_ms).withColumns(
        {**previous, **following, **running}
    )
    span_summaries = partitioned.groupBy("_span", *keys).agg(
        *map(F.expr, summary_exprs)
    )
    local_df = partitioned.selectExpr(*df.columns, "_span", *local_exprs)
    cross_span_df = span_summaries.selectExpr("_span", *keys, *cross_span_exprs)
    return shuffle_join(local_df, cross_span_df, ["_span", *keys], "left").selectExpr(
        *df.columns, *output_exprs
    )
