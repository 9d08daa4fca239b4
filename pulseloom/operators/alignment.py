"""Time alignment of sensors that produce predictions at different rates.

A user's windows start at their first prediction from the reference sensor, and each window ends at
a *tick*. At each tick, the slowest sensor's latest prediction becomes an *anchor*, and the nearest
prediction from each sensor is matched to it. An anchor consumes all predictions up to its timestamp.

Ticks are never generated as rows. A prediction is an anchor if and only if a tick falls between it
and the next prediction, so finding anchors takes one ``lead`` and matching takes one as-of join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.operators.asof import with_neighbour_candidates
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.predictions import MAIN_SENSORS, PREDICTION_KEY
from pulseloom.operators.series import SPAN_MS, with_series_columns, repartition_by_span

_PREDICTION_COLUMNS = (*PREDICTION_KEY, "event_id", "result_code")
_SENSOR_KEY = ["user_id", "sensor"]
_TIME_BUCKET_KEY = ["_span", *_SENSOR_KEY]


@dataclass(frozen=True)
class AlignmentRules:
    """Configuration for sensor alignment.

    Attributes:
        reference_sensor: Sensor whose first prediction sets the origin of a user's ticks.
        window_ms: Interval between ticks.
        anchor_sensors: Candidate anchor sensors. The one with the fewest predictions is used, with
            ties broken by name. Users missing any of them, or the reference sensor, are skipped.
            ``None`` means all sensors seen across all users.
        timeout_ms: If set, a sensor is matched only if it has a prediction within this interval
            after the anchor.
        span_ms: Size of the time buckets that split a user's history across tasks. Does not affect
            the result.
    """

    reference_sensor: str = "accelerometer"
    window_ms: int = 10_000
    anchor_sensors: tuple[str, ...] | None = MAIN_SENSORS
    timeout_ms: int | None = None
    span_ms: int = SPAN_MS

    def __post_init__(self):
        if not self.reference_sensor or self.anchor_sensors == ():
            raise ValueError(
                "alignment needs a reference sensor and at least one anchor sensor"
            )
        if self.window_ms <= 0:
            raise ValueError(
                f"the window must be longer than 0 ms, not {self.window_ms}"
            )

    def ticks_until(self, time_expr: str) -> str:
        """Return SQL that counts ticks from column ``origin_ms`` up to and including ``time_expr``."""
        return f"(greatest({time_expr} - origin_ms, 0) div {self.window_ms})"


DEFAULT_RULES = AlignmentRules()


def align(latest: DataFrame, rules: AlignmentRules = DEFAULT_RULES) -> DataFrame:
    """Align each user's full history, using each anchor once and continuing past stalls."""
    predictions = materialize(latest.select(*_PREDICTION_COLUMNS))
    return select_nearest_predictions(
        find_anchors(predictions, rules), predictions, rules
    )


def align_until_stall(
    latest: DataFrame, rules: AlignmentRules = DEFAULT_RULES
) -> DataFrame:
    """Align each user up to their first stall, as a processor does within one batch.

    The stalled anchor is emitted a second time, flagged as ``stalled``. All predictions up to it are
    already consumed, so the repeat matches each sensor's earliest later prediction.
    """
    predictions = materialize(latest.select(*_PREDICTION_COLUMNS))
    should_repeat = "ticks > 1 AND try_add(anchor_ms, 1) IS NOT NULL"
    anchors = (
        number_anchors(find_anchors(predictions, rules), rules)
        .filter("previous_stall_ms IS NULL")
        .withColumn(
            "stalled",
            F.expr(f"explode(IF({should_repeat}, array(false, true), array(false)))"),
        )
    )
    return select_nearest_predictions(
        anchors,
        predictions,
        rules,
        keep=("stalled",),
        moment="anchor_ms + int(stalled)",
    )


def find_anchors(latest: DataFrame, rules: AlignmentRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per user and anchor. Predictions must be unique per user, sensor and timestamp.

    Columns: ``anchor_ms``, ``origin_ms``, ``anchor_sensor``, ``ticks`` (the number the anchor covers;
    two or more is a stall), ``confirmed_ms`` (the timestamp of the prediction that confirmed the
    anchor) and the user's ``sensors``.
    """
    predictions = repartition_by_span(
        latest.select(*PREDICTION_KEY), _SENSOR_KEY, "time_stamp", rules.span_ms
    )
    next_in_span = F.lead("time_stamp").over(
        Window.partitionBy(_TIME_BUCKET_KEY).orderBy("time_stamp")
    )
    ticks_to_current = rules.ticks_until("time_stamp")
    ticks_to_next = rules.ticks_until("coalesce(next_ms, time_stamp)")
    return (
        shuffle_join(predictions, _anchor_spans(predictions, rules), _TIME_BUCKET_KEY)
        .withColumn("next_ms", F.coalesce(next_in_span, "next_span_ms"))
        .selectExpr(
            "user_id",
            "time_stamp AS anchor_ms",
            "origin_ms",
            "sensor AS anchor_sensor",
            # The first prediction also covers all ticks that precede it.
            f"{ticks_to_next} - IF(time_stamp = first_ms, 0, {ticks_to_current}) AS ticks",
            f"IF(time_stamp = first_ms AND {ticks_to_current} > 0, time_stamp, next_ms) AS confirmed_ms",
            "sensors",
        )
        .filter("ticks > 0")
    )


def number_anchors(
    anchors: DataFrame, rules: AlignmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add a 1-based ``round_no`` and ``previous_stall_ms``, the user's latest stall before the anchor."""
    return with_series_columns(
        anchors,
        ["user_id"],
        ["anchor_ms"],
        previous={"previous_stall_ms": F.expr("IF(ticks > 1, anchor_ms, NULL)")},
        running={"round_no": F.lit(1)},
        span_ms=rules.span_ms,
    )


def select_nearest_predictions(
    anchors: DataFrame,
    latest: DataFrame,
    rules: AlignmentRules = DEFAULT_RULES,
    *,
    keep: tuple[str, ...] = (),
    moment: str = "anchor_ms",
) -> DataFrame:
    """Return the nearest prediction for each anchor and sensor, preferring the earlier one on ties.

    Predictions up to the previous anchor are excluded, and a sensor with no prediction at or after
    the anchor's ``moment`` produces no row. A prediction later than its anchor can be matched again.
    Output rows include the anchor's ``round_no`` and the anchor columns listed in ``keep``.
    """
    materialized_anchors = materialize(
        anchors.selectExpr(
            "user_id", "anchor_ms", f"{moment} AS time_stamp", "sensors", *keep
        )
    )
    probes = materialized_anchors.selectExpr(
        "* EXCEPT (sensors)", "explode(sensors) AS sensor"
    )
    neighbours = with_neighbour_candidates(
        probes,
        latest.select(*_PREDICTION_COLUMNS),
        _SENSOR_KEY,
        span_ms=rules.span_ms,
        previous={"previous_anchor_ms": F.col("anchor_ms")},
        running={"round_no": F.expr("int(anchor_ms IS NOT NULL)")},
    )
    forward_gap = "after.time_stamp - anchor_ms"
    has_forward_match = (
        "after IS NOT NULL"
        if rules.timeout_ms is None
        else f"{forward_gap} <= {rules.timeout_ms}"
    )
    is_unconsumed = (
        "(previous_anchor_ms IS NULL OR before.time_stamp > previous_anchor_ms)"
    )
    nearest_expr = f"IF({is_unconsumed} AND anchor_ms - before.time_stamp <= {forward_gap}, before, after)"
    matched = neighbours.filter(has_forward_match).withColumn(
        "pick", F.expr(nearest_expr)
    )
    return matched.select("user_id", "anchor_ms", "sensor", "round_no", "pick.*", *keep)


def _anchor_spans(predictions: DataFrame, rules: AlignmentRules) -> DataFrame:
    """Return one row per time bucket of each user's anchor sensor, with user-level aggregates."""
    user_window = Window.partitionBy("user_id")
    sensor_window = "PARTITION BY user_id, sensor"
    sensor = F.col("sensor")
    origin = F.when(sensor == rules.reference_sensor, F.col("first_ms"))
    candidate = F.struct("answers", "sensor")
    if rules.anchor_sensors is None:
        is_complete = (
            F.size("sensors") == predictions.select("sensor").distinct().count()
        )
    else:
        candidate = F.when(sensor.isin(*rules.anchor_sensors), candidate)
        is_complete = (
            F.size(F.array_except(F.lit(list(rules.anchor_sensors)), "sensors")) == 0
        )
    return (
        predictions.groupBy(_TIME_BUCKET_KEY)
        .agg(F.count("*").alias("answers"), F.min("time_stamp").alias("first_ms"))
        .repartition("user_id")
        .selectExpr(
            *_TIME_BUCKET_KEY,
            f"sum(answers) OVER ({sensor_window}) AS answers",
            f"min(first_ms) OVER ({sensor_window}) AS first_ms",
            f"lead(first_ms) OVER ({sensor_window} ORDER BY _span) AS next_span_ms",
        )
        .withColumns(
            {
                "origin_ms": F.min(origin).over(user_window),
                "slowest": F.min(candidate).over(user_window),
                "sensors": F.collect_set(sensor).over(user_window),
            }
        )
        .filter(
            F.expr("sensor = slowest.sensor AND origin_ms IS NOT NULL") & is_complete
        )
    )
