"""Processor state machine, reconstructed by replaying control commands.

The initial state is STARTED. Pause and start switch between STARTED and PAUSED, and a stop while
PAUSED is terminal. The *effect* of any command sequence therefore reduces to three columns:

* ``switch``: the target state of its last pause or start, null if it has neither.
* ``stops_always``: it contains a stop that follows a pause, with no start in between.
* ``stops_if_paused``: it contains a stop before any pause or start.

Effects are aggregated per time batch in parallel, so only one row per batch is processed sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import time_bucket_start
from pulseloom.functions.values import search_sorted
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.messages import GET_STATUS, PAUSE, START, STOP
from pulseloom.schemas import MESSAGE_ORDER

# The processor that fuses classifier predictions, and its logical batch interval.
FUSION_PROCESSOR = "har_predict_aggr"
BATCH_MS = 10_000

# Maximum gate transitions handled by a filter instead of a join; covers over five years of daily pauses.
MAX_FILTER_TURNS = 4096

_WITHIN_BATCH_WINDOW = (
    f"PARTITION BY processor_name, batch_ms ORDER BY {', '.join(MESSAGE_ORDER)}"
)
_CROSS_BATCH_WINDOW = "PARTITION BY processor_name ORDER BY batch_ms"


def build_state_timeline(commands: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add ``state_before``, ``state_after`` and ``outcome`` to every command.

    The outcome is ``answered`` for a status query, ``applied`` for a command that changed the state
    and ``refused`` otherwise.
    """
    effects = _with_command_effects(commands, batch_ms)
    batch_start_states = _apply_state_transitions(
        _aggregate_batch_effects(effects), _CROSS_BATCH_WINDOW, "'STARTED'"
    ).selectExpr(
        "processor_name",
        "batch_ms",
        f"lag(state_after, 1, 'STARTED') OVER ({_CROSS_BATCH_WINDOW}) AS entered",
    )
    outcome = f"""CASE WHEN control_msg = '{GET_STATUS}' THEN 'answered'
                       WHEN state_before != state_after THEN 'applied' ELSE 'refused' END"""
    return (
        _apply_state_transitions(
            shuffle_join(effects, batch_start_states, ["processor_name", "batch_ms"]),
            _WITHIN_BATCH_WINDOW,
            "entered",
        )
        .withColumn(
            "state_before",
            F.expr(
                f"coalesce(lag(state_after) OVER ({_WITHIN_BATCH_WINDOW}), entered)"
            ),
        )
        .selectExpr(
            *commands.columns, "state_before", "state_after", f"{outcome} AS outcome"
        )
    )


def compact_commands(timeline: DataFrame) -> DataFrame:
    """Reduce a timeline to at most three commands per processor that lead to the same final state."""
    applied = timeline.filter("outcome = 'applied'").drop(
        "state_before", "state_after", "outcome"
    )
    return keep_latest(applied, ["processor_name", "control_msg"], MESSAGE_ORDER)


def build_status_replies(timeline: DataFrame) -> DataFrame:
    """Return one reply per status query, with the processor's state at the time of the query."""
    return timeline.filter("outcome = 'answered'").selectExpr(
        "message_id",
        "control_msg",
        "processor_name",
        "query_id",
        "state_after AS answer",
    )


def can_change_state(processor: str) -> Column:
    """Return a predicate that matches commands that could change the given processor's state."""
    return (F.col("processor_name") == processor) & F.col("control_msg").isin(
        START, PAUSE, STOP
    )


def gate(
    df: DataFrame,
    commands: DataFrame,
    processor: str = FUSION_PROCESSOR,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """Add ``batch_ms`` and drop rows whose batch ends with the processor not STARTED.

    A command therefore applies to the whole batch in which it arrives. Dropped rows are not deferred.
    Gate transitions depend only on the commands, so a filter on ``df`` is sufficient. Above
    ``MAX_FILTER_TURNS`` transitions, an equivalent anti join against the closed batches is used.
    """
    batched = df.drop("batch_ms").select(
        time_bucket_start("received_ms", batch_ms).alias("batch_ms"), "*"
    )
    effects = _with_command_effects(
        commands.filter(can_change_state(processor)), batch_ms
    )
    was_open = F.expr(f"lag(is_open, 1, true) OVER ({_CROSS_BATCH_WINDOW})")
    transitions = (
        _get_gate_states(effects)
        .withColumn("was_open", was_open)
        .filter("is_open != was_open")
    )
    transition_times = [
        ts
        for (ts,) in transitions.select("batch_ms")
        .orderBy("batch_ms")
        .take(MAX_FILTER_TURNS + 1)
    ]
    if len(transition_times) <= MAX_FILTER_TURNS:
        # Commands with a null timestamp sort first.
        n_transitions = transition_times.count(None) + search_sorted(
            [ts for ts in transition_times if ts is not None], "batch_ms"
        )
        return batched.filter(F.col("batch_ms").isNull() | (n_transitions % 2 == 0))

    noop_effects = batched.select(
        F.lit(processor).alias("processor_name"), "batch_ms"
    ).distinct()
    closed_batches = _get_gate_states(
        effects.unionByName(noop_effects, allowMissingColumns=True)
    ).filter("NOT is_open")
    return SideTable(closed_batches.select("batch_ms")).join_to(
        batched, ["batch_ms"], "left_anti"
    )


def _get_gate_states(effects: DataFrame) -> DataFrame:
    states = _apply_state_transitions(
        _aggregate_batch_effects(effects), _CROSS_BATCH_WINDOW, "'STARTED'"
    )
    return states.selectExpr(
        "processor_name", "batch_ms", "state_after = 'STARTED' AS is_open"
    )


def _with_command_effects(commands: DataFrame, batch_ms: int) -> DataFrame:
    return commands.withColumn(
        "batch_ms", time_bucket_start("received_ms", batch_ms)
    ).selectExpr(
        "*",
        f"CASE control_msg WHEN '{START}' THEN 'STARTED' WHEN '{PAUSE}' THEN 'PAUSED' END AS switch",
        "false AS stops_always",
        f"control_msg = '{STOP}' AS stops_if_paused",
    )


def _aggregate_batch_effects(effects: DataFrame) -> DataFrame:
    return (
        effects.withColumn(
            "earlier", F.expr(f"lag(switch) IGNORE NULLS OVER ({_WITHIN_BATCH_WINDOW})")
        )
        .groupBy("processor_name", "batch_ms")
        .agg(
            F.max_by(F.coalesce("switch", "earlier"), F.struct(*MESSAGE_ORDER)).alias(
                "switch"
            ),
            F.expr("bool_or(stops_if_paused AND earlier = 'PAUSED') AS stops_always"),
            F.expr("bool_or(stops_if_paused AND earlier IS NULL) AS stops_if_paused"),
        )
    )


def _apply_state_transitions(
    effects: DataFrame, window: str, initial: str
) -> DataFrame:
    """Apply per-command or per-batch effects in window order and add the resulting ``state_after``."""
    previous_state_ignoring_stops = (
        f"coalesce(lag(switch) IGNORE NULLS OVER ({window}), {initial})"
    )
    stop_condition = f"{initial} = 'STOPPED' OR stops_always OR (stops_if_paused AND _found = 'PAUSED')"
    is_stopped = f"bool_or({stop_condition}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return effects.withColumn(
        "_found", F.expr(previous_state_ignoring_stops)
    ).withColumn(
        "state_after", F.expr(f"IF({is_stopped}, 'STOPPED', coalesce(switch, _found))")
    )
