"""The command line: one sub-command per job. A job reads ``source`` and writes below ``output``."""

import argparse
import pkgutil
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import collectors, edge, recordings, training
from pulseloom.jobs.ensemble import ALGORITHMS, EnsembleSettings, run_ensemble
from pulseloom.jobs.promotion import promote_models
from pulseloom.jobs.recognition import recognize_activities
from pulseloom.models.fleet_forest import PARTITIONS
from pulseloom.operators.batching import BATCH_LIMITS
from pulseloom.operators.buffers import ENVELOPE_FLUSH_MS, FLAT_FLUSH_MS
from pulseloom.operators.envelope import kept_events
from pulseloom.operators.metrics import ACTIVITY_METRIC, POINTS_PER_POST
from pulseloom.plans.intake import checked_envelopes
from pulseloom.plans.predictions import bayes_features, ensemble_vectors
from pulseloom.session import get_session
from pulseloom.settings_files import FusionFileConfig, GatewayFileConfig, read_settings
from pulseloom.sinks.activities import (
    STANDARD_SINKS,
    make_metric_store_sink,
    write_metrics,
)
from pulseloom.sources.recordings import RecordingFiles
from pulseloom.sources.tables import load, read_stream
from pulseloom.sources.topics import split_names
from pulseloom.streaming import vitals
from pulseloom.streaming.alignment import SensorAligner
from pulseloom.streaming.base import StreamJob
from pulseloom.streaming.collectors import (
    EnvelopeCollector,
    FlatCollector,
    HubRouting,
    TimedForwarder,
)
from pulseloom.streaming.control import StatusResponder
from pulseloom.streaming.edge import EdgeForwarder
from pulseloom.streaming.ensemble import StreamingEnsemble
from pulseloom.streaming.services import FusionService, GatewayService

# Streaming jobs that need no job-specific settings.
STREAMS = {
    "flat-collector": FlatCollector,
    "timed-forwarder": TimedForwarder,
    "envelope-collector": EnvelopeCollector,
    "hub-routing": HubRouting,
    "status-responder": StatusResponder,
    "sensor-aligner": SensorAligner,
    "vitals-table": vitals.VitalsUpsertJob,
    "vitals-board": vitals.LatestVitalsJob,
    "wear-sessions": vitals.WearSessions,
    "rolling-heart-rate": vitals.RollingHeartRate,
    "novelty-alerts": vitals.NoveltyAlerts,
}
MODELS = (
    "bayes",
    "user-forests",
    "shared-forest",
    "sensor-classifiers",
    "recognition-chain",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.run(
        SparkSession.getActiveSession() or get_session(f"pulseloom {options.command}"),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulseloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *, supports_streaming: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("source")
        sub.add_argument("output")
        if supports_streaming:
            sub.add_argument(
                "--follow",
                metavar="INTERVAL",
                nargs="?",
                const="",
                help="run as a stream: every INTERVAL (such as '10 seconds'), or until the source is caught up",
            )
        return sub

    sender_kwargs = {
        "metavar": "MODULE:NAME",
        "type": pkgutil.resolve_name,
        "help": "posts the outbox to the hub",
    }

    sub = add_command("flat-collector", _run_flat_collector)
    sub.add_argument("--period-ms", type=int, default=FLAT_FLUSH_MS)
    sub.add_argument("--sender", **sender_kwargs)

    sub = add_command("envelope-collector", _run_envelope_collector)
    sub.add_argument("--period-ms", type=int, default=ENVELOPE_FLUSH_MS)

    add_command("sensor-tables", _run_sensor_tables)
    add_command("raw-writer", _run_raw_writer)

    sub = add_command("forward", _run_forwarder, supports_streaming=True)
    sub.add_argument("--topics", default=edge.ForwarderSettings.topics)
    sub.add_argument("--sensors", default=edge.ForwarderSettings.sensors)
    sub.add_argument(
        "--batch-size",
        nargs=2,
        action="append",
        default=[],
        metavar=("SENSOR", "MESSAGES"),
    )
    sub.add_argument("--sender", **sender_kwargs)

    for name, handler in (("rebase", _run_rebase), ("replay-order", _run_replay_order)):
        add_command(name, handler).add_argument(
            "--now-ms", type=int, default=time.time_ns() // 10**6
        )

    sub = add_command("ensemble", _run_ensemble, supports_streaming=True)
    sub.add_argument("--algorithm", required=True, choices=ALGORITHMS)
    sub.add_argument(
        "--topics", required=True, help="separated by semicolons, or * for all"
    )
    sub.add_argument("--models", required=True, help="the folder of the model tables")
    sub.add_argument("--reference-sensor", default=EnsembleSettings.reference_sensor)
    sub.add_argument("--window-ms", type=int, default=EnsembleSettings.window_ms)
    sub.add_argument(
        "--sensors",
        default=";".join(EnsembleSettings.sensors),
        help="to align, or * for all seen",
    )
    sub.add_argument("--control-topic", default=EnsembleSettings.control_topic)
    sub.add_argument("--batch-ms", type=int, default=EnsembleSettings.batch_ms)
    sub.add_argument("--metric-name", default=ACTIVITY_METRIC)
    sub.add_argument("--points-per-post", type=int, default=POINTS_PER_POST)
    sub.add_argument(
        "--sender", **sender_kwargs | {"help": "posts the points to a metric store"}
    )

    add_command(
        "gateway-service", _run_gateway_service, supports_streaming=True
    ).add_argument("--sender", **sender_kwargs)
    add_command("fusion-service", _run_fusion_service, supports_streaming=True)

    sub = add_command("train", _run_training)
    sub.add_argument("--model", required=True, choices=MODELS)
    sub.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS,
        help="over which fleet-wide forests are trained",
    )
    add_command("promote", _run_promotion).add_argument(
        "--models", required=True, help="the folder of the current models"
    )

    add_command("stream", _run_stream, supports_streaming=True).add_argument(
        "--job", required=True, choices=STREAMS
    )
    add_command("query", _run_query).add_argument(
        "--name", required=True, help="such as vitals.heart_rate_variability"
    )
    return parser


def _run_flat_collector(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check flat posts and forward their readings to the hub."""
    collectors.collect_flat(
        spark,
        options.source,
        options.output,
        options.sender,
        period_ms=options.period_ms,
    )


def _run_envelope_collector(spark: SparkSession, options: argparse.Namespace) -> None:
    """Unpack form posts and report each flush."""
    collectors.collect_envelopes(
        spark, options.source, options.output, period_ms=options.period_ms
    )


def _run_sensor_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one typed table per sensor from form posts."""
    collectors.store_payloads(spark, options.source, options.output)


def _run_raw_writer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store edge messages per sensor and publish their fields as points."""
    edge.write_raw(spark, options.source, options.output)


def _run_forwarder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forward edge messages in batches by count."""
    limits = BATCH_LIMITS | {
        sensor.lower(): int(size) for sensor, size in options.batch_size
    }
    settings = edge.ForwarderSettings(
        options.topics, options.sensors, limits, sender=options.sender
    )
    if options.follow is None:
        edge.forward(spark, options.source, options.output, settings)
    else:
        _start_and_await(EdgeForwarder(spark, options.output, settings), options)


def _run_rebase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite recordings so that each starts now."""
    recordings.rebase_files(
        RecordingFiles(spark, options.source), options.output, options.now_ms
    )


def _run_replay_order(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put recorded lines in replay order, all stamped now."""
    recordings.prepare_replay(
        RecordingFiles(spark, options.source), options.output, options.now_ms
    )


def _run_ensemble(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fuse classifier messages into activities."""
    sinks = {
        **STANDARD_SINKS,
        "metrics": partial(write_metrics, name=options.metric_name),
    }
    if options.sender:
        sinks["metric store"] = make_metric_store_sink(
            options.sender, options.points_per_post, options.metric_name
        )
    passthrough = (
        "algorithm",
        "topics",
        "models",
        "reference_sensor",
        "window_ms",
        "control_topic",
        "batch_ms",
    )
    sensors = None if options.sensors == "*" else tuple(split_names(options.sensors))
    settings = EnsembleSettings(
        **{name: getattr(options, name) for name in passthrough},
        sinks=sinks,
        sensors=sensors,
    )
    if options.follow is None:
        run_ensemble(spark, options.source, options.output, settings)
    else:
        _start_and_await(StreamingEnsemble(spark, options.output, settings), options)


def _run_gateway_service(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forward a broker's sensor records as the settings file ``source`` says."""
    service = GatewayService(
        spark,
        options.output,
        read_settings(spark, options.source, GatewayFileConfig),
        options.sender,
    )
    _start_and_await(service, options, service.records())


def _run_fusion_service(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fuse a broker's classifier records and answer status queries as the settings file ``source`` says."""
    service = FusionService(
        spark, options.output, read_settings(spark, options.source, FusionFileConfig)
    )
    _start_and_await(service, options, service.records())


def _run_training(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train models on a data folder and keep them in the output folder."""
    data_dir, output = options.source, options.output
    load_labels = partial(load, spark, data_dir, "activity_labels")
    match options.model:
        case "bayes":
            training.train_bayes(bayes_features(spark, data_dir), load_labels(), output)
        case "user-forests":
            training.train_user_forests(
                ensemble_vectors(spark, data_dir), load_labels(), output
            )
        case "shared-forest":
            training.train_shared_forest(
                ensemble_vectors(spark, data_dir),
                load_labels(),
                output,
                options.partitions,
            )
        case "sensor-classifiers":
            training.train_sensor_classifiers(
                kept_events(checked_envelopes(spark, data_dir)),
                output,
                options.partitions,
            )
        case "recognition-chain":
            recognize_activities(
                kept_events(checked_envelopes(spark, data_dir)), output
            )


def _run_promotion(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain the naive Bayes models on a data folder, and keep each user's better one in the output folder."""
    labels = load(spark, options.source, "activity_labels")
    promote_models(
        bayes_features(spark, options.source), labels, options.models, options.output
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the other continuous jobs on a folder in which files land."""
    _start_and_await(STREAMS[options.job](spark, options.output), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder and write its result to a new Parquet folder."""
    query = pkgutil.resolve_name(f"pulseloom.plans.{options.name}")
    query(spark, options.source).write.parquet(options.output)


def _start_and_await(
    job: StreamJob, options: argparse.Namespace, stream: DataFrame | None = None
) -> None:
    if stream is None:
        stream = read_stream(job.spark, options.source, job.input_schema)
    trigger = (
        {"processingTime": options.follow} if options.follow else {"availableNow": True}
    )
    job.start(stream, **trigger).awaitTermination()
