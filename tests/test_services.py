"""Tests for the broker services, run from settings files against directories of synthetic records."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseloom import schemas
from pulseloom.cli import main
from pulseloom.settings_files import FusionFileConfig, GatewayFileConfig, read_settings
from pulseloom.streaming.services import FusionService, GatewayService
from tests.support import read_json_lines, collect_sorted_rows, write_parquet

GATEWAY_TOML = 'gateway = "site"\ntopics = "a; b"\nsensors = "heartrate; uv"\nbatch_sizes = { heartrate = 2, uv = 3 }\n'


def write_settings_file(base_dir, toml_text: str) -> str:
    (base_dir / "records").mkdir(exist_ok=True)
    (base_dir / "settings.toml").write_text(
        f'{toml_text}[broker]\nfolder = "{base_dir}/records"\n'
    )
    return str(base_dir / "settings.toml")


def write_landing_records(base_dir, records: list[tuple]) -> None:
    """Write (offset, topic, arrival time, message) records to the landing directory as Parquet."""
    offsets, topics, arrival_times, messages = zip(*records)
    values = pa.array(
        [message and json.dumps(message).encode() for message in messages], pa.binary()
    )
    columns = {
        "offset": offsets,
        "topic": topics,
        "received_ms": arrival_times,
        "value": values,
    }
    partitions = pa.array([0] * len(records), pa.int32())
    pq.write_table(
        pa.table(columns | {"partition": partitions}),
        base_dir / "records" / f"{offsets[0]}.parquet",
    )


def test_gateway_tracks_record_outcomes_across_restart(spark, tmp_path):
    settings_path = write_settings_file(tmp_path, GATEWAY_TOML)
    output_dir = str(tmp_path / "out")
    heart_rate = {"eventtype": " HeartRate", "rate": "71"}
    uv = {"eventtype": "uv"}
    for records in (
        [
            (1, "a", 9, heart_rate),
            (2, "a", 8, uv),
            (3, "b", 7, None),
            (4, "other", 6, heart_rate),
        ],
        [
            (5, "b", 5, heart_rate),
            (6, "a", 4, {"eventtype": "gsr"}),
            (7, "a", 3, heart_rate),
        ],
    ):
        write_landing_records(tmp_path, records)
        main(["gateway-service", settings_path, output_dir])
    outcomes_df = GatewayService(
        spark, output_dir, read_settings(spark, settings_path, GatewayFileConfig)
    ).result()
    assert collect_sorted_rows(outcomes_df, "record_offset", "outcome", "batch_no") == [
        *[(1, "sent", 1), (2, "waiting", None), (3, "unreadable", None)],
        *[(5, "sent", 1), (6, "ignored", None), (7, "waiting", None)],
    ]
    sent = [
        (line["gateway"], line["rate"], line["user_id"])
        for line in read_json_lines(tmp_path / "out" / "outbox")
    ]
    assert sent == [("site", 71, "NA")] * 2


def test_fusion_service_publishes_activities_and_still_reports_status_when_paused(
    spark, tmp_path
):
    def make_command(command: str, **extra_fields) -> dict:
        return {
            "control_msg": command,
            "processor_name": "har_predict_aggr",
            "query_id": "q",
            **extra_fields,
        }

    def make_prediction(ts: int) -> dict:
        metadata = {"eventId": "e", "processor_name": "har_randomforest_gyroscope"}
        return metadata | {"userid": "u", "result": "SITTING", "time_stamp": ts}

    write_parquet(
        tmp_path / "bayes_models.parquet",
        schemas.BAYES_MODELS,
        [("u", "WALKING", 0.0, [0.0] * 12)],
    )
    toml_text = f'topics = "t"\noutput_topic = "fused"\nmodels = "{tmp_path}"\nbatch_ms = 10\nmetric_name = "m"\n'
    settings_path = write_settings_file(tmp_path, toml_text + "points_per_post = 1\n")
    output_dir = tmp_path / "out"
    status_query = make_command("get_processor_status")
    for records in (
        [
            (1, "t", 1, make_prediction(1)),
            (2, "control", 2, status_query),
            (3, "unheard", 3, make_command("pause_processor")),
        ],
        [
            (4, "t", 4, make_prediction(2)),
            (5, "t", 11, make_prediction(3)),
            (6, "control", 12, make_command("pause_processor")),
        ]
        + [
            (7, "control", 21, status_query),
            (8, "control", 22, status_query | {"answer": "PAUSED"}),
        ],
    ):
        write_landing_records(tmp_path, records)
        main(["fusion-service", settings_path, str(output_dir)])
    published_df = FusionService(
        spark, str(output_dir), read_settings(spark, settings_path, FusionFileConfig)
    ).result()
    assert collect_sorted_rows(
        published_df, "topic", "time_stamp", "activity", "answer"
    ) == [
        *[("control", None, None, "PAUSED"), ("control", None, None, "STARTED")],
        *[("fused", 1, "WALKING", None), ("fused", 2, "WALKING", None)],
    ]
    assert sorted(
        pq.read_table(output_dir / "activities")["time_stamp"].to_pylist()
    ) == [1, 2]
    assert [point["name"] for point in read_json_lines(output_dir / "metrics")] == [
        "m",
        "m",
    ]
    assert len(pq.read_table(output_dir / "posts")) == 2


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('gateway = "site"', "", "missing setting: gateway"),
        (
            'gateway = "site"',
            'gateway = "site"\ngatway = "x"',
            "unknown setting: gatway",
        ),
        ('"site"', '""', "gateway must be"),
        ('"a; b"', '" ; "', "at least one"),
        ("uv = 3", "uv = 0", "batch_sizes.uv"),
        (", uv = 3", "", "batch_sizes.uv"),
        ("heartrate; uv", "pulse", "unknown sensor"),
    ],
)
def test_invalid_setting_raises_descriptive_error(spark, tmp_path, old, new, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_settings(
            spark,
            write_settings_file(tmp_path, GATEWAY_TOML.replace(old, new)),
            GatewayFileConfig,
        )
