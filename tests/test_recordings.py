"""Tests for recording files on disk. All lines, including the corrupt ones, are synthetic."""

import json
from pathlib import Path

import pytest

from pulseloom import schemas
from pulseloom.jobs.recordings import (
    audit_files,
    backfill_vitals,
    prepare_replay,
    rebase_files,
    unpack_archive,
)
from pulseloom.sinks.files import get_current_version_folder
from pulseloom.sinks.vitals import VitalsTable
from pulseloom.sources.recordings import RecordingArchive, RecordingFiles
from pulseloom.sources.tables import load
from tests.support import read_json_lines, collect_sorted_rows, table


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "phone files+1"
    (root / "deeper").mkdir(parents=True)
    (root / "a.json").write_bytes(
        b'\xef\xbb\xbf{"v": 1.50, "timestamp" : 500}\r\nnull{"timestamp":800,"v":"x"}null\r\n\r\n{"timestamp": 200}'
    )
    (root / "b.json").write_text('{"timestamp": 7}\n{"timest\n{"timestamp": 7}\n')
    (root / "empty.txt").write_text("")
    (root / "deeper" / "c.json").write_text('{"timestamp": 1}\n')
    return root


@pytest.mark.parametrize(
    ("path", "names"),
    [
        ("a.json", ["a.json"]),
        ("", ["a.json", "b.json", "empty.txt"]),
        ("*.json", ["a.json", "b.json"]),
        ("{a,e*}.*", ["a.json", "empty.txt"]),
        ("*/*.json", ["deeper/c.json"]),
    ],
)
def test_source_accepts_file_folder_or_glob(spark, folder, path, names):
    source = RecordingFiles(spark, str(folder / path))
    assert [name for (name,) in collect_sorted_rows(source.files())] == names
    assert {
        name for (name,) in collect_sorted_rows(source.lines(), "file_path")
    } == set(names) - {"empty.txt"}


def test_source_rejects_missing_path_but_accepts_empty_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        RecordingFiles(spark, str(tmp_path / "nowhere"))
    assert collect_sorted_rows(audit_files(RecordingFiles(spark, str(tmp_path)))) == []


def test_audit_counts_blank_duplicate_and_out_of_order_lines(spark, folder):
    assert collect_sorted_rows(audit_files(RecordingFiles(spark, str(folder)))) == [
        ("a.json", 4, 3, 0, 1, 500, 200, 800),
        ("b.json", 3, 2, 1, 0, 7, 7, 7),
        ("empty.txt", 0, 0, 0, 0, None, None, None),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.json").write_text("".join(f"{n}\n" for n in range(1, 2_001)))
    lines_df = RecordingFiles(spark, str(tmp_path), block_bytes=700).lines()
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (n, str(n)) for n in range(1, 2_001)
    ]


def test_rebase_changes_only_timestamps_and_rerun_replaces_files(
    spark, folder, tmp_path
):
    output = tmp_path / "out"
    for now_ms in (1, 10_000):
        rebase_files(RecordingFiles(spark, str(folder)), str(output), now_ms)
    version_dir = Path(get_current_version_folder(spark, str(output / "recordings")))
    assert sorted(file.name for file in version_dir.iterdir()) == ["a.json", "b.json"]
    assert (version_dir / "a.json").read_text() == (
        '{"v": 1.50, "timestamp" : 10000}\n{"timestamp":10300,"v":"x"}\n{"timestamp": 9700}\n'
    )
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "file_path", "line_no", "line") == [
        ("a.json", 3, ""),
        ("b.json", 2, '{"timest'),
    ]


def test_rebase_rerun_drops_stale_files_and_quarantines_timestamp_overflow(
    spark, folder, tmp_path
):
    output = tmp_path / "out"
    rebase_files(RecordingFiles(spark, str(folder)), str(output), 1)
    (folder / "b.json").write_text("no longer readable")
    rebase_files(RecordingFiles(spark, str(folder)), str(output), 2**63 - 2)
    assert [
        file.name
        for file in Path(
            get_current_version_folder(spark, str(output / "recordings"))
        ).iterdir()
    ] == ["a.json"]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(output / "quarantine")), "file_path", "line_no", "reason"
    )
    assert quarantined_rows == [
        ("a.json", 2, "time_overflow"),
        ("a.json", 3, "unreadable"),
        ("b.json", 1, "unreadable"),
    ]


def test_audit_rebase_and_replay_support_max_length_file_names(spark, tmp_path):
    name = "名" * 85 + "/" + "名" * 83 + "_.json"
    source = unpack_archive(
        table(spark, schemas.RECORDING_ARCHIVE, [(name, '{"timestamp": 5}')]),
        str(tmp_path / "in"),
    )
    assert collect_sorted_rows(audit_files(source), "file_path", "readable") == [
        (name, 1)
    ]
    rebase_files(source, str(tmp_path / "rebased"), 7)
    prepare_replay(source, str(tmp_path / "replay"), 7)
    assert (
        read_json_lines(tmp_path / "rebased")
        == read_json_lines(tmp_path / "replay")
        == [{"timestamp": 7}]
    )


def test_replay_orders_by_file_name_and_preserves_nested_timestamps(spark, tmp_path):
    files = [
        ("f/2-z.json", '{"n": 3, "timestamp": 1}'),
        (
            "f/2_z.json",
            '{"n": 1, "inner": {"timestamp": 5}, "timestamp": 9}\n{"n": 2, "t\\u0069mestamp": 2}',
        ),
    ]
    source = unpack_archive(
        table(spark, schemas.RECORDING_ARCHIVE, files), str(tmp_path / "in")
    )
    prepare_replay(source, str(tmp_path / "out"), -4)
    assert read_json_lines(
        Path(get_current_version_folder(spark, str(tmp_path / "out")), "f")
    ) == [
        {"n": 1, "inner": {"timestamp": 5}, "timestamp": -4},
        {"n": 2, "timestamp": -4},
        {"n": 3, "timestamp": -4},
    ]


def test_unpack_archive_prevents_path_traversal(spark, tmp_path):
    names = [
        "../out.json",
        "/root.json",
        "a//b",
        "100%+.gz",
        "",
        "_hidden",
        "_hidden/x.json",
        "_hidden/x.json/y",
    ]
    files = [(name, "x") for name in names]
    source = unpack_archive(
        table(spark, schemas.RECORDING_ARCHIVE, files), str(tmp_path / "in")
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]
    assert collect_sorted_rows(source.lines(), "file_path", "line") == sorted(files)


def test_unpacked_files_match_archive(spark, hostile_fleet, tmp_path):
    archive_df = load(spark, hostile_fleet, "recordings")
    packed = RecordingArchive(archive_df)
    unpacked = unpack_archive(archive_df, str(tmp_path))
    assert collect_sorted_rows(packed.files()) == collect_sorted_rows(unpacked.files())
    assert collect_sorted_rows(packed.lines()) == collect_sorted_rows(
        unpacked.lines(), "file_path", "line_no", "line"
    )


def test_backfill_inserts_only_missing_rows_and_is_idempotent(spark, tmp_path):
    def make_line(ts: int, value: float) -> str:
        common_fields = {"eventtype": "rrinterval", "userid": "uu", "deviceid": "dd"}
        return json.dumps(common_fields | {"timestamp": ts, "interval": value})

    (tmp_path / "r.json").write_text(
        "\n".join([make_line(1, 0.1), make_line(2, 0.2), "junk", make_line(2, 0.3)])
    )
    vitals = VitalsTable(spark, str(tmp_path / "vitals"))
    hub_row = (
        1,
        "s",
        5,
        "e",
        "rrinterval",
        "uu",
        "dd",
        "band",
        1,
        None,
        None,
        None,
        0.9,
        None,
    )
    vitals.load_from_hub(table(spark, schemas.HUB_READINGS, [hub_row]))
    for _ in range(2):
        merged_df = backfill_vitals(
            RecordingFiles(spark, str(tmp_path / "r.json")), vitals, str(tmp_path)
        )
        assert collect_sorted_rows(merged_df, "time_stamp", "measure", "origin") == [
            (1, 0.9, "hub"),
            (2, 0.3, "recording"),
        ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("r.json", 3, "bad_body", "junk")
    ]
