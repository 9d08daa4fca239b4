"""Tests for column expressions and the sensor registry. The malformed JSON inputs are synthetic."""

import pytest

from pulseloom.functions import activities, sensors, times, values
from pulseloom.functions.json_values import (
    JsonObject,
    quote_numbers,
    to_json_message,
    with_json,
)
from pulseloom.registry import BAND_SENSORS, Field
from tests.support import collect_sorted_rows, table

DOC = JsonObject("doc")


def evaluate(spark, data_type: str, inputs, *columns) -> dict:
    """Evaluate the column expressions with each input as column ``v`` and return the results keyed by input."""
    df = table(spark, f"v {data_type}", [(value,) for value in inputs])
    if data_type == "string":
        df = with_json(df, "v", "doc")
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("v", *columns).collect()
    }


def test_exists_requires_single_valid_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": [1, null]}}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "{a: 1}",
        "\ufeff{}",
        '{"a": 1} // note',
    ]
    assert evaluate(spark, "string", valid + invalid, DOC.exists()) == {
        text: text in valid for text in valid + invalid
    }


def test_reads_fields_by_json_type(spark):
    cases = {
        # Expected values: (string, integer, whole_number, number)
        "69": (None, 69, 69, 69.0),
        '"69"': ("69", None, 69, 69.0),
        "69.9": (None, None, 69, 69.9),
        "-69.9": (None, None, -69, -69.9),
        '"69.9"': ("69.9", None, None, 69.9),
        "69.0": (None, None, 69, 69.0),
        "1e2": (None, None, 100, 100.0),
        "0.0000001": (None, None, 0, 1e-7),
        "2147483648": (None, 2**31, None, 2.0**31),
        "9223372036854775808": (None, None, None, 2.0**63),
        "1e999": (None, None, None, None),
        '" 69"': (" 69", None, None, None),
        '"NaN"': ("NaN", None, None, None),
        '""': ("", None, None, None),
        "true": (None, None, None, None),
        "null": (None, None, None, None),
        "[69]": (None, None, None, None),
    }
    expected = {
        f'{{"k": {literal}, "K": 1}}': typed_values
        for literal, typed_values in cases.items()
    }
    columns = [
        DOC.string("k"),
        DOC.integer("k"),
        DOC.whole_number("k"),
        DOC.number("k"),
    ]
    assert evaluate(spark, "string", expected, *columns) == expected


def test_distinguishes_missing_key_from_null_value(spark):
    expected = {
        '{"k": null}': (True, 1),
        '{"K": 1, "j": 2}': (False, 2),
        "[1]": (False, 0),
    }
    assert evaluate(spark, "string", expected, DOC.has("k"), DOC.size()) == expected


def test_duplicate_key_keeps_last_value(spark):
    expected = {'{"k": 1, "k": 2, "extra": {"a": 1, "a": 1}}': 2}
    assert evaluate(spark, "string", expected, DOC.integer("k")) == expected


def test_reads_fields_as_raw_text(spark):
    expected = {
        f'{{"in": {{"k": 7.0}}, "k": {text}}}': text
        for text in ("72.50", "1E3", "-0", "72", "true", "[1]")
    }
    assert evaluate(spark, "string", expected, DOC.as_written("k", "v")) == expected


def test_quote_numbers_preserves_number_format_and_existing_strings(spark):
    long_text = "x1\\\\" * 50_000
    text = f'{{"a": 72.50, "b1": "2 \\" 3", "c": [-1E+2, true], "d": "{long_text}", "e": 0}}'
    quoted = f'{{"a": "72.50", "b1": "2 \\" 3", "c": ["-1E+2", true], "d": "{long_text}", "e": "0"}}'
    assert evaluate(spark, "string", [text], quote_numbers("v")) == {text: quoted}


def test_json_messages_preserve_nulls(spark):
    assert collect_sorted_rows(
        table(spark, "a int, b string", [(1, None)]).select(to_json_message("*"))
    ) == [('{"a":1,"b":null}',)]


def test_parses_activity_from_name_or_code(spark):
    expected = {"WALKING_DOWN": 3, "1": 1, "1.5": 1, "0.0": 0}
    expected |= dict.fromkeys(
        ["walking", "WALKING ", "4", "-1", "1.", "01", "1\n", "", None]
    )
    assert (
        evaluate(spark, "string", expected, activities.activity_code("v")) == expected
    )


def test_activity_label_encodings(spark):
    expected = {
        "SITTING": (0, 1, 0),
        "WALKING": (1, 2, 1),
        "WALKING_UP": (2, 3, 3),
        "WALKING_DOWN": (3, 4, 2),
    }
    encodings = [
        activities.activity_code("v"),
        activities.metric_value("v"),
        activities.alphabetical_index("v"),
    ]
    assert evaluate(spark, "string", expected, *encodings) == expected
    expected_names = {-1: None, 2: "WALKING_UP", 4: None}
    assert (
        evaluate(spark, "int", expected_names, activities.activity_name("v"))
        == expected_names
    )


def test_normalizes_sensor_names_and_maps_families(spark):
    normalized_name = sensors.normalize_sensor_name("v")
    expected = {
        " heartRate\t\r\n": ("heartrate", "physiological"),
        "ACCEL": ("accelerometer", "activity"),
        "accel2": ("accel2", None),
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            normalized_name,
            sensors.sensor_family(normalized_name),
        )
        == expected
    )


def test_formats_timestamps_as_utc_during_dst_gap(spark):
    expected = {1_741_487_400_999: "2025-03-09T02:30:00", -1: "1969-12-31T23:59:59"}
    assert (
        evaluate(
            spark,
            "bigint",
            expected,
            times.format_utc_timestamp(times.epoch_seconds("v")),
        )
        == expected
    )


def test_time_bucketing_and_duration_formatting(spark):
    assert evaluate(spark, "bigint", [-1, 9, 10], times.time_bucket_start("v", 10)) == {
        -1: -10,
        9: 0,
        10: 10,
    }
    expected = {579_900_999: "161 Hours 5 Minutes 0 Seconds"}
    assert evaluate(spark, "bigint", expected, times.format_duration("v")) == expected


def test_uuids_differ_for_keys_with_same_concatenation(spark):
    keys_df = table(
        spark, "a string, b string", [("x", "yz"), ("xy", "z"), ("x", "yz")]
    )
    uuids = {
        row[0] for row in keys_df.select(values.deterministic_uuid("a", "b")).collect()
    }
    assert [[len(part) for part in uuid.split("-")] for uuid in uuids] == [
        [8, 4, 4, 4, 12]
    ] * 2


def test_extending_registry_does_not_mutate_original():
    extended = BAND_SENSORS.with_sensor(
        " GSR ", Field("resistance", "resistance", "int")
    )
    assert extended.table_columns("user_id")["gsr"] == ["user_id", "resistance"]
    assert "gsr" not in BAND_SENSORS.sensors


def test_registry_rejects_unknown_and_conflicting_types():
    with pytest.raises(ValueError, match="type must be"):
        Field("a", "a", "blob")
    with pytest.raises(ValueError, match="two types"):
        BAND_SENSORS.with_sensor("breath", Field("rate", "rate", "double"))
