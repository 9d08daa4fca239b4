"""Generate small adversarial tables with many ties, boundary values and malformed records.

All users, readings and deliberately corrupted payloads are synthetic test data.
Timestamps lie on a coarse grid around midnight, so they often coincide with each other and with
batch, interval and day boundaries.
"""

import json
import math
import random
from pathlib import Path
from urllib.parse import quote_plus

from pulseloom import schemas
from pulseloom.functions.activities import ACTIVITIES
from pulseloom.registry import BAND_SENSORS
from tests.support import write_parquet

MIDNIGHT_MS = 1_741_046_400_000
USERS = [
    "ana@x.example",
    "Ana@x.example",
    "bo+ł@x.example",
    "😀😀",
    "nomodel@x.example",
]
DEVICES = ["d1", "d2", "NA"]
SENSORS = (
    ["accelerometer"] * 4
    + ["gyroscope"] * 4
    + ["barometer"] * 4
    + ["ambientLight", "calorie", "uv"]
)
ABSENT = object()
EDGE_CASE_NUMBERS = [
    ABSENT,
    None,
    "",
    "n/a",
    "69",
    "69.9",
    "-7",
    "007",
    " 7",
    "7\n",
    "1e2",
    "1e999",
    "NaN",
    True,
    [1],
]
EDGE_CASE_NUMBERS += [
    69.9,
    -69.9,
    0,
    2**31 - 1,
    2**31,
    -(2**31),
    2147483647.5,
    1e30,
    {"a": 1},
]
EDGE_CASE_NAMES = [ABSENT, None, "", "x", "😀", 12345, ["ab"], " pad "]
EDGE_CASE_TIMESTAMPS = [
    ABSENT,
    None,
    0,
    -5,
    "1741046400000",
    1741046400000.0,
    2**63,
    True,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "42",
    '"text"',
    '{"a": 1}',
    "{'userid': 'ab', 'deviceid': 'cd'}",
]


def write_adversarial_tables(output_dir: Path, seed: int) -> None:
    generator = _AdversarialDataGenerator(seed)
    for name, schema in schemas.TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, getattr(generator, name)()
        )


class _AdversarialDataGenerator(random.Random):
    def moment(self) -> int:
        burst_offset_ms = self.choice(
            [-1_300_000, -600_000, 0, 0, 130_000, 3_600_000, 90_000_000]
        )
        return (
            MIDNIGHT_MS
            + burst_offset_ms
            + 2_500 * self.randint(-30, 30)
            + self.choice([0, 0, 0, 1, -1])
        )

    def delay(self) -> int:
        return self.rarely(
            self.choice([0, 1, 2_500, 10_000]),
            [60_000, 60_001, 600_000, 600_001, -600_000, -600_001],
        )

    def rarely(self, default, edge_cases: list, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def ids(self, count: int) -> list[int]:
        return self.sample(range(1, 2 * count), count)

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    def damaged(self, text: str) -> str | None:
        return self.rarely(
            text,
            [
                *EDGE_CASE_PAYLOADS,
                text[:-9],
                f"{text} x",
                f"{text}{text}",
                f"[{text}]",
                f" {text}\t",
            ],
        )

    def measures(self, sensor: str) -> dict:
        fields = BAND_SENSORS.fields.get(sensor.strip().lower(), ())
        return _present(
            {
                f.key: self.rarely(self.randint(1, 200), EDGE_CASE_NUMBERS, 0.3)
                for f in fields
            }
        )

    def reading(self) -> dict:
        other_sensors = ["HEARTRATE", " heartRate\t", "accel", "barometer", "uv", "gsr"]
        sensor = self.rarely(
            self.choice(["heartRate", "heartRate", "rrinterval", "skinTemperature"]),
            other_sensors,
            0.2,
        )
        location = {
            "longitude": self.rarely("1.5", EDGE_CASE_NUMBERS, 0.5),
            "latitude": -2.25,
        }
        common_fields = {
            "eventtype": self.rarely(sensor, EDGE_CASE_NAMES),
            "userid": self.rarely(self.choice(USERS), EDGE_CASE_NAMES),
            "deviceid": self.rarely(self.choice(DEVICES), EDGE_CASE_NAMES),
            "timestamp": self.rarely(
                self.moment(), [*EDGE_CASE_TIMESTAMPS, MIDNIGHT_MS // 1000]
            ),
            "trainingMode": self.rarely("WALKING", EDGE_CASE_NAMES),
            "macAddress": self.rarely("0A:0B", EDGE_CASE_NAMES, 0.5),
            "locationOfHandheld": self.rarely(
                _present(location), [ABSENT, None, {}, [1], "here"], 0.5
            ),
            "extra": self.rarely(ABSENT, [{"timestamp": 5, "userid": "nested"}]),
        }
        return _present(common_fields) | self.measures(sensor)

    def flat_requests(self):
        for request_id in self.ids(900):
            yield request_id, self.choice("aab"), self.moment(), self.damaged(
                json.dumps(self.reading())
            )

    def envelope_requests(self):
        for request_id in self.ids(250):
            events = [
                self.rarely(self.event(), [None, 1, [], {}])
                for _ in range(self.randint(0, 9))
            ]
            envelope = {
                "deviceID": self.rarely(self.choice(DEVICES), EDGE_CASE_NAMES),
                "userID": self.rarely(self.choice(USERS), EDGE_CASE_NAMES),
                "events": self.rarely(events, [ABSENT, None, {"a": 1}, "many", [None]]),
            }
            encoded = quote_plus(
                self.damaged(json.dumps(_present(envelope), ensure_ascii=False)) or ""
            )
            body = self.rarely(
                encoded,
                [
                    None,
                    "=",
                    f"{encoded}=",
                    f"{encoded}=1=2",
                    f"{encoded}&a=b",
                    "%7B%zz",
                ],
                0.2,
            )
            yield request_id, self.choice("aab"), self.moment(), body

    def event(self) -> dict:
        sensor = self.choice([*BAND_SENSORS.sensors, "pedometer", "Calorie", "gsr"])
        event = {
            "timeStamp": self.rarely(self.moment(), EDGE_CASE_TIMESTAMPS),
            "eventType": self.rarely(sensor, EDGE_CASE_NAMES),
            "trainingMode": self.rarely(self.choice(ACTIVITIES), EDGE_CASE_NAMES),
            "data": self.rarely(
                self.measures(sensor) | {"unlisted": 1}, [ABSENT, None, {}, [1], "x"]
            ),
        }
        return _present(event)

    def edge_messages(self):
        for message_id in self.ids(700):
            topic = self.choice(
                ["iot_band_heartRate", "iot_band_rrInterval", "iot_band_uv"]
            )
            reading = self.reading() | _present(
                {"eventId": self.choice(["e1", *EDGE_CASE_NAMES])}
            )
            # DuckDB formats exponents differently, so it cannot verify such numbers when passed through verbatim.
            reading = {key: value for key, value in reading.items() if value != 1e30}
            yield message_id, self.choice("aab"), topic, self.moment(), self.damaged(
                json.dumps(reading)
            )

    def hub_readings(self):
        rows = []
        for reading_id in self.ids(2_500):
            event_ms = self.moment()
            event_type = self.choice(
                [
                    "heartrate",
                    "heartRate",
                    "rrinterval",
                    "RRinterval",
                    "skinTemperature",
                ]
            )
            invalid_values = [None, math.nan, math.inf]
            rows.append(
                (
                    *(
                        reading_id,
                        self.choice("abc"),
                        event_ms + self.delay(),
                        self.choice(["e", "NA", None]),
                    ),
                    self.rarely(event_type, [None, " heartrate", "barometer"]),
                    self.rarely(self.choice(USERS[:3]), [None, "NA", "", USERS[3]]),
                    *(
                        self.rarely(self.choice(DEVICES), [None]),
                        "band",
                        self.rarely(event_ms, [None, 0, event_ms // 1000]),
                    ),
                    self.choice(["walking", "WALKING", "NA", "", None]),
                    *(
                        self.rarely(self.randint(60, 64), [None, 0]),
                        self.rarely(1, [0, None]),
                    ),
                    self.rarely(
                        self.choice([0.29, 0.3, 0.75, 1.0, 2.0, 2.01]), invalid_values
                    ),
                    self.rarely(self.choice([31.5, 32.25]), invalid_values),
                )
            )
        return self.with_copies(rows)

    def delivery_log(self):
        status_codes = [204, 204, 500, None]
        return self.with_copies(
            [
                (n, self.choice("ab"), self.moment(), self.choice(status_codes), "")
                for n in self.ids(900)
            ]
        )

    def recordings(self):
        file_names = [
            "2_b.json",
            "2-a.json",
            "2_a.json",
            "10.json",
            "_hid den%20+.json",
            ".dot",
            "ü:[x]*.gz",
        ]
        prefixes = ["", "up/a/", "up/a=b/", "../", "/abs//"]
        for path in (prefix + name for prefix in prefixes for name in file_names):
            lines = [
                self.damaged(json.dumps(self.reading())) or ""
                for _ in range(self.choice([0, 1, 6, 15]))
            ]
            lines = [
                self.rarely(line, [f"null{line}", f"{line}null"], 0.3)
                for line in lines + lines[:2]
            ]
            newline = self.choice(["\n", "\r\n"])
            yield path, self.choice(["", "\ufeff"]) + newline.join(lines) + self.choice(
                ["", newline, newline * 2]
            )

    def prediction(self) -> tuple:
        sensor = self.choice(SENSORS)
        processor = self.rarely(
            f"har_randomforest_{sensor}",
            [f"har_svm_{sensor}", sensor, "har_Gyroscope", None],
        )
        class_id = self.choice([0, 0, 1, 1, 2, 3])
        result = self.rarely(
            self.choice(
                [ACTIVITIES[class_id], class_id, class_id + 0.5, f"{class_id}.0"]
            ),
            [None],
            0.15,
        )
        result = self.rarely(result, ["sitting", "1.", "1\n", 4, -1, -0.0, "", True])
        return (
            f"e{self.randint(1, 900)}",
            processor,
            self.rarely(self.choice(USERS), [None]),
            result,
            self.moment(),
        )

    def ensemble_messages(self):
        message_ids = iter(self.ids(2_400))
        for _ in range(2_200):
            fields = dict(
                zip(
                    ["eventId", "processor_name", "userid", "result", "time_stamp"],
                    self.prediction(),
                )
            )
            arrival_ms = fields["time_stamp"] + self.delay()
            fields["time_stamp"] = self.rarely(
                fields["time_stamp"], EDGE_CASE_TIMESTAMPS, 0.05
            )
            payload = self.damaged(
                json.dumps(self.rarely(_present(fields), [[_present(fields), 7]]))
            )
            yield next(message_ids), self.choice(
                ["har_gyroscope", "har_uv", "control"]
            ), arrival_ms, payload
        commands = (
            ["get_processor_status"] * 3
            + ["start_processor"] * 4
            + ["pause_processor", "destroy_processor"]
        )
        for message_id in message_ids:
            timestamp_ms = self.moment()
            processor = self.choice(
                ["har_predict_aggr", "har_predict_aggr", "p1", "p2"]
            )
            can_stop = (
                processor != "har_predict_aggr"
                or timestamp_ms > MIDNIGHT_MS + 90_030_000
            )
            control_message = {
                "control_msg": self.rarely(
                    self.choice(commands + ["stop_processor"] * 2 * can_stop),
                    EDGE_CASE_NAMES,
                ),
                "processor_name": self.rarely(processor, EDGE_CASE_NAMES),
                "query_id": self.rarely("q", EDGE_CASE_NAMES),
                "answer": self.rarely(ABSENT, [None, "PAUSED"]),
            }
            payload = json.dumps(_present(control_message))
            payload = self.rarely(
                payload, [payload.replace("control_msg", "control\\u005fmsg")]
            )
            yield message_id, self.rarely(
                "control", ["har_uv"]
            ), timestamp_ms, self.damaged(payload)

    def sensor_predictions(self):
        rows = []
        for prediction_id in self.ids(2_500):
            event_id, processor, user, result, event_ms = self.prediction()
            result_text = None if result is None else str(result)
            rows.append(
                (
                    prediction_id,
                    event_ms + self.delay(),
                    self.rarely(event_id, [None]),
                    processor,
                    user,
                    result_text,
                )
                + (self.rarely(event_ms, [None, 0], 0.03),)
            )
        return self.with_copies(rows)

    def activity_labels(self):
        for label_id in self.ids(120):
            start = self.moment()
            end = self.rarely(
                start + self.choice([0, 1, 2_500, 40_000, 75_000]),
                [None, start - 9, 2**63 - 1],
                0.07,
            )
            activity = self.rarely(self.choice(ACTIVITIES), [None, "NONE", "walking"])
            yield label_id, self.rarely(self.choice(USERS), [None]), self.rarely(
                start, [None, -7], 0.03
            ), end, activity

    def model_files(self):
        local = [
            f"sk_{sensor}_{user}_{model_type}_model"
            for user in USERS[:4]
            for sensor in "ab"
            for model_type in ("rf", "ｚ")
        ]
        local += [
            "sk_a_b_model",
            "____",
            "sk_a_b_c_d_e",
            "",
            "sk_a_ana@x.example_😀_model",
            local[0],
        ]
        paths = [
            "/m/a_u.mdl",
            "/n/a_u.MDL",
            "a_u.Mdl_x",
            "/m_n/a.mdl",
            "/m/_",
            "/m/a_v.mdl.mdl",
            "/m/a_w.mDl",
        ]
        legacy = [
            f"{padding}1 2  3 4 5 6 7 {path}{padding}"
            for path in paths
            for padding in ("", "  ")
        ] + ["Found 3 items"]
        lines = [("local", line) for line in local] + [
            ("legacy", line) for line in legacy + local[:1]
        ]
        return [(line_number, *line) for line_number, line in enumerate(lines)]

    def bayes_models(self):
        for user in USERS[:4]:
            for activity in self.sample([*ACTIVITIES, "RUNNING"], 4):
                weights = [self.choice([-0.1, -0.2, -0.3, -2.5]) for _ in range(12)]
                invalid_weights = [
                    weights[:11],
                    [*weights, -1.0],
                    [None, *weights[1:]],
                    [-math.inf, *weights[1:]],
                ]
                yield user, activity, self.rarely(-1.0, [math.nan]), self.rarely(
                    weights, invalid_weights
                )

    def forest_nodes(self):
        for user in USERS[:3]:
            for tree_id in range(8):
                stack = [self.rarely(1, [2, 0])]
                while stack:
                    node_id = stack.pop()
                    if 0 < node_id < 2**40 and self.random() < (
                        0.8 if node_id < 8 else 0.4
                    ):
                        threshold = self.choice(
                            [-1.0, 0.0, 0.5, 1.0, 1.5, 2.5, 3.5, 4.0, 1e300]
                        )
                        feature_index = self.rarely(self.randrange(7), [7, -1], 0.02)
                        yield user, tree_id, node_id, feature_index, self.rarely(
                            threshold, [None, math.nan], 0.02
                        ), None
                        stack += self.rarely(
                            [2 * node_id, 2 * node_id + 1],
                            [[2 * node_id], [4 * node_id]],
                            0.04,
                        )
                    else:
                        yield user, tree_id, node_id, None, None, self.rarely(
                            self.randrange(4), [None, 4], 0.02
                        )


def _present(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
