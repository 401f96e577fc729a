"""Small input tables that cover edge cases. All rows, including the corrupted payloads, are synthetic.

Timestamps lie on a five-minute grid, plus or minus a microsecond, so that thresholds such as "one hour" are both hit
exactly and narrowly missed. The data is skewed (one device sends a third of the rows), and arrival numbers are out of
order relative to arrival times.
"""

import datetime
import json
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugewatch.sources.catalog import SCHEMAS

START = datetime.datetime(2024, 3, 5, tzinfo=datetime.UTC)
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
STEP = datetime.timedelta(minutes=5)
TICK = datetime.timedelta(microseconds=1)

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_CHANNELS = ["use"] * 5 + [
    "gen",
    "gen",
    "temperature",
    "Use",
    "pulse_count",
    "a/b=°C %",
    "",
]
_EDGE_CASE_CELLS = [
    "",
    " 1.5\t",
    "2f",
    "NaN",
    "-Infinity",
    "nan",
    "inf",
    "1_000",
    "2 kW",
    "１２",
    "+.5e1",
    "7.",
]


def device_id(number: int) -> str:
    """Return a deterministic UUID for the given number."""
    return str(uuid.UUID(int=random.Random(number).getrandbits(128)))


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to the data directory as Parquet. Omitted tables are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    tables = {
        "sensor_readings": readings,
        "sensor_messages": _messages(rng, [row[4] for row in readings if row[4]]),
        "meter_csv_lines": _generate_csv_lines(rng),
        "meter_rows": _generate_meter_rows(rng),
        "devices": _generate_devices(rng),
        "reading_reviews": [
            (rng.choice(readings)[0], START, rng.choice([True, False, None]))
            for _ in range(400)
        ],
        "feed_profiles": [(device_id(100 + i), 1.5 + i) for i in range(3)],
        "channel_limits": [
            ("use", 0.0, 12.0, 3.0),
            ("gen", None, 10.0, None),
            ("", 9.0, None, 1.0),
            ("co2", 0, 1, 1),
        ],
        "events": _generate_events(rng),
        "orders": [
            (order_key, user, value, time)
            for order_key, (_, time, user, value) in enumerate(_generate_events(rng))
        ],
    }
    messages = tables["sensor_messages"]
    tables |= {
        "retained_messages": messages,
        "outlier_messages": _generate_alerts(rng, messages),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < share * len(edge_cases) else default


def _random_device(rng: random.Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(1, 14)


def _random_value(rng: random.Random, device: int) -> float:
    value = _maybe_edge_case(rng, rng.gauss(10, 1), 0.0, -0.0, 12.0, 9.0)
    value = _maybe_edge_case(rng, value, -999.0, rng.uniform(30, 300), share=0.015)
    return (
        _maybe_edge_case(rng, value, math.nan, math.inf, -math.inf, share=0.02)
        if device in (1, 2)
        else value
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(1000):
        device = _random_device(rng)
        channel = rng.choice(_CHANNELS)
        arrived_at = START + STEP * rng.choice(
            [rng.randrange(860), 12 * rng.randrange(72), rng.randrange(300, 330)]
        )
        delay = STEP * rng.choice([0, 0, 0, 1, 2, -2, 12, 288]) + TICK * rng.choice(
            [0, 0, 0, 0, 1, -1]
        )
        measured_at = _maybe_edge_case(
            rng,
            arrived_at - delay,
            None,
            EPOCH + STEP * rng.randrange(-9, 9),
            share=0.02,
        )
        value = _random_value(rng, device) + (1e9 if channel == "pulse_count" else 0)
        if channel == "gen" and device == 0 and arrived_at.day == 6 or device == 3:
            value = 0.1
        producer_id = _maybe_edge_case(rng, device_id(device), None)
        reading_id = _maybe_edge_case(rng, device_id(1000 + i), None)
        rows.append((arrived_at, channel, producer_id, reading_id, measured_at, value))
        while rng.random() < 0.12:
            arrived_at += STEP * rng.choice([0, 8, 12]) + TICK * rng.choice([0, 0, 1])
            duplicate_id = reading_id and _maybe_edge_case(
                rng, reading_id, reading_id.upper(), share=0.1
            )
            rows.append(
                (
                    arrived_at,
                    channel,
                    producer_id,
                    duplicate_id,
                    measured_at,
                    _maybe_edge_case(rng, value, value + 1, share=0.3),
                )
            )
    rows.sort(key=lambda row: row[0] + STEP * rng.uniform(-6, 6))
    return [((1 << 55) + 3 * i, *row) for i, row in enumerate(rows)]


def _messages(rng: random.Random, archived_ids: list[str]) -> list[tuple]:
    rows = []
    for i in range(900):
        device = _random_device(rng)
        logged_at = START + datetime.timedelta(
            days=3, milliseconds=500 * rng.randrange(7200)
        )
        value = _random_value(rng, device)
        fields = {
            "timestamp": _maybe_edge_case(
                rng, int(logged_at.timestamp() * 1000), None, -1, True, share=0.01
            ),
            "value": value if math.isfinite(value) else json.dumps(value),
            "id": _maybe_edge_case(
                rng,
                device_id(5000 + i // 2),
                None,
                rng.choice(archived_ids).upper(),
                "12",
            ),
            "producerId": _maybe_edge_case(rng, device_id(device), None, device_id(77)),
        }
        fields["value"] = _maybe_edge_case(
            rng, fields["value"], None, "2.5", "fault", [1], share=0.01
        )
        fields.pop(_maybe_edge_case(rng, None, *fields, share=0.01), None)
        json_bytes = json.dumps(
            _maybe_edge_case(
                rng, fields, fields | {"Value": 1}, [fields], {}, share=0.01
            )
        ).encode()
        payload = _maybe_edge_case(
            rng,
            json_bytes,
            None,
            b"",
            json_bytes[:-5],
            b"\xff" + json_bytes,
            b" \n" + json_bytes,
            share=0.01,
        )
        key = device_id(device).encode()
        key = _maybe_edge_case(
            rng, key, None, key.upper(), key + b"\n", b"\xfe", share=0.01
        )
        rows.append(
            (
                rng.choice(_CHANNELS),
                rng.randrange(3),
                (1 << 54) + 7 * i,
                logged_at,
                key,
                payload,
            )
        )
    return [*rows, ("unreadable", 0, 0, rows[0][3], None, b"{}")]


def _random_cell(rng: random.Random, value: float) -> str:
    return _maybe_edge_case(rng, f"{value:.3f}", *_EDGE_CASE_CELLS, share=0.006)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    headers = {
        1: "time,use,gen,Temp.out [C],remark",
        -2: 'gen,"heater, hall",Use,"say ""hi""",time',
        3: "use, use,a/b=°C %,1",
        4: "only,header",
    }
    csv_edge_cases = [
        '"1,5"',
        '""',
        '"2"',
        '"a ""b"" c"',
        "back\\",
        "#1",
        " é ",
        "x" * 9000,
        '"' + "y," * 9000 + '"',
    ]
    files = {5: ["", ""], 4: [headers[4]]}
    for file_id, n_lines in ((1, 150), (-2, 30), (3, 20)):
        files[file_id] = ["", headers[file_id]]
        for _ in range(n_lines):
            cells = [
                _maybe_edge_case(
                    rng, _random_cell(rng, rng.random()), *csv_edge_cases, share=0.01
                )
                for _ in range(7)
            ]
            line = ",".join(cells[: rng.choice([2, 5, 5, 5, 7])])
            files[file_id].append(
                _maybe_edge_case(
                    rng, line, "", ",,", headers[file_id], files[file_id][-1]
                )
            )
    return [
        (file_id, 10 * index, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_meter_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(-5, 200):
        channel_values = [rng.gauss(5, 2) for _ in range(5)]
        cells = [
            _maybe_edge_case(rng, _random_cell(rng, value), None)
            for value in (sum(channel_values) + rng.gauss(), *channel_values)
        ]
        site = _maybe_edge_case(rng, row_id % 3, None)
        time = _maybe_edge_case(rng, START + row_id * STEP, None)
        rows.append((row_id, site, time, *cells, "7"))
    return rows + rows[:20]


def _generate_devices(rng: random.Random) -> list[tuple]:
    gains = {4: None, 5: 0.0, 6: math.nan}
    periods = {1: None, 2: 0, 3: -5, 4: 7000, 5: 2**31 - 1}
    return [
        (
            device_id(device),
            None if device == 7 else device % 2,
            gains.get(device, rng.uniform(1, 11)),
            periods.get(device, 300),
            {1: None, 2: "office"}.get(device, "home"),
        )
        for device in (*range(13), 50)
    ]


def _generate_alerts(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    scores = [b"8.5", b"4", b'"Infinity"'] * 4 + [
        b'"8.5"',
        b'"-Infinity"',
        b'"NaN"',
        b"null",
        b"[4]",
    ]
    payloads = [
        None,
        b"",
        b"[]",
        b'{"stdevRation":5}',
        b'{"stdevRation":5,"original":"{}"}',
        b"\xff{}",
    ]
    for *_, original_payload in rng.choices(messages, k=len(messages) // 2):
        payloads.append(
            b'{"note":1, "original":%s,"stdevRation":%s}'
            % (original_payload or b"null", rng.choice(scores))
        )
    return [
        (n % 3, n, START + STEP * rng.randrange(4), None, payload)
        for n, payload in enumerate(payloads)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(300):
        user = _random_device(rng)
        time = START.replace(tzinfo=None) + STEP * rng.randrange(40)
        value = _maybe_edge_case(rng, _random_value(rng, user), None)
        rows.append(
            (
                i // 2,
                _maybe_edge_case(rng, time, None),
                _maybe_edge_case(rng, user, None),
                value,
            )
        )
    return rows + rows[:30]
