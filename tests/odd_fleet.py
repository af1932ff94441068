"""A small fleet dataset of edge cases. All rows, including malformed ones, are synthetic.

The data is skewed: one device, one boot and one group of duplicates each hold a large share of
their table. Ids exceed double precision, timestamps fall into a daylight-saving gap and far outside
pandas' range, and device ids differ only by case, trailing whitespace or Unicode normalization.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from roadpulse.operators.alerts import ALERT_TYPE
from roadpulse.operators.features import FEATURES
from roadpulse.schemas import POSITION, READING_FIELDS, READING_VALUES, SENSORS
from roadpulse.sources.fleet import TABLE_SCHEMAS, table_path
from tests.rows import make_arrow_table, make_event

DEVICES = ["hot"] * 6 + ["", "a", "A", "a ", "ô", "ô", "～", "\U0001f69a", "it's\t%0A"]
START = datetime(2025, 3, 9, 1, 30)
FIRST_ID = 2**60

_EDGE_CASE_VALUES = {
    "device_id": [None],
    "date_time": [None, datetime(1400, 1, 1), datetime(9000, 1, 1, 0, 0, 0, 1), START],
    "rpm": [None, -1, 0, 9000, 9001, 16383, 2**31 - 1],
    "speed": [None, -1, 0, 250, 251],
    "coolant_temp": [None, -41, -40, 140, 215],
    "engine_load": [None, 0, 100, 101, -(2**31)],
    "latitude": [None, float("nan"), 0.0, -0.0, 90.0, 91.5, 12.0],
    "longitude": [None, float("nan"), 0.0, -0.0, -180.0, 181.0],
    "received_at": [None, START],
    "is_valid": [None, False],
}
_MALFORMED_RECORDS = [
    "",
    "60000,0,0,0,0,0,0",
    "20250230010101,1,2,3,4,5,6",
    "20250309023060.5,1,2,3,4,5,6",
    "00000101000000,1,2,3,4,5,6",
    "20250309023000.1234,+1, 2,1234567890,٤,1e3,.5",
    "20250309023000.12,-0,007,3,4,-0.0,5.",
    "20250309023000,1,2,3,4,5,6\n",
    '20250309023000,"1,2",3,4,5,6',
    ",,,,,,",
    "1,2,3",
    "1,2,3,4,5,6,7,8",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    '"1,2,3,4,5,6,7"',
    "1,2,3,4,5,6,7",
    '{"a":"b"}',
    '["a",]',
    '["a"]OK',
    '["a"]["b"]',
    "['a']",
    '["a",null]',
    '["a",1]',
    '[["a"]]',
    '["a\tb"]',
    '["a\\x"]',
    '["a',
    '\t[ "\\u0031,2,3,4,5,6,\\"" ,\r\n"\\/\\\\" ]\n',
]
_MODEM_LINES = [
    "OK\r",
    "+CGNSINF:",
    "+CGNSINF: 1,1",
    "+CGNSINF: 1,0,,,",
    "+CGNSINF: 1,0,20250309023000.000,1.5,2.5",
    "+CGNSINF: 1, 1,20250309023000.000,1.5,2.5",
    "+cgnsinf: 1,1,20250309023000.000,1.5,2.5",
    "\x0b\x0c +CGNSINF:\t1,1,20250309023000,1.5,2.5\r\n",
    " +CGNSINF: 1,1,20250309023000.000,1.5,2.5",
    "+CGNSINF: 1,1,20251399023000.000,91.5,2.5,9",
    "+CGNSINF: 1,1,2025030902300,,",
]


def write(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every fleet table as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(directory), name),
        )
    return str(directory)


def generate_model_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    thresholds = {
        "rpm": 900.0,
        "speed": 45.5,
        "coolant_temp": 30.25,
        "engine_load": 40.0,
    }
    return {
        "model_trees": [
            {"tree_id": 3 * n - 5, "nodes": generate_random_tree(rng, n)}
            for n in range(8)
        ],
        "model_thresholds": [
            {"sensor": s, "threshold": t} for s, t in thresholds.items()
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    lines, messages = _generate_uploads(rng, readings)
    tables = {
        **generate_model_tables(),
        "vehicle_telemetry": readings,
        "vehicle_telemetry_invalid": _generate_audit_rows(rng, readings),
        "vehicle_alerts": _generate_alerts(rng, readings),
        "telemetry_dump": _generate_dump_lines(rng, readings),
        "queue_lines": lines,
        "uplink_messages": messages,
        "device_log": _generate_device_log(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def generate_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a decision tree with nodes in random order and values that sum without rounding."""
    nodes, pending = [{}], [(0, depth)]
    while pending:
        index, remaining_depth = pending.pop(rng.randrange(len(pending)))
        valid_values = _generate_valid_values(rng)
        nodes[index] |= {
            sensor: valid_values[sensor] + rng.randrange(16) / 16 for sensor in SENSORS
        }
        if remaining_depth and (index == 0 or rng.random() < 0.9):
            feature = rng.choice(FEATURES)
            threshold = next(
                (
                    valid_values[name]
                    for name in valid_values
                    if feature.startswith(name)
                ),
                2,
            )
            left, right = rng.sample([len(nodes), len(nodes) + 1], 2)
            nodes[index] |= {
                "feature": feature,
                "cut": float(threshold),
                "low": left,
                "high": right,
            }
            nodes += [{}, {}]
            pending += [(left, remaining_depth - 1), (right, remaining_depth - 1)]
    return nodes


def _generate_valid_values(rng: random.Random) -> dict:
    return {
        "rpm": rng.randint(800, 3000),
        "speed": rng.randint(0, 100),
        "coolant_temp": rng.randint(40, 110),
        "engine_load": rng.randint(5, 95),
        "latitude": rng.randint(-10, 10) / 1000,
        "longitude": rng.randint(-10, 10) / 1000,
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for device in DEVICES:
        event_time = START
        measurements = _generate_valid_values(rng)
        for _ in range(rng.choice([2, 30, 50])):
            event_time += timedelta(
                seconds=rng.choice([0, 60, 60, 60, 120, 300, 300.000001, 119.5])
            )
            measurements = (
                measurements if rng.random() < 0.55 else _generate_valid_values(rng)
            )
            delay = timedelta(
                seconds=rng.choice([-5, 3.25, 10, 86_400, 200_000, 700_000])
            )
            row = {"device_id": device, "date_time": event_time, **measurements}
            row |= {"received_at": event_time + delay, "is_valid": True}
            for field in rng.sample(
                list(_EDGE_CASE_VALUES), rng.choice([0, 0, 0, 0, 0, 0, 1, 2])
            ):
                row[field] = rng.choice(_EDGE_CASE_VALUES[field])
            rows.append(row)
    base_row = {
        "device_id": "hot",
        "date_time": START + timedelta(hours=1),
        **_generate_valid_values(rng),
    }
    base_row |= {"received_at": START + timedelta(days=2), "is_valid": True}
    rows += [base_row | {"latitude": rng.choice([0.0, -0.0])} for _ in range(150)]
    rows += [row | {"received_at": START} for row in rng.sample(rows, 40)]
    # A few complete readings, followed by more null-position readings than fit in a device's tail.
    for n in range(45):
        event_time = START + timedelta(hours=3 * n)
        overrides = {
            "device_id": "lost",
            "date_time": event_time,
            "received_at": event_time,
        }
        rows.append(
            base_row
            | _generate_valid_values(rng)
            | overrides
            | ({"latitude": None} if n > 6 else {})
        )
    arrival_order = sorted(
        range(len(rows)), key=lambda n: n % 50 + rng.choice([0, 0, 0, 0, 2, 20])
    )
    return [
        rows[n] | {"id": FIRST_ID + 2 * rank + 1}
        for rank, n in enumerate(arrival_order)
    ]


def _generate_audit_rows(rng: random.Random, readings: list[dict]) -> list[dict]:
    reasons = [
        "Registro duplicado",
        "registro duplicado",
        "",
        "RPM fora da faixa: 9001.0; RPM fora da faixa: 9001; Latitude inválida: 91.5",
        "Campo obrigatório ausente: rpm; Campo obrigatório ausente: ; ",
        "Velocidade fora da faixa:251;Carga do motor fora da faixa: 101",
    ]
    source_rows = rng.sample(readings, 50)
    return [
        rng.choice(source_rows)
        | rng.choice([{}, {"speed": 255}, {"rpm": 16384}])
        | {
            "id": n,
            "original_id": FIRST_ID
            + rng.choice([4, *(rng.randrange(90) for _ in range(2))]),
            "invalid_reason": rng.choice(reasons),
            "removed_at": START + timedelta(days=rng.randrange(3)),
        }
        for n in range(150)
    ]


def _generate_alerts(rng: random.Random, readings: list[dict]) -> list[dict]:
    clauses = [
        "rpm anormal: valor real=3000.00, valor esperado=2750.00, desvio=250.00",
        "speed anormal: valor real=-0.00, valor esperado=1.50, desvio=1.50",
        "speed anormal: valor real=0.00, valor esperado=1.50, desvio=1.50",
        "speed anormal: valor real=0.00, valor esperado=1.50, desvio=1.50\n",
        "speed anormal: valor real=1.0, valor esperado=1.50, desvio=1.50",
        "oil anormal: valor real=1.00, valor esperado=1.50, desvio=1.50",
        "",
    ]
    return [
        {
            "telemetry_id": FIRST_ID
            + rng.choice([41, rng.randrange(2 * len(readings)), n]),
            "device_id": rng.choice(DEVICES),
            "alert_type": rng.choice([ALERT_TYPE] * 3 + [ALERT_TYPE.lower()]),
            "alert_message": " | ".join(rng.choices(clauses, k=2)),
            "anomaly_score": rng.choice([1.5, 2.5, float("inf"), float("nan")]),
        }
        for n in range(400)
    ]


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _generate_dump_lines(rng: random.Random, readings: list[dict]) -> list[dict]:
    lines = [
        ",".join(["id", "vehicle_id", *READING_VALUES[1:]]),
        "",
        "\r\r",
        " ",
        "1,a",
        "-1,a,,1,2,3,4,5,6,",
        "1234567890123456789,a,,1,2,3,4,5,6,",
        "2,a,2025-03-09T02:30:00.123456,1,2,3,4,5,6,2025-03-09 02:30:00.1\r\r",
        "3,,2025-02-30 00:00:00,n/a,9999999999,,4,5.,-6.5,60001",
        "4,two\nlines\t%09,2025-03-09 24:00:00,1,2,3,4,5,6,",
        "5,a\rb,2025-03-09 02:30:00.1234567,1,2,3,4,5,6,2025-03-09",
        "6,a,2025-03-09 02:30:00,1,2,3,4,5,5,6,6,",
    ]
    # Exported ids have at most 18 digits, so give some stored readings shorter ids (in place).
    for n, row in enumerate(readings[:30]):
        row["id"] = 100 + n
        for overrides in rng.choices([{}, {}, {"rpm": 1}, {"device_id": None}], k=2):
            lines.append(
                ",".join(_text((row | overrides)[c]) for c in ("id", *READING_VALUES))
            )
    lines += ["7,hot,,1,2,3,4,5,6,"] * 30
    return [
        {"line_id": 7 * n, "file_name": f"export {n // 40}\t%.csv", "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_uploads(
    rng: random.Random, readings: list[dict]
) -> tuple[list[dict], list[dict]]:
    def format_record(row: dict) -> str:
        timestamp = (
            f"{row['date_time']:%Y%m%d%H%M%S}.000" if row["date_time"] else "120000"
        )
        return ",".join(
            [timestamp, *(_text(row[field]) for field in (*SENSORS, *POSITION))]
        )

    lines, uploads = [], [
        (rng.choice(DEVICES), payload) for payload in _MALFORMED_PAYLOADS
    ]
    for row in rng.sample(readings, 250):
        modified_row = {
            field: row[field] for field in READING_FIELDS
        } | _generate_valid_values(rng)
        records = [
            format_record(row),
            format_record(modified_row),
            rng.choice(_MALFORMED_RECORDS),
        ]
        lines += [(row["device_id"] or "", f"\t{text}\r\r") for text in records]
        payload = json.dumps(rng.sample(records, rng.randint(1, 3)))
        uploads += [(row["device_id"], payload)] * rng.choice([0, 1, 1, 1, 2])
    messages = [
        {
            "message_id": FIRST_ID + n,
            "device_id": device,
            "received_at": START,
            "payload": payload,
        }
        for n, (device, payload) in enumerate(uploads)
    ]
    queue_lines = [
        {"line_id": n - 5, "device_id": d, "line": text}
        for n, (d, text) in enumerate(lines)
    ]
    return queue_lines, messages + rng.sample(messages, 30) + [messages[-1]] * 150


def _generate_device_log(rng: random.Random) -> list[dict]:
    def generate_event(uptime_ms: int) -> dict:
        gnss_time = START + timedelta(
            minutes=59, milliseconds=uptime_ms // 150_000 * 150_000
        )
        frame = bytes(
            [4, rng.choice([0x41, 0x7F]), rng.choice([0x0C, 0x0D, 5, 4, 0x11])]
        )
        frame += rng.choice([b"\x00\x00", b"\xff\xff", b"\x30\x10", b"\x30\x10"])
        can_ids = [2024, 2025, None]
        candidates = [
            make_event(0, uptime_ms, frame),
            make_event(
                0, uptime_ms, frame[: rng.randrange(6)], can_id=rng.choice(can_ids)
            ),
            make_event(0, uptime_ms, rng.choice(_MODEM_LINES)),
            make_event(
                0,
                uptime_ms,
                f"+CGNSINF: 1,1,{gnss_time:%Y%m%d%H%M%S}.25,-23.5,-46.6,760.0\r",
            ),
            make_event(0, uptime_ms, rng.choice([0, 300, 324, 325, 400, 1023])),
            {"uptime_ms": uptime_ms, "kind": rng.choice(["can", "gnss", "power"])},
            make_event(0, uptime_ms, frame, kind="CAN", adc=0, line=_MODEM_LINES[2]),
        ]
        return rng.choices(candidates, [5, 2, 3, 2, 7, 1, 1])[0]

    events = []
    for device in dict.fromkeys(DEVICES):
        for boot_id in (1, 2, 10):
            num_events = (
                700 if (device, boot_id) == ("hot", 2) else rng.choice([1, 8, 60])
            )
            min_step = rng.choice([0, 0, 130])
            for seq in rng.sample(range(-3, 2 * num_events), num_events):
                uptime_ms = rng.randint(min_step, 240) * 2500 + rng.choice([0, 0, 0, 1])
                events.append(
                    generate_event(uptime_ms)
                    | {"device_id": device, "boot_id": boot_id, "seq": seq}
                )
    return events + rng.sample(events, 100) + [events[200]] * 400
