"""Synthetic station data covering edge cases and malformed input."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gustline.schema import INT, MEASURES
from gustline.sources.inputs import SCHEMAS
from tests.support import to_arrow_table

# Station IDs that differ only in case or whitespace, with borderline valid or invalid time zones.
TIME_ZONES = {
    "odd": "Asia/Kathmandu",
    "ODD": "america/denver",
    "odd ": " America/Denver",
    "": "PST",
    "ödd/=%": "Pacific/Kiritimati",
    "odd-sparse": "+05:30",
    "odd-negative": "EST",
    "odd-unlisted": None,
}

# Readings start shortly before these boundaries: analysis period, both DST transitions, leap day.
EPISODE_STARTS = [
    "2000-01-01",
    "2023-01-01",
    "2023-03-12 10:00",
    "2023-11-05 09:00",
    "2024-03-01",
]

STEPS_S = [1, 20, 60, 150, 299] * 12 + [300, 301, 3600, 3601, 10800, 12600, 86400]

MEASURE_VALUES = {
    "tempf": [
        12.2,
        32.2,
        32.3,
        45.0,
        45.0005,
        50.0,
        70.1,
        -60.0,
        140.0,
        140.1,
        -9999.0,
    ],
    "windspeedmph": [
        0.0,
        0.0004,
        0.0005,
        0.05,
        0.1 + 0.2,
        1.005,
        4.9995,
        5.0,
        7.25,
        -1.0,
        200.1,
    ],
    "hourlyrainin": [0.0, 0.00005, 0.05, 0.25, 0.35, 1.23456, -0.01],
    "dailyrainin": [0.0, 0.0004, 0.0005, 0.1, 0.1005, 0.3, 1.0015, -0.2],
    "totalrainin": [0.0, 10.0, 10.0005, 10.001, 10.5, 11.2345],
    "baromrelin": [0.0, 25.0, 29.9, 29.9005, 30.0004, 33.0, 33.01],
    "winddir": [0, 11, 12, 348, 349, 360, 361, -1],
}

BAD_NUMBERS = [
    "",
    " 5",
    "5 ",
    "NaN",
    "inf",
    "7d",
    "0x10",
    "1e999",
    "-",
    "e",
    "٣",
    "1_0",
    "1.2.3",
]
BAD_NUMBERS += [
    "5\n",
    "$1",
    "\\",
    "1e2",
    "5.",
    ".5",
    "+3",
    "2147483648",
    "-2147483648",
    "37.5",
]
EDGE_CASE_QUERY_PARAMS = [
    "",
    "=",
    "x",
    "a=b=c",
    "uv=tempf=1",
    "TEMPF=1",
    "tempf=",
    "xtempf=8",
    "pm25=2",
]
BAD_TIMES = [
    "",
    "now",
    "2023-02-30+10:00:00",
    "2023-02-01+24:00:00",
    "2023-02-01+23:59:60",
]
BAD_TIMES += ["2023-2-1+10:00:00", "2023-02-01T10:00:00", "2023-02-01+10:00:00\n"]
REQUEST_PREFIXES = ["/data/report/", "/?", "GET /a/b?", "", "/x=1/"]


def _history(station_id: str, rng: random.Random) -> list[dict]:
    """Generate readings whose values repeat across consecutive rows to form runs and streaks."""
    current_values, readings = {}, []
    seq = -(2**62) if station_id == "odd-negative" else 1
    for episode_start in EPISODE_STARTS:
        event_time = datetime.fromisoformat(episode_start) - timedelta(
            minutes=rng.randrange(200)
        )
        change_probability = rng.choice([0.01, 0.05, 0.4])
        for _ in range(200):
            for name, data_type in MEASURES.items():
                if name not in current_values or rng.random() < change_probability:
                    default_values = (
                        [0, 1, 100, 255] if data_type == INT else [0.0, 3.4, 68.0]
                    )
                    current_values[name] = rng.choice(
                        [*MEASURE_VALUES.get(name, default_values), None]
                    )
            if rng.random() < 0.02:
                current_values["stationtype"] = rng.choice(["A", "a", "", None])
            event_time += timedelta(seconds=rng.choice(STEPS_S))
            seq += 1 if station_id in ("odd", "ODD") else 2 ** rng.randrange(1, 52)
            readings.append(
                {
                    "station_id": station_id,
                    "ingest_seq": seq,
                    "dateutc": event_time,
                    **current_values,
                }
            )
    return readings


def _generate_incoming_reports(history: list[dict], rng: random.Random) -> list[dict]:
    """Generate reports arriving after ``history``: inserts, updates, stale replays, duplicates."""
    last_reading = history[-1]
    reports_by_seq = {}
    received_at = datetime(2024, 11, 4, 20)
    for i in range(1, 300):
        report = {**history[i], "ingest_seq": last_reading["ingest_seq"] + i * 40_000}
        step = i - rng.choice([0, 0, 2])
        report["dateutc"] = last_reading["dateutc"] + timedelta(seconds=100 * step)
        if rng.random() < 0.1:
            existing_reading = rng.choice(history)
            report["dateutc"] = existing_reading["dateutc"]
            report["ingest_seq"] = rng.choice([report, existing_reading, history[0]])[
                "ingest_seq"
            ]
        received_at += timedelta(seconds=rng.choice([0, 20, 20, 299.999999, 300, 900]))
        reports_by_seq[report["ingest_seq"]] = {**report, "received_at": received_at}
    return list(reports_by_seq.values())


def _to_string_fields(report: dict, rng: random.Random) -> dict[str, str]:
    fields = {
        name: rng.choice(BAD_NUMBERS) if rng.random() < 0.05 else str(report[name])
        for name in ["stationtype", *MEASURES]
        if report.get(name) is not None
    }
    raw_timestamp = (
        rng.choice(BAD_TIMES) if rng.random() < 0.05 else str(report["dateutc"])
    )
    return {**fields, "dateutc": raw_timestamp}


def _to_request(report: dict, rng: random.Random) -> str | None:
    fields = _to_string_fields(report, rng)
    fields["dateutc"] = fields["dateutc"].replace(" ", "+")
    params = [
        f"{name}={value}" for name, value in fields.items() if rng.random() < 0.97
    ]
    if rng.random() < 0.3:
        params.insert(
            rng.randrange(len(params) + 1),
            rng.choice([*EDGE_CASE_QUERY_PARAMS, "tempf=9"]),
        )
    request = (
        rng.choice(REQUEST_PREFIXES)
        + "&".join(params)
        + rng.choice(["", " HTTP/1.1", " HTTP/1.1"])
    )
    return rng.choice(
        [request] * 30 + [request[: rng.randrange(len(request))], "", None]
    )


def _generate_collector_copies(history: list[dict], rng: random.Random) -> list[dict]:
    """Generate two overlapping, incomplete, string-typed copies of a slice of ``history``."""
    rows_by_key = {}
    for day in (1, 2):
        for reading in rng.sample(history[700:840], 110):
            row = {
                **_to_string_fields(reading, rng),
                "station_id": reading["station_id"],
            }
            rows_by_key[day, row["dateutc"]] = {
                **row,
                "copied_at": datetime(2024, 4, day),
            }
    return list(rows_by_key.values())


def generate_edge_case_stations(seed: int) -> dict[str, list[dict]]:
    """Generate records per input table for edge-case stations clustered around the antimeridian."""
    rng = random.Random(seed)
    inputs = {name: [] for name in SCHEMAS}
    inputs["readings"] = [
        {"station_id": "once", "ingest_seq": 1, "dateutc": datetime(2024, 1, 1)}
    ]
    for i, (station_id, time_zone) in enumerate(TIME_ZONES.items()):
        history = _history(station_id, rng)
        inputs["readings"] += history
        inputs["collector_copies"] += _generate_collector_copies(history, rng)
        for report in _generate_incoming_reports(history, rng):
            request = _to_request(report, rng)
            headers = rng.choice(["\r\nHost: x y\r\n", "\nstationtype=2 ", ""])
            record = {
                **report,
                "request": request,
                "capture": request and request + headers,
            }
            for feed in ("incoming_readings", "requests", "captures"):
                inputs[feed] += [record] * rng.choice([1, 1, 1, 3])
        if time_zone is not None:
            inputs["stations"].append(
                {
                    "station_id": station_id,
                    "time_zone": time_zone,
                    "region": rng.choice(["unknown", "Unknown", "", None]),
                    "latitude": 10 + i // 3 / 50,
                    "longitude": rng.choice([179.99, -179.98]),
                }
            )
    return inputs


def write_sample_with_edge_case_stations(
    sample_dir: Path, output_dir: Path, seed: int = 7
) -> None:
    """Write the sample dataset plus the edge-case stations to ``output_dir``."""
    for name, records in generate_edge_case_stations(seed).items():
        edge_case_table = to_arrow_table(records, SCHEMAS[name])
        sample_table = (
            pq.read_table(sample_dir / f"{name}.parquet")
            .select(edge_case_table.column_names)
            .cast(edge_case_table.schema)
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
