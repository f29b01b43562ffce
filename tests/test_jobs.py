"""Tests for the batch jobs and CLI. All requests and secrets are synthetic."""

import gzip
import hashlib
import sqlite3
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from gustline import cli
from gustline.jobs import collect, hourly_table
from gustline.jobs.hourly_report import hourly_report
from gustline.jobs.owner_report import single_station_report
from gustline.jobs.station_report import station_report
from gustline.jobs.validate import validate_readings
from gustline.operators.rollups import hourly_rollup
from gustline.plans import days_sql, hours_sql, spells_sql
from gustline.schema import CAPTURES, COLLECTOR_COPIES, MEASURES, REQUESTS
from gustline.sources.collector_databases import read_collector_databases
from gustline.sources.inputs import FORMAT_OPTIONS, load
from gustline.sources.readings_table import scan_readings, write_readings
from tests.support import (
    DAY,
    assert_tables_equal,
    at,
    list_data_files,
    make_dataframe,
    make_log_rows,
    reading,
    rows,
    run_sql,
    write_parquet_file,
)

VALID_REQUEST = (
    "/?stationtype=A&PASSKEY=made-up&dateutc=2023-02-01+10:00:00&tempf=41.5&pm25=3"
)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_collect_reports_is_idempotent(spark, tmp_path, table, quarantine):
    requests = make_log_rows("request", [VALID_REQUEST, "/favicon.ico", None])
    log_path = write_parquet_file(tmp_path / "log", requests * 2, REQUESTS)
    for _ in range(2):
        stored_df = collect.collect_reports(spark, log_path, table, quarantine)
        assert rows(stored_df, "dateutc", "tempf") == [(at(0), 41.5)]
        assert rows(spark.read.parquet(quarantine), "request", "reason") == [
            ("/favicon.ico", "malformed_pair"),
            (None, "malformed_pair"),
        ]
    assert "made-up" not in str(rows(spark.read.parquet(table)))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_collect_reports_supports_other_formats(
    spark, tmp_path, table, quarantine, file_format
):
    log_path = str(tmp_path / "log")
    multiline_text = 'two "lines",\nhere'
    requests_df = make_dataframe(
        spark, make_log_rows("request", [VALID_REQUEST, multiline_text]), REQUESTS
    )
    requests_df.write.options(**FORMAT_OPTIONS[file_format]).save(log_path, file_format)
    stored_df = collect.collect_reports(
        spark, log_path, table, quarantine, file_format=file_format
    )
    assert rows(stored_df, "tempf") == [(41.5,)]
    assert rows(spark.read.parquet(quarantine), "received_at", "request") == [
        (at(2), multiline_text)
    ]


@pytest.mark.parametrize("command", ["collect", "collector"])
def test_ingests_web_server_access_log(spark, tmp_path, table, quarantine, command):
    same_second_template = f'192.0.2.1 - - [01/Feb/2023:10:00:09 +0000] "GET {VALID_REQUEST}&uv=%d HTTP/1.1" 200 0'
    lines = [
        *(same_second_template % uv for uv in range(10, 40)),
        f'192.0.2.1 - - [01/Feb/2023:02:00:09 -0800] "GET {VALID_REQUEST}&uv=2 HTTP/1.1" 200 0 "-" "agent"',
        f'192.0.2.2 - - [01/Feb/2023:10:00:05 +0000] "GET {VALID_REQUEST}&uv=1 HTTP/1.1" 200 0',
        '192.0.2.3 - - [01/Feb/2023:10:00:07 +0000] "GET /\\"quoted\\" HTTP/1.1" 404 0',
        "server restarted",
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log.1.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    log_dir, checkpoint, status = (
        str(tmp_path / name) for name in ("logs", "checkpoint", "status")
    )
    paths = (
        [table, quarantine]
        if command == "collect"
        else [checkpoint, table, quarantine, status]
    )
    cli.main([command, log_dir, *paths, "--file-format", "access-log"], spark)

    station_id = hashlib.sha256(b"made-up").hexdigest()[:16]
    assert rows(scan_readings(spark, table), "station_id", "uv") == [(station_id, 2)]
    assert rows(spark.read.parquet(quarantine), "station_id", "request") == [
        ("192.0.2.3", 'GET /"quoted" HTTP/1.1'),
        ("unknown", "server restarted"),
    ]


def log_line(request, user="a"):
    return f'192.0.2.1 - {user} [01/Feb/2023:10:00:05 +0000] "GET {request} HTTP/1.1" 200 0\n'


@pytest.mark.parametrize(
    "numbering, names",
    [
        ("oldest-first", ["log.9", "log.10", "log"]),
        ("newest-first", ["log.10", "log.9", "log"]),
    ],
)
def test_ingest_seq_follows_file_and_line_order(
    spark, tmp_path, quarantine, numbering, names
):
    corrections = [
        log_line(f"{VALID_REQUEST}&uv={n}", user)
        for n in range(300)
        for user in ("a", "b%20c")
    ]
    escaped_line = log_line(rf"{VALID_REQUEST}&stationtype=1+1%\"\\n\x41\n")
    contents = [
        corrections[:500],
        [*corrections[500:], "server restarted\n", log_line("/")],
        [escaped_line],
    ]
    log_dir = tmp_path / "logs"
    table = str(tmp_path / "table")
    log_dir.mkdir()
    for name, lines in zip(names, contents):
        (log_dir / name).write_text("".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    stored_df = collect.collect_access_logs(
        small_split_session, str(log_dir), table, quarantine, numbering
    )
    assert rows(stored_df, "station_id", "ingest_seq", "stationtype", "uv") == [
        ("a", 302, '1+1%"\\nA\n', None),
        ("b c", 300, "A", 299),
    ]
    files = list_data_files(table)
    collect.collect_access_logs(spark, str(log_dir), table, quarantine, numbering)
    assert list_data_files(table) == files
    assert rows(spark.read.parquet(quarantine), "reason", "request", "file") == [
        ("malformed_pair", "GET / HTTP/1.1", f"file:{log_dir / names[1]}"),
        ("unreadable_line", "server restarted", f"file:{log_dir / names[1]}"),
    ]


def test_incremental_capture_ingest_matches_single_batch(spark, tmp_path, quarantine):
    later_capture = "GET /?stationtype=A&dateutc=2023-02-01+10:00:20 HTTP/1.1\n"
    captures = make_log_rows(
        "capture", [f"GET {VALID_REQUEST} HTTP/1.1\n", later_capture]
    )
    first_path, second_path = (
        write_parquet_file(tmp_path / f"log{n}", [captures[n]], CAPTURES)
        for n in range(2)
    )
    for log_path in (first_path, second_path, second_path):
        incremental_df = collect.collect_captures(
            spark, log_path, str(tmp_path / "in turn"), quarantine
        )
    combined_path = write_parquet_file(tmp_path / "both", captures, CAPTURES)
    batch_df = collect.collect_captures(
        spark, combined_path, str(tmp_path / "at once"), quarantine
    )
    assert (
        rows(incremental_df) == rows(batch_df)
        and rows(batch_df, "tempf") == [(41.5,)] * 2
    )


def test_captures_without_a_reading_are_quarantined(spark, tmp_path, table, quarantine):
    log_path = write_parquet_file(
        tmp_path / "log",
        make_log_rows("capture", [f"GET {VALID_REQUEST} HTTP/1.1\n", ""]),
        CAPTURES,
    )
    assert rows(
        collect.collect_captures(spark, log_path, table, quarantine), "tempf"
    ) == [(41.5,)]
    assert rows(spark.read.parquet(quarantine), "capture", "reason") == [
        ("", "no_report")
    ]


def test_import_overwrites_previous_import(spark, tmp_path, table, quarantine):
    for copied_at_s, times in enumerate([[str(at(20)), "now"], [str(at(0)), "soon"]]):
        records = [
            {"station_id": "a", "copied_at": at(copied_at_s), "dateutc": time}
            for time in times
        ]
        copies_path = write_parquet_file(tmp_path / "copies", records, COLLECTOR_COPIES)
        imported_df = collect.import_collector_copies(
            spark, copies_path, table, quarantine
        )
    assert rows(imported_df, "dateutc") == [(at(0),)]
    assert rows(spark.read.parquet(quarantine), "dateutc") == [("soon",)]


def write_database(path, records):
    measures_ddl = ", ".join(
        f"{name} {dtype.simpleString()}" for name, dtype in MEASURES.items()
    )
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute("CREATE TABLE notes (dateutc TEXT)")
        conn.execute(
            f"CREATE TABLE log (stationtype TEXT, dateutc TEXT UNIQUE, {measures_ddl})"
        )
        conn.executemany(
            "REPLACE INTO log (dateutc, tempf, uv) VALUES (?, ?, ?)", records
        )


def test_migrates_collector_databases_to_readings_table(
    spark, tmp_path, table, quarantine
):
    db_dir = tmp_path / "old collectors"
    import_path = str(tmp_path / "imported")
    db_dir.mkdir()
    records = [(str(at(0)), "1", "1"), (str(at(20)), "44.1", "--"), ("now", "2", "2")]
    write_database(db_dir / "roof top.sqlite", [*records, (str(at(0)), "NaN", "3")])
    write_database(db_dir / "unused.sqlite3", [])

    raw_df = read_collector_databases(spark, str(db_dir), rows_per_task=2)
    assert rows(raw_df, "tempf", "uv") == [("2.0", "2"), ("44.1", "--"), ("NaN", "3")]
    collect.import_collector_databases(spark, str(db_dir), import_path, quarantine)
    stored_df = collect.load_readings(spark, import_path, table)
    assert rows(stored_df, "station_id", "dateutc", "tempf", "uv") == [
        ("roof top", at(0), None, 3),
        ("roof top", at(20), 44.1, None),
    ]
    assert rows(spark.read.parquet(quarantine), "dateutc") == [("now",)]


@pytest.mark.parametrize(
    "job, statements",
    [
        (
            station_report,
            {
                "run_labels": spells_sql.RUN_LABELS,
                "longest_wind_runs": spells_sql.LONGEST_WIND_RUNS,
                "longest_rain_runs": spells_sql.LONGEST_RAIN_RUNS,
                "daily_rainfall": days_sql.DAILY_RAINFALL,
            },
        ),
        (
            hourly_report,
            {
                "hourly": hours_sql.HOURLY_ROLLUP,
                "hourly_complete": hours_sql.HOURLY_ROLLUP_COMPLETE,
            },
        ),
    ],
)
def test_rerun_overwrites_all_report_tables(
    spark, tmp_path, samples, table, job, statements
):
    report_dir = str(tmp_path / "report")
    sample_dir = str(samples / "sf0.001")
    job(
        spark,
        write_parquet_file(tmp_path / "earlier", [reading(0, station="gone")]),
        report_dir,
    )
    write_readings(load(spark, sample_dir, "readings"), table)
    assert job(spark, table, report_dir).filter("station_id = 'gone'").isEmpty()
    for name, statement in statements.items():
        assert_tables_equal(
            spark.read.parquet(f"{report_dir}/{name}").toArrow(),
            run_sql(sample_dir, statement),
        )


@pytest.fixture
def frosty_morning(spark, table):
    """Write three hours of 10-minute readings for two stations, with no wind at minute 60."""
    records = [
        reading(
            600 * n,
            station=station,
            tempf=30.0 + n // 2,
            windspeedmph=float(n != 6),
            windgustmph=2.0,
            dailyrainin=n / 100 if n not in range(6, 12) else None,
        )
        for n in range(18)
        for station in ("mine", "theirs")
    ]
    write_readings(make_dataframe(spark, records), table, shards=4)
    return table


def test_single_station_report_applies_custom_thresholds(
    spark, tmp_path, frosty_morning
):
    report_dir = str(tmp_path / "report")
    rain_streaks = [
        ("rain streak", at(0), at(0), 1),
        ("rain streak", at(7200), at(7200), 1),
    ]

    def run_report(**thresholds):
        actual = rows(
            single_station_report(
                spark, "mine", frosty_morning, report_dir, **thresholds
            )
        )
        assert [row[:2] for row in actual] == [
            ("mine", n + 1) for n in range(len(actual))
        ]
        return [row[2:] for row in actual]

    assert run_report() == [*rain_streaks, ("cold streak", at(0), at(7200), 3)]
    frost_options = {"streak": "frost", "condition": "min_temp_f <= 32"}
    assert run_report(gap_s=601, min_wind_s=3000, k=1, **frost_options) == [
        ("wind", at(4200), at(10_200), 6000),
        *rain_streaks,
        ("frost streak", at(0), at(0), 1),
    ]
    summary = pq.read_table(f"{report_dir}/summary").select(
        ["section", "position", "value"]
    )
    assert [tuple(row.values()) for row in summary.to_pylist()] == [
        ("count", 1, 18),
        ("dry", 2, 1),
        ("rainiest", 1, 0.17),
        ("wet", 2, 1),
    ]
    hours = pq.read_table(f"{report_dir}/record_hours")["hour"].to_pylist()
    assert hours == sorted(hours) and len(set(hours)) == 3


def test_hourly_report_lists_cold_streaks_for_one_station(
    spark, tmp_path, frosty_morning
):
    report_dir = str(tmp_path / "report")
    cli.main(
        [
            "hourly-report",
            frosty_morning,
            report_dir,
            "--streak",
            "cold",
            "--station",
            "mine",
        ],
        spark,
    )
    streaks_df = spark.read.parquet(f"{report_dir}/report").filter(
        "section RLIKE 'cold|warm'"
    )
    assert rows(streaks_df) == [("mine", "complete", "cold streak", at(0), 3.0)]


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_months(
    spark, tmp_path, table
):
    hourly_path = str(tmp_path / "hourly")
    history = [
        reading(day * DAY + t, windgustmph=9.0 - t)
        for day in (0, 40, 70)
        for t in (0, 5)
    ]
    write_readings(make_dataframe(spark, history), table)
    hourly_table.build_hourly_table(spark, table, hourly_path)
    march_files = {
        name for name in list_data_files(hourly_path) if "2023-03-01" in name
    }

    correction = reading(0, seq=2, windgustmph=1.0)
    stale = reading(70 * DAY, seq=0, windgustmph=99.0)
    inserts = [
        reading(-3 * DAY),
        reading(75 * DAY),
        reading(0, station="b"),
        reading("2000-01-01"),
    ]
    incoming_path = write_parquet_file(
        tmp_path / "incoming", [correction, stale, *inserts]
    )
    for _ in range(2):
        refreshed_df = hourly_table.refresh_hourly_table(
            spark, incoming_path, table, hourly_path
        )
        assert rows(refreshed_df) == rows(hourly_rollup(scan_readings(spark, table)))
    assert march_files and march_files <= list_data_files(hourly_path)

    for name in march_files:
        # Deliberately corrupt the file so the refresh fails if it reads it.
        (tmp_path / "hourly" / name).write_bytes(b"not parquet")
    latest_path = write_parquet_file(tmp_path / "latest", [reading(76 * DAY)])
    hourly_table.refresh_hourly_table(spark, latest_path, table, hourly_path)


def test_validation_nulls_only_out_of_range_values_and_spikes(spark, tmp_path):
    values = [(40.0, 50, 2.0), (70.0, 255, 1.0), (-9999.0, 50, 1.0), (41.0, 50, 1.0)]
    columns = ("tempf", "humidity", "totalrainin")
    records = [
        reading(20 * n, **dict(zip(columns, row))) for n, row in enumerate(values)
    ]
    faults_path = str(tmp_path / "faults")
    cleaned_path = str(tmp_path / "cleaned")
    faults_df = validate_readings(
        spark, write_parquet_file(tmp_path / "in", records), faults_path, cleaned_path
    )
    assert rows(faults_df, "dateutc", "field", "fault") == [
        (at(20), "humidity", "range"),
        (at(20), "tempf", "spike"),
        (at(20), "totalrainin", "counter_drop"),
        (at(40), "tempf", "range"),
    ]
    assert [
        row[1:] for row in rows(scan_readings(spark, cleaned_path), "dateutc", *columns)
    ] == [
        (40.0, 50, 2.0),
        (None, None, 1.0),
        (None, 50, 1.0),
        (41.0, 50, 1.0),
    ]


def test_cli_runs_jobs_streams_and_queries(spark, tmp_path, samples, table, capsys):
    log_path = write_parquet_file(
        tmp_path / "log", make_log_rows("request", [VALID_REQUEST]), REQUESTS
    )
    rejects, status, checkpoint = (str(tmp_path / name) for name in ("q", "s", "c"))
    cli.main(
        ["collect", log_path, table, rejects, "--new-fields", "pm25:double"], spark
    )
    assert "pm25" in capsys.readouterr().out
    cli.main(
        ["collector", log_path, checkpoint, table, rejects, status, "--max-files", "1"],
        spark,
    )
    assert rows(spark.read.parquet(status), "n_readings") == [(1,)]
    assert rows(scan_readings(spark, table), "pm25") == [(3.0,)]
    cli.main(["query", "reading_count", str(samples / "sf0.001")], spark)
    assert "n_readings" in capsys.readouterr().out


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out
