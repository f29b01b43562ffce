"""Command-line interface with one subcommand per job, generated from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.jobs import collect, hourly_report, hourly_table, station_report, validate
from gustline.jobs.clock_repair import repair_clocks
from gustline.jobs.owner_report import single_station_report
from gustline.jobs.rain_map import build_rainfall_map
from gustline.plans.catalog import QUERIES
from gustline.schema import DOUBLE, INT, STRING, Fields
from gustline.session import build_session
from gustline.sources.access_log import Numbering
from gustline.sources.compaction import compact_readings
from gustline.sources.inputs import FORMATS
from gustline.sources.results import materialize
from gustline.streaming import collector, feed_rates, live_tables, silence
from gustline.streaming.captures import capture_service
from gustline.streaming.feed import FileStreamSource

_FIELD_TYPES = {dtype.simpleString(): dtype for dtype in (DOUBLE, INT, STRING)}


def run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Run a named query against a data directory."""
    return materialize(QUERIES[name](spark, data_dir), save_to)


def parse_fields(text: str) -> Fields:
    """Parse field definitions such as ``pm25:double,battout:int``."""
    specs = [field.partition(":") for field in text.split(",")]
    if not all(name and type_name in _FIELD_TYPES for name, _, type_name in specs):
        raise argparse.ArgumentTypeError(
            f"expected name:type,... with types {list(_FIELD_TYPES)}"
        )
    return {name: _FIELD_TYPES[type_name] for name, _, type_name in specs}


COMMANDS: dict[str, Callable] = {
    "collect": collect.collect_reports,
    "collect-access-logs": collect.collect_access_logs,
    "collect-captures": collect.collect_captures,
    "import-copies": collect.import_collector_copies,
    "import-databases": collect.import_collector_databases,
    "load": collect.load_readings,
    "compact": compact_readings,
    "repair-clocks": repair_clocks,
    "validate": validate.validate_readings,
    "report": station_report.station_report,
    "station-report": single_station_report,
    "longest-runs": station_report.longest_runs_report,
    "hourly-report": hourly_report.hourly_report,
    "build-hourly": hourly_table.build_hourly_table,
    "refresh-hourly": hourly_table.refresh_hourly_table,
    "rainfall-map": build_rainfall_map,
    "collector": collector.collector_service,
    "capture-collector": capture_service,
    "stream-readings": collector.stream_readings,
    "stream-upsert": collector.stream_upsert,
    "stream-status": collector.stream_status,
    "stream-carry-forward": collector.stream_carry_forward,
    "stream-hourly": live_tables.stream_hourly_rollup,
    "stream-daily-rain": live_tables.stream_daily_rainfall,
    "stream-segments": live_tables.stream_segments,
    "stream-runs": live_tables.stream_runs,
    "stream-silence": silence.stream_silence_alerts,
    "stream-feed-rates": feed_rates.stream_feed_rates,
    "query": run_query,
}

# The argparse options and help text for each job parameter.
_PARAMETERS: dict[str, dict] = {
    "log_path": {"help": "request log to read"},
    "capture_path": {"help": "raw connection captures to read"},
    "copies_path": {"help": "copies of collectors' tables to read"},
    "reports_path": {"help": "typed reports to read"},
    "stations_path": {"help": "register of the stations"},
    "table_path": {"help": "table of readings"},
    "quarantine_path": {"help": "table for the input that yields no reading"},
    "status_path": {"help": "table for each station's row count and last arrival"},
    "report_path": {"help": "folder for the report"},
    "hourly_path": {"help": "stored hourly table"},
    "map_path": {"help": "table for the rainfall map"},
    "faults_path": {"help": "table for the faults found"},
    "cleaned_path": {"help": "table for the readings without their faulty values"},
    "output_path": {"help": "table that the stream keeps"},
    "landing": {"help": "folder in which new files appear"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "every_s": {
        "type": int,
        "help": "seconds between batches; omit to catch up and stop",
    },
    "max_files": {"type": int, "help": "most files in one batch"},
    "file_format": {"choices": FORMATS, "help": "format of the input files"},
    "numbering": {
        "choices": get_args(Numbering),
        "help": "which log has the lowest number",
    },
    "new_fields": {
        "type": parse_fields,
        "help": "fields to add, as pm25:double,battout:int",
    },
    "shards": {"type": int, "help": "parts into which a new table splits each date"},
    "target_file_bytes": {"type": int, "help": "size of the files to make"},
    "compact_every_s": {"type": float, "help": "seconds between compactions"},
    "since": {"type": date.fromisoformat, "help": "first UTC date of the calendar"},
    "zone": {"help": "IANA time zone of local days and times"},
    "k": {"type": int, "help": "length of the top lists"},
    "gap_s": {"type": int, "help": "seconds between two readings that make an outage"},
    "min_wind_s": {"type": int, "help": "seconds that a windy spell must last"},
    "min_rain_s": {"type": int, "help": "seconds that a rainy spell must last"},
    "station": {"help": "id of the only station to read"},
    "streak": {"help": "warm, cold, breezy or windy, or else a name for the condition"},
    "condition": {
        "help": "what each hour of the streak must meet, as in 'min_temp_f <= 32'"
    },
    "plausible_from": {
        "type": date.fromisoformat,
        "help": "first UTC date of a sound clock",
    },
    "plausible_until": {
        "type": date.fromisoformat,
        "help": "first UTC date of a runaway clock",
    },
    "radius_km": {"type": float, "help": "how far a rain gauge counts"},
    "silence_s": {"type": int, "help": "seconds of silence that raise an alert"},
    "window_s": {"type": int, "help": "seconds in a window"},
    "late_s": {
        "type": int,
        "help": "seconds from reading to receipt that make a report late",
    },
    "name": {"choices": list(QUERIES), "metavar": "name", "help": "one of %(choices)s"},
    "data_dir": {"help": "folder that holds readings.parquet and the other inputs"},
    "save_to": {"help": "where to store the result"},
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark``, expanding a ``FileStreamSource`` into its fields."""
    params = []
    for param in list(inspect.signature(job).parameters.values())[1:]:
        is_source = param.annotation is FileStreamSource
        params += (
            inspect.signature(FileStreamSource).parameters.values()
            if is_source
            else [param]
        )
    return params


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="gustline", description="Jobs on station telemetry."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for param in _get_job_parameters(job):
            arg_spec = _PARAMETERS[param.name]
            if param.default is param.empty:
                subparser.add_argument(param.name, **arg_spec)
            else:
                option = "--" + param.name.replace("_", "-")
                subparser.add_argument(option, default=param.default, **arg_spec)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the first result rows or wait for the stream to terminate."""
    args = vars(build_parser().parse_args(argv))
    command, cores, num_rows = map(args.pop, ("command", "local", "show"))
    if "landing" in args:
        args["feed"] = FileStreamSource(
            *(args.pop(field.name) for field in fields(FileStreamSource))
        )

    result = COMMANDS[command](spark or build_session(cores), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif num_rows:
        result.orderBy(*result.columns).show(num_rows, truncate=False)
