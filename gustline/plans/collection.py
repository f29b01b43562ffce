"""Queries that parse, store, merge and audit reports."""

from pyspark.sql import DataFrame, SparkSession

from gustline.defaults import ANALYSIS_START
from gustline.functions.clock import to_epoch_day, to_epoch_hour
from gustline.jobs import clock_repair, collect
from gustline.operators import audit, ingest, merge
from gustline.schema import ARRIVAL_KEY, NEWER_MEASURES, READINGS
from gustline.sources import compaction
from gustline.sources.inputs import input_path, load
from gustline.sources.readings_table import (
    ReadingsTable,
    merge_readings,
    scan_readings,
    write_readings,
)
from gustline.sources.scratch import create_scratch_folder, settle


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload of each logged request, stripping the path and protocol."""
    payloads = ingest.extract_payloads(load(spark, data_dir, "requests"))
    return payloads.select(*ARRIVAL_KEY, "payload")


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed requests into key-value pairs."""
    return ingest.parse_reports(load(spark, data_dir, "requests"))


def type_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed reading for each valid request, before any merging."""
    return ingest.get_accepted_reports(load(spark, data_dir, "requests"))


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail validation, with the rejection reason."""
    return ingest.get_rejected_reports(load(spark, data_dir, "requests"))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing fields in the incoming reports, in ingestion order."""
    return merge.carry_forward(
        load(spark, data_dir, "incoming_readings").select(*READINGS.names)
    )


def reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings per station."""
    return merge.reading_count(load(spark, data_dir, "readings"))


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's row count and most recently ingested reading."""
    return merge.compute_station_status(load(spark, data_dir, "readings")).drop(
        "ingest_seq"
    )


def collect_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log into a new readings table."""
    work_dir = create_scratch_folder(spark, "collect-reports").path
    log_path = input_path(data_dir, "requests")
    return collect.collect_reports(
        spark, log_path, f"{work_dir}/readings", f"{work_dir}/quarantine"
    )


def collect_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw connection captures into a new readings table."""
    work_dir = create_scratch_folder(spark, "collect-captures").path
    captures_path = input_path(data_dir, "captures")
    return collect.collect_captures(
        spark, captures_path, f"{work_dir}/readings", f"{work_dir}/quarantine"
    )


def import_collector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each collector's latest database snapshot into a single typed table."""
    work_dir = create_scratch_folder(spark, "import-copies").path
    copies_path = input_path(data_dir, "collector_copies")
    return collect.import_collector_copies(
        spark, copies_path, f"{work_dir}/copies", f"{work_dir}/quarantine"
    )


def store_and_scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to a table and read back the analysis period."""
    path = create_scratch_folder(spark, "readings").path
    write_readings(load(spark, data_dir, "readings"), path)
    return scan_readings(spark, path, since=ANALYSIS_START)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming reports into a copy of the stored readings and return the result."""
    path = create_scratch_folder(spark, "readings").path
    write_readings(load(spark, data_dir, "readings"), path)
    return merge_readings(load(spark, data_dir, "incoming_readings"), path).read()


def add_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema with the newer measures, ingest the request log and return all rows."""
    work_dir = create_scratch_folder(spark, "add-fields").path
    write_readings(load(spark, data_dir, "readings"), f"{work_dir}/readings")
    log_path = input_path(data_dir, "requests")
    evolved_readings = collect.collect_reports(
        spark,
        log_path,
        f"{work_dir}/readings",
        f"{work_dir}/quarantine",
        new_fields=NEWER_MEASURES,
    )
    return evolved_readings.select(
        "station_id", "dateutc", "ingest_seq", "tempf", *NEWER_MEASURES
    )


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table in three 8-hour batches per day, compact it and return the summary."""
    path = create_scratch_folder(spark, "readings").path
    table = ReadingsTable(spark, path).create_if_absent()
    readings = load(spark, data_dir, "readings")
    hour_of_day = to_epoch_hour("dateutc") - 24 * to_epoch_day("dateutc")
    for start_hour in range(0, 24, 8):
        table.append(readings.filter(hour_of_day.between(start_hour, start_hour + 7)))
    return compaction.compact_readings(spark, path)


def repair_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair or quarantine readings with bad timestamps and return every reading's outcome."""
    work_dir = create_scratch_folder(spark, "repair-clocks").path
    write_readings(load(spark, data_dir, "readings"), f"{work_dir}/readings")
    outcomes = clock_repair.repair_clocks(
        spark, f"{work_dir}/readings", f"{work_dir}/quarantine"
    )
    return outcomes.select(
        "station_id", "reported_utc", "ingest_seq", "status", "dateutc", "tempf"
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, rejected, resent and late requests per station."""
    return audit.feed_health(load(spark, data_dir, "requests"))


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each firmware sends and whether they are stored."""
    return audit.field_census(load(spark, data_dir, "requests"))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the incoming reports overwrite, set to null or fill in."""
    incoming = load(spark, data_dir, "incoming_readings")
    return audit.correction_audit(load(spark, data_dir, "readings"), incoming)


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored readings and each collector's latest snapshot."""
    snapshot_readings = ingest.cast_copy_rows(
        ingest.get_latest_copies(load(spark, data_dir, "collector_copies"))
    )
    return audit.reconcile_copies(
        settle(snapshot_readings), load(spark, data_dir, "readings")
    )
