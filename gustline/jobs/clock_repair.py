"""Table maintenance job that repairs timestamps from incorrect station clocks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gustline.defaults import MIN_VALID_DATE, MAX_VALID_DATE
from gustline.operators.clocks import resolve_suspect_timestamps, propose_timestamps
from gustline.schema import STRING
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_month
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.scratch import stored

# A clock that is reset twice repeats timestamps, so ingest_seq is needed to make the key unique.
_QUARANTINE_KEY = ["station_id", "reported_utc", "ingest_seq"]


def _get_quarantine_table(table: ReadingsTable, path: str) -> DatePartitionedTable:
    fields = [field for field in table.schema if field.name != "dateutc"]
    schema = StructType([*fields, StructField("status", STRING)])
    layout = partition_by_utc_month("reported_utc", table.layout.shards)
    return DatePartitionedTable(table.spark, path, schema, _QUARANTINE_KEY, layout)


def repair_clocks(
    spark: SparkSession,
    table_path: str,
    quarantine_path: str,
    plausible_from: date = MIN_VALID_DATE,
    plausible_until: date = MAX_VALID_DATE,
) -> DataFrame:
    """Repair or quarantine readings with timestamps outside the plausible date range.

    Repaired readings keep all their values, with the original timestamp in ``reported_utc``. Only
    affected date partitions are rewritten. The quarantine is written first and the table is then
    updated atomically, so rerunning the job completes an interrupted run.

    Returns the rows of both tables with their ``status``: ``sound``, ``repaired``, ``unanchored``
    or ``collision``.
    """
    if plausible_from >= plausible_until:
        raise ValueError(
            "the plausible period is empty, so every reading would be quarantined"
        )
    table = ReadingsTable(spark, table_path).create_if_absent().with_reported_times()
    quarantine = _get_quarantine_table(table, quarantine_path)
    quarantine.recover()

    is_plausible = (F.col("date_utc") >= plausible_from) & (
        F.col("date_utc") < plausible_until
    )
    history = table.scan()
    suspects = history.filter(~is_plausible)[table.schema.names]
    if not suspects.isEmpty():
        proposals = stored(
            propose_timestamps(suspects, history.filter(is_plausible)), "proposals"
        )
        existing = table.read(table.partitions_of(proposals))
        resolved = stored(
            resolve_suspect_timestamps(suspects, proposals, existing), "suspects"
        )
        is_repaired = F.col("status") == "repaired"
        quarantined = quarantine.read(quarantine.partitions_of(resolved)).join(
            resolved, _QUARANTINE_KEY, "semi"
        )
        quarantine.replace(quarantined, resolved.filter(~is_repaired))
        table.replace(suspects, resolved.filter(is_repaired))

    status = F.when(F.col("reported_utc").isNull(), "sound").otherwise("repaired")
    valid_readings = table.read().withColumns(
        {"status": status, "reported_utc": F.coalesce("reported_utc", "dateutc")}
    )
    all_readings = valid_readings.unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    value_cols = [name for name in table.fields if name != "dateutc"]
    return all_readings.select(*_QUARANTINE_KEY, "status", "dateutc", *value_cols)
