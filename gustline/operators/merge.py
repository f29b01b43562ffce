"""Upsert, forward-fill and status operators that depend on arrival order (``ingest_seq``)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import indicator
from gustline.operators.ranking import top_k
from gustline.operators.series import order_by_arrival, latest, with_running_aggregates
from gustline.operators.spreading import likely_in
from gustline.schema import MEASURES, READING_KEY

# Optional fields of a typed report. The timestamp is never forward-filled.
FORWARD_FILL_FIELDS = ("stationtype", *MEASURES)

# Fields of the last ingested report that appear in the station status.
STATUS_FIELDS = (
    "dateutc",
    "tempf",
    "tempinf",
    "windspeedmph",
    "windgustmph",
    "hourlyrainin",
)


def last_versions(
    rows: DataFrame, key: Sequence[str], version: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``version``, or an arbitrary row if none is given.

    Each task deduplicates locally before the shuffle, so even a hot key shuffles only one row
    per task.
    """
    return top_k(rows, [F.desc(version or key[0])], 1, key).select(*rows.columns)


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: str | None = None,
    replace_equal: bool = True,
    range_partition: bool = False,
) -> DataFrame:
    """Upsert rows into a table with one row per key, keeping the row with the higher ``version``.

    On equal versions the incoming row takes precedence, unless ``replace_equal`` is false.

    With ``range_partition``, rows are range-partitioned by key. This produces evenly sized, sorted
    partitions that can be written directly.
    """
    deduplicated = last_versions(incoming.select(*current.columns), key, version)
    combined = current.withColumn("_wins_ties", F.lit(not replace_equal)).unionByName(
        deduplicated.withColumn("_wins_ties", F.lit(replace_equal))
    )
    if range_partition:
        combined = combined.repartitionByRange(*key)
    precedence = [F.desc(name) for name in (version, "_wins_ties") if name]
    return top_k(combined, precedence, 1, key).select(*current.columns)


def upsert_readings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert reports into readings. The last arrival replaces the whole row, including nulls."""
    return upsert(current, incoming, READING_KEY, version="ingest_seq")


def carry_forward(
    reports: DataFrame,
    columns: Iterable[str] = FORWARD_FILL_FIELDS,
    repeats: bool = True,
) -> DataFrame:
    """Forward-fill nulls per station in arrival order, with unbounded lookback.

    Rows are deduplicated first. Pass ``repeats=False`` to skip that shuffle if they are unique.
    """
    deduplicated = reports.distinct() if repeats else reports
    return with_running_aggregates(
        deduplicated,
        order_by_arrival(),
        {name: latest(name) for name in columns},
        inclusive=True,
    )


def reading_count(readings: DataFrame) -> DataFrame:
    """Count the stored readings per station."""
    return readings.groupBy("station_id").agg(F.count("*").alias("n_readings"))


def _aggregate_status(status_rows: DataFrame, precedence: Column) -> DataFrame:
    last_report = F.max_by(F.struct("ingest_seq", *STATUS_FIELDS), precedence)
    return (
        status_rows.groupBy("station_id")
        .agg(F.sum("n_readings").alias("n_readings"), last_report.alias("last"))
        .select("station_id", "n_readings", "last.*")
    )


def compute_station_status(readings: DataFrame) -> DataFrame:
    """Return each station's row count and last report by arrival order, not event time.

    Selecting a whole report requires a sort-based aggregate, so the input is prefiltered to the
    few readings that may have their station's highest ``ingest_seq``.
    """
    max_seqs = readings.groupBy("station_id").agg(
        F.max("ingest_seq").alias("ingest_seq")
    )
    candidates = likely_in(readings, max_seqs, "station_id", "ingest_seq").select(
        "station_id",
        "ingest_seq",
        *STATUS_FIELDS,
        F.struct("ingest_seq", "dateutc").alias("_rank")
    )
    status_rows = candidates.unionByName(
        reading_count(readings), allowMissingColumns=True
    )
    return _aggregate_status(status_rows, F.col("_rank"))


def update_station_status(
    status: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Incrementally update the output of :func:`compute_station_status` without a full recount.

    ``existing`` must contain the pre-merge readings that ``incoming`` could replace.
    """
    existing_keys = existing.select(*READING_KEY, F.lit(True).alias("_known"))
    updates = (
        last_versions(incoming, READING_KEY, "ingest_seq")
        .join(existing_keys, list(READING_KEY), "left")
        .withColumn("n_readings", indicator(F.col("_known").isNull()))
        .select(*status.columns, F.lit(True).alias("_incoming"))
    )
    combined = status.withColumn("_incoming", F.lit(False)).unionByName(updates)
    return _aggregate_status(combined, F.struct("ingest_seq", "dateutc", "_incoming"))
