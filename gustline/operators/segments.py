"""Gap detection and sessionization of readings into *segments* separated by outages."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import DEFAULT_END_DATE, OUTAGE_GAP_S
from gustline.functions.clock import DAY_S, seconds_between, bucket_index, utc_midnight
from gustline.operators.intervals import interval_join
from gustline.operators.series import (
    order_by_time,
    max_aggregate,
    with_running_aggregates,
)
from gustline.operators.spreading import deal
from gustline.operators.stretches import StretchRule


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Compute the seconds since the station's previous reading, or 0 for its first reading."""
    timestamps = readings.select("station_id", "dateutc")
    gap = F.coalesce(seconds_between("previous", "dateutc"), F.lit(0))
    return with_running_aggregates(
        timestamps, order_by_time(), {"previous": max_aggregate("dateutc")}
    ).select("station_id", "dateutc", gap.alias("gap_s"))


def reporting_spans(
    readings: DataFrame,
    gap_s: int = OUTAGE_GAP_S,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pre-aggregate readings into spans, with ``n_readings`` and a count per given condition.

    A time bucket of width ``gap_s`` cannot contain an outage, so only its first and last timestamps
    are needed. Readings are repartitioned by station and UTC day (``block``) to bound task size,
    and spans can then be merged within each block without another shuffle.
    """
    epoch_s = F.unix_seconds("dateutc")
    with_block = readings.withColumn("block", bucket_index(epoch_s, DAY_S))
    return (
        deal(with_block, "station_id", "block", n_rows=readings.count())
        .groupBy("station_id", "block", bucket_index(epoch_s, gap_s).alias("_slot"))
        .agg(
            F.min(epoch_s).alias("start"),
            F.max(epoch_s).alias("end"),
            F.count("*").alias("n_readings"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in (counts or {}).items()
            ),
        )
        .drop("_slot")
    )


def build_segment_rule(
    gap_s: int = OUTAGE_GAP_S, counts: Iterable[str] = ()
) -> StretchRule:
    """Build the rule that merges :func:`reporting_spans` into segments."""
    return StretchRule(gap=gap_s, totals=dict.fromkeys(["n_readings", *counts], F.sum))


def find_reporting_stretches(
    readings: DataFrame, gap_s: int = OUTAGE_GAP_S
) -> DataFrame:
    """Return segments as stretches in epoch seconds; outages span ``end`` to ``next_start``."""
    return build_segment_rule(gap_s).stretches(reporting_spans(readings, gap_s))


def segments(
    readings: DataFrame, gap_s: int = OUTAGE_GAP_S, end_date: date = DEFAULT_END_DATE
) -> DataFrame:
    """Return each station's segments with the duration of the preceding outage.

    Each segment ends where the next one starts, and the last ends at ``end_date``, so they cover
    the station's timeline without gaps.
    """
    return find_reporting_stretches(readings, gap_s).select(
        "station_id",
        F.timestamp_seconds("start").alias("segment_start"),
        F.coalesce(F.timestamp_seconds("next_start"), utc_midnight(end_date)).alias(
            "segment_end"
        ),
        F.coalesce(F.col("start") - F.col("prior_end"), F.lit(0)).alias("gap_s"),
    )


def assign_segments(readings: DataFrame, station_segments: DataFrame) -> DataFrame:
    """Add the ``segment_start`` and ``segment_end`` of the segment containing each reading."""
    return interval_join(
        readings, station_segments, "dateutc", "segment_start", "segment_end"
    )
