"""Station uptime and concurrent outage metrics."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, OUTAGE_GAP_S
from gustline.functions.clock import DAY_S, from_epoch_day, bucket_index
from gustline.functions.columns import indicator, explode_labelled_rows
from gustline.operators.filters import filter_readings_since
from gustline.operators.register import with_region
from gustline.operators.segments import (
    reporting_spans,
    find_reporting_stretches,
    build_segment_rule,
)
from gustline.operators.spreading import explode_range


def _clamp_to_day(epoch_col: str) -> Column:
    """Convert epoch seconds to seconds since the start of the row's ``day``, clamped to that day."""
    offset_s = F.col(epoch_col) - F.col("day") * DAY_S
    return F.least(F.greatest(offset_s, F.lit(0)), F.lit(DAY_S))


def station_uptime(
    readings: DataFrame, since: date = ANALYSIS_START, gap_s: int = OUTAGE_GAP_S
) -> DataFrame:
    """Count readings, seconds of uptime and outage starts per station and UTC date."""
    rule = build_segment_rule(gap_s)
    partial_segments = rule.pieces(
        reporting_spans(filter_readings_since(readings, since), gap_s)
    )
    # Stitching with gap=0 merges nothing, but populates next_start on each day's last segment.
    segments = replace(rule, gap=0).stitch(partial_segments)

    next_start = F.coalesce("next_start", "end")
    starts_outage = next_start - F.col("end") >= gap_s
    segment_days = explode_range(
        segments.withColumn(
            "covered_until", F.when(starts_outage, F.col("end")).otherwise(next_start)
        ),
        "day",
        bucket_index("start", DAY_S),
        bucket_index(next_start, DAY_S),
    )
    is_start_day = F.col("day") == bucket_index("start", DAY_S)
    return segment_days.groupBy(
        "station_id", from_epoch_day("day").alias("date_utc")
    ).agg(
        F.sum(indicator(is_start_day) * F.col("n_readings")).alias("n_readings"),
        F.sum(_clamp_to_day("covered_until") - _clamp_to_day("start")).alias(
            "covered_s"
        ),
        F.count_if(is_start_day & starts_outage).alias("n_outages"),
    )


def compute_concurrent_outages(
    readings: DataFrame,
    stations: DataFrame,
    since: date = ANALYSIS_START,
    gap_s: int = OUTAGE_GAP_S,
) -> DataFrame:
    """Compute affected stations, peak concurrent outages and downtime per region and UTC date.

    Uses a sweep line: each outage emits +1 at its start and -1 at its end. Deltas are aggregated
    per second before the running sum, so any region needs at most 86,401 rows a day.
    """
    segments = find_reporting_stretches(filter_readings_since(readings, since), gap_s)
    outages = with_region(
        segments.filter(F.col("next_start").isNotNull()),
        stations,
        bucket_index("end", DAY_S),
    )
    outage_days = explode_range(
        outages,
        "day",
        bucket_index("end", DAY_S),
        bucket_index(F.col("next_start") - 1, DAY_S),
    )
    # The station's previous outage, if any, ended where this segment starts.
    is_first_of_day = F.col("prior_end").isNull() | (_clamp_to_day("start") == 0)
    events = {
        1: {"second": _clamp_to_day("end"), "newly_out": indicator(is_first_of_day)},
        -1: {
            "second": _clamp_to_day("next_start"),
            "newly_out": indicator(F.lit(False)),
        },
    }
    deltas_per_second = (
        outage_days.select("region", "day", explode_labelled_rows("change", events))
        .groupBy("region", "day", "second")
        .agg(F.sum("change").alias("change"), F.sum("newly_out").alias("newly_out"))
    )
    active_outages = F.sum("change").over(
        Window.partitionBy("region", "day").orderBy("second")
    )
    return (
        deltas_per_second.withColumn("out_now", active_outages)
        .groupBy("region", "day")
        .agg(
            F.sum("newly_out").alias("n_stations"),
            F.max("out_now").alias("peak_stations"),
            F.sum(-F.col("change") * F.col("second")).alias("outage_s"),
        )
        .withColumn("day", from_epoch_day("day"))
        .withColumnRenamed("day", "date_utc")
    )
