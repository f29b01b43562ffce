"""Detection of wind and rain runs.

A *run* is a maximal sequence of a station's consecutive readings with a measure above zero and
no outage between them. A null measure ends the run. Duration is measured from the first reading
to the last, so a single reading has zero duration. The mean is not time-weighted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import (
    DEFAULT_TIMEZONE,
    DEFAULT_TOP_K,
    MIN_RAIN_RUN_S,
    MIN_WIND_RUN_S,
    OUTAGE_GAP_S,
)
from gustline.functions.clock import DAY_S, format_duration, local_time, bucket_index
from gustline.functions.columns import any_of, explode_labelled_rows
from gustline.functions.decimals import DECIMAL_PART_NAMES, DecimalParts
from gustline.operators.ranking import top_k
from gustline.operators.series import STATION_KEY
from gustline.operators.spreading import deal
from gustline.operators.stretches import StretchRule, length


@dataclass(frozen=True)
class RunKind:
    """A run type, defined by the measure that must stay above zero and a minimum duration."""

    name: str
    measure: str
    min_duration_s: int


WIND = RunKind("wind", "windspeedmph", MIN_WIND_RUN_S)
RAIN = RunKind("rain", "hourlyrainin", MIN_RAIN_RUN_S)
RUN_KINDS = (WIND, RAIN)


def build_run_kinds(
    min_wind_s: int = MIN_WIND_RUN_S, min_rain_s: int = MIN_RAIN_RUN_S
) -> list[RunKind]:
    """Return the wind and rain run kinds with custom minimum durations."""
    return [
        replace(WIND, min_duration_s=min_wind_s),
        replace(RAIN, min_duration_s=min_rain_s),
    ]


def build_run_rule(
    kinds: Sequence[RunKind] = RUN_KINDS, gap_s: int = OUTAGE_GAP_S
) -> StretchRule:
    """Build the rule that merges :func:`run_spans` into runs."""
    meets_min_duration = any_of(
        (F.col("kind") == kind.name) & (length() >= kind.min_duration_s)
        for kind in kinds
    )
    return StretchRule(
        gap=gap_s,
        keys=("station_id", "kind"),
        same=("active",),
        totals={
            **dict.fromkeys(["n_readings", *DECIMAL_PART_NAMES], F.sum),
            "max_value": F.max,
        },
        keep=F.col("active") & meets_min_duration,
    )


def run_spans(readings: DataFrame, kinds: Sequence[RunKind] = RUN_KINDS) -> DataFrame:
    """Return one span per reading and run kind."""
    values_by_kind = {
        kind.name: {"value": F.col(kind.measure).cast("double")} for kind in kinds
    }
    with_start = readings.withColumn("start", F.unix_seconds("dateutc"))
    return (
        # Repartition before exploding to shuffle each reading once; windows reuse the partitioning.
        deal(
            with_start,
            "station_id",
            bucket_index("start", DAY_S),
            n_rows=readings.count() * len(kinds),
        )
        .select("station_id", "start", explode_labelled_rows("kind", values_by_kind))
        .select(
            "station_id",
            "kind",
            "start",
            F.col("start").alias("end"),
            F.coalesce(F.col("value") > 0, F.lit(False)).alias("active"),
            F.lit(1).alias("n_readings"),
            *(
                part.alias(name)
                for name, part in DecimalParts.of("value").parts.items()
            ),
            F.col("value").alias("max_value"),
        )
    )


def describe_runs(stretches: DataFrame) -> DataFrame:
    """Convert :func:`build_run_rule` stretches to runs with timestamps, duration, mean and max."""
    return stretches.select(
        "station_id",
        "kind",
        F.timestamp_seconds("start").alias("started_utc"),
        F.timestamp_seconds("end").alias("ended_utc"),
        length().alias("duration_s"),
        DecimalParts.in_columns()
        .rounded(1, divided_by=F.col("n_readings"))
        .alias("avg_value"),
        "max_value",
    )


def find_runs(
    readings: DataFrame, kinds: Sequence[RunKind] = RUN_KINDS, gap_s: int = OUTAGE_GAP_S
) -> DataFrame:
    """Find all runs of the given kinds that meet their minimum duration, in one pass."""
    return describe_runs(
        build_run_rule(kinds, gap_s).stretches(run_spans(readings, kinds))
    )


def longest_runs(
    runs: DataFrame,
    k: int = DEFAULT_TOP_K,
    keys: Sequence[str] = ("station_id", "kind"),
) -> DataFrame:
    """Return the ``k`` longest runs per group, breaking ties by earliest start, then station ID."""
    return top_k(runs, [F.desc("duration_s"), "started_utc", "station_id"], k, keys)


def format_run_listing(
    runs: DataFrame, kind: RunKind, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Format runs of one kind for display in local time, keeping ``position`` if present."""
    return runs.filter(F.col("kind") == kind.name).select(
        *(name for name in ("station_id", "position") if name in runs.columns),
        "started_utc",
        local_time("started_utc", zone).alias("started_local"),
        local_time("ended_utc", zone).alias("ended_local"),
        "avg_value",
        _format_peak(kind).alias("max_value"),
        "duration_s",
        format_duration("duration_s").alias("duration"),
    )


def _format_peak(kind: RunKind) -> Column:
    return (
        F.round("max_value", 4) if kind.measure == RAIN.measure else F.col("max_value")
    )


def find_wind_runs(
    readings: DataFrame,
    gap_s: int = OUTAGE_GAP_S,
    min_duration_s: int = MIN_WIND_RUN_S,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return all wind runs, formatted for display."""
    kind = replace(WIND, min_duration_s=min_duration_s)
    return format_run_listing(find_runs(readings, [kind], gap_s), kind, zone)


def rain_runs(
    readings: DataFrame,
    gap_s: int = OUTAGE_GAP_S,
    min_duration_s: int = MIN_RAIN_RUN_S,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return all rain runs, formatted for display."""
    kind = replace(RAIN, min_duration_s=min_duration_s)
    return format_run_listing(find_runs(readings, [kind], gap_s), kind, zone)


def longest_wind_runs(
    readings: DataFrame,
    k: int = DEFAULT_TOP_K,
    zone: str = DEFAULT_TIMEZONE,
    gap_s: int = OUTAGE_GAP_S,
    min_duration_s: int = MIN_WIND_RUN_S,
) -> DataFrame:
    """Return each station's ``k`` longest wind runs, formatted for display."""
    return longest_runs(
        find_wind_runs(readings, gap_s, min_duration_s, zone), k, STATION_KEY
    )


def longest_rain_runs(
    readings: DataFrame,
    k: int = DEFAULT_TOP_K,
    zone: str = DEFAULT_TIMEZONE,
    gap_s: int = OUTAGE_GAP_S,
    min_duration_s: int = MIN_RAIN_RUN_S,
) -> DataFrame:
    """Return each station's ``k`` longest rain runs, formatted for display."""
    return longest_runs(
        rain_runs(readings, gap_s, min_duration_s, zone), k, STATION_KEY
    )
