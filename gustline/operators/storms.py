"""Storm detection: concurrent wind and rain at a station, and rain systems across stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import OUTAGE_GAP_S
from gustline.functions.clock import to_epoch_day
from gustline.operators.components import connected_components
from gustline.operators.intervals import overlap_join
from gustline.operators.runs import RAIN, RUN_KINDS, WIND, RunKind
from gustline.operators.spreading import deal, salt, salted_join
from gustline.operators.stretches import StretchRule, at, length
from gustline.sources.scratch import settle


def _as_spells(stretches: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return stretches.select(
        "station_id",
        F.timestamp_seconds("start").alias("started_utc"),
        F.timestamp_seconds("end").alias("ended_utc"),
        *extra_columns,
    )


def find_wind_driven_rain(readings: DataFrame, gap_s: int = OUTAGE_GAP_S) -> DataFrame:
    """Find overlaps of each station's wind and rain runs, with their peak gust and rain rate.

    A single pass merges the readings into stretches of constant wind and rain state. Stretches with
    both active are the candidate overlaps, and the runs are derived from the same stretches.
    """
    active_flags = {
        kind.name: F.coalesce(F.col(kind.measure) > 0, F.lit(False))
        for kind in RUN_KINDS
    }
    peaks = {"max_gust_mph": F.col("windgustmph"), "max_rain_rate": F.col(RAIN.measure)}
    spans = readings.withColumns(
        {**at(F.unix_seconds("dateutc")), **active_flags, **peaks}
    )
    state_rule = StretchRule(
        gap=gap_s, same=tuple(active_flags), totals=dict.fromkeys(peaks, F.max)
    )
    with_block = spans.withColumn("block", to_epoch_day("dateutc"))
    repartitioned = deal(with_block, "station_id", "block", n_rows=readings.count())
    state_stretches = settle(
        state_rule.stretches(repartitioned).drop("prior_end", "next_start")
    )

    def build_runs(kind: RunKind) -> DataFrame:
        is_valid_run = F.col(kind.name) & (length() >= kind.min_duration_s)
        return _as_spells(
            StretchRule(gap_s, same=(kind.name,), keep=is_valid_run).stretches(
                state_stretches
            )
        )

    overlaps = state_stretches.filter(
        F.col(WIND.name) & F.col(RAIN.name) & (length() > 0)
    )
    storms = _as_spells(overlaps, length().alias("duration_s"), *peaks)
    for kind in RUN_KINDS:
        storms = overlap_join(storms, build_runs(kind)).select(*storms.columns)
    return storms


def rain_systems(rain_runs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group rain runs into systems, each identified by its earliest run.

    Two runs share an edge if they overlap in time and either station is the other's neighbour. A
    system is a connected component of this graph, so it can follow a front across a region.
    """
    runs = settle(rain_runs.select("station_id", "started_utc", "ended_utc"))
    run_key = F.struct("started_utc", "station_id")
    neighbour_run_key = F.struct(
        F.col("other_started_utc").alias("started_utc"),
        F.col("neighbour_id").alias("station_id"),
    )
    runs_with_neighbours = settle(
        salted_join(runs, neighbours, to_epoch_day("started_utc"))
    )
    neighbour_runs = runs.withColumnRenamed("station_id", "neighbour_id")
    edges = overlap_join(
        runs_with_neighbours,
        neighbour_runs,
        ["neighbour_id"],
        spread=salt("station_id"),
    )
    roots = connected_components(
        edges.select(run_key.alias("a"), neighbour_run_key.alias("b")), "a", "b"
    )

    members = (
        runs.withColumn("node", run_key)
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_sizes = roots.groupBy("root").agg(F.count("*").alias("n_others"))
    return salted_join(
        members, component_sizes, salt("station_id"), "left", ["root"]
    ).select(
        *runs.columns,
        F.col("root.station_id").alias("system_station_id"),
        F.col("root.started_utc").alias("system_started_utc"),
        (F.coalesce("n_others", F.lit(0)) + 1).alias("n_runs"),
    )
