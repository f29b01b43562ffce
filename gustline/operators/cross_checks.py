"""Cross-check each station's hourly readings against those of its neighbours."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START
from gustline.functions.decimals import rounded_mean
from gustline.operators.filters import filter_plausible_temperatures
from gustline.operators.rollups import aggregate_by_hour
from gustline.operators.spines import get_station_bounds
from gustline.operators.spreading import hour_bucket, salt, salted_join
from gustline.sources.scratch import settle

SUSPECT_THRESHOLD_F = 5.0

_NEIGHBOUR_PAIR_KEY = ("station_id", "neighbour_id")


def join_neighbour_hours(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join each hourly row to every neighbour's values for that hour, prefixed ``neighbour_``.

    A station has few neighbours, but can be the neighbour of very many. To avoid skew, each row
    looks up its own neighbours, rather than one task fanning out all of a high-degree station's rows.
    """
    value_columns = [
        name for name in hourly.columns if name not in ("station_id", "hour")
    ]
    neighbour_hourly = hourly.withColumnsRenamed(
        {
            "station_id": "neighbour_id",
            **{name: f"neighbour_{name}" for name in value_columns},
        }
    )
    hourly_pairs = salted_join(
        hourly, neighbours.select(*_NEIGHBOUR_PAIR_KEY), hour_bucket()
    )
    return hourly_pairs.join(neighbour_hourly, ["neighbour_id", "hour"])


def collect_neighbour_hours(
    temperatures: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Collect arrays of neighbour ``hours`` that overlap each station's reporting period.

    An array covers at most 32 days, and may extend past the station's ``first`` or ``last`` hour.
    The join is salted to spread stations that share a high-degree neighbour across tasks.
    """
    pairs_with_bounds = settle(
        neighbours.select(*_NEIGHBOUR_PAIR_KEY).join(
            get_station_bounds(temperatures, "hour"), "station_id"
        )
    )
    neighbour_buckets = (
        temperatures.groupBy(F.col("station_id").alias("neighbour_id"), hour_bucket())
        .agg(F.collect_list(F.struct("hour", "temp_f")).alias("hours"))
        .select("neighbour_id", "hours")
    )
    return salted_join(
        pairs_with_bounds, neighbour_buckets, salt("station_id"), keys=["neighbour_id"]
    ).filter(
        (F.array_min("hours.hour") <= F.col("last"))
        & (F.array_max("hours.hour") >= F.col("first"))
    )


def compute_hourly_temperatures(
    readings: DataFrame, since: date = ANALYSIS_START
) -> DataFrame:
    """Compute ``temp_f``, the mean plausible temperature per station and hour, to three decimals."""
    return aggregate_by_hour(
        filter_plausible_temperatures(readings, since), temp_f=rounded_mean("tempf", 3)
    )


def neighbour_check(
    temperatures: DataFrame,
    neighbours: DataFrame,
    min_neighbours: int = 3,
    threshold_f: float = SUSPECT_THRESHOLD_F,
) -> DataFrame:
    """Compare :func:`compute_hourly_temperatures` with the neighbour median, which also fills gaps.

    An hour is ``suspect`` if the two differ by more than ``threshold_f``. The comparison uses whole
    thousandths of a degree, so a difference exactly at the threshold is never flagged.
    """
    neighbour_medians = (
        collect_neighbour_hours(temperatures, neighbours)
        .select("station_id", "first", "last", F.inline("hours"))
        .filter(F.col("hour").between(F.col("first"), F.col("last")))
        .groupBy("station_id", "hour")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            F.median(F.rint(F.col("temp_f") * 1000)).alias("median"),
        )
        .filter(F.col("n_neighbours") >= min_neighbours)
    )
    abs_diff = F.abs(F.rint(F.col("temp_f") * 1000) - F.col("median"))
    return neighbour_medians.join(temperatures, ["station_id", "hour"], "left").select(
        "station_id",
        "hour",
        "temp_f",
        (F.col("median") / 1000).alias("neighbour_temp_f"),
        "n_neighbours",
        (abs_diff > threshold_f * 1000).alias("suspect"),
    )
