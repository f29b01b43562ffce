"""Top-k rankings and per-station extremes."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.defaults import DEFAULT_TOP_K
from gustline.functions.clock import to_epoch_day
from gustline.functions.columns import ColumnOrName, any_of, explode_labelled_rows
from gustline.operators.series import STATION_KEY
from gustline.operators.spreading import join_station_lookup
from gustline.sources.scratch import settle


class Extreme(NamedTuple):
    """A measure column and the aggregate (``F.max`` or ``F.min``) that defines its extreme."""

    measure: str
    pick: Callable[[str], Column]


HOURLY_RECORDS = {
    "max wind gust": Extreme("max_gust_mph", F.max),
    "max wind speed": Extreme("avg_wind_mph", F.max),
    "rain": Extreme("rain_in", F.max),
    "min temp": Extreme("min_temp_f", F.min),
    "max temp": Extreme("max_temp_f", F.max),
}

READING_RECORDS = {
    "max wind gust": Extreme("windgustmph", F.max),
    "max wind speed": Extreme("windspeedmph", F.max),
    "min temp": Extreme("tempf", F.min),
    "max temp": Extreme("tempf", F.max),
}


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int = DEFAULT_TOP_K,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``position`` column after the keys.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows
    per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, position.alias("position"), *non_key_cols).filter(
        F.col("position") <= k
    )


def find_extreme_rows(
    df: DataFrame,
    specs: Mapping[str, Extreme],
    salt_expr: Column,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return every row matching one of its station's extremes, with ``record_type`` and ``value``.

    Ties are kept and nulls never match. The extremes are first aggregated to one row per station,
    from ``df`` or from ``candidates``, an optional cheaper input with the same extremes. If that
    lookup is small enough to broadcast, ``df`` is not shuffled. Otherwise, the join is salted
    with ``salt_expr``.
    """
    aliases = {label: f"_record_{index}" for index, label in enumerate(specs)}
    extremes = (
        (df if candidates is None else candidates)
        .groupBy("station_id")
        .agg(
            *(
                agg_fn(measure).alias(aliases[label])
                for label, (measure, agg_fn) in specs.items()
            )
        )
    )
    is_extreme = {
        label: F.col(specs[label].measure) == F.col(alias)
        for label, alias in aliases.items()
    }
    columns_by_label = {
        label: {"value": F.col(extreme.measure), "_holds": is_extreme[label]}
        for label, extreme in specs.items()
    }
    return (
        join_station_lookup(df, settle(extremes), salt_expr)
        .filter(any_of(is_extreme.values()))
        .select(*df.columns, explode_labelled_rows("record_type", columns_by_label))
        .filter("_holds")
        .drop("_holds")
    )


def hourly_extremes(
    hourly: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return each station's record hours for gust, wind speed, rain and min/max temperature.

    Ties at zero are kept, so every hour is a ``rain`` record for a station with no rainfall.
    """
    non_key_cols = [name for name in hourly.columns if name != "station_id"]
    return find_extreme_rows(
        hourly, HOURLY_RECORDS, to_epoch_day("hour"), candidates
    ).select("station_id", "record_type", *non_key_cols)


def record_readings(readings: DataFrame) -> DataFrame:
    """Return the times and values of each station's max gust, max wind and min/max temperature."""
    return find_extreme_rows(readings, READING_RECORDS, to_epoch_day("dateutc")).select(
        "station_id", "record_type", "dateutc", "value"
    )
