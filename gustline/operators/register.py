"""Time zone and region lookups against the station registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import DEFAULT_TIMEZONE
from gustline.functions.clock import (
    DAY_S,
    TIMEZONE_ALIASES,
    from_epoch_day,
    to_epoch_day,
    to_local_epoch_seconds,
    bucket_index,
    to_timestamp_ntz,
)
from gustline.operators.spreading import join_station_lookup

UNKNOWN_REGION = "unknown"

# IANA names missing from the JVM's available zone IDs.
_EXTRA_ZONES = ("EST", "MST", "HST", "GMT+0", "GMT-0", *TIMEZONE_ALIASES)


def get_iana_zones(spark: SparkSession) -> list[str]:
    """Return the IANA zones Spark can resolve, excluding offsets and abbreviations like PST."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return sorted(
        {name for name in zone_ids if not name.startswith("SystemV/")} | {*_EXTRA_ZONES}
    )


def with_zone(
    df: DataFrame,
    stations: DataFrame,
    salt_col: Column,
    default: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Add ``zone``: the registered time zone if it is an exact IANA name, otherwise ``default``."""
    quoted_zones = ", ".join(f"'{name}'" for name in get_iana_zones(df.sparkSession))
    zones = stations.filter(f"time_zone IN ({quoted_zones})").select(
        "station_id", F.col("time_zone").alias("zone")
    )
    return join_station_lookup(df, zones, salt_col).withColumn(
        "zone", F.coalesce("zone", F.lit(default))
    )


def with_region(df: DataFrame, stations: DataFrame, salt_col: Column) -> DataFrame:
    """Add ``region``, defaulting to ``unknown`` if it is null or the station is unregistered."""
    joined = join_station_lookup(df, stations.select("station_id", "region"), salt_col)
    return joined.withColumn("region", F.coalesce("region", F.lit(UNKNOWN_REGION)))


def localize(
    df: DataFrame, timestamp_col: str = "dateutc", zone: Column | str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Add ``local_time``, ``local_date`` and ``utc_offset_s`` for a time zone name or column."""
    local_seconds = F.col("_local")
    return (
        df.withColumn("_local", to_local_epoch_seconds(timestamp_col, zone))
        .withColumns(
            {
                "local_time": to_timestamp_ntz(local_seconds),
                "local_date": from_epoch_day(bucket_index(local_seconds, DAY_S)),
                "utc_offset_s": (local_seconds - F.unix_seconds(timestamp_col)).cast(
                    "int"
                ),
            }
        )
        .drop("_local")
    )


def localize_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's ``zone`` and local time columns to each reading."""
    return localize(
        with_zone(readings, stations, to_epoch_day("dateutc")), zone=F.col("zone")
    )
