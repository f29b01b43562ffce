"""Station report fields and the table schemas built from them."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Fields = Mapping[str, DataType]

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()

# Measures reported by a station. Names and order match the request payload.
MEASURES: Fields = {
    "tempinf": DOUBLE,
    "humidityin": INT,
    "baromrelin": DOUBLE,
    "baromabsin": DOUBLE,
    "tempf": DOUBLE,
    "humidity": INT,
    "winddir": INT,
    "windspeedmph": DOUBLE,
    "windgustmph": DOUBLE,
    "maxdailygust": DOUBLE,
    "hourlyrainin": DOUBLE,
    "eventrainin": DOUBLE,
    "dailyrainin": DOUBLE,
    "weeklyrainin": DOUBLE,
    "monthlyrainin": DOUBLE,
    "totalrainin": DOUBLE,
    "solarradiation": DOUBLE,
    "uv": INT,
    "batt_co2": INT,
}

# Report fields that are stored. All other keys, including the station's secret, are dropped.
REPORT_FIELDS: Fields = {"stationtype": STRING, "dateutc": TIMESTAMP, **MEASURES}

# Measures that only newer firmware sends.
NEWER_MEASURES: Fields = {"pm25": DOUBLE, "soilhum1": INT, "battout": INT}

READING_KEY = ("station_id", "dateutc")
ARRIVAL_KEY = ("station_id", "ingest_seq")


def is_measure(data_type: DataType) -> bool:
    """Return whether a report field of this type is a numeric measure."""
    return data_type not in (STRING, TIMESTAMP)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = build_schema(station_id=STRING, ingest_seq=BIGINT, **REPORT_FIELDS)

INCOMING_READINGS = build_schema(
    station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, **REPORT_FIELDS
)

REQUESTS = build_schema(
    station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, request=STRING
)

CAPTURES = build_schema(
    station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, capture=STRING
)

COLLECTOR_COPIES = build_schema(
    station_id=STRING, copied_at=TIMESTAMP, **dict.fromkeys(REPORT_FIELDS, STRING)
)

STATIONS = build_schema(
    station_id=STRING,
    region=STRING,
    time_zone=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_ft=INT,
    site_note=STRING,
)
