"""Validation of stored readings, so that faulty values are not reported as weather records."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.quality import clean_readings, detect_sensor_faults
from gustline.sources.readings_table import scan_readings
from gustline.sources.results import materialize


def validate_readings(
    spark: SparkSession, table_path: str, faults_path: str, cleaned_path: str
) -> DataFrame:
    """Write the detected sensor faults and a copy of the readings with faulty values removed.

    Returns the faults. The cleaned copy is partitioned by date, and reports can read it in place
    of the readings table.
    """
    readings = scan_readings(spark, table_path)
    faults = materialize(detect_sensor_faults(readings), faults_path)
    materialize(clean_readings(readings, faults), cleaned_path, partition_by="date_utc")
    return faults
