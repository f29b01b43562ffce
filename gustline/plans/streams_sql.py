"""DuckDB SQL equivalents of the ``plans.streams`` output tables, computed as a single batch."""

from gustline.plans import collection_sql
from gustline.plans import common_sql as sql

_LATEST_READINGS = sql.merge_latest(sql.INCOMING)

STREAM_READINGS = collection_sql.TYPE_READINGS

STREAM_UPSERT = f"SELECT {sql.READING_COLUMNS} FROM {_LATEST_READINGS}"

STREAM_CARRY_FORWARD = (
    f"SELECT * FROM {sql.merge_latest(f'({collection_sql.CARRY_FORWARD})')}"
)

STREAM_STATUS = sql.status(sql.merge_latest(sql.READINGS, sql.INCOMING))

COLLECTOR_SERVICE = f"SELECT {sql.READING_COLUMNS} FROM {sql.merge_latest(sql.READINGS, sql.accepted_readings())}"

CAPTURE_SERVICE = f"""
    SELECT {sql.READING_COLUMNS} FROM {
        sql.merge_latest(sql.READINGS, collection_sql.CAPTURED_READINGS)
    }"""

STREAM_HOURLY_ROLLUP = f"SELECT * FROM {sql.aggregate_observed_hours(_LATEST_READINGS)}"

STREAM_DAILY_RAINFALL = f"""
    SELECT station_id, day, count(*) AS n_readings, coalesce(max(dailyrainin), 0) AS rain_in,
           max(dateutc) AS last_utc
    FROM {sql.with_local_time(sql.recent(_LATEST_READINGS))} GROUP BY ALL"""

STREAM_SEGMENTS = f"""
    SELECT station_id, segment_start, max(dateutc) AS last_utc, count(*) AS n_readings
    FROM {sql.with_segments(_LATEST_READINGS)} GROUP BY ALL"""

STREAM_RUNS = f"SELECT * EXCLUDE (avg_value) FROM {sql.runs(_LATEST_READINGS)}"

STREAM_SILENCE_ALERTS = f"""
    SELECT station_id, received_at AS last_seen,
           lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT station_id, received_at FROM {sql.REQUESTS})
    QUALIFY coalesce(resumed_at, max(received_at) OVER ()) >= last_seen + INTERVAL 300 SECOND"""

STREAM_FEED_RATES = f"""
    SELECT station_id, time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start,
           count(*) AS n_requests, count(reason) AS n_rejected,
           count(*) FILTER (reason IS NULL AND received_at >= dateutc + INTERVAL 5 MINUTE) AS n_late
    FROM (SELECT DISTINCT station_id, ingest_seq, received_at, dateutc, reason FROM {sql.VALIDATED_REQUESTS})
    GROUP BY ALL"""
