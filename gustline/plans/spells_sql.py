"""DuckDB reference SQL for ``plans.spells``."""

from gustline.plans import common_sql as sql

READING_GAPS = f"SELECT station_id, dateutc, gap_s FROM {sql.with_segments()}"

CLOSE_INTERVALS = f"""
    SELECT station_id, dateutc,
           lead(dateutc, 1, {sql.OPEN_END}) OVER {sql.TIME_WINDOW} AS valid_until
    FROM {sql.READINGS}"""

SEGMENTS = f"""
    SELECT station_id, segment_start,
           lead(dateutc, 1, {sql.OPEN_END}) OVER {sql.TIME_WINDOW} AS segment_end, gap_s
    FROM {sql.with_segments()} WHERE dateutc = segment_start"""

ASSIGN_SEGMENTS = f"""
    SELECT station_id, dateutc, segment_start, segment_end
    FROM {sql.with_segments()} JOIN ({SEGMENTS}) USING (station_id, segment_start)
    WHERE dateutc < segment_end"""

# Intervals between consecutive readings, split at UTC day boundaries.
_DAILY_INTERVALS = f"""(
    SELECT *, greatest(dateutc, midnight) AS begins, least(next, midnight + INTERVAL 1 DAY) AS ends,
           {sql.seconds("dateutc", "next")} >= 300 AS is_outage
    FROM (SELECT *, unnest(generate_series(dateutc::DATE::TIMESTAMP, next, INTERVAL 1 DAY)) midnight
          FROM (SELECT station_id, dateutc,
                       lead(dateutc, 1, dateutc) OVER {sql.TIME_WINDOW} AS next
                FROM {sql.recent()})))"""

STATION_UPTIME = f"""
    SELECT station_id, midnight::DATE AS date_utc, count(*) FILTER (begins = dateutc) AS n_readings,
           sum(CASE WHEN is_outage THEN 0 ELSE {sql.seconds("begins", "ends")} END)::BIGINT
               AS covered_s,
           count(*) FILTER (is_outage AND begins = dateutc) AS n_outages
    FROM {_DAILY_INTERVALS} GROUP BY ALL"""

CONCURRENT_OUTAGES = f"""
    WITH outages AS (
        SELECT station_id, coalesce(region, 'unknown') AS region, midnight, begins, ends
        FROM {_DAILY_INTERVALS} LEFT JOIN stations USING (station_id) WHERE is_outage AND begins < ends),
    counted AS (
        SELECT a.*, count(*) AS out_at_start
        FROM outages a JOIN outages b USING (region, midnight)
        WHERE b.begins <= a.begins AND a.begins < b.ends GROUP BY ALL)
    SELECT region, midnight::DATE AS date_utc, count(DISTINCT station_id) AS n_stations,
           max(out_at_start) AS peak_stations, sum({sql.seconds("begins", "ends")})::BIGINT outage_s
    FROM counted GROUP BY ALL"""


def _run_id(measure: str) -> str:
    window_spec = (
        f"PARTITION BY station_id, segment_start, {measure} > 0 ORDER BY ordinal"
    )
    return f"ordinal - count(*) OVER ({window_spec})"


ATTACH_RUN_LABELS = f"""
    SELECT station_id, dateutc, ingest_seq, stationtype, {sql.MEASURE_LIST}, ordinal,
           {_run_id("hourlyrainin")} AS rain_run_id, {_run_id("windspeedmph")} AS wind_run_id
    FROM {sql.with_segments()}"""

RUN_LABELS = f"""
    SELECT station_id, dateutc, ordinal, rain_run_id, wind_run_id FROM ({ATTACH_RUN_LABELS})"""

ACTIVE_READINGS = f"""
    SELECT * FROM (
        SELECT station_id, dateutc, unnest(['wind', 'rain']) AS kind,
               unnest([wind_run_id, rain_run_id]) AS run_id,
               unnest([windspeedmph, hourlyrainin]) AS value
        FROM ({ATTACH_RUN_LABELS}))
    WHERE value > 0"""


def _run_listing(kind: str, max_value_expr: str) -> str:
    return f"""
        SELECT station_id, started_utc, {sql.local("started_utc")} AS started_local,
               {sql.local("ended_utc")} AS ended_local, avg_value, {max_value_expr} AS max_value, duration_s,
               printf('%02d:%02d:%02d', duration_s // 3600, duration_s // 60 % 60, duration_s % 60)
                   AS duration
        FROM {sql.runs()} WHERE kind = '{kind}'"""


WIND_RUNS = _run_listing("wind", "max_value")

RAIN_RUNS = _run_listing("rain", sql.rounded(sql.to_fixed_point("max_value"), 4))

LONGEST_WIND_RUNS = sql.top_five(
    WIND_RUNS, "station_id", "duration_s DESC, started_utc"
)

LONGEST_RAIN_RUNS = sql.top_five(
    RAIN_RUNS, "station_id", "duration_s DESC, started_utc"
)

FLEET_LONGEST_RUNS = sql.top_five(
    f"""SELECT kind, station_id, region, started_utc, ended_utc, duration_s
        FROM {sql.runs()} LEFT JOIN stations USING (station_id)""",
    "kind",
    "duration_s DESC, started_utc, station_id",
)

WIND_DRIVEN_RAIN = f"""
    WITH runs AS {sql.runs()},
    storms AS (
        SELECT station_id, greatest(w.started_utc, r.started_utc) AS started_utc,
               least(w.ended_utc, r.ended_utc) AS ended_utc
        FROM runs w JOIN runs r USING (station_id) WHERE w.kind = 'wind' AND r.kind = 'rain')
    SELECT station_id, started_utc, ended_utc, {sql.seconds("started_utc", "ended_utc")} duration_s,
           max(windgustmph) AS max_gust_mph, max(hourlyrainin) AS max_rain_rate
    FROM storms JOIN {sql.READINGS} USING (station_id)
    WHERE started_utc < ended_utc AND dateutc BETWEEN started_utc AND ended_utc
    GROUP BY ALL"""

RAIN_SYSTEMS = f"""
    WITH RECURSIVE runs AS MATERIALIZED (
        SELECT station_id, started_utc, ended_utc,
               row_number() OVER (ORDER BY started_utc, station_id) AS id
        FROM {sql.runs()} WHERE kind = 'rain'),
    links AS MATERIALIZED (
        SELECT unnest([a.id, b.id]) AS id, unnest([b.id, a.id]) AS other
        FROM runs a JOIN {sql.NEIGHBOURS} USING (station_id)
        JOIN runs b ON b.station_id = neighbour_id
        WHERE a.started_utc <= b.ended_utc AND b.started_utc <= a.ended_utc),
    reached AS (
        SELECT id, id AS origin FROM runs
        UNION
        SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other)
    SELECT run.station_id, run.started_utc, run.ended_utc, earliest.station_id AS system_station_id,
           earliest.started_utc AS system_started_utc, count(*) OVER (PARTITION BY origin) AS n_runs
    FROM runs run JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
    JOIN runs earliest ON earliest.id = origin"""
