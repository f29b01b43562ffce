"""DuckDB reference SQL for ``plans.reports``."""

from gustline.plans import common_sql as sql
from gustline.plans import days_sql, hours_sql


def _longest_runs(readings_sql: str) -> str:
    runs_sql = f"SELECT * EXCLUDE (avg_value, max_value) FROM {sql.runs(readings_sql)}"
    return sql.top_five(runs_sql, "station_id, kind", "duration_s DESC, started_utc")


STATION_REPORT = f"""
    SELECT station_id, 'count' AS section, 1 AS position, NULL::DATE AS day,
           count(*)::DOUBLE AS value
    FROM readings GROUP BY station_id
    UNION ALL
    SELECT station_id, kind, position, {sql.local("started_utc")}::DATE, duration_s
    FROM ({_longest_runs(sql.READINGS)})
    UNION ALL
    SELECT station_id, unnest(['wet', 'dry']), month, NULL, unnest([wet_days, dry_days])
    FROM ({days_sql.WET_DRY_DAYS})
    UNION ALL
    SELECT station_id, 'rainiest', position, day, rain_in FROM ({days_sql.RAINIEST_DAYS})"""

SINGLE_STATION_REPORT = f"""
    WITH spells AS (
        SELECT station_id, kind AS section, started_utc, ended_utc, duration_s AS length
        FROM ({_longest_runs(sql.READINGS)})
        UNION ALL
        SELECT station_id, 'rain streak', first_hour, last_hour, n_hours
        FROM ({hours_sql.RAIN_STREAKS})
        UNION ALL
        SELECT station_id, 'cold streak', first_hour, last_hour, n_hours
        FROM ({sql.top_five(hours_sql.COLD_STREAKS, "station_id", "n_hours DESC, first_hour")}))
    SELECT station_id,
           (row_number() OVER (
               ORDER BY list_position(['wind', 'rain', 'rain streak', 'cold streak'], section),
                        length DESC, started_utc))::INT AS line,
           section, started_utc, ended_utc, length
    FROM spells
    WHERE station_id = (
        SELECT station_id FROM readings GROUP BY 1 ORDER BY count(*) DESC, station_id LIMIT 1)"""

HOURLY_REPORT = f"""
    SELECT station_id, 'all' AS basis, record_type AS section, hour, value
    FROM {hours_sql.RECORD_HOURS}
    UNION ALL
    SELECT station_id, 'complete', record_type, hour, value FROM {hours_sql.COMPLETE_RECORD_HOURS}
    UNION ALL
    SELECT station_id, 'all', 'rain streak', first_hour, n_hours FROM ({hours_sql.RAIN_STREAKS})
    UNION ALL
    SELECT station_id, 'complete', 'rain streak', first_hour, n_hours
    FROM ({hours_sql.LONGEST_RAIN_STREAKS})
    UNION ALL
    SELECT station_id, 'complete', 'warm streak', first_hour, n_hours
    FROM ({sql.top_five(hours_sql.WARM_STREAKS, "station_id", "n_hours DESC, first_hour")})"""

REQUESTS_TO_LONGEST_RUNS = f"""
    WITH history AS MATERIALIZED {sql.merge_latest(sql.READINGS, sql.accepted_readings())}
    {_longest_runs("history")}"""

REFRESH_HOURLY_ROLLUP = (
    f"SELECT * FROM {sql.hourly(sql.merge_latest(sql.READINGS, sql.INCOMING))}"
)

RAINFALL_MAP = f"""
    WITH in_reach AS (
        SELECT station_id, (round(10 * latitude) + parallels.range)::INT AS lat_tenths,
               meridians.range::INT AS lon_tenths,
               2 * 6371 * asin(sqrt(least(1, sin(radians(lat_tenths / 10 - latitude) / 2) ** 2
                   + cos(radians(latitude)) * cos(radians(lat_tenths / 10))
                   * sin(radians(lon_tenths / 10 - longitude) / 2) ** 2))) AS km
        FROM stations, range(-3, 4) parallels, range(-1800, 1800) meridians
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(lat_tenths) <= 900 AND km <= 25),
    gauged AS (
        SELECT station_id, day, max(dailyrainin) AS rain FROM {sql.with_local_time(sql.recent())}
        WHERE dailyrainin IS NOT NULL GROUP BY ALL)
    SELECT day, lat_tenths, lon_tenths, count(*) AS n_stations, round(min(km), 6) AS nearest_km,
           weighted_avg(rain, 1 / greatest(km, 1) ** 2) AS rain_in
    FROM gauged JOIN in_reach USING (station_id) GROUP BY ALL"""
