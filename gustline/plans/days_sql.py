"""DuckDB reference SQL for the queries in ``plans.days``."""

from gustline.plans import common_sql as sql

_DEFAULT_ZONE_READINGS = (
    f"(SELECT *, {sql.local('dateutc')}::DATE AS day FROM {sql.recent()})"
)
_STATION_ZONE_READINGS = sql.with_local_time(sql.recent())

LOCALIZE_READINGS = f"""
    SELECT station_id, dateutc, zone, local_time, day AS local_date,
           {sql.seconds("dateutc", "local_time")}::INT AS utc_offset_s
    FROM {sql.with_local_time(sql.READINGS)}"""

DAY_SPINE = f"""
    SELECT station_id, month(day)::INT AS month, day::DATE AS day
    FROM (SELECT station_id, unnest(generate_series(
                     min(dateutc)::DATE, max(dateutc)::DATE + 1, INTERVAL 1 DAY)) AS day
          FROM {sql.recent()} GROUP BY station_id)"""

JOIN_DAYS = f"""
    SELECT station_id, day, month, dateutc, dailyrainin
    FROM ({DAY_SPINE}) LEFT JOIN {_DEFAULT_ZONE_READINGS} USING (station_id, day)"""

DAILY_RAINFALL = f"""
    SELECT station_id, month, day, coalesce(max(dailyrainin), 0) AS rain_in
    FROM ({JOIN_DAYS}) GROUP BY ALL"""

WET_DRY_DAYS = f"""
    SELECT station_id, month, count(*) FILTER (rain_in > 0) AS wet_days,
           count(*) FILTER (rain_in = 0) AS dry_days, count(*) AS total_days
    FROM ({DAILY_RAINFALL}) GROUP BY ALL"""

RAINIEST_DAYS = sql.top_five(
    f"SELECT station_id, day, rain_in FROM ({DAILY_RAINFALL})",
    "station_id",
    "rain_in DESC, day",
)

DAY_STREAKS = f"""
    WITH days AS (
        SELECT station_id, day, unnest(['rainy', 'dry', 'windy', 'cold']) AS label,
               unnest([max(dailyrainin) > 0, max(dailyrainin) = 0,
                       {sql.rounded_mean("windspeedmph", 3)} >= 5, min(tempf) <= 45]) AS met
        FROM {_DEFAULT_ZONE_READINGS} GROUP BY station_id, day)
    SELECT station_id, label, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
    FROM (SELECT *, day - (rank() OVER (PARTITION BY station_id, label ORDER BY day))::INT AS anchor
          FROM days WHERE met)
    GROUP BY station_id, label, anchor"""

DAILY_RAINFALL_OWN_ZONE = f"""
    WITH dated AS {_STATION_ZONE_READINGS},
    calendar AS (
        SELECT station_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM dated GROUP BY station_id)
    SELECT station_id, day, count(dailyrainin) AS n_values, coalesce(max(dailyrainin), 0) AS rain_in
    FROM calendar LEFT JOIN dated USING (station_id, day) GROUP BY ALL"""

DAILY_SUMMARY = f"""
    SELECT station_id, day, count(*) AS n_readings, min(tempf) AS min_temp_f,
           max(tempf) AS max_temp_f, avg(tempf) AS avg_temp_f, avg(windspeedmph) AS avg_wind_mph,
           max(windgustmph) AS max_gust_mph,
           first(dateutc ORDER BY windgustmph DESC, dateutc)
               FILTER (windgustmph IS NOT NULL) AS gust_at,
           max(dailyrainin) AS rain_in
    FROM {_STATION_ZONE_READINGS} GROUP BY ALL"""

MONTHLY_SUMMARY = f"""
    SELECT station_id, date_trunc('month', day)::DATE AS month_start, count(*) AS n_days,
           count(*) FILTER (rain > 0) AS wet_days, count(*) FILTER (low <= 45) AS cold_days,
           sum(rain) AS rain_in, avg(low) AS avg_low_f, avg(high) AS avg_high_f
    FROM (SELECT station_id, day, max(dailyrainin) AS rain,
                 min(tempf) FILTER (tempf BETWEEN -60 AND 140) AS low,
                 max(tempf) FILTER (tempf BETWEEN -60 AND 140) AS high
          FROM {_STATION_ZONE_READINGS} GROUP BY ALL)
    GROUP BY ALL"""

REGIONAL_RAINFALL = f"""
    SELECT region, day, count(*) AS n_stations, count(*) FILTER (rain > 0) AS wet_stations,
           median(rain) AS median_rain_in, max(rain) AS max_rain_in,
           first(station_id ORDER BY rain DESC, station_id) AS wettest_station
    FROM (SELECT region, day, station_id, max(dailyrainin) AS rain FROM {_STATION_ZONE_READINGS}
          WHERE dailyrainin IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""
