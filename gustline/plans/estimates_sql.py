"""DuckDB reference SQL for ``plans.estimates``: exact results or ground truth for evaluation."""

from gustline.plans import common_sql as sql

INDOOR_RESPONSE = """
    SELECT station_id, count(*) AS n_readings, regr_slope(tempinf, tempf) AS slope,
           regr_intercept(tempinf, tempf) AS intercept,
           CASE WHEN count(DISTINCT tempinf) > 1 THEN regr_r2(tempinf, tempf) END AS r2
    FROM readings WHERE tempf BETWEEN -60 AND 140 AND tempinf BETWEEN -60 AND 140
    GROUP BY station_id HAVING count(*) >= 30 AND count(DISTINCT tempf) > 1"""

EXACT_ACTIVE_STATIONS = f"""
    SELECT grain, date_trunc(grain, dateutc)::DATE AS period_start, count(*) AS n_readings,
           count(DISTINCT station_id) AS active_stations,
           count(DISTINCT station_id) FILTER (hourlyrainin > 0) AS raining_stations
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {sql.READINGS}) GROUP BY ALL"""

_IS_HELD_OUT = """
    row_number() OVER (PARTITION BY a.station_id ORDER BY a.hour DESC)
        <= count(*) OVER (PARTITION BY a.station_id) // 5"""

HELD_OUT_RAIN_HOURS = f"""
    WITH wet AS (
        SELECT station_id, date_trunc('hour', dateutc) AS hour, max(hourlyrainin) > 0 AS rained
        FROM {sql.recent()} WHERE hourlyrainin IS NOT NULL GROUP BY ALL)
    SELECT a.station_id, a.hour, b.rained
    FROM wet a JOIN wet b ON a.station_id = b.station_id AND b.hour = a.hour + INTERVAL 1 HOUR
    QUALIFY {_IS_HELD_OUT}"""

_HOURLY_TEMPERATURES = f"""(
    SELECT station_id, date_trunc('hour', dateutc) AS hour, avg(tempf) AS temp_f
    FROM {sql.recent()} WHERE tempf BETWEEN -60 AND 140 GROUP BY ALL)"""

HELD_OUT_TEMPERATURE_HOURS = f"""
    WITH means AS {_HOURLY_TEMPERATURES}
    SELECT a.station_id, a.hour, a.temp_f, b.temp_f AS actual_f
    FROM means a JOIN means b ON a.station_id = b.station_id AND b.hour = a.hour + INTERVAL 3 HOUR
    QUALIFY {_IS_HELD_OUT}"""

DAY_FEATURES = f"""
    SELECT station_id, {sql.local("dateutc")}::DATE AS day, avg(tempf) AS avg_temp_f,
           max(tempf) - min(tempf) AS temp_range_f, avg(windspeedmph) AS avg_wind_mph,
           max(dailyrainin) AS rain_in
    FROM {sql.recent()}
    WHERE tempf BETWEEN -60 AND 140 AND windspeedmph IS NOT NULL AND dailyrainin IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT date_trunc('hour', dateutc)) >= 12"""

THERMOMETER_LINKS = f"""
    WITH means AS {_HOURLY_TEMPERATURES},
    pairs AS (
        SELECT DISTINCT least(station_id, neighbour_id) AS one,
                        greatest(station_id, neighbour_id) AS other
        FROM {sql.NEIGHBOURS})
    SELECT one AS station_id, other AS neighbour_id, avg(a.temp_f - b.temp_f) AS offset_f
    FROM pairs JOIN means a ON a.station_id = one
    JOIN means b ON b.station_id = other AND b.hour = a.hour
    GROUP BY one, other"""
