"""DuckDB reference SQL for ``plans.sensors``."""

from gustline.plans import common_sql as sql

READINGS_SINCE = f"SELECT {sql.READING_COLUMNS} FROM {sql.recent()}"

COMPLETE_READINGS = (
    f"SELECT {sql.READING_COLUMNS} FROM {sql.READINGS} WHERE {sql.IS_COMPLETE}"
)

FLAG_CONDITIONS = f"""
    SELECT station_id, dateutc, hourlyrainin > 0 AS raining, windspeedmph > 0 AS windy,
           windspeedmph >= 5 AS breezy, tempf <= 45 AS cold, tempf >= 50 AS warm,
           {sql.IS_COMPLETE} AS complete
    FROM {sql.READINGS}"""

_EXTREMES = {
    "max wind gust": ("windgustmph", "DESC"),
    "max wind speed": ("windspeedmph", "DESC"),
    "min temp": ("tempf", "ASC"),
    "max temp": ("tempf", "DESC"),
}

RECORD_READINGS = f"""
    SELECT station_id, record_type, dateutc, value FROM {sql.find_extreme_rows(sql.READINGS, _EXTREMES)}"""

WIND_ROSE = """
    SELECT station_id, sector, count(*) AS n_readings,
           count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
           avg(windspeedmph) AS avg_wind_mph
    FROM (SELECT *, CASE WHEN windspeedmph = 0 THEN -1 ELSE (4 * winddir + 45) // 90 % 16 END sector
          FROM readings WHERE windspeedmph = 0 OR windspeedmph > 0 AND winddir BETWEEN 0 AND 360)
    GROUP BY station_id, sector"""

PRESSURE_TENDENCY = f"""
    WITH valid AS (SELECT * FROM {sql.READINGS} WHERE baromrelin BETWEEN 25 AND 33),
    paired AS (
        SELECT new.station_id, new.dateutc, old.dateutc AS earlier,
               {sql.seconds("old.dateutc", "new.dateutc")} <= 12600 AS in_reach,
               {sql.to_fixed_point("new.baromrelin")} - {sql.to_fixed_point("old.baromrelin")} AS change
        FROM valid new ASOF LEFT JOIN valid old
          ON new.station_id = old.station_id AND new.dateutc - INTERVAL 3 HOUR >= old.dateutc)
    SELECT station_id, dateutc, CASE WHEN in_reach THEN earlier END AS earlier_utc,
           CASE WHEN in_reach THEN {sql.rounded("change", 3)} END AS change_inhg
    FROM paired"""

RESAMPLE_TEMPERATURE = f"""
    WITH pairs AS (
        SELECT station_id, dateutc, tempf, lead(dateutc) OVER history AS next_utc,
               lead(tempf) OVER history AS next_f,
               time_bucket(INTERVAL 5 MINUTE, dateutc + INTERVAL 299 SECOND) AS grid_utc
        FROM {sql.READINGS} WHERE tempf IS NOT NULL WINDOW history AS {sql.TIME_WINDOW})
    SELECT station_id, grid_utc, tempf, false AS interpolated FROM pairs WHERE grid_utc = dateutc
    UNION ALL
    SELECT station_id, grid_utc,
           tempf + (next_f - tempf)
               * ({sql.seconds("dateutc", "grid_utc")} / {sql.seconds("dateutc", "next_utc")}),
           true
    FROM pairs
    WHERE dateutc < grid_utc AND grid_utc < next_utc
      AND {sql.seconds("dateutc", "next_utc")} < 300"""

RAIN_INCREMENTS = f"""
    WITH steps AS (
        SELECT *, {sql.to_fixed_point("dailyrainin")} AS counter,
               counter - lag(counter, 1, counter) OVER {sql.TIME_WINDOW} AS step
        FROM {sql.recent()} WHERE dailyrainin IS NOT NULL)
    SELECT station_id, date_trunc('hour', dateutc) AS hour,
           {sql.rounded("sum(CASE WHEN step < 0 THEN counter ELSE step END)", 3)} AS rain_in,
           count(*) FILTER (step < 0) AS n_resets,
           {sql.rounded_range("dailyrainin", 3)} AS range_rain_in
    FROM steps GROUP BY 1, 2"""

_WINDOW_SUMS = " UNION ALL ".join(f"""SELECT station_id, dateutc, {hours} AS window_h,
               sum(thousandths) OVER (PARTITION BY station_id ORDER BY dateutc
                                      RANGE INTERVAL {hours * 3600 - 1} SECOND PRECEDING) AS total
        FROM increments""" for hours in (1, 6, 24))

ROLLING_RAIN_PEAKS = f"""
    WITH steps AS (
        SELECT station_id, dateutc, {sql.to_fixed_point("totalrainin")} AS counter,
               counter - lag(counter) OVER history AS step,
               {sql.seconds("lag(dateutc) OVER history", "dateutc")} AS step_s
        FROM {sql.recent()} WHERE totalrainin IS NOT NULL WINDOW history AS {sql.TIME_WINDOW}),
    increments AS (
        SELECT *, CASE WHEN step > 0 AND step_s <= 3600 THEN (step + {5 * 10**14}) // {10**15}
                       ELSE 0 END AS thousandths
        FROM steps)
    SELECT DISTINCT ON (station_id, window_h)
           station_id, window_h, total::DOUBLE / 1000 AS rain_in, dateutc AS ended_utc
    FROM ({_WINDOW_SUMS}) ORDER BY total DESC, dateutc"""

SENSOR_QUALITY = f"""
    SELECT station_id, dateutc, field, 'range' AS fault, value
    FROM (SELECT station_id, dateutc,
                 unnest(['tempf', 'humidity', 'winddir', 'windspeedmph', 'windgustmph',
                         'baromrelin']) AS field,
                 unnest([tempf, humidity, winddir, windspeedmph, windgustmph, baromrelin]) AS value,
                 unnest([-60, 1, 0, 0, 0, 25]) AS low, unnest([140, 100, 360, 200, 200, 33]) AS high
          FROM {sql.READINGS})
    WHERE value NOT BETWEEN low AND high
    UNION ALL
    SELECT station_id, dateutc, 'tempf', 'spike', tempf
    FROM (SELECT *, {sql.to_fixed_point("tempf")} AS own,
                 own - lag(own) OVER history AS rise, own - lead(own) OVER history AS fall,
                 {sql.seconds("lag(dateutc) OVER history", "dateutc")} AS before_s,
                 {sql.seconds("dateutc", "lead(dateutc) OVER history")} AS after_s
          FROM {sql.READINGS} WHERE tempf BETWEEN -60 AND 140 WINDOW history AS {sql.TIME_WINDOW})
    WHERE before_s < 300 AND after_s < 300
      AND (least(rise, fall) > {20 * 10**18} OR greatest(rise, fall) < -{20 * 10**18})
    UNION ALL
    SELECT station_id, dateutc, 'totalrainin', 'counter_drop', totalrainin
    FROM {sql.READINGS} WHERE totalrainin IS NOT NULL
    QUALIFY totalrainin < lag(totalrainin) OVER {sql.TIME_WINDOW}"""


def _with_change_count(column: str) -> str:
    """Build a subquery of segmented readings with non-null ``column`` and its running change count."""
    segmented_sql = sql.with_segments(
        f"(SELECT * FROM {sql.READINGS} WHERE {column} IS NOT NULL)"
    )
    return f"""(
        SELECT *, count(*) FILTER (changed) OVER {sql.TIME_WINDOW} AS changes
        FROM (SELECT *, {column} <> lag({column}) OVER {sql.TIME_WINDOW} AS changed
              FROM {segmented_sql}))"""


STUCK_SENSORS = f"""
    SELECT station_id, min(dateutc) AS started_utc, max(dateutc) AS ended_utc, tempf,
           count(*) AS n_readings
    FROM {_with_change_count("tempf")} GROUP BY station_id, segment_start, changes, tempf
    HAVING {sql.seconds("started_utc", "ended_utc")} >= 7200"""

FIRMWARE_HISTORY = f"""
    SELECT station_id, min(dateutc) AS valid_from,
           lead(min(dateutc)) OVER (PARTITION BY station_id ORDER BY changes) AS valid_to,
           stationtype, count(*) AS n_readings
    FROM {_with_change_count("stationtype")} GROUP BY station_id, changes, stationtype"""

NEAREST_NEIGHBOURS = f"SELECT * FROM {sql.NEIGHBOURS}"

NEIGHBOUR_CHECK = f"""
    WITH own AS (
        SELECT station_id, date_trunc('hour', dateutc) AS hour,
               {sql.rounded_mean("tempf", 3)}::DECIMAL(9, 4) AS temp_f
        FROM {sql.recent()} WHERE tempf BETWEEN -60 AND 140 GROUP BY 1, 2),
    around AS (
        SELECT n.station_id, hour, median(temp_f) AS middle, count(*)::INT AS n_neighbours
        FROM {sql.NEIGHBOURS} n JOIN own ON own.station_id = neighbour_id
        GROUP BY ALL HAVING count(*) >= 3)
    SELECT station_id, hour, temp_f::DOUBLE AS temp_f, middle::DOUBLE AS neighbour_temp_f,
           n_neighbours, abs(own.temp_f - middle) > 5 AS suspect
    FROM around LEFT JOIN own USING (station_id, hour)
    JOIN (SELECT station_id, min(hour) AS lo, max(hour) AS hi FROM own GROUP BY ALL)
        USING (station_id)
    WHERE hour BETWEEN lo AND hi"""
