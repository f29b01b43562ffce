"""DuckDB reference SQL for ``plans.hours``."""

from gustline.plans import common_sql as sql

_HOURLY_ALL = sql.hourly()
_HOURLY_COMPLETE = sql.hourly(condition=sql.IS_COMPLETE)

HOUR_SPINE = f"SELECT * FROM {sql.hours()}"


def _join_hour_spine(condition: str) -> str:
    return f"""
        SELECT station_id, hour, month, dateutc, tempf, windspeedmph, windgustmph
        FROM {sql.hours()} LEFT JOIN (
            SELECT *, date_trunc('hour', dateutc) AS hour FROM {sql.READINGS} WHERE {condition}
        ) USING (station_id, hour)"""


JOIN_HOURS = _join_hour_spine("true")

JOIN_HOURS_COMPLETE = _join_hour_spine(sql.IS_COMPLETE)

HOURLY_ROLLUP = f"""
    SELECT station_id, {sql.local("hour")} AS hour_local, * EXCLUDE (station_id) FROM {_HOURLY_ALL}"""

HOURLY_LISTING = f"{HOURLY_ROLLUP} ORDER BY station_id, hour"

HOURLY_ROLLUP_COMPLETE = f"SELECT * FROM {_HOURLY_COMPLETE}"

_EXTREMES = {
    "max wind gust": ("max_gust_mph", "DESC"),
    "max wind speed": ("avg_wind_mph", "DESC"),
    "rain": ("rain_in", "DESC"),
    "min temp": ("min_temp_f", "ASC"),
    "max temp": ("max_temp_f", "DESC"),
}
RECORD_HOURS = sql.find_extreme_rows(_HOURLY_ALL, _EXTREMES)
COMPLETE_RECORD_HOURS = sql.find_extreme_rows(_HOURLY_COMPLETE, _EXTREMES)

_RECORD_COLUMNS = "station_id, record_type, * EXCLUDE (station_id, record_type, value)"

HOURLY_EXTREMES = f"SELECT {_RECORD_COLUMNS} FROM {RECORD_HOURS}"

HOURLY_EXTREMES_COMPLETE = f"SELECT {_RECORD_COLUMNS} FROM {COMPLETE_RECORD_HOURS}"

LABEL_ISLANDS = f"""
    SELECT station_id, hour, flag,
           date_diff('hour', min(hour) OVER (PARTITION BY station_id), hour) + 1
               - count(*) OVER (PARTITION BY station_id, flag ORDER BY hour) AS island_id
    FROM (SELECT *, max_temp_f >= 50 AS flag FROM {_HOURLY_COMPLETE})"""


def _filter_matching_hours(hourly_sql: str, condition: str) -> str:
    """Build a subquery of matching hours, where ``misses`` counts preceding non-matching hours."""
    return f"""(
        SELECT *, count(*) FILTER (({condition}) IS NOT TRUE)
                      OVER (PARTITION BY station_id ORDER BY hour) AS misses
        FROM {hourly_sql} QUALIFY {condition})"""


def _rain_streaks(hourly_sql: str) -> str:
    return f"""
        SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour,
               min(rain_in) AS min_rain_in, count(*) AS n_hours, misses AS island_id
        FROM {_filter_matching_hours(hourly_sql, "rain_in > 0")} GROUP BY ALL"""


RAIN_STREAKS = _rain_streaks(_HOURLY_ALL)

_LONGEST_FIRST = "n_hours DESC, first_hour"

LONGEST_RAIN_STREAKS = sql.top_five(
    _rain_streaks(_HOURLY_COMPLETE), "station_id", _LONGEST_FIRST
)


def _streaks(label: str, condition: str) -> str:
    return f"""
        SELECT station_id, '{label}' AS label, min(hour) AS first_hour, max(hour) AS last_hour,
               count(*) AS n_hours, min(avg_wind_mph) AS min_avg_wind_mph,
               min(min_temp_f) AS min_temp_f, max(max_temp_f) AS max_temp_f
        FROM {_filter_matching_hours(_HOURLY_COMPLETE, condition)} GROUP BY station_id, misses"""


WARM_STREAKS = _streaks("tempf >= 50", "max_temp_f >= 50")

COLD_STREAKS = _streaks("tempf <= 45", "min_temp_f <= 45")

BREEZY_STREAKS = _streaks("Wind speed >= 5", "avg_wind_mph >= 5")

WINDY_STREAKS = _streaks("windy", "avg_wind_mph > 0")

LONGEST_CONDITION_STREAKS = sql.top_five(
    " UNION ALL ".join([WARM_STREAKS, COLD_STREAKS, BREEZY_STREAKS, WINDY_STREAKS]),
    "station_id, label",
    _LONGEST_FIRST,
)
