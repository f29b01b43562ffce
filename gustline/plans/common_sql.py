"""Shared SQL fragments for the DuckDB reference queries. Instants are naive UTC timestamps."""

from gustline.schema import INT, MEASURES, Fields

DEFAULT_ZONE_LITERAL = "'America/Los_Angeles'"
MEASURE_LIST = ", ".join(MEASURES)
READING_COLUMNS = f"station_id, ingest_seq, stationtype, dateutc, {MEASURE_LIST}"
IS_COMPLETE = (
    "tempf IS NOT NULL AND windspeedmph IS NOT NULL AND windgustmph IS NOT NULL"
)
TIME_WINDOW = "(PARTITION BY station_id ORDER BY dateutc)"
OPEN_END = "TIMESTAMP '2050-01-01'"

# The IANA names among DuckDB's three-letter time zones; the others are abbreviations.
_THREE_LETTER_ZONES = tuple(
    "CET EET EST GMT HST MET MST PRC ROC ROK UCT UTC WET".split()
)


def _with_utc_timestamps(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


READINGS = _with_utc_timestamps("readings", "dateutc")
INCOMING = _with_utc_timestamps("incoming_readings", "dateutc", "received_at")
REQUESTS = _with_utc_timestamps("requests", "received_at")
COPIES = _with_utc_timestamps("collector_copies", "copied_at")


def recent(readings: str = READINGS) -> str:
    """Filter readings to the analysis period."""
    return f"(SELECT * FROM {readings} WHERE dateutc >= TIMESTAMP '2023-01-01')"


def local(timestamp: str, zone: str = DEFAULT_ZONE_LITERAL) -> str:
    """Convert a UTC timestamp to local time in ``zone``."""
    return f"timezone({zone}, timezone('UTC', {timestamp}))"


def seconds(start: str, end: str) -> str:
    """Compute the difference in seconds between two timestamps."""
    return f"date_diff('second', {start}, {end})"


def to_fixed_point(value: str) -> str:
    """Convert a double's shortest decimal representation to an integer in units of 1e-18."""
    return f"replace(({value})::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT"


def rounded(total: str, scale: int, count: str = "1") -> str:
    """Divide a :func:`to_fixed_point` total by ``count`` and round to ``scale`` decimal places.

    Rounds half away from zero using integer arithmetic.
    """
    divisor = f"(nullif({count}, 0)::HUGEINT * {10 ** (18 - scale)})"
    quotient = f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"
    return f"(({quotient})::DOUBLE / {10**scale})"


def rounded_mean(value: str, scale: int) -> str:
    """Build an aggregate expression for the decimal mean, rounded to ``scale`` places."""
    return rounded(f"sum({to_fixed_point(value)})", scale, f"count({value})")


def rounded_range(value: str, scale: int) -> str:
    """Build an aggregate expression for the decimal range, rounded to ``scale`` places."""
    return rounded(
        f"{to_fixed_point(f'max({value})')} - {to_fixed_point(f'min({value})')}", scale
    )


def top_five(query: str, keys: str, order_by: str) -> str:
    """Select the top five rows per key, with a ``position`` column after the key columns."""
    return f"""
        SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}))::INT AS position,
               * EXCLUDE ({keys})
        FROM ({query}) QUALIFY position <= 5"""


def to_timestamp(text: str) -> str:
    """Parse a timestamp strictly, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {parsed}::VARCHAR = {text} AND length({text}) = 19 THEN {parsed} END"


def _is_whole_number(text: str) -> str:
    """Check whether a numeric string has the same significant digits as its nearest integer."""
    digits = f"trim(regexp_replace({text}, '[eE].*|[^0-9]', '', 'g'), '0')"
    return f"{digits} = trim(try_cast(abs(try_cast({text} AS DOUBLE)) AS BIGINT)::VARCHAR, '0')"


def cast_measures(measures: Fields = MEASURES) -> str:
    """Build a select list that casts string measures to their types; invalid values become null."""
    columns = []
    for name, data_type in measures.items():
        as_double = f"try_cast({name} AS DOUBLE)"
        is_valid = (
            rf"regexp_full_match({name}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')"
        )
        is_valid += f" AND isfinite({as_double})"
        if data_type == INT:
            is_valid += (
                f" AND {as_double} = floor({as_double}) AND {_is_whole_number(name)}"
            )
        cast_expr = f"try_cast({as_double} AS {data_type.simpleString()})"
        columns.append(f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}")
    return ", ".join(columns)


PAYLOADS = rf"""(
    SELECT *, regexp_replace(regexp_replace(request, '^[^=&]*[/?]', ''), ' HTTP/\S+$', '') payload
    FROM {REQUESTS})"""

PAIRS = f"""(
    SELECT *, [string_split(piece, '=') FOR piece IN string_split(payload, '&')] AS pairs,
           coalesce(list_bool_and([len(pair) = 2 FOR pair IN pairs]), false) AS well_formed
    FROM {PAYLOADS})"""


def last_value(key: str) -> str:
    """Extract the last value for ``key`` from a request's ``pairs``."""
    return f"list_last([pair[2] FOR pair IN pairs IF pair[1] = '{key}'])"


VALIDATED_REQUESTS = f"""(
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed_pair'
                   WHEN sent_time IS NULL THEN 'missing_timestamp'
                   WHEN dateutc IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {to_timestamp("sent_time")} AS dateutc
          FROM (SELECT *, replace({last_value("dateutc")}, '+', ' ') AS sent_time FROM {PAIRS})))"""


def accepted_readings(measures: Fields = MEASURES) -> str:
    """Select a typed reading for each valid request."""
    raw_columns = ", ".join(
        f"{last_value(name)} AS {name}" for name in ["stationtype", *measures]
    )
    return f"""(
        SELECT station_id, ingest_seq, stationtype, dateutc, {cast_measures(measures)}
        FROM (SELECT station_id, ingest_seq, dateutc, {raw_columns}
              FROM {VALIDATED_REQUESTS} WHERE reason IS NULL))"""


def merge_latest(*sources: str) -> str:
    """Union the sources and deduplicate by station and timestamp.

    The row with the highest ``ingest_seq`` is kept; later sources take precedence on ties.
    """
    selects = (
        f"SELECT *, {priority} AS source FROM {source}"
        for priority, source in enumerate(sources)
    )
    return f"""(
        SELECT DISTINCT ON (station_id, dateutc) * EXCLUDE (source)
        FROM ({" UNION ALL BY NAME ".join(selects)})
        ORDER BY ingest_seq DESC, source DESC)"""


def status(readings: str) -> str:
    """Select each station's row count and most recently ingested reading."""
    return f"""
        SELECT DISTINCT ON (station_id) station_id,
               count(*) OVER (PARTITION BY station_id) AS n_readings,
               dateutc, tempf, tempinf, windspeedmph, windgustmph, hourlyrainin
        FROM {readings} ORDER BY ingest_seq DESC, dateutc DESC"""


def with_segments(readings: str = READINGS) -> str:
    """Add ``ordinal``, ``gap_s`` and ``segment_start`` columns to the readings."""
    return f"""(
        SELECT *, max(CASE WHEN ordinal = 1 OR gap_s >= 300 THEN dateutc END)
                      OVER {TIME_WINDOW} AS segment_start
        FROM (SELECT *, row_number() OVER history AS ordinal,
                     coalesce({seconds("lag(dateutc) OVER history", "dateutc")}, 0) AS gap_s
              FROM {readings} WINDOW history AS {TIME_WINDOW}))"""


def runs(readings: str = READINGS) -> str:
    """Find wind and rain runs, using the running count of inactive readings as the island ID."""
    run_specs = [("wind", "windspeedmph", 1800), ("rain", "hourlyrainin", 600)]
    selects = (
        f"""
        SELECT station_id, '{kind}' AS kind, min(dateutc) AS started_utc, max(dateutc) AS ended_utc,
               {seconds("min(dateutc)", "max(dateutc)")} AS duration_s,
               {rounded_mean(measure, 1)} AS avg_value, max({measure}) AS max_value
        FROM (SELECT *, sum(CASE WHEN {measure} > 0 THEN 0 ELSE 1 END) OVER {TIME_WINDOW} lulls
              FROM {with_segments(readings)})
        WHERE {measure} > 0
        GROUP BY station_id, segment_start, lulls HAVING duration_s >= {min_duration_s}"""
        for kind, measure, min_duration_s in run_specs
    )
    return f"({' UNION ALL '.join(selects)})"


def aggregate_observed_hours(readings: str = READINGS, condition: str = "true") -> str:
    """Aggregate the readings that match ``condition`` by station and hour."""
    return f"""(
        SELECT station_id, date_trunc('hour', dateutc) AS hour, month(dateutc)::INT AS month,
               count(dailyrainin) AS n_readings,
               coalesce({rounded_range("dailyrainin", 3)}, 0) AS rain_in,
               coalesce({rounded_mean("windspeedmph", 3)}, 0) AS avg_wind_mph,
               coalesce(max(windgustmph), 0) AS max_gust_mph,
               min(tempf) AS min_temp_f, max(tempf) AS max_temp_f
        FROM {recent(readings)} WHERE {condition} GROUP BY 1, 2, 3)"""


def hours(readings: str = READINGS) -> str:
    """Build an hour spine for each station."""
    return f"""(
        SELECT station_id, hour, month(hour)::INT AS month
        FROM (SELECT station_id, unnest(generate_series(min(dateutc)::DATE::TIMESTAMP,
                         max(dateutc) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
              FROM {recent(readings)} GROUP BY station_id))"""


def hourly(readings: str = READINGS, condition: str = "true") -> str:
    """Build the gap-filled hourly table."""
    return f"""(
        SELECT station_id, hour, month, coalesce(n_readings, 0) AS n_readings,
               coalesce(rain_in, 0) AS rain_in, coalesce(avg_wind_mph, 0) AS avg_wind_mph,
               coalesce(max_gust_mph, 0) AS max_gust_mph, min_temp_f, max_temp_f
        FROM {hours(readings)}
        LEFT JOIN {aggregate_observed_hours(readings, condition)} USING (station_id, hour, month))"""


def find_extreme_rows(subquery: str, extremes: dict[str, tuple[str, str]]) -> str:
    """Select each station's top-ranked rows, given a column and sort direction for each label."""
    selects = (
        f"""
        SELECT *, '{label}' AS record_type, {column} AS value FROM candidates
        WHERE {column} IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY station_id ORDER BY {column} {direction}) = 1"""
        for label, (column, direction) in extremes.items()
    )
    return f"(WITH candidates AS {subquery} {' UNION ALL '.join(selects)})"


def with_local_time(readings: str) -> str:
    """Enrich readings with their station's ``zone`` and ``region``, ``local_time`` and ``day``."""
    return f"""(
        SELECT *, {local("dateutc", "zone")} AS local_time, local_time::DATE AS day
        FROM (SELECT r.*, coalesce(known.name, {DEFAULT_ZONE_LITERAL}) AS zone,
                     coalesce(region, 'unknown') AS region
              FROM {readings} r LEFT JOIN stations USING (station_id)
              LEFT JOIN (SELECT name FROM pg_timezone_names()
                         WHERE name NOT LIKE 'SystemV/%'
                           AND (length(name) <> 3 OR name IN {_THREE_LETTER_ZONES})) known
                     ON known.name = time_zone))"""


NEIGHBOURS = """(
    WITH located AS (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
    FROM located a JOIN located b ON a.station_id <> b.station_id
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance_km, b.station_id) <= 5
)"""
