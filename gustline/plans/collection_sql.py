"""DuckDB reference SQL for the queries in ``plans.collection``."""

from gustline.plans import common_sql as sql
from gustline.schema import MEASURES, NEWER_MEASURES, REPORT_FIELDS

_ARRIVAL_WINDOW = "(PARTITION BY station_id ORDER BY ingest_seq)"

EXTRACT_PAYLOADS = f"SELECT station_id, ingest_seq, payload FROM {sql.PAYLOADS}"

_PARSED_FIELDS = f"""(
    SELECT station_id, ingest_seq, received_at, pair[1] AS field, arg_max(pair[2], place) AS value
    FROM (SELECT station_id, ingest_seq, received_at,
                 unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
          FROM {sql.PAIRS} WHERE well_formed)
    GROUP BY ALL)"""

PARSE_REPORTS = f"SELECT * EXCLUDE (received_at) FROM {_PARSED_FIELDS}"

TYPE_READINGS = f"SELECT * FROM {sql.accepted_readings()}"

REJECTED_REPORTS = f"""
    SELECT DISTINCT station_id, ingest_seq, request, reason
    FROM {sql.VALIDATED_REQUESTS} WHERE reason IS NOT NULL"""

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER {_ARRIVAL_WINDOW} AS {name}"
    for name in REPORT_FIELDS
)

CARRY_FORWARD = f"""
    SELECT station_id, ingest_seq, {_FORWARD_FILLED_COLUMNS} FROM (SELECT DISTINCT * FROM {sql.INCOMING})"""

READING_COUNT = (
    "SELECT station_id, count(*) AS n_readings FROM readings GROUP BY station_id"
)

STATION_STATUS = sql.status(sql.READINGS)

COLLECT_REPORTS = f"SELECT * FROM {sql.merge_latest(sql.accepted_readings())}"

_RAW_VALUE_COLUMNS = ", ".join(
    f"list_last([piece[{len(name) + 2}:] FOR piece IN pieces IF piece ^@ '{name}=']) AS {name}"
    for name in REPORT_FIELDS
)

CAPTURED_READINGS = f"""(
    WITH cut AS (
        SELECT DISTINCT station_id, ingest_seq,
               regexp_extract(split_part(capture, chr(10), 1), 'stationtype.* ') AS report
        FROM captures),
    sent AS (
        SELECT station_id, ingest_seq, {_RAW_VALUE_COLUMNS}
        FROM (SELECT *, regexp_split_to_array(report, '[& ]') AS pieces
              FROM cut WHERE report <> '')),
    remembered AS (SELECT station_id, ingest_seq, {_FORWARD_FILLED_COLUMNS} FROM sent),
    typed AS (
        SELECT station_id, ingest_seq, stationtype,
               {sql.to_timestamp("replace(dateutc, '+', ' ')")} AS dateutc, {sql.cast_measures()}
        FROM remembered)
    SELECT * FROM typed WHERE dateutc IS NOT NULL)"""

COLLECT_CAPTURES = f"SELECT * FROM {sql.merge_latest(CAPTURED_READINGS)}"

IMPORT_COLLECTOR_COPIES = f"""
    SELECT * FROM (
        SELECT station_id, copied_at, stationtype, {sql.to_timestamp("dateutc")} AS dateutc,
               {sql.cast_measures()}
        FROM {sql.COPIES} QUALIFY copied_at = max(copied_at) OVER (PARTITION BY station_id))
    WHERE dateutc IS NOT NULL"""

STORE_AND_SCAN_READINGS = f"""
    SELECT {sql.READING_COLUMNS}, dateutc::DATE AS date_utc FROM {sql.recent()}"""

UPSERT_READINGS = (
    f"SELECT {sql.READING_COLUMNS} FROM {sql.merge_latest(sql.READINGS, sql.INCOMING)}"
)

ADD_REPORT_FIELDS = f"""
    SELECT station_id, dateutc, ingest_seq, tempf, pm25, soilhum1, battout
    FROM {sql.merge_latest(sql.READINGS, sql.accepted_readings({**MEASURES, **NEWER_MEASURES}))}"""

# Per-date statistics that compaction must preserve. File counts cannot be derived from the rows.
READINGS_PER_DATE = f"""
    SELECT dateutc::DATE AS date_utc, count(*) AS n_readings,
           count(DISTINCT station_id) AS n_stations,
           min(dateutc) AS first_utc, max(dateutc) AS last_utc
    FROM {sql.READINGS} GROUP BY ALL"""

REPAIR_CLOCKS = f"""
    WITH judged AS (
        SELECT station_id, dateutc AS reported_utc, ingest_seq, tempf,
               CASE WHEN year(dateutc) BETWEEN 2010 AND 2039 THEN dateutc END AS sound
        FROM {sql.READINGS}),
    anchored AS (
        SELECT *, last_value(sound IGNORE NULLS) OVER (
                      PARTITION BY station_id ORDER BY ingest_seq, reported_utc) AS a,
               last_value(sound IGNORE NULLS) OVER (
                      PARTITION BY station_id ORDER BY ingest_seq DESC, reported_utc DESC) AS b
        FROM judged),
    proposed AS (
        SELECT *, coalesce(sound, CASE WHEN {sql.seconds("a", "b")} BETWEEN 1 AND 86400 THEN
                   a + to_seconds(row_number() OVER (gap ORDER BY ingest_seq, reported_utc)
                       * {sql.seconds("a", "b")} // (count(*) OVER gap + 1)) END) AS wanted
        FROM anchored WINDOW gap AS (PARTITION BY station_id, a, b))
    SELECT station_id, reported_utc, ingest_seq, status,
           CASE WHEN status <> 'collision' THEN wanted END AS dateutc, tempf
    FROM (SELECT *, CASE WHEN sound IS NOT NULL THEN 'sound' WHEN wanted IS NULL THEN 'unanchored'
                         WHEN count(*) OVER (PARTITION BY station_id, wanted) > 1 THEN 'collision'
                         ELSE 'repaired' END AS status
          FROM proposed)"""

FEED_HEALTH = f"""
    WITH once AS (
        SELECT station_id, ingest_seq, received_at,
               CASE WHEN reason IS NULL THEN dateutc END AS taken, count(*) AS copies
        FROM {sql.VALIDATED_REQUESTS} GROUP BY ALL),
    ordered AS (
        SELECT *, max(taken) OVER {_ARRIVAL_WINDOW} AS newest,
               min(ingest_seq) OVER (PARTITION BY station_id, taken) AS first_sent
        FROM once)
    SELECT station_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_requests,
           count(*) - count(taken) AS n_rejected,
           count(taken) FILTER (ingest_seq > first_sent) AS n_resent,
           count(*) FILTER (taken < newest) AS n_out_of_order,
           count(*) FILTER (received_at >= taken + INTERVAL 300 SECOND) AS n_late
    FROM ordered GROUP BY station_id"""

FIELD_CENSUS = f"""
    SELECT stationtype, field, count(*) AS n_requests, count(DISTINCT station_id) AS n_stations,
           field IN {tuple(REPORT_FIELDS)} AS stored, min(received_at) AS first_seen
    FROM (SELECT *, coalesce(max(value) FILTER (field = 'stationtype')
                        OVER (PARTITION BY station_id, ingest_seq), '') AS stationtype
          FROM {_PARSED_FIELDS})
    GROUP BY stationtype, field"""

CORRECTION_AUDIT = f"""
    WITH versions AS (
        SELECT {sql.READING_COLUMNS} FROM {sql.INCOMING}
        UNION
        SELECT {sql.READING_COLUMNS}
        FROM {sql.READINGS} ANTI JOIN {sql.INCOMING} USING (station_id, dateutc, ingest_seq)),
    cells AS (
        SELECT station_id, dateutc, ingest_seq, unnest({list(MEASURES)}) AS field,
               unnest([{sql.MEASURE_LIST}]) AS new_value
        FROM versions)
    SELECT station_id, dateutc, ingest_seq, field, lag(new_value) OVER cell AS old_value, new_value,
           CASE WHEN new_value IS NULL THEN 'erased' WHEN old_value IS NULL THEN 'filled'
                ELSE 'changed' END AS change
    FROM cells WINDOW cell AS (PARTITION BY station_id, dateutc, field ORDER BY ingest_seq)
    QUALIFY row_number() OVER cell > 1 AND old_value IS DISTINCT FROM new_value"""

_MISMATCH_COUNT = " + ".join(
    f"(c.{name} IS DISTINCT FROM s.{name})::INT" for name in MEASURES
)

RECONCILE_COPIES = f"""
    WITH c AS ({IMPORT_COLLECTOR_COPIES}),
    s AS (
        SELECT * FROM {sql.READINGS}
        JOIN (SELECT station_id, min(dateutc) AS lo, max(dateutc) AS hi FROM c GROUP BY ALL)
            USING (station_id)
        WHERE dateutc BETWEEN lo AND hi)
    SELECT station_id, dateutc,
           CASE WHEN ingest_seq IS NULL THEN 'only_copy' WHEN copied_at IS NULL THEN 'only_stored'
                ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN {_MISMATCH_COUNT} END AS n_different
    FROM c FULL JOIN s USING (station_id, dateutc)
    WHERE n_different IS DISTINCT FROM 0"""
