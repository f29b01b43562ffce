"""Parse raw collector text into typed readings.

The ``validate_*`` operators keep every input row, add the typed report fields, and set a
``reason`` on invalid rows. :func:`select_accepted` and :func:`select_rejected` split that
result, so a job parses its input once for both the readings table and the quarantine.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gustline.functions import report_text as text
from gustline.operators.merge import carry_forward
from gustline.operators.ranking import Extreme, find_extreme_rows
from gustline.operators.spreading import deal, salt
from gustline.schema import (
    ARRIVAL_KEY,
    BIGINT,
    CAPTURES,
    DOUBLE,
    TIMESTAMP,
    INT,
    REPORT_FIELDS,
    STRING,
    Fields,
    is_measure,
    build_schema,
)

# The minimal set of fields needed to validate a report.
TIMESTAMP_FIELDS: Fields = {"dateutc": TIMESTAMP}

# Approximate size, in readings, of one request exploded into key-value pairs.
_READINGS_PER_SPLIT_REQUEST = 10


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Predicate pushdown through a projection inlines the expression once per reference.
    # A generator blocks the pushdown.
    return df.withColumn(name, F.explode(F.array(value)))


def _with_raw_values(
    payloads: DataFrame,
    fields: Fields,
    parse_number: Callable[[Column, Column], Column] = text.slot_number,
) -> DataFrame:
    """Extract fields from ``payload`` into columns: measures as numbers, the rest as strings."""
    int_fields = [name for name, dtype in fields.items() if dtype == INT]
    measures = int_fields + [
        name for name, dtype in fields.items() if is_measure(dtype) and dtype != INT
    ]
    ordered_fields = {name: fields[name] for name in (*measures, *fields)}

    def get_raw_value(index: int, dtype: DataType) -> Column:
        if is_measure(dtype):
            return F.get("_numbers", index)
        value = text.get_slot_value(F.get("_slots", index))
        return text.decode_plus_as_space(value) if dtype == TIMESTAMP else value

    # Cast in a loop: one cast per measure would generate a method too large for the JVM to compile.
    numbers = F.transform(
        F.slice("_slots", 1, len(measures)),
        lambda slot, index: parse_number(slot, index < len(int_fields)),
    )
    return (
        _with_column_evaluated_once(
            payloads, "_slots", text.extract_field_slots("payload", ordered_fields)
        )
        .withColumn("_numbers", numbers)
        .withColumns(
            {
                name: get_raw_value(i, fields[name])
                for i, name in enumerate(ordered_fields)
            }
        )
        .drop("_slots", "_numbers")
    )


def _cast_fields(raw_values: DataFrame, fields: Fields) -> DataFrame:
    def cast_field(name: str, dtype: DataType) -> Column:
        if is_measure(dtype):
            return text.to_measure(name, dtype)
        return text.parse_utc_timestamp(name) if dtype == TIMESTAMP else F.col(name)

    return raw_values.withColumns(
        {name: cast_field(name, dtype) for name, dtype in fields.items()}
    )


def _validate_fields(
    raw_values: DataFrame, fields: Fields, initial_reason: Column
) -> DataFrame:
    timestamp_is_null = F.col("dateutc").isNull()
    pre_cast_reason = F.coalesce(
        initial_reason, F.when(timestamp_is_null, "missing_timestamp")
    )
    typed = _cast_fields(raw_values.withColumn("reason", pre_cast_reason), fields)
    return typed.withColumn(
        "reason", F.coalesce("reason", F.when(timestamp_is_null, "bad_timestamp"))
    )


def extract_payloads(requests: DataFrame) -> DataFrame:
    """Add ``payload``, the report text of each request without the path and protocol."""
    return _with_column_evaluated_once(
        requests, "payload", text.extract_request_payload("request")
    )


def parse_reports(requests: DataFrame) -> DataFrame:
    """Return the last value of every key in each well-formed request, including unknown keys.

    Duplicate requests are co-located before the explode, so key-value rows are never shuffled.
    """
    payloads = extract_payloads(requests).filter(text.is_well_formed("payload"))
    n_rows = requests.count() * _READINGS_PER_SPLIT_REQUEST
    return (
        deal(payloads.select(*ARRIVAL_KEY, "payload"), *ARRIVAL_KEY, n_rows=n_rows)
        .select(
            *ARRIVAL_KEY, F.posexplode(F.split("payload", "&")).alias("place", "piece")
        )
        .groupBy(*ARRIVAL_KEY, F.substring_index("piece", "=", 1).alias("field"))
        .agg(F.max_by(F.substring_index("piece", "=", -1), "place").alias("value"))
    )


def cast_readings(raw_readings: DataFrame, fields: Fields = REPORT_FIELDS) -> DataFrame:
    """Cast string columns to their field types. Values that cannot be cast become null."""
    measures = {name: dtype for name, dtype in fields.items() if is_measure(dtype)}
    numbers = {
        name: text.to_number(name, whole=dtype == INT)
        for name, dtype in measures.items()
    }
    return _cast_fields(raw_readings.withColumns(numbers), fields)


def validate_requests(requests: DataFrame, fields: Fields = REPORT_FIELDS) -> DataFrame:
    """Parse and validate each request independently, leaving omitted fields null.

    The rejection reason is the first match among ``malformed_pair``, ``missing_timestamp`` and
    ``bad_timestamp``. An invalid measure never causes a rejection.
    """
    raw_values = _with_raw_values(extract_payloads(requests), fields)
    malformed_reason = F.when(~text.is_well_formed("payload"), "malformed_pair")
    return _validate_fields(raw_values, fields, malformed_reason).drop("payload")


def forward_fill_captures(
    captures: DataFrame,
    fields: Fields = REPORT_FIELDS,
    prior_values: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate captures and forward-fill their raw values per station in arrival order.

    ``prior_values`` seeds the fill with values from previously processed captures. It must match
    :func:`raw_values_schema`.
    """

    def parse_number_or_nan(slot: Column, is_integer: Column) -> Column:
        # Unlike null, NaN is forward-filled like any number. The later cast converts it to null.
        return F.coalesce(
            text.slot_number(slot, is_integer), F.when(slot != "", math.nan)
        )

    deduplicated = captures.select(*CAPTURES.names).distinct()
    payloads = deduplicated.withColumn(
        "payload", text.extract_capture_payload("capture")
    )
    raw_values = (
        _with_raw_values(payloads, fields, parse_number_or_nan)
        .withColumn("_blank", F.coalesce(F.col("payload") == "", F.lit(True)))
        .drop("payload")
    )
    if prior_values is not None:
        seed_values = prior_values.join(captures, list(ARRIVAL_KEY), "anti")
        raw_values = raw_values.unionByName(seed_values, allowMissingColumns=True)
    return carry_forward(raw_values, fields, repeats=False).filter(
        F.col("_blank").isNotNull()
    )


def raw_values_schema(fields: Fields = REPORT_FIELDS) -> StructType:
    """Build the schema for arrivals with raw fields: measures as doubles, the rest as strings."""
    raw_types = {
        name: DOUBLE if is_measure(dtype) else STRING for name, dtype in fields.items()
    }
    return build_schema(
        station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, **raw_types
    )


def validate_filled_values(
    filled_values: DataFrame, fields: Fields = REPORT_FIELDS
) -> DataFrame:
    """Cast the output of :func:`forward_fill_captures` and set ``reason`` on invalid captures."""
    return _validate_fields(
        filled_values, fields, F.when(F.col("_blank"), "no_report")
    ).drop("_blank")


def validate_captures(captures: DataFrame, fields: Fields = REPORT_FIELDS) -> DataFrame:
    """Deduplicate and validate raw connection captures, forward-filling fields in arrival order.

    An unparseable value nulls its field until the next value arrives, and a capture without a
    timestamp updates the previous reading. The rejection reason is ``no_report``,
    ``missing_timestamp`` or ``bad_timestamp``.
    """
    return validate_filled_values(forward_fill_captures(captures, fields), fields)


def select_accepted(validated: DataFrame, fields: Fields = REPORT_FIELDS) -> DataFrame:
    """Return the readings that passed validation."""
    return validated.filter(F.col("reason").isNull()).select(*ARRIVAL_KEY, *fields)


def select_rejected(validated: DataFrame, fields: Fields = REPORT_FIELDS) -> DataFrame:
    """Return the rows that failed validation, with their input columns and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).drop(*fields)


def get_accepted_reports(
    requests: DataFrame, fields: Fields = REPORT_FIELDS
) -> DataFrame:
    """Return a typed reading for each valid request. Needs no shuffle and supports streaming."""
    return select_accepted(validate_requests(requests, fields), fields)


def get_rejected_reports(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests with their rejection reasons."""
    rejected = select_rejected(
        validate_requests(requests, TIMESTAMP_FIELDS), TIMESTAMP_FIELDS
    )
    return rejected.select(*ARRIVAL_KEY, "request", "reason").distinct()


def get_latest_copies(copies: DataFrame) -> DataFrame:
    """Return the rows of each station's latest database copy, which supersedes earlier copies."""
    latest_rows = find_extreme_rows(
        copies, {"latest": Extreme("copied_at", F.max)}, salt("dateutc")
    )
    return latest_rows.select(*copies.columns)


def cast_copy_rows(copies: DataFrame) -> DataFrame:
    """Cast all fields of the collectors' untyped tables, dropping rows with invalid timestamps."""
    return cast_readings(copies).filter(F.col("dateutc").isNotNull())


def get_rejected_copy_rows(copies: DataFrame) -> DataFrame:
    """Return the raw rows dropped by :func:`cast_copy_rows`, with a rejection reason."""
    rejected = copies.filter(text.parse_utc_timestamp("dateutc").isNull())
    return rejected.withColumn("reason", F.lit("bad_timestamp"))
