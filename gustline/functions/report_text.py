"""Expressions that read the ``key=value&key=value`` text of a station report.

Stations neither escape nor pad what they send, so nothing is decoded or trimmed. Every
expression stays inside generated code, and none can fail a job: bad text becomes null.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gustline.functions.columns import ColumnOrName, as_column
from gustline.schema import DOUBLE, TIMESTAMP, INT, STRING, Fields, is_measure

# What surrounds the report in a request path or request line.
_PATH_PREFIX = r"\A[^=&]*[/?]"
_PROTOCOL_SUFFIX = r" HTTP/\S+\z"

# The report in the first line of a raw connection: from its first key to the last space.
_CAPTURED_REPORT = r"(?s)\A(?>.*?(?=stationtype))(.*) "

# Possessive quantifiers keep matching linear, and off the stack, on values of any length.
_KEY_VALUE_PATTERN = r"\A[^=&]*+=[^=&]*+(?:&[^=&]*+=[^=&]*+)*+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

# A cast checks the syntax of a number, but by itself also takes NaN, 7d, 0x1p3 and padding.
_NUMBER_PATTERN = "[0-9.eE+-]++"


def extract_request_payload(request: ColumnOrName) -> Column:
    """The report in a request, which may be a path, a whole request line or the bare report."""
    return F.regexp_replace(
        F.regexp_replace(request, _PATH_PREFIX, ""), _PROTOCOL_SUFFIX, ""
    )


def extract_capture_payload(capture: ColumnOrName) -> Column:
    """The report in the raw text of a connection, empty if none. Spaces separate pieces too."""
    report = F.regexp_extract(F.substring_index(capture, "\n", 1), _CAPTURED_REPORT, 1)
    return F.replace(report, F.lit(" "), F.lit("&"))


def is_well_formed(payload: ColumnOrName) -> Column:
    """Whether every piece of a payload has exactly one ``=``; false for null."""
    return F.coalesce(as_column(payload).rlike(_KEY_VALUE_PATTERN), F.lit(False))


def extract_keys(payload: ColumnOrName) -> Column:
    """A well-formed payload without its values, such as ``a&b&a``."""
    return F.regexp_replace(payload, "=[^&]*+", "")


def extract_field_slots(payload: ColumnOrName, fields: Fields) -> Column:
    """An array with a slot per field: ``=`` and the last value sent, or empty text if none was.

    The value of a measure is left out unless it looks like a number. One pattern walks the payload
    once, with a group per field; a group that matches again keeps its last match.
    """
    whole_numeral = f"(?:{_NUMBER_PATTERN}(?![^&]))?+"
    anything = "[^&]*+"
    known = "|".join(
        f"{re.escape(name)}(={whole_numeral if is_measure(kind) else anything})"
        for name, kind in fields.items()
    )
    slots = "&".join(f"${number}" for number in range(1, len(fields) + 1))
    pieces = F.concat(F.lit("&"), payload)
    return F.split(
        F.regexp_replace(pieces, rf"\A(?:&(?:{known}|)[^&]*+)++", slots), "&"
    )


def get_slot_value(slot: Column) -> Column:
    """The text in one of the :func:`field_slots`, even if empty; null if it was not sent."""
    return F.substr(F.nullif(slot, F.lit("")), F.lit(2))


def _may_lose_fraction(numeral: Column) -> Column:
    """Whether a numeral is not whole, and long enough for its double to be whole all the same."""
    mantissa = F.regexp_extract(numeral, r"\A[+-]?([0-9.]*+)", 1)
    exponent = F.regexp_extract(numeral, "[eE](.*)", 1).try_cast(DOUBLE)
    n_digits = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    point = F.length(F.substring_index(mantissa, ".", 1)) + F.coalesce(
        exponent, F.lit(0.0)
    )
    return (F.octet_length(numeral) >= len("1e-400")) & (
        n_digits > F.greatest(point, F.lit(0.0))
    )


def slot_number(slot: Column, whole: Column) -> Column:
    """The number in one of the :func:`field_slots`, read like :func:`to_number`."""
    numeral = F.substr(slot, F.lit(2))
    is_readable = (F.octet_length(slot) > 1) & ~(whole & _may_lose_fraction(numeral))
    return F.when(is_readable, numeral.try_cast(DOUBLE))


def extract_value(payload: ColumnOrName, key: str) -> Column:
    """The text last sent for a single key, even if empty; null if it was not sent."""
    return get_slot_value(F.get(extract_field_slots(payload, {key: STRING}), 0))


def to_number(text: ColumnOrName, whole: bool = False) -> Column:
    """The ASCII decimal number that a text consists of, as a double, otherwise null.

    If it should be ``whole``, one with a fraction that a double could lose is null too.
    """
    text = as_column(text)
    is_numeral = text.rlike(rf"\A{_NUMBER_PATTERN}\z")
    is_readable = is_numeral & ~_may_lose_fraction(text) if whole else is_numeral
    return F.when(is_readable, text.try_cast(DOUBLE))


def to_measure(number: ColumnOrName, kind: DataType) -> Column:
    """A number as a finite DOUBLE or a whole 32-bit INT; null if it is not one."""
    number = as_column(number)
    if kind == DOUBLE:
        return F.when(F.abs(number) < math.inf, number)
    if kind == INT:
        return F.when(number == F.rint(number), number.try_cast(INT))
    raise ValueError(f"a measure cannot have the type {kind.simpleString()}")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """The UTC instant written exactly as a real ``yyyy-MM-dd HH:mm:ss``, otherwise null."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast(TIMESTAMP)
    )


def decode_plus_as_space(text: ColumnOrName) -> Column:
    """Undo the one escape that stations use: ``+`` between the date and the time."""
    return F.replace(text, F.lit("+"), F.lit(" "))
