"""Parse station requests from web server access logs.

Logs have no ingest sequence numbers, and their timestamps have one-second resolution. Arrival order
is inferred from the rotation numbers in the file names, then from line order.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import report_text as text
from gustline.operators.spreading import join_for_window
from gustline.schema import REQUESTS

# Whether the numbers in rotated file names increase with time (like dates) or with file age.
Numbering = Literal["oldest-first", "newest-first"]

# Leading fields of the Common and Combined Log Formats: client, user, time and request line.
_LINE_PATTERN = r'\A(\S++) \S++ (\S++) \[([^\]]++)\] "((?:[^"\\]++|\\.)*+)"'
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_NO_USER, _EMPTY_USER = "-", '""'

# Replacements that convert the server's backslash escapes to URL encoding. Order matters.
_URL_ESCAPE_MAP = {
    "%": "%25",
    "+": "%2B",
    r"\\": "%5C",
    r"\"": "%22",
    r"\n": "%0A",
    r"\r": "%0D",
    r"\t": "%09",
    r"\x": "%",
}

_POSITIONS_PER_SECOND = 2**16
_TIEBREAKERS_PER_POSITION = 2**14
_STATION_ID_DIGITS = 16

# Identifies an input split, the part of a file read by one task.
_SPLIT_KEY = ("file", "split_start")


def with_source_metadata(lines: DataFrame) -> DataFrame:
    """Add file metadata to lines read directly from a batch or streaming text source."""
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def _unescape(escaped: Column) -> Column:
    url_encoded = escaped
    for escape, replacement in _URL_ESCAPE_MAP.items():
        url_encoded = F.replace(url_encoded, F.lit(escape), F.lit(replacement))
    return F.coalesce(
        F.when(escaped.contains("\\"), F.try_url_decode(url_encoded)), escaped
    )


def _parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines into ``is_readable``, ``received_at``, ``request`` and ``station_id``.

    ``lines`` must include source metadata. The station ID is the user name, falling back to a hash
    of the ``PASSKEY`` and then to the client address. To avoid data loss, malformed lines are kept
    verbatim and timestamped with the file's modification time.
    """
    client, user, time, request = (
        F.regexp_extract("value", _LINE_PATTERN, n) for n in range(1, 5)
    )
    is_readable = F.col("is_readable")
    username = F.when(user == _EMPTY_USER, "").when(
        user != _NO_USER, F.try_url_decode(user)
    )
    passkey = text.extract_value(text.extract_request_payload("request"), "PASSKEY")
    digest = F.substring(
        F.sha2(F.nullif(passkey, F.lit("")), 256), 1, _STATION_ID_DIGITS
    )
    station_id = F.when(is_readable, F.coalesce(username, digest, client)).otherwise(
        "unknown"
    )
    return (
        lines.withColumn("received_at", F.try_to_timestamp(time, F.lit(_TIME_FORMAT)))
        .withColumn("is_readable", F.col("received_at").isNotNull())
        .withColumn("received_at", F.coalesce("received_at", "file_time"))
        .withColumn(
            "request", F.when(is_readable, _unescape(request)).otherwise(F.col("value"))
        )
        .withColumn("station_id", station_id)
        .drop("value", "file_time")
    )


def _with_line_order(entries: DataFrame) -> DataFrame:
    """Add a ``line`` ID that increases within each split and is stable across task retries."""
    return entries.withColumn("line", F.monotonically_increasing_id())


def _rotation_sort_order(numbering: Numbering) -> list[Column | str]:
    """Return chronological sort keys for splits. The active log has no number and sorts last."""
    if numbering not in get_args(Numbering):
        raise ValueError(
            f"numbering must be one of {get_args(Numbering)}, not {numbering!r}"
        )
    digits = F.regexp_extract_all(F.substring_index("file", "/", -1), F.lit("([0-9]+)"))
    numbers = digits.try_cast("array<decimal(38,0)>")
    return [
        F.size(digits) == 0,
        numbers if numbering == "oldest-first" else numbers.desc(),
        *_SPLIT_KEY,
    ]


def requests_with_sequential_seq(
    lines: DataFrame, numbering: Numbering = "oldest-first"
) -> DataFrame:
    """Parse lines with source metadata into ``REQUESTS``, plus ``file`` and ``is_readable``.

    ``ingest_seq`` is the 1-based position of a line among its station's readable lines. Splits are
    numbered in parallel, each offset by the count in earlier splits, so files can be of any size.
    """
    group_key = ["station_id", "is_readable"]
    cumulative_window = Window.partitionBy(*group_key).orderBy(
        *_rotation_sort_order(numbering)
    )
    offsets = (
        _parse_log_entries(lines)
        .groupBy(*group_key, *_SPLIT_KEY)
        .count()
        .withColumn(
            "n_earlier", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_key, *_SPLIT_KEY).orderBy("line")
    )
    return (
        join_for_window(
            _with_line_order(_parse_log_entries(lines)),
            offsets,
            [*group_key, *_SPLIT_KEY],
        )
        .withColumn("ingest_seq", F.col("n_earlier") + row_number)
        .select(*REQUESTS.names, "file", "is_readable")
    )


def requests_with_time_based_seq(lines: DataFrame) -> DataFrame:
    """Parse lines with source metadata into ``REQUESTS`` with a time-based ``ingest_seq``.

    Sequence numbers are comparable across inputs. They follow the log timestamp, then file and line
    order within each second. A request hash breaks ties only where that order is unavailable: when
    two inputs share a second, or when a stream is not processed in batches.
    """
    entries = _parse_log_entries(lines)
    row_number = F.lit(0)
    if not lines.isStreaming:
        window = Window.partitionBy("station_id", "received_at")
        entries = _with_line_order(entries)
        row_number = F.row_number().over(
            window.orderBy(*_rotation_sort_order("oldest-first"), "line")
        )
    position = F.unix_seconds("received_at") * _POSITIONS_PER_SECOND + row_number
    tiebreaker = F.pmod(F.xxhash64("request"), F.lit(_TIEBREAKERS_PER_POSITION))
    return entries.withColumn(
        "ingest_seq", position * _TIEBREAKERS_PER_POSITION + tiebreaker
    )[REQUESTS.names]
