"""Tests for report parsing. All requests, secrets and corrupt records are synthetic."""

import itertools
import math
import re
from decimal import Decimal

import pytest

from gustline.operators import ingest
from gustline.schema import BIGINT, CAPTURES, COLLECTOR_COPIES, REPORT_FIELDS, REQUESTS
from tests.support import BASE_TIME, at, make_dataframe, make_log_rows, rows

REQUEST_PATH = "/data/report/stationtype=WS1"
TIME_PARAM = "dateutc=2023-02-01+10:00:00"


def requests(spark, texts):
    return make_dataframe(spark, make_log_rows("request", texts), REQUESTS)


def validate_and_collect(spark, texts, column):
    validated = rows(
        ingest.validate_requests(requests(spark, texts)), "ingest_seq", column
    )
    return {text: value for text, (_, value) in zip(texts, validated, strict=True)}


def test_strips_path_prefix_and_protocol(spark):
    expected = {
        f"{REQUEST_PATH}&{TIME_PARAM}": "WS1",
        f"GET /?{TIME_PARAM}&stationtype=WS1 HTTP/1.1": "WS1",
        f"stationtype=WS1&{TIME_PARAM}": "WS1",
        f"/a/b?stationtype=v/2?x&{TIME_PARAM}": "v/2?x",
        f"/?stationtype=&{TIME_PARAM}": "",
        f"/?stationtype=a+b%20$1\\&{TIME_PARAM}": "a+b%20$1\\",
        f"/?STATIONTYPE=WS1&{TIME_PARAM}": None,
    }
    assert validate_and_collect(spark, expected, "stationtype") == expected


def test_reports_first_matching_rejection_reason(spark):
    expected = {
        f"{REQUEST_PATH}&{TIME_PARAM}&tempf=abc": None,
        f"{REQUEST_PATH}&dateutc=now&{TIME_PARAM}": None,
        f"{REQUEST_PATH}&=&{TIME_PARAM}": None,
        None: "malformed_pair",
        "": "malformed_pair",
        f"{REQUEST_PATH}&{TIME_PARAM}&": "malformed_pair",
        f"{REQUEST_PATH}&tempf=1=2": "malformed_pair",
        f"{REQUEST_PATH}&tempf=1": "missing_timestamp",
        f"{REQUEST_PATH}&x{TIME_PARAM}": "missing_timestamp",
        f"{REQUEST_PATH}&{TIME_PARAM}&dateutc=": "bad_timestamp",
        f"{REQUEST_PATH}&dateutc=2023-02-01+10%3A00%3A00": "bad_timestamp",
        f"{REQUEST_PATH}&dateutc=2023-02-29+10:00:00": "bad_timestamp",
        f"{REQUEST_PATH}&dateutc=0000-01-01+00:00:00": "bad_timestamp",
        f"{REQUEST_PATH}&{TIME_PARAM}\n": "bad_timestamp",
    }
    assert validate_and_collect(spark, expected, "reason") == expected


def test_duplicate_key_uses_last_value_even_if_invalid(spark):
    expected = {
        f"tempf=1&{TIME_PARAM}&tempf=2": 2.0,
        f"tempf=1&{TIME_PARAM}&tempf=--": None,
    }
    assert validate_and_collect(spark, expected, "tempf") == expected


def test_numeric_parsing_matches_strict_parser(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("1.e-+d ", repeat=n)
    ]
    texts += [
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "６１",
        "12,5",
        "2147483647",
        "2147483648",
        "52.0",
    ]
    texts += [
        "52.00000000000000001",
        "1e-400",
        "-0e-400",
        "5200.000e-2",
        ".0000052e7",
        "-1.25e+1",
    ]

    def parse_strict(text):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None, None
        number = float(text)
        int_value = (
            int(number)
            if abs(number) < 2**31 and Decimal(text) == int(number)
            else None
        )
        return (number if math.isfinite(number) else None), int_value

    requests_df = requests(
        spark, [f"{TIME_PARAM}&tempf={text}&uv={text}" for text in texts]
    )
    actual = rows(ingest.get_accepted_reports(requests_df), "ingest_seq", "tempf", "uv")
    assert [row[1:] for row in actual] == [parse_strict(text) for text in texts]


def test_parses_large_request_without_truncation(spark):
    padding = "&".join(f"k{i}=v" for i in range(50_000))
    requests_df = requests(
        spark, [f"{REQUEST_PATH}&diag={'f' * 500_000}&{padding}&{TIME_PARAM}&tempf=3"]
    )
    assert rows(ingest.get_accepted_reports(requests_df), "dateutc", "tempf") == [
        (BASE_TIME, 3.0)
    ]


def test_unknown_keys_are_parsed_but_not_stored(spark):
    requests_df = requests(
        spark, [f"/?PASSKEY=made-up&{TIME_PARAM}&a=1&a=2&=", "broken"]
    )
    assert rows(
        ingest.parse_reports(requests_df.union(requests_df)), "field", "value"
    ) == [
        ("", ""),
        ("PASSKEY", "made-up"),
        ("a", "2"),
        ("dateutc", "2023-02-01+10:00:00"),
    ]
    assert ingest.get_accepted_reports(requests_df).columns == [
        "station_id",
        "ingest_seq",
        *REPORT_FIELDS,
    ]


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="bigint"):
        ingest.get_accepted_reports(
            requests(spark, []), {**REPORT_FIELDS, "uptime": BIGINT}
        )


def test_captures_forward_fill_omitted_fields(spark):
    texts = [
        "GET /stationtype=A&tempf=40&uv=1 HTTP/1.1\r\nHost: x\r\n",
        f"GET /stationtype=A&{TIME_PARAM} HTTP/1.1\n",
        None,
        "GET /favicon.ico HTTP/1.1\nstationtype=B&tempf=0 \n",
        "GET /stationtype=A&tempf=--&uv HTTP/1.1\n",
        "GET /stationtype=A&dateutc=now uv=2 HTTP/1.1\n",
        "GET /stationtype=A&uv=3",
        "GET /stationtype=&dateutc=2023-02-01+10:00:20 HTTP/1.1\n",
    ]
    result_df = ingest.validate_captures(
        make_dataframe(spark, make_log_rows("capture", texts) * 2, CAPTURES)
    )
    assert rows(
        ingest.select_accepted(result_df),
        "ingest_seq",
        "stationtype",
        "dateutc",
        "tempf",
        "uv",
    ) == [
        (2, "A", at(0), 40.0, 1),
        (5, "A", at(0), None, 1),
        (8, "", at(20), None, 2),
    ]
    assert rows(ingest.select_rejected(result_df), "ingest_seq", "reason") == [
        (1, "missing_timestamp"),
        (3, "no_report"),
        (4, "no_report"),
        (6, "bad_timestamp"),
        (7, "no_report"),
    ]


def test_latest_copy_is_split_into_valid_and_rejected_rows(spark):
    copies = [
        {
            "station_id": "a",
            "copied_at": at(copied_at_s),
            "dateutc": time,
            "humidity": humidity,
        }
        for copied_at_s, time, humidity in [
            (1, "2023-01-01 00:00:00", "1"),
            (2, "2023-02-01 10:00:00", "52.0"),
            (2, "2023-02-01 10:00:20", "37.5"),
            (2, "2023-02-01+10:00:40", "3"),
        ]
    ]
    latest_df = ingest.get_latest_copies(
        make_dataframe(spark, copies, COLLECTOR_COPIES)
    )
    valid_df = ingest.cast_copy_rows(latest_df)
    rejected_df = ingest.get_rejected_copy_rows(latest_df)
    assert rows(valid_df, "dateutc", "humidity") == [(at(0), 52), (at(20), None)]
    assert rows(rejected_df, "humidity", "reason") == [("3", "bad_timestamp")]
