"""Tests for operators that depend on ingest order."""

import pytest

from gustline.operators import merge
from tests.support import at, make_dataframe, reading, rows


@pytest.fixture
def reports(spark):
    return make_dataframe(
        spark,
        [
            reading(0, seq=1, tempf=40.0, humidity=90),
            reading(20, seq=2, tempf=41.0, humidity=91),
            reading(0, seq=3, tempf=42.0),
        ],
    )


def test_upsert_replaces_entire_row_with_last_ingested(spark, reports):
    merged_df = merge.upsert_readings(make_dataframe(spark, []), reports)
    assert rows(merged_df, "dateutc", "tempf", "humidity") == [
        (at(0), 42.0, None),
        (at(20), 41.0, 91),
    ]
    assert rows(merge.upsert_readings(merged_df, reports)) == rows(merged_df)


def test_upsert_ignores_stale_rows_and_prefers_incoming_on_ties(spark):
    stored_df = make_dataframe(
        spark, [reading(0, seq=5, tempf=1.0), reading(20, seq=6, tempf=1.0)]
    )
    replayed_df = make_dataframe(
        spark, [reading(0, seq=4, tempf=2.0), reading(20, seq=6, tempf=0.0)]
    )
    merged_df = merge.upsert_readings(stored_df, replayed_df)
    assert rows(merged_df, "ingest_seq", "tempf") == [(5, 1.0), (6, 0.0)]


def test_status_uses_ingest_order_rather_than_event_time(spark, reports):
    status_df = merge.compute_station_status(
        merge.upsert_readings(make_dataframe(spark, []), reports)
    )
    assert rows(status_df, "n_readings", "dateutc", "tempf") == [(2, at(0), 42.0)]


def test_incremental_status_update_matches_full_recompute(spark, reports):
    stored_df = make_dataframe(
        spark, [reading(0, seq=3, tempf=99.0), reading(5, station="silent")]
    )
    updated_df = merge.update_station_status(
        merge.compute_station_status(stored_df), stored_df, reports.union(reports)
    )
    assert rows(updated_df) == rows(
        merge.compute_station_status(merge.upsert_readings(stored_df, reports))
    )


def test_forward_fills_per_station_in_ingest_order(spark, reports):
    combined_df = reports.union(reports).union(
        make_dataframe(spark, [reading(0, seq=4, station="b")])
    )
    assert rows(
        merge.carry_forward(combined_df), "ingest_seq", "tempf", "humidity"
    ) == [
        (1, 40.0, 90),
        (2, 41.0, 91),
        (3, 42.0, 91),
        (4, None, None),
    ]
