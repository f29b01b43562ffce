"""Tests for repairing or quarantining readings with invalid timestamps."""

from datetime import date
from itertools import count

import pytest

from gustline.jobs.clock_repair import repair_clocks
from gustline.sources.readings_table import (
    ReadingsTable,
    merge_readings,
    write_readings,
)
from tests.support import DAY, at, list_data_files, make_dataframe, reading, rows

RESET = None
# In ingest order: (reported offset in seconds or RESET, expected status, expected offset).
HISTORY = [
    (RESET, "unanchored", None),
    (0, "sound", 0),
    (RESET, "repaired", 33),
    (RESET, "repaired", 66),
    (100, "sound", 100),
    (RESET, "collision", None),
    (RESET, "collision", None),
    (RESET, "collision", None),
    (102, "sound", 102),
    (RESET, "repaired", 102 + DAY // 2),
    (102 + DAY, "sound", 102 + DAY),
    (RESET, "unanchored", None),
    (103 + 2 * DAY, "sound", 103 + 2 * DAY),
    (RESET, "unanchored", None),
    (50, "sound", 50),
    (RESET, "unanchored", None),
]
EXPECTED = [
    (uv, status, None if second is None else at(second))
    for uv, (_, status, second) in enumerate(HISTORY)
]


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "readings"), str(tmp_path / "quarantine")


def write_history(spark, path, seq_step=1):
    reset_timestamps = (f"2000-01-01 00:00:{second:02d}" for second in count())
    records = [
        reading(
            next(reset_timestamps) if second is RESET else second,
            seq=i * seq_step,
            uv=i,
        )
        for i, (second, _, _) in enumerate(HISTORY)
    ]
    write_readings(make_dataframe(spark, records), path)


@pytest.mark.parametrize("seq_step", [1, 2**50])
def test_invalid_timestamps_are_interpolated_or_quarantined(spark, paths, seq_step):
    write_history(spark, paths[0], seq_step)
    untouched = {
        name for name in list_data_files(paths[0]) if "02-02" in name or "02-03" in name
    }
    result_df = repair_clocks(spark, *paths)
    assert rows(result_df, "uv", "status", "dateutc") == EXPECTED
    assert rows(result_df.filter("uv = 2"), "reported_utc") == [
        (at("2000-01-01 00:00:01"),)
    ]
    files = list_data_files(paths[0])
    assert len(untouched) == 2 and untouched < files

    assert rows(repair_clocks(spark, *paths), "uv", "status", "dateutc") == EXPECTED
    assert list_data_files(paths[0]) == files


@pytest.mark.parametrize("step", ["_stage", "_publish"])
def test_rerun_completes_interrupted_repair(spark, paths, monkeypatch, step):
    def raise_connection_error(*args):
        raise ConnectionError("lost the cluster")

    write_history(spark, paths[0])
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(ReadingsTable, step, raise_connection_error)
        repair_clocks(spark, *paths)
    assert rows(repair_clocks(spark, *paths), "uv", "status", "dateutc") == EXPECTED


def test_reported_time_breaks_ingest_seq_ties_and_is_preserved_on_merge(spark, paths):
    records = [
        reading(0),
        reading("2050-01-01"),
        reading("2000-01-01", seq=2),
        reading(90, seq=2),
    ]
    write_readings(make_dataframe(spark, records), paths[0])
    repair_clocks(spark, *paths)
    table = merge_readings(make_dataframe(spark, [reading(0, seq=3)]), paths[0])
    assert rows(table.read(), "dateutc", "reported_utc") == [
        (at(0), None),
        (at(30), at("2050-01-01")),
        (at(60), at("2000-01-01")),
        (at(90), None),
    ]


def test_rejects_empty_plausible_date_range(spark, paths):
    with pytest.raises(ValueError, match="empty"):
        repair_clocks(spark, *paths, plausible_from=date(2040, 1, 1))
