"""Test table upserts, partition pruning, crash recovery, schema evolution and compaction."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gustline.operators.rollups import aggregate_observed_hours
from gustline.schema import DOUBLE, INT
from gustline.sources import compaction
from gustline.sources.dated_table import DatePartitionedTable
from gustline.sources.files import StoragePath
from gustline.sources.readings_table import (
    ReadingsTable,
    merge_readings,
    scan_readings,
    write_readings,
)
from gustline.sources.results import materialize
from gustline.sources.scratch import create_scratch_folder, get_checkpoint_folder
from gustline.streaming.live_tables import live_hourly_table
from tests.support import DAY, at, list_data_files, make_dataframe, reading, rows


@pytest.fixture
def path(spark, tmp_path):
    """Create a table with two readings in each of two date partitions and return its path."""
    records = [reading(second, seq=5, tempf=40.0) for second in (0, 20, DAY, DAY + 20)]
    write_readings(make_dataframe(spark, records), str(tmp_path / "readings"))
    return str(tmp_path / "readings")


@pytest.fixture
def dying_while_committing(monkeypatch):
    """Return a function that makes the next write fail after writing one row.

    An overwrite loses the previous contents of the affected partitions before it fails.
    """
    original_write = DatePartitionedTable._write

    def write_then_fail(table, df, mode):
        monkeypatch.setattr(DatePartitionedTable, "_write", original_write)
        original_write(table, df.limit(1), mode)
        raise ConnectionError("lost the cluster")

    return lambda: monkeypatch.setattr(DatePartitionedTable, "_write", write_then_fail)


def read_temperatures(spark, path):
    return [tempf for _, tempf in rows(scan_readings(spark, path), "dateutc", "tempf")]


def test_merge_does_not_rewrite_unaffected_partitions(spark, path):
    files_before = list_data_files(path)
    merge_readings(
        make_dataframe(spark, [reading(0, seq=6, tempf=41.0), reading(20, seq=4)]), path
    )
    assert read_temperatures(spark, path) == [41.0, 40.0, 40.0, 40.0]
    assert files_before & list_data_files(path) == {
        name for name in files_before if "2023-02-02" in name
    }
    assert not any(Path(path, "_staged").iterdir())


def test_inserts_stale_rows_and_duplicates_do_not_rewrite_existing_files(spark, path):
    files_before = list_data_files(path)
    new = reading(40, tempf=41.0)
    stale = reading(0, seq=4)
    duplicate = reading(DAY, seq=5, tempf=40.0)
    merge_readings(make_dataframe(spark, [new, stale, duplicate]), path)
    files_after = list_data_files(path)
    assert files_before < files_after and len(files_after - files_before) == 1
    merge_readings(make_dataframe(spark, [new, stale, duplicate]), path)
    assert list_data_files(path) == files_after
    assert read_temperatures(spark, path) == [40.0, 40.0, 41.0, 40.0, 40.0]


def test_merge_replaces_row_with_same_ingest_seq_and_different_values(spark, path):
    merge_readings(
        make_dataframe(spark, [reading(0, seq=5), reading(2 * DAY, tempf=41.0)]), path
    )
    assert read_temperatures(spark, path) == [None, 40.0, 40.0, 40.0, 41.0]


def test_partial_append_can_be_retried(spark, path, dying_while_committing):
    batch_df = make_dataframe(
        spark, [reading(40, tempf=41.0), reading(DAY + 40, tempf=42.0)]
    )
    dying_while_committing()
    with pytest.raises(ConnectionError):
        merge_readings(batch_df, path)
    assert spark.read.parquet(path).count() == 5
    merge_readings(batch_df, path)
    assert read_temperatures(spark, path) == [40.0, 40.0, 41.0, 40.0, 40.0, 42.0]


def test_replace_that_empties_partition_recovers_from_crash(
    spark, path, dying_while_committing
):
    table = ReadingsTable(spark, path)
    first_day_df = table.scan().filter("date_utc = '2023-02-01'")
    dying_while_committing()
    with pytest.raises(ConnectionError):
        table.replace(
            first_day_df, make_dataframe(spark, [reading(DAY + 40, tempf=41.0)])
        )
    assert read_temperatures(spark, path) == [40.0, 40.0, 41.0]
    table.recover()
    assert rows(spark.read.parquet(path), "tempf") == [(40.0,), (40.0,), (41.0,)]


def test_write_readings_is_idempotent(spark, path):
    write_readings(make_dataframe(spark, [reading(0, seq=5, tempf=40.0)]), path)
    assert read_temperatures(spark, path) == [40.0] * 4


def test_date_range_scan_prunes_partitions(spark, path):
    second_day_df = scan_readings(
        spark, path, since=date(2023, 2, 2), until=date(2023, 2, 3)
    )
    for name in list_data_files(path):
        if "2023-02-01" in name:
            # Corrupt the file so that any scan that reads it fails.
            Path(path, name).write_bytes(b"not parquet")
    assert rows(second_day_df, "dateutc") == [(at(DAY),), (at(DAY + 20),)]


def test_min_and_max_dates_can_be_stored(spark, path):
    boundary_df = make_dataframe(
        spark, map(reading, ["0001-01-01 00:00:00", "9999-12-31 23:59:59"])
    )
    for _ in range(2):
        merge_readings(boundary_df, path)
    dates = rows(scan_readings(spark, path), "date_utc")
    assert (len(dates), dates[0], dates[-1]) == (6, (date.min,), (date.max,))


def test_interrupted_merge_loses_no_data(spark, path, dying_while_committing):
    dying_while_committing()
    with pytest.raises(ConnectionError):
        merge_readings(
            make_dataframe(
                spark, [reading(0, seq=6, tempf=40.0), reading(40, tempf=41.0)]
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert read_temperatures(spark, path) == [40.0, 40.0, 41.0, 40.0, 40.0]

    merge_readings(make_dataframe(spark, [reading(40, seq=2, tempf=42.0)]), path)
    assert spark.read.parquet(path).count() == 5
    assert read_temperatures(spark, path) == [40.0, 40.0, 42.0, 40.0, 40.0]


def test_merge_failing_during_evaluation_leaves_table_unchanged(spark, path):
    files_before = list_data_files(path)
    failing_col = F.raise_error("bad input").cast("double")
    failing_df = (
        make_dataframe(spark, [reading(0, seq=9)])
        .repartition(2)
        .withColumn("tempf", failing_col)
    )
    with pytest.raises(Exception, match="bad input"):
        merge_readings(failing_df, path)
    assert list_data_files(path) == files_before
    assert read_temperatures(spark, path) == [40.0] * 4


def test_correction_rewrites_only_affected_shard(spark, tmp_path):
    records = [reading(0, station=f"s{i}", tempf=40.0) for i in range(40)]
    write_readings(make_dataframe(spark, records), str(tmp_path), shards=4)
    files_before = list_data_files(tmp_path)
    merge_readings(
        make_dataframe(spark, [reading(0, seq=2, station="s7", tempf=41.0)]),
        str(tmp_path),
    )
    assert len({Path(name).parent for name in files_before}) == 4
    assert (
        len({Path(name).parent for name in files_before - list_data_files(tmp_path)})
        == 1
    )
    assert read_temperatures(spark, str(tmp_path)) == [40.0] * 39 + [41.0]


def test_added_field_is_preserved_by_writers_using_old_schema(spark, path):
    files_before = list_data_files(path)
    table = ReadingsTable(spark, path).with_fields({"pm25": DOUBLE})
    assert list_data_files(path) == files_before
    table.merge(make_dataframe(spark, [reading(40)]).withColumn("pm25", F.lit(7.5)))
    merge_readings(make_dataframe(spark, [reading(60)]), path)
    assert rows(scan_readings(spark, path), "pm25") == [(7.5,)] + [(None,)] * 5
    with pytest.raises(ValueError, match="already stored as double"):
        table.with_fields({"pm25": INT})


@pytest.mark.parametrize("name", ["TEMPF", "reason", "station_id", "pm2.5", "_slots"])
def test_invalid_or_reserved_field_name_is_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot be a report field"):
        ReadingsTable(spark, str(tmp_path)).with_fields({name: DOUBLE})


@pytest.fixture
def fragmented(spark, path):
    for second in (100, 200):
        ReadingsTable(spark, path).append(
            make_dataframe(spark, [reading(second, uv=second)])
        )
    return path


def test_compaction_preserves_data_and_is_idempotent(spark, fragmented):
    rows_before = rows(scan_readings(spark, fragmented))
    report_df = compaction.compact_readings(spark, fragmented)
    assert rows(report_df, "n_readings", "files_after") == [(2, 1), (4, 1)]
    assert rows(scan_readings(spark, fragmented)) == rows_before
    assert compaction.compact(ReadingsTable(spark, fragmented)) == []


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    readings_df = make_dataframe(
        spark, [reading(0, station=f"s{i}") for i in range(600)]
    )
    readings_df.repartition(30).write.parquet(str(tmp_path / "date_utc=2023-02-01"))
    total_bytes = sum(
        (tmp_path / name).stat().st_size for name in list_data_files(tmp_path)
    )
    report_df = compaction.compact_readings(
        spark, str(tmp_path), target_file_bytes=total_bytes // 3 + 1
    )
    assert rows(report_df, "n_readings", "files_before", "files_after") == [
        (600, 30, 3)
    ]


def test_interrupted_compaction_loses_no_data(
    spark, fragmented, dying_while_committing
):
    rows_before = rows(scan_readings(spark, fragmented))
    dying_while_committing()
    with pytest.raises(ConnectionError):
        compaction.compact_readings(spark, fragmented)
    assert rows(scan_readings(spark, fragmented)) == rows_before
    compaction.compact_readings(spark, fragmented)
    assert rows(spark.read.parquet(fragmented)) == rows_before


def test_compaction_aborts_if_staged_data_differs(spark, fragmented, monkeypatch):
    read_stage = DatePartitionedTable._read_stage
    swapped_columns = {"uv": F.col("batt_co2"), "batt_co2": F.col("uv")}
    monkeypatch.setattr(
        DatePartitionedTable,
        "_read_stage",
        lambda *args: read_stage(*args).withColumns(swapped_columns),
    )
    files_before = list_data_files(fragmented)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_readings(spark, fragmented)
    assert list_data_files(fragmented) == files_before


def test_compaction_aborts_if_repartitioning_drops_rows(spark, fragmented, monkeypatch):
    into_files = compaction._into_files
    monkeypatch.setattr(
        compaction, "_into_files", lambda *args: into_files(*args).filter("uv IS NULL")
    )
    files_before = list_data_files(fragmented)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_readings(spark, fragmented)
    assert list_data_files(fragmented) == files_before


def test_compaction_retains_staged_data_until_published_rows_match(
    spark, fragmented, monkeypatch
):
    rows_before = rows(scan_readings(spark, fragmented))
    original_write = DatePartitionedTable._write
    with monkeypatch.context() as patcher, pytest.raises(compaction.CompactionError):
        patcher.setattr(
            DatePartitionedTable,
            "_write",
            lambda table, df, mode: original_write(table, df.limit(3), mode),
        )
        compaction.compact_readings(spark, fragmented)
    assert rows(scan_readings(spark, fragmented)) == rows_before
    ReadingsTable(spark, fragmented).recover()
    assert rows(spark.read.parquet(fragmented)) == rows_before


def test_compaction_skips_active_partition_below_threshold(spark, tmp_path):
    table = ReadingsTable(spark, str(tmp_path))
    records = [
        reading(second, seq=second**3, tempf=second**0.5) for second in range(20_000)
    ]
    active_partitions = table.merge(make_dataframe(spark, records))
    compaction.compact(table)
    table.merge(make_dataframe(spark, [reading(-1)]))
    assert compaction.compact(table, busy=active_partitions) == []
    assert compaction.compact(table, among=[]) == []
    assert compaction.compact(table, among=active_partitions) == active_partitions


def test_materialize_overwrites_previous_result_and_registers_view(spark, tmp_path):
    materialize(spark.range(3), str(tmp_path))
    materialize(spark.range(2), str(tmp_path), view="latest_result")
    assert rows(spark.table("latest_result")) == [(0,), (1,)]


def test_write_to_folder_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    with pytest.raises(FileExistsError):
        materialize(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        merge_readings(make_dataframe(spark, [reading(0)]), str(tmp_path))
    assert [child.name for child in tmp_path.iterdir()] == ["thesis.txt"]


def test_overwrite_with_different_table_type_is_rejected(spark, tmp_path, path):
    external_path = str(tmp_path / "foreign")
    spark.range(3).write.parquet(external_path)
    with pytest.raises(FileExistsError):
        materialize(spark.range(1), external_path)
    with pytest.raises(FileExistsError):
        live_hourly_table(spark, path).overwrite(
            aggregate_observed_hours(scan_readings(spark, path))
        )
    assert (
        spark.read.parquet(external_path).count(),
        read_temperatures(spark, path),
    ) == (3, [40.0] * 4)


def test_reading_with_null_timestamp_is_rejected(spark, path):
    with pytest.raises(ValueError, match="without a time"):
        merge_readings(
            make_dataframe(spark, [reading(0), {"station_id": "a", "ingest_seq": 9}]),
            path,
        )


def test_scan_of_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_readings(spark, str(tmp_path / "mistyped"))


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert create_scratch_folder(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    names = ["_mark", "a, b", "c%20d", "é=1"]
    assert folder.names() == (folder / "absent").names() == []
    for name in names:
        (tmp_path / name).touch()
    assert folder.names() == names and (folder / "a, b").names() == ["a, b"]
