"""Test that task count scales with row count while task size stays bounded."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gustline.jobs import collect, hourly_table, station_report
from gustline.operators import ingest, labels, merge, quality, runs, segments
from gustline.schema import READINGS, REPORT_FIELDS, REQUESTS, STATIONS
from gustline.sources import compaction, dated_table, task_sizes
from gustline.sources.readings_table import ReadingsTable, write_readings
from gustline.sources.results import materialize
from gustline.streaming import live_tables
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.replay import replay
from tests.support import (
    DAY,
    list_data_files,
    get_physical_plan,
    rows,
    write_parquet_file,
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with two shuffle partitions and a target of 1,000 rows per task."""
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(compaction, "MAX_FILE_ROWS", 3000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_single_day_readings(spark, seq=1):
    """Build 12,000 readings for 2023-02-01: 600 stations with 20 readings a minute apart."""
    overrides = {
        "station_id": F.col("id") % 600,
        "ingest_seq": F.lit(seq),
        "dateutc": F.timestamp_seconds(1_675_209_600 + 60 * F.floor(F.col("id") / 600)),
    }
    columns = (
        overrides.get(f.name, F.lit(30)).cast(f.dataType).alias(f.name)
        for f in READINGS
    )
    return spark.range(12_000).select(*columns)


def max_rows_per_task(df) -> int:
    pandas_df = df.withColumn("task", F.spark_partition_id()).toPandas()
    return pandas_df["task"].value_counts().max()


def count_rows_per_file(directory) -> list[int]:
    return [
        pq.read_metadata(directory / name).num_rows
        for name in list_data_files(directory)
    ]


def make_table_with_files(session, table_dir, n_files) -> ReadingsTable:
    make_single_day_readings(session).repartition(n_files).write.parquet(
        str(table_dir / "date_utc=2023-02-01")
    )
    return ReadingsTable(session, str(table_dir))


def test_compaction_splits_partition_by_row_count_despite_small_byte_size(
    session, tmp_path
):
    table = make_table_with_files(session, tmp_path, 10)
    assert compaction.compact(table)
    assert (
        len(list_data_files(tmp_path)) == 4
        and max(count_rows_per_file(tmp_path)) < 3300
    )
    assert rows(table.read()) == rows(make_single_day_readings(session))
    assert compaction.compact(table) == []


def test_shuffle_partitions_scale_with_stream_backlog(session, tmp_path):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed = FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    sizes = []
    make_single_day_readings(session).write.parquet(feed.landing)
    feed.for_each_batch(
        session,
        READINGS,
        lambda batch_df, _: sizes.append(max_rows_per_task(batch_df.distinct())),
    ).awaitTermination()
    assert len(sizes) == 1 and sizes[0] < 1500


def test_config_is_restored_only_after_last_overlapping_context_exits(session):
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    original_conf = session.conf.getAll
    first, second = (task_sizes.bounded_tasks(session, n_rows=n) for n in (3000, 9000))
    first.__enter__()
    with pytest.raises(ConnectionError), second:
        first.__exit__(None, None, None)
        assert session.conf.get("spark.sql.shuffle.partitions") == "9"
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "65536"
        raise ConnectionError
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("n_files, is_due", [(10, False), (40, True)])
def test_large_active_partition_is_compacted_only_when_files_are_small(
    session, tmp_path, n_files, is_due
):
    table = make_table_with_files(session, tmp_path, n_files)
    partitions = table.partitions_of(table.read())
    assert compaction.compact(table, busy=partitions) == (partitions if is_due else [])
    assert len(list_data_files(tmp_path)) == (4 if is_due else n_files)


def test_run_labeling_bounds_rows_per_task(session):
    assert (
        max_rows_per_task(labels.run_labels(make_single_day_readings(session))) < 2000
    )


def test_span_merging_bounds_rows_per_task(session):
    segments_df = segments.build_segment_rule(60).pieces(
        segments.reporting_spans(make_single_day_readings(session), 60)
    )
    assert segments_df.count() == 12_000 and max_rows_per_task(segments_df) < 2000


def test_label_join_bounds_rows_per_task(session):
    labels_df = make_single_day_readings(session).select(
        "station_id", "dateutc", F.col("uv").alias("ordinal")
    )
    labeled_df = labels.attach_run_labels(make_single_day_readings(session), labels_df)
    assert labeled_df.count() == 12_000 and max_rows_per_task(labeled_df) < 1500


def test_run_detection_bounds_rows_per_task(session):
    assert max_rows_per_task(runs.run_spans(make_single_day_readings(session))) < 2000


def test_initial_load_bounds_rows_per_sort_task(session, tmp_path):
    write_readings(make_single_day_readings(session), str(tmp_path))
    assert (
        sum(count_rows_per_file(tmp_path)) == 12_000
        and max(count_rows_per_file(tmp_path)) < 2000
    )


def count_shuffled_rows(plan) -> int:
    """Count the rows written by all shuffles in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_rows = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_rows + (metric.get().value() if metric.isDefined() else 0)


def test_large_merge_does_not_shuffle_unchanged_rows(session, tmp_path, monkeypatch):
    original_stage = dated_table.DatePartitionedTable._stage
    shuffle_counts = []

    def spy_stage(table, df):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_stage(table, df)

    monkeypatch.setattr(dated_table, "_MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(dated_table.DatePartitionedTable, "_stage", spy_stage)
    is_corrected = F.col("station_id").endswith("77")
    corrections_df = make_single_day_readings(session, seq=2).filter(is_corrected)
    table = write_readings(make_single_day_readings(session), str(tmp_path))
    table.merge(corrections_df)
    assert rows(table.read()) == rows(
        make_single_day_readings(session).filter(~is_corrected).union(corrections_df)
    )
    assert 0 < sum(shuffle_counts) < 1200


@pytest.mark.parametrize("operator", [quality.stuck_sensors, quality.firmware_history])
def test_unchanged_value_detection_scales_partitions_with_row_count(session, operator):
    plan = get_physical_plan(operator(make_single_day_readings(session)))
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan)
    assert shuffles == [("12", "REPARTITION_BY_NUM"), ("2", "ENSURE_REQUIREMENTS")]


def test_hourly_aggregation_scales_partitions_with_row_count(
    session, tmp_path, monkeypatch
):
    original_settle = hourly_table.settle
    task_counts = []

    def spy_settle(df):
        materialized_df = original_settle(df)
        task_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(hourly_table, "settle", spy_settle)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = write_readings(
        make_single_day_readings(session), str(tmp_path / "readings")
    )
    hourly_df = hourly_table.build_hourly_table(
        session, table.folder.path, str(tmp_path / "hourly")
    )
    assert (task_counts[0], hourly_df.count()) == (12, 1200)


def test_requests_are_shuffled_before_exploding_into_fields(session):
    # Each of 600 stations sends the same synthetic request twice.
    requests_df = session.range(1200).select(
        (F.col("id") % 600).cast("string").alias("station_id"),
        (F.col("id") % 3).alias("ingest_seq"),
        F.lit("/data/a=1&b=2&c=3&d=&a=5").alias("request"),
    )
    parsed_df = ingest.parse_reports(requests_df)
    pairs = sorted((row.field, row.value) for row in parsed_df.collect())
    assert pairs == sorted([("a", "5"), ("b", "2"), ("c", "3"), ("d", "")] * 600)
    assert count_shuffled_rows(parsed_df._jdf.queryExecution().executedPlan()) == 1200
    assert max_rows_per_task(parsed_df) < 400


def make_multi_day_readings(spark, n_days):
    """Spread the stations of :func:`make_single_day_readings` evenly over ``n_days`` dates."""
    offset_s = F.col("station_id").cast("long") % n_days * DAY
    return make_single_day_readings(spark).withColumn(
        "dateutc", F.timestamp_seconds(F.unix_seconds("dateutc") + offset_s)
    )


def test_compacting_many_medium_partitions_bounds_rows_per_task(
    session, tmp_path, monkeypatch
):
    original_into_files = compaction._into_files
    sizes = []

    def spy_into_files(df, *args):
        sizes.append(max_rows_per_task(original_into_files(table.scan(), *args)))
        return original_into_files(df, *args)

    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(compaction, "_into_files", spy_into_files)
    table = ReadingsTable(session, str(tmp_path / "readings"))
    readings_df = make_multi_day_readings(session, 30)
    partitioned_df = readings_df.withColumns(table.layout.columns).repartition(2)
    partitioned_df.write.parquet(table.folder.path, partitionBy="date_utc")
    assert (
        len(compaction.compact(table)) == len(list_data_files(table.folder.path)) == 30
    )
    assert sizes == [400]
    assert rows(table.read()) == rows(readings_df)


def count_sorted_rows(plan, is_sort_input=False) -> int:
    """Count the input rows of all sorts in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_sorted_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_sorted_rows(plan.plan(), is_sort_input)
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    node_rows = metric.get().value() if is_sort_input and metric.isDefined() else 0
    is_sort_input = plan.nodeName() == "Sort" or (
        is_sort_input and not metric.isDefined()
    )
    return node_rows + sum(
        count_sorted_rows(children.apply(n), is_sort_input)
        for n in range(children.size())
    )


def test_station_status_does_not_sort_full_history(session):
    status_df = merge.compute_station_status(
        make_single_day_readings(session, seq=7 - F.floor(F.col("id") / 600))
    )
    actual = [(row.n_readings, row.ingest_seq) for row in status_df.collect()]
    assert actual == [(20, 7)] * 600
    assert count_sorted_rows(status_df._jdf.queryExecution().executedPlan()) < 3000


@pytest.fixture
def export(session, tmp_path, monkeypatch):
    """Write 12 task-sized files that the session would scan in a single task by default."""
    monkeypatch.setitem(
        task_sizes._MOST_BYTES, "spark.sql.files.maxPartitionBytes", 2**17
    )
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    make_single_day_readings(session).repartition(12).write.parquet(
        str(tmp_path / "export")
    )
    return str(tmp_path / "export")


def test_materialize_scans_input_in_small_tasks(session, export, tmp_path):
    task_ids_df = session.read.parquet(export).select(
        F.spark_partition_id().alias("task")
    )
    assert materialize(task_ids_df, str(tmp_path / "result")).distinct().count() == 12


def test_station_report_scans_readings_in_small_tasks(
    session, export, tmp_path, monkeypatch
):
    original_day_openings = station_report.day_openings
    sizes = []

    def spy_day_openings(readings_df, gap_s):
        sizes.append(max_rows_per_task(readings_df.select("station_id")))
        return original_day_openings(readings_df, gap_s)

    monkeypatch.setattr(station_report, "day_openings", spy_day_openings)
    report_df = station_report.station_report(session, export, str(tmp_path / "report"))
    assert rows(report_df.filter("section = 'count'"), "value") == [(20.0,)] * 600
    assert len(sizes) == 1 and sizes[0] < 1500


def test_medium_partition_without_small_files_is_compacted_only_when_inactive(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FILE_ROWS", 12_000)
    table = make_table_with_files(session, tmp_path, 3)
    partitions = table.partitions_of(table.read())
    assert compaction.compact(table, busy=partitions) == []
    assert compaction.compact(table) == partitions and count_rows_per_file(
        tmp_path
    ) == [12_000]


@pytest.mark.parametrize("shards", [1, 2])
def test_large_load_does_not_split_partitions_that_fit_one_task(
    session, tmp_path, shards
):
    table = write_readings(make_multi_day_readings(session, 15), str(tmp_path), shards)
    assert len(list_data_files(tmp_path)) == 15 * shards
    assert rows(table.read()) == rows(make_multi_day_readings(session, 15))


def test_request_log_is_parsed_and_cached_in_small_tasks(session, export, tmp_path):
    # Replace each reading with a synthetic request.
    request = F.lit("/data/dateutc=2023-02-01+10:00:00&tempf=40").alias("request")
    received_at = F.col("dateutc").alias("received_at")
    log_df = session.read.parquet(export).select(
        "station_id", "ingest_seq", received_at, request
    )
    log_df.repartition(12).write.parquet(str(tmp_path / "log"))
    validated_df = ingest.validate_requests(
        session.read.parquet(str(tmp_path / "log")), REPORT_FIELDS
    )
    quarantine = collect.get_quarantine_table(
        session, str(tmp_path / "refused"), REQUESTS
    )
    sizes = []

    def record_task_size(readings_df):
        sizes.append(max_rows_per_task(readings_df))

    collect.store_or_quarantine(
        validated_df, "request", REPORT_FIELDS, record_task_size, quarantine
    )
    assert len(sizes) == 1 and sizes[0] < 1500


def test_merge_skips_key_lookup_for_new_partitions(session, tmp_path, monkeypatch):
    original_likely_in = dated_table.likely_in
    lookup_counts = []

    def spy_likely_in(existing_df, lookup_df, *args):
        lookup_counts.append(lookup_df.count())
        return original_likely_in(existing_df, lookup_df, *args)

    monkeypatch.setattr(dated_table, "likely_in", spy_likely_in)
    batch_df = make_multi_day_readings(session, 4).withColumn("ingest_seq", F.lit(2))
    first_day_df = make_multi_day_readings(session, 4).filter(
        F.col("station_id").cast("long") % 4 == 0
    )
    table = write_readings(first_day_df, str(tmp_path))
    table.merge(batch_df)
    assert rows(table.read()) == rows(batch_df)
    assert lookup_counts == [3000]


def test_compaction_scans_files_in_small_tasks(session, export, tmp_path, monkeypatch):
    table = make_table_with_files(session, tmp_path / "readings", 12)
    sizes = []
    original_rewrite = table.rewrite

    def spy_rewrite(*args):
        sizes.append(max_rows_per_task(table.read()))
        original_rewrite(*args)

    monkeypatch.setattr(table, "rewrite", spy_rewrite)
    assert compaction.compact(table)
    assert rows(table.read()) == rows(session.read.parquet(export))
    assert len(sizes) == 1 and sizes[0] < 1500


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


def test_large_landing_file_is_sorted_by_multiple_tasks(
    session, feed, tmp_path, monkeypatch
):
    original_last_versions = dated_table.last_versions
    sizes = []

    def spy_last_versions(df, *args):
        sizes.append(max_rows_per_task(df))
        return original_last_versions(df, *args)

    monkeypatch.setattr(dated_table, "last_versions", spy_last_versions)
    make_single_day_readings(session).coalesce(1).write.parquet(feed.landing)
    table_path = str(tmp_path / "readings")
    output_path = str(tmp_path / "hourly")
    live_tables.stream_hourly_rollup(
        session, feed, table_path, output_path
    ).awaitTermination()
    assert rows(ReadingsTable(session, table_path).read()) == rows(
        make_single_day_readings(session)
    )
    assert max(sizes) < 1500


def test_replay_writes_landing_files_that_each_fit_one_task(session, tmp_path):
    def start_query(feed):
        return feed.for_each_batch(session, READINGS, lambda *_: None)

    replay(
        make_single_day_readings(session).coalesce(1),
        str(tmp_path),
        start_query,
        order="dateutc",
    )
    sizes = count_rows_per_file(tmp_path / "landing")
    assert sum(sizes) == 12_000 and max(sizes) <= 1000


@pytest.fixture
def refreshed(monkeypatch):
    """Record the maximum rows per task for each upsert into an hourly or daily table."""
    original_upsert = dated_table.DatePartitionedTable.upsert
    sizes = []

    def spy_upsert(table, updates_df, *args, **kwargs):
        if not isinstance(table, ReadingsTable):
            sizes.append(max_rows_per_task(updates_df))
        return original_upsert(table, updates_df, *args, **kwargs)

    monkeypatch.setattr(dated_table.DatePartitionedTable, "upsert", spy_upsert)
    return sizes


def test_hourly_backfill_bounds_rows_per_task(session, feed, tmp_path, refreshed):
    table_path = str(tmp_path / "readings")
    output_path = str(tmp_path / "hourly")
    write_readings(make_single_day_readings(session), table_path)
    make_single_day_readings(session).limit(1).write.parquet(feed.landing)
    live_tables.stream_hourly_rollup(
        session, feed, table_path, output_path
    ).awaitTermination()
    hourly_df = live_tables.live_hourly_table(session, output_path).read()
    assert rows(hourly_df, "n_readings") == [(20,)] * 600
    assert len(refreshed) == 1 and refreshed[0] < 100


def test_daily_refresh_for_small_batch_bounds_rows_per_task(
    session, feed, tmp_path, refreshed
):
    table_path = str(tmp_path / "readings")
    output_path = str(tmp_path / "daily")
    stations_path = write_parquet_file(
        tmp_path / "stations", [{"station_id": "0"}], STATIONS
    )
    corrections_df = (
        make_single_day_readings(session, seq=2)
        .limit(600)
        .withColumn("dailyrainin", F.lit(31.0))
    )
    for batch_df in (make_single_day_readings(session), corrections_df):
        batch_df.write.mode("append").parquet(feed.landing)
        live_tables.stream_daily_rainfall(
            session, feed, table_path, output_path, stations_path
        ).awaitTermination()
    daily_df = live_tables.live_daily_table(session, output_path).read()
    assert rows(daily_df, "n_readings", "rain_in") == [(20, 31.0)] * 600
    assert len(refreshed) == 2 and max(refreshed) < 100
