"""Scalability tests for scans, shuffles and data skew in the physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gustline.operators import (
    cross_checks,
    labels,
    merge,
    runs,
    segments,
    signals,
    storms,
)
from gustline.operators.neighbours import find_neighbour_candidates
from gustline.plans.catalog import QUERIES
from gustline.schema import READINGS
from gustline.sources.readings_table import scan_readings, write_readings
from tests.support import list_data_files, make_dataframe, get_physical_plan, reading

# Query name -> (number of scans of the readings table, measurement columns read).
EXPECTED_SCANS = {
    "reading_count": (1, set()),
    "segments": (1, set()),
    "longest_wind_runs": (1, {"windspeedmph"}),
    "fleet_longest_runs": (1, {"windspeedmph", "hourlyrainin"}),
    "warm_streaks": (1, {"tempf", "windspeedmph", "windgustmph"}),
    "day_streaks": (1, {"tempf", "windspeedmph", "dailyrainin"}),
    "regional_rainfall": (1, {"dailyrainin"}),
    "pressure_tendency": (1, {"baromrelin"}),
    "rolling_rain_peaks": (1, {"totalrainin"}),
    "stuck_sensors": (1, {"tempf"}),
    "station_uptime": (1, set()),
    "rainiest_days": (1, {"dailyrainin"}),
    "hourly_rollup": (1, {"tempf", "windspeedmph", "windgustmph", "dailyrainin"}),
    "reading_gaps": (2, set()),
    "rain_increments": (2, {"dailyrainin"}),
}


@pytest.fixture
def plan(spark, samples):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(samples / "sf0.001"))
    )


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_query_prunes_columns_and_avoids_expensive_operators(plan, name):
    plan_text = plan(name)
    scans = re.findall(
        r"readings\.parquet\]\n(?:PushedFilters: .*\n)?ReadSchema: (.*)", plan_text
    )
    read_columns = set(re.findall(r"(\w+):", "".join(scans))) - {
        "station_id",
        "dateutc",
    }
    assert (len(scans), read_columns) == EXPECTED_SCANS[name]
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan_text)


def test_analysis_period_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dateutc", plan("warm_streaks")
    )


def test_wind_and_rain_runs_share_one_shuffle_of_readings(spark):
    plan_text = get_physical_plan(runs.find_runs(single_station_readings(spark)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2
    assert "Join" not in plan_text


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("longest_wind_runs"))


def test_station_filter_is_pushed_down_and_prunes_shards(spark, tmp_path):
    write_readings(make_dataframe(spark, [reading(0)]), str(tmp_path), shards=4)
    plan_text = get_physical_plan(scan_readings(spark, str(tmp_path), station="a"))
    assert re.search(r"PushedFilters: .*EqualTo\(station_id,a\)", plan_text)
    assert re.search(r"PartitionFilters: .*\(shard#\d+ = \d\)", plan_text)


def test_record_readings_does_not_shuffle(plan):
    assert not re.search(r"^\(\d+\) Exchange", plan("record_readings"), re.MULTILINE)


def test_hourly_extremes_fills_missing_hours_once(plan):
    assert plan("hourly_extremes").count("REPARTITION_BY_NUM") == 1


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and checkpoint."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
    )
    write = with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    return plans


@pytest.mark.parametrize(
    "name, table, n_scans",
    [
        ("feed_health", "requests", 1),
        ("hourly_report", "readings", 1),
        ("station_report", "readings", 4),
        ("correction_audit", "readings", 1),
    ],
)
def test_job_avoids_redundant_input_scans(spark, samples, steps, name, table, n_scans):
    QUERIES[name](spark, str(samples / "sf0.001")).checkpoint()
    assert "".join(steps).count(f"/{table}.parquet") == n_scans


def single_station_readings(spark):
    """Return 200,000 readings for one station, with widely spaced ingest_seq values."""
    overrides = {
        "station_id": F.when(F.col("id") >= 0, "a"),
        "ingest_seq": F.col("id") * 10**10,
        "dateutc": F.timestamp_seconds(1_700_000_000 + 20 * F.col("id")),
    }
    columns = (
        overrides.get(f.name, F.lit(30)).cast(f.dataType).alias(f.name)
        for f in READINGS
    )
    return spark.range(200_000).select(*columns)


@pytest.fixture
def sixteen_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def count_rows_per_task(df) -> list[int]:
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return [row_count for _, row_count, _ in counts_df.collect()]


def assert_tasks_balanced(row_counts):
    assert len(row_counts) > 12 and max(row_counts) < sum(row_counts) / 5


@pytest.mark.parametrize(
    "operator",
    [
        segments.reading_gaps,
        labels.run_labels,
        merge.carry_forward,
        signals.pressure_tendency,
    ],
)
def test_single_station_is_balanced_across_tasks(sixteen_tasks, operator):
    row_counts = count_rows_per_task(operator(single_station_readings(sixteen_tasks)))
    assert sum(row_counts) == 200_000
    assert_tasks_balanced(row_counts)


@pytest.mark.parametrize("n_stored", [0, 1])
def test_single_station_date_partition_is_written_in_parallel(
    sixteen_tasks, tmp_path, n_stored
):
    same_day_timestamp = F.timestamp_seconds(F.col("ingest_seq") / 10**10)
    readings_df = single_station_readings(sixteen_tasks).filter("ingest_seq < 8e14")
    backlog_df = readings_df.withColumn("dateutc", same_day_timestamp)
    sixteen_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    write_readings(backlog_df.limit(n_stored), str(tmp_path))
    table = write_readings(backlog_df, str(tmp_path))
    assert table.read().count() == 80_000 and len(list_data_files(tmp_path)) > 8


def make_fleet(spark, n_stations):
    return spark.range(n_stations).withColumn("station_id", F.col("id").cast("string"))


def make_star_graph(spark, n_stations):
    leaves_df = make_fleet(spark, n_stations).filter("id > 0")
    return leaves_df.select("station_id", F.lit("0").alias("neighbour_id"))


def test_hub_station_is_balanced_across_tasks_and_outlier_timestamps_add_no_rows(
    sixteen_tasks,
):
    hours = F.explode(
        F.array(F.timestamp_seconds(F.lit(0)), F.lit("2050-01-01").cast("timestamp"))
    )
    hourly_df = make_fleet(sixteen_tasks, 4000).select(
        "station_id", hours.alias("hour"), "id"
    )
    temperatures_df = hourly_df.filter("id > 0 OR year(hour) < 2000").withColumnRenamed(
        "id", "temp_f"
    )
    row_counts = count_rows_per_task(
        cross_checks.collect_neighbour_hours(
            temperatures_df, make_star_graph(sixteen_tasks, 4000)
        )
    )
    assert sum(row_counts) == 3999
    assert_tasks_balanced(row_counts)


def test_large_rain_system_is_balanced_across_tasks(sixteen_tasks):
    times = {"started_utc": F.col("id") % 2, "ended_utc": F.lit(900)}
    rain_df = make_fleet(sixteen_tasks, 4000).withColumns(
        {name: F.timestamp_seconds(seconds) for name, seconds in times.items()}
    )
    systems_df = storms.rain_systems(rain_df, make_star_graph(sixteen_tasks, 4000))
    row_counts = count_rows_per_task(systems_df.filter("n_runs = 4000"))
    assert sum(row_counts) == 4000
    assert_tasks_balanced(row_counts)


def test_candidates_for_isolated_station_near_dense_cluster_are_balanced(sixteen_tasks):
    is_isolated = F.col("id") == 0
    stations_df = make_fleet(sixteen_tasks, 3000).withColumns(
        {
            "latitude": F.when(is_isolated, 45.1).otherwise(
                45 + F.col("id") % 50 / 10**5
            ),
            "longitude": F.floor(F.col("id") / 50) / 10**5,
        }
    )
    candidates_df = find_neighbour_candidates(stations_df).withColumn(
        "task", F.spark_partition_id()
    )
    assert_tasks_balanced(
        [
            n
            for _, n in candidates_df.filter("latitude = 45.1")
            .groupBy("task")
            .count()
            .collect()
        ]
    )
