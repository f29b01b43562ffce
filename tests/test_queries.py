"""Tests that every named query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gustline.plans import collection_sql
from gustline.plans.catalog import QUERIES
from gustline.sources.inputs import SCHEMAS
from tests.support import assert_tables_equal, run_sql, write_parquet_file

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Unrounded sums and quotients, whose floating-point error depends on summation order.
INEXACT_COLUMNS = {
    "daily_summary": ["avg_temp_f", "avg_wind_mph"],
    "monthly_summary": ["rain_in", "avg_low_f", "avg_high_f"],
    "regional_rainfall": ["median_rain_in"],
    "rainfall_map": ["rain_in"],
    "wind_rose": ["avg_wind_mph"],
    "nearest_neighbours": ["distance_km"],
    "indoor_response": ["slope", "intercept", "r2"],
}


@pytest.fixture(scope="module")
def empty_fleet(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-fleet")
    for name, schema in SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


def prefetch_query_results(request, spark, data_dir):
    """Run the selected queries concurrently, since single-threaded planning dominates each one."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = dict.fromkeys(
        item.callspec.params["name"] for item in dependent_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_odd_fleet(request, spark, odd_fleet):
    yield from prefetch_query_results(request, spark, odd_fleet)


@pytest.fixture(scope="module")
def on_empty_fleet(request, spark, empty_fleet):
    yield from prefetch_query_results(request, spark, empty_fleet)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(name, on_odd_fleet, odd_fleet):
    expected = run_sql(odd_fleet, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_tables_equal(
        on_odd_fleet[name].result(), expected, INEXACT_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", ["compact_readings"])
def test_compaction_preserves_counts_and_writes_one_file_per_date(
    name, on_odd_fleet, odd_fleet
):
    report = on_odd_fleet[name].result()
    expected = run_sql(odd_fleet, collection_sql.READINGS_PER_DATE)
    assert_tables_equal(report.select(expected.column_names), expected)
    assert max(report["files_before"].to_pylist()) >= 3
    assert set(report["files_after"].to_pylist()) == {1}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(name, on_empty_fleet):
    assert on_empty_fleet[name].result().num_rows == 0
