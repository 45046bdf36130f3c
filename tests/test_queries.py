"""Test each built-in query against its reference SQL on sample, edge-case and empty archives."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from raidmeter.plans import estimates
from raidmeter.plans.catalog import QUERIES
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# Spark session and data directory fixture names for each test setting.
QUERY_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd-tight": ("tight_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

QUERY_MODULES = sorted(
    {query.__module__ for query in QUERIES.values()} - {estimates.__name__}
)
SQL_STATEMENTS = {
    name.lower(): statement
    for module in QUERY_MODULES
    for name, statement in vars(import_module(f"{module}_sql")).items()
    if name.lower() in QUERIES
}
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_STATEMENTS]


def _run(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[list[str], list[tuple]]:
    result = QUERIES[name](spark, data_dir)
    return result.columns, collect_sorted_rows(result)


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since no single query saturates the CPU cores."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    futures = {}
    for item in selected_tests:
        setting = item.callspec.params["setting"]
        name = item.callspec.params["name"]
        spark, data_dir = map(request.getfixturevalue, QUERY_FIXTURES[setting])
        if (setting, name) not in futures:
            futures[setting, name] = pool.submit(_run, spark, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("setting", QUERY_FIXTURES)
def test_query_matches_reference_sql(request, results, setting, name):
    data_dir = request.getfixturevalue(QUERY_FIXTURES[setting][1])
    expected_columns, expected_rows = run_sql(data_dir, SQL_STATEMENTS[name])
    columns, rows = results[setting, name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or setting == "empty"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", ["empty"])
def test_query_is_documented_with_its_purpose_and_columns(
    request, results, setting, name
):
    columns, _ = results[setting, name].result()
    entry = f"| `{name}` | {QUERIES[name].__doc__} | {', '.join(columns)} |"
    assert entry in (request.config.rootpath / "docs" / "queries.md").read_text("utf-8")


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("setting", ["odd", "odd-tight", "empty"])
def test_estimate_returns_rows_iff_archive_is_non_empty(results, setting, name):
    _, rows = results[setting, name].result()
    assert bool(rows) == (setting != "empty")
