"""Run every query and compare its output with DuckDB wherever reference SQL exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_same_table, run_duckdb
from tests.messy_tables import write_tables
from wagecurve.queries.catalog import all_queries

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd", "messy", "empty"])
def folder(request, messy_folder, tmp_path_factory):
    """Return the path to a sample, synthetic multi-file or empty dataset."""
    if request.param == "empty":
        return write_tables({}, tmp_path_factory.mktemp("empty"))
    if request.param == "messy":
        return messy_folder
    sample_dir = Path(request.getfixturevalue("data_root"), request.param)
    return (
        str(sample_dir)
        if sample_dir.is_dir()
        else pytest.skip(f"There is no {sample_dir}")
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since small inputs leave most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query=QUERIES[name]: query(spark, folder).toArrow())
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(results, folder, name):
    actual = results[name].result()
    if get_reference_sql(name):
        assert_same_table(actual, run_duckdb(folder, get_reference_sql(name)))
