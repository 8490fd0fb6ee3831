"""Tests comparing every exact, deterministic query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from carestrata.cli import get_query_registry
from carestrata.operators import ordered
from carestrata.queries import runs, runs_sql
from tests.helpers import assert_matches_sql, assert_same_table, rows, run_sql

QUERIES = get_query_registry()


def statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir) -> dict:
    """Run the selected queries concurrently, since planning dominates their runtime."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if data_dir == odd_dir:
            patch.setattr(ordered, "MIN_SLICE_ROWS", 5)
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_matches_sql(results, data_dir, name):
    assert_same_table(results[name].result(), run_sql(statement(name), data_dir))


def test_ingestion_logs_each_page_and_failed_fetch(spark, data_dir):
    audit_rows = runs.raw_ingestion(spark, data_dir)
    assert_matches_sql(
        audit_rows.drop("save_timestamp"), runs_sql.APPENDED_AUDIT_ROWS, data_dir
    )
    for status, saved_at in rows(audit_rows, "status", "save_timestamp"):
        assert saved_at.endswith("Z") if status == "SUCCESS" else saved_at is None


def test_only_time_dependent_approximate_and_ml_queries_lack_reference_sql():
    assert {name for name in QUERIES if not statement(name)} == {
        "raw_ingestion",
        "approx_column_profile",
        "approx_distinct_patients",
        "approx_ingestion_lag",
        "approx_observation_quantiles",
        "patient_segments",
        "probabilistic_patient_linkage",
        "readmission_risk",
    }
