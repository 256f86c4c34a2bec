"""Tests that every query with a reference SQL file returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module, resources

import pytest

from orderloom.expected import read_expected_sql
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, session_settings

PACKAGE_BY_QUERY = {
    file.name.removesuffix(".sql"): package
    for package in ("reports", "quality", "models", "plans", "streaming")
    for file in sorted((resources.files(f"orderloom.{package}") / "sql").iterdir())
}

# Queries that use a different execution plan for large or skewed data.
SIZE_AWARE_QUERIES = [
    "amount_percentiles",
    "append_new_orders",
    "customer_running_spend",
    "duplicate_order_audit",
    "frequent_product_sets",
    "incremental_sales_by_country",
    "merge_batch_audit",
    "merge_version_diff",
    "order_version_history",
    "price_outliers",
    "product_return_rates",
    "product_revenue_pareto",
    "quality_gated_refresh",
    "return_matching",
    "rollback_last_load",
    "stream_drop_resends",
    "stream_merge_changes",
]


def check(spark, name, data_dir):
    package = PACKAGE_BY_QUERY[name]
    query = getattr(import_module(f"orderloom.{package}.queries"), name)
    assert_matches_sql(
        query(spark, data_dir), read_expected_sql(package, name), data_dir
    )


def check_queries_in_parallel(spark, query_names, data_dir):
    """Run the checks in threads, since one small query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


def selected_query_names(request, fixture_name):
    """Return the query names of the selected tests that use the given fixture."""
    tests = (
        test for test in request.session.items if fixture_name in test.fixturenames
    )
    return sorted({test.callspec.params["name"] for test in tests})


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return check_queries_in_parallel(
        spark, selected_query_names(request, "checks"), data_dir
    )


@pytest.fixture(scope="module")
def checks_as_if_large(spark, request, awkward_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        return check_queries_in_parallel(
            spark, selected_query_names(request, "checks_as_if_large"), awkward_dir
        )


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_query_matches_expected_sql(checks, name):
    checks[name].result()
