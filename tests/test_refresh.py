from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from orderloom.operators.enrich import DERIVED_COLUMNS, enrich_sales
from orderloom.plans import queries
from orderloom.plans.gate import QualityError, run_gated_refresh
from orderloom.plans.refresh import run_refresh
from orderloom.quality import profile
from orderloom.quality.reconcile import VerificationError
from orderloom.reports import sales
from orderloom.schemas import SchemaError
from orderloom.sources import catalog
from orderloom.sources.catalog import register_parquet
from orderloom.sources.folders import Folder
from orderloom.sources.inputs import input_path, raw_orders, raw_orders_wide
from orderloom.sources.names import TableName
from orderloom.sources.tables import VersionedTable
from tests.helpers import assert_same_rows, with_failing_column, orders, values


@pytest.fixture
def refresh(spark, schema, awkward_dir):
    for name in ("raw_orders", "raw_orders_wide"):
        register_parquet(spark, f"{schema}.{name}", input_path(awkward_dir, name))

    def run(source="raw_orders", **options):
        names = {
            "catalog": "spark_catalog",
            "schema": schema,
            "source": source,
            "target": "target",
        }
        return run_refresh(spark, **names, **options)

    return run


def test_refresh_reports_match_standalone_reports(spark, awkward_dir, refresh):
    source_df = raw_orders(spark, awkward_dir)
    reports = refresh().reports
    profile_fns = [
        profile.row_count_date_range,
        profile.category_counts,
        profile.null_profile,
    ]
    sales_fns = [sales.amount_stats, sales.order_size_distribution]
    sales_fns += [sales.sales_by_country, sales.sales_by_category]
    for report_fn in profile_fns + sales_fns:
        expected = report_fn(
            source_df if report_fn in profile_fns else enrich_sales(source_df)
        )
        actual = reports[report_fn.__name__]
        assert (actual.dtypes, values(actual)) == (expected.dtypes, values(expected))
    counts = {
        "source_preview": 5,
        "order_details": 10,
        "target": 1,
        "schemas": 23,
        "history": 1,
    }
    assert {name: reports[name].count() for name in counts} == counts


def test_rerun_changes_only_processed_at(refresh):
    first_df = refresh(at=datetime(2020, 1, 1, tzinfo=UTC)).target
    rerun = refresh(partition_by=["year"])
    assert_same_rows(first_df.drop("processed_at"), rerun.target.drop("processed_at"))
    (timestamp_row,) = rerun.target.select("processed_at").distinct().collect()
    assert timestamp_row.processed_at.astimezone(UTC) == rerun.started_at
    assert (
        rerun.source_rows == rerun.rows_written == rerun.target_rows == first_df.count()
    )
    assert values(rerun.reports["history"], "version") == [(1,), (0,)]


def test_refresh_overwrites_schema_and_preserves_nested_columns(
    spark, awkward_dir, refresh
):
    refresh()
    result = refresh("raw_orders_wide")
    wide_df = raw_orders_wide(spark, awkward_dir)
    target_df = result.target
    assert "customer_id" not in target_df.columns
    expected = wide_df.drop("processed_at")
    assert_same_rows(target_df.select(expected.columns), expected)
    assert values(result.reports["null_profile"]) == values(
        profile.null_profile(wide_df)
    )


def test_table_can_be_refreshed_from_itself(refresh):
    before_df = refresh().target.drop("processed_at")
    assert_same_rows(refresh("target").target.drop("processed_at"), before_df)


@pytest.fixture
def catalog_only(refresh, monkeypatch):
    """Simulate a serverless session with no filesystem or SparkContext access."""

    def deny_access(*_args):
        raise AssertionError("no access to files")

    monkeypatch.setattr(Folder, "__init__", deny_access)
    monkeypatch.setattr("orderloom.sources.scratch._shared_root", deny_access)


@pytest.mark.parametrize("external", [False, True])
def test_unversioned_table_is_overwritten_safely(
    spark, schema, refresh, catalog_only, external
):
    table_name = f"{schema}.target"
    original_df = orders(spark, {}).drop("country")
    options = (
        {"path": TableName.resolve(spark, table_name).location(spark)}
        if external
        else {}
    )
    original_df.write.saveAsTable(table_name, **options)
    with pytest.raises(Exception, match="disk on fire"):
        catalog.overwrite_table(with_failing_column(original_df), table_name)
    assert_same_rows(spark.table(table_name), original_df)
    for _ in range(2):
        result = refresh()
        target_df = spark.table(table_name)
        assert (len(target_df.columns), target_df.count()) == (15, result.source_rows)
    newer, older = result.reports["history"].collect()
    assert (newer.version, older.version, newer.table_rows) == (
        1,
        0,
        result.source_rows,
    )
    assert_same_rows(spark.table(older.old_rows_in), original_df)


def test_transactional_format_requires_only_catalog_access(
    refresh, catalog_only, monkeypatch
):
    # Delta Lake may be unavailable in tests, so use ORC and stub the table history it lacks.
    monkeypatch.setattr(catalog, "DELTA", "orc")
    monkeypatch.setattr(
        "orderloom.plans.refresh.table_history", lambda spark, *_: spark.range(1)
    )
    result = refresh(table_format="orc")
    assert result.target_rows == result.source_rows > 0
    assert all(report.collect() for report in result.reports.values())


def test_string_prices_are_rejected_before_write(spark, schema, table, refresh):
    orders(spark, {}).withColumn("price", F.lit("9.99")).write.saveAsTable(
        f"{schema}.textual"
    )
    with pytest.raises(SchemaError):
        refresh("textual")
    assert table().latest is None


def test_write_with_missing_rows_is_not_published(refresh, table, monkeypatch):
    published_count = refresh().target_rows
    stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable, "stage", lambda self, df, **_: stage(self, df.limit(3))
    )
    with pytest.raises(VerificationError):
        refresh()
    assert table().read().count() == published_count


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_run_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (summary,) = queries.refresh_run_summary(spark, data_dir).collect()
    assert summary.source_table.split(".")[::2] == ["spark_catalog", "raw_orders"]
    num_rows = spark.table(summary.target_table).count()
    assert num_rows == raw_orders(spark, data_dir).count()
    assert summary[2:8] == (
        num_rows,
        num_rows,
        num_rows,
        8,
        15,
        ",".join(DERIVED_COLUMNS),
    )
    assert summary.started_at <= summary.finished_at


def test_target_is_unchanged_when_invalid_orders_exceed_threshold(spark, table):
    run_gated_refresh(orders(spark, {"order_id": 1}), table(), table("quarantine"))
    dirty_df = orders(
        spark, {"order_id": 2}, {"order_id": None}, {"order_id": 3, "price": None}
    )
    with pytest.raises(QualityError):
        run_gated_refresh(dirty_df, table(), table("quarantine"), max_invalid_share=0.5)
    assert values(table().read(), "order_id") == [(1,)]
    assert table("quarantine").read().count() == 2
