"""Jobs are idempotent: an interrupted or repeated run gives the same result as a single run."""

from decimal import Decimal

import pytest

from orderloom.expected import read_expected_sql
from orderloom.operators.enrich import enrich_sales
from orderloom.operators.totals import aggregate_sales
from orderloom.plans import append, audited_merge, country_report, merge, monthly
from orderloom.plans.workflow import WorkflowTables, run_workflow
from orderloom.schemas import ORDER_COLUMNS, SchemaError
from orderloom.sources.inputs import enriched_orders, order_changes, order_feed
from tests.datasets import HEADER
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    changes,
    deliveries,
    orders,
    stopping_before,
    values,
)


def check(result, name, data_dir):
    assert_matches_sql(result, read_expected_sql("plans", name), data_dir)


def test_batches_are_appended_exactly_once(spark, awkward_dir, table, monkeypatch):
    table().overwrite(enriched_orders(spark, awkward_dir))
    feed = order_feed(spark, awkward_dir)
    with stopping_before(monkeypatch, "target", version=2):
        append.append_batches(feed, table())
    for _ in range(2):
        append.append_batches(feed, table())
    check(table().read(), "append_batches", awkward_dir)
    batch_ids = [write.batch_id for write in table().history().collect()]
    assert batch_ids == ["feed/10", "feed/3", "feed/2", None]


def test_append_rejects_batch_with_schema_mismatch(spark, table):
    table().overwrite(enrich_sales(orders(spark, {})))
    feed = deliveries(spark, {})
    with pytest.raises(SchemaError, match="unexpected.*note"):
        append.append_batches(feed.withColumn("note", feed.country), table())
    assert table().latest.version == 0


def test_append_new_orders_creates_table_with_first_delivery_per_order(spark, table):
    feed = deliveries(spark, {"quantity": 1}, {"quantity": 2}, {"order_id": None})
    append.append_new_orders(feed, table())
    assert values(table().read(), "order_id", "quantity") == [(1, 1)]


def test_change_tracking_accepts_appends_and_ignores_stale_changes(spark, table):
    table().overwrite(enrich_sales(orders(spark, {"order_id": 1})))
    merge.enable_change_tracking(table())
    append.append_batches(deliveries(spark, {"order_id": 2}), table())
    for change_id in (8, 7):
        change = {"order_id": 2, "change_id": change_id, "quantity": change_id}
        merge.merge_changes(changes(spark, change), table())
    stored_df = table().read().select("order_id", "quantity", "change_id")
    assert_same_rows(stored_df, [(1, 1, None), (2, 8, 8)])


def test_rollback_is_recorded_in_history(spark, table):
    table().overwrite(enrich_sales(orders(spark, {"quantity": 1})))
    merge.merge_changes(changes(spark, {"quantity": 1000}), table())
    table().undo_last_load()
    assert values(table().read(), "quantity") == [(1,)]
    latest_entry = table().history().first()
    assert (latest_entry.operation, latest_entry.restored_version) == ("restore", 0)
    with pytest.raises(LookupError):
        table().undo_last_load()


def test_rolled_back_batch_can_be_reloaded(spark, table):
    append.append_batches(
        deliveries(spark, {}, {"batch_no": 2, "quantity": 1000}), table()
    )
    table().undo_last_load()
    append.append_batches(
        deliveries(spark, {}, {"batch_no": 2, "quantity": 2}), table()
    )
    assert_same_rows(table().read().select("quantity"), [(1,), (2,)])


def test_two_rollbacks_revert_two_loads(spark, table):
    batches = ({"batch_no": batch_no, "quantity": batch_no} for batch_no in (1, 2, 3))
    append.append_batches(deliveries(spark, *batches), table())
    for _ in range(2):
        table().undo_last_load()
    assert values(table().read(), "quantity") == [(1,)]


def test_audited_merge_resumes_after_the_last_batch(
    spark, awkward_dir, table, monkeypatch
):
    table().overwrite(enriched_orders(spark, awkward_dir))
    changes_df = order_changes(spark, awkward_dir)
    with stopping_before(monkeypatch, "target", version=2):
        audited_merge.merge_batches(changes_df, table(), table("rejects"))
    audited_merge.merge_batches(changes_df, table(), table("rejects"))
    table().undo_last_load()
    for _ in range(2):
        audited_merge.merge_batches(changes_df, table(), table("rejects"))

    audit_df = audited_merge.batch_audit_report(table())
    check(audit_df, "merge_batch_audit", awkward_dir)
    rejected = table("rejects").read().collect()
    assert len(rejected) == sum(
        audit_row.num_rejected for audit_row in audit_df.collect()
    )
    assert {row.reason for row in rejected} == {"missing_order_id", "repeated_order_id"}
    assert (
        aggregate_sales(table().read()).first().total_sales
        == audit_df.collect()[-1].total_revenue
    )


@pytest.mark.parametrize(("stopped", "version"), [("report_journal", 1), ("report", 2)])
def test_country_report_counts_each_batch_once(
    spark, awkward_dir, table, monkeypatch, stopped, version
):
    orders_df = enriched_orders(spark, awkward_dir)
    changes_df = order_changes(spark, awkward_dir)
    country_report.update_country_report(
        orders_df, changes_df.where("batch_no = 0"), table("report")
    )
    with stopping_before(monkeypatch, stopped, version):
        country_report.update_country_report(orders_df, changes_df, table("report"))
    for _ in range(2):
        country_report.update_country_report(orders_df, changes_df, table("report"))
    snapshots = table("report").read().where("batch_no IS NOT NULL")
    report_df = snapshots.drop("num_rows", "num_amounts", "total_units")
    check(report_df, "incremental_sales_by_country", awkward_dir)


def test_late_orders_restate_only_affected_months(
    spark, awkward_dir, table, monkeypatch
):
    orders_df = enriched_orders(spark, awkward_dir)
    table(partition_by=monthly.MONTH_COLUMNS).overwrite(orders_df)
    monthly.publish_report(table(), table("report"), version=0)

    def get_data_files():
        return set(table().read().selectExpr("input_file_name()").collect())

    files_before = get_data_files()
    feed = order_feed(spark, awkward_dir).where(
        "order_date IS NULL OR order_date > '2026-01-01'"
    )
    with stopping_before(monkeypatch, "report", version=1):
        monthly.reload_touched_months(feed, table(), table("report"), "late")
    resumed_df, rerun_df = (
        monthly.reload_touched_months(feed, table(), table("report"), "late")
        for _ in range(2)
    )

    assert_same_rows(resumed_df, rerun_df)
    assert_same_rows(
        resumed_df.select(*monthly.MONTH_COLUMNS), [(None, None), (2026, 3), (2099, 12)]
    )
    assert len(get_data_files() - files_before) == 3 and files_before < get_data_files()
    expected_df = orders_df.unionByName(enrich_sales(feed.select(*ORDER_COLUMNS)))
    assert_same_rows(
        table().read().drop("processed_at"), expected_df.drop("processed_at")
    )
    assert_same_rows(
        table("report").read(), aggregate_sales(expected_df, *monthly.MONTH_COLUMNS)
    )
    assert values(table("report").history(), "operation") == [("overwrite",)] * 2


def test_stale_monthly_report_is_recomputed(spark, table):
    table().overwrite(enrich_sales(orders(spark, {"quantity": 1})))
    monthly.publish_report(table(), table("report"), version=0)
    merge.merge_changes(changes(spark, {"quantity": 5}), table())
    restated_df = monthly.reload_touched_months(
        deliveries(spark, {}), table(), table("report"), "late"
    )
    assert values(restated_df) == [(2024, 1, 1, 2, Decimal("50.00"), Decimal("60.00"))]


def test_workflow_resumes_at_the_first_unfinished_task(
    spark, schema, table, tmp_path, monkeypatch
):
    # The last CSV line is intentionally malformed.
    csv_lines = [
        HEADER,
        "1,2024-01-15,7,Lamp,Home,2,10.50,Chile",
        ",,,Pen,,3,1.00,Chile",
        "oops",
    ]
    (tmp_path / "first.csv").write_text("\n".join(csv_lines))
    tables = WorkflowTables.in_schema(schema)
    with stopping_before(monkeypatch, "enriched_orders", version=0):
        run_workflow(spark, str(tmp_path), tables, run_id="monday")

    (tmp_path / "second.csv").write_text("\n".join(csv_lines[:2]))
    assert_same_rows(
        run_workflow(spark, str(tmp_path), tables, run_id="monday"),
        [
            ("country", "Chile", 1, Decimal("24.00"), 12.0, 5),
            ("category", "Home", 1, Decimal("21.00"), 21.0, 2),
            ("category", None, 0, Decimal("3.00"), 3.0, 3),
            ("total", None, 1, Decimal("24.00"), 12.0, 5),
        ],
    )
    assert values(table("orders_quarantine").read(), "file_id", "line_no") == [
        ("first.csv", 4)
    ]

    next_run_df = run_workflow(spark, str(tmp_path), tables, run_id="tuesday")
    assert values(next_run_df.where("report = 'total'"), "total_sales") == [
        (Decimal("45.00"),)
    ]
