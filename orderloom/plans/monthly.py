"""Maintain an enriched table and a monthly report, restating only months with late orders.

The table should ideally be partitioned by ``MONTH_COLUMNS``. Orders without a date are grouped
separately, with null ``year`` and ``month``.
"""

from pyspark.sql import DataFrame

from orderloom.operators.skew import join_null_safe
from orderloom.operators.totals import roll_up, aggregate_sales
from orderloom.plans.append import append_orders
from orderloom.sources.history import Commit
from orderloom.sources.tables import VersionedTable

MONTH_COLUMNS = ("year", "month")


def publish_report(
    target: VersionedTable, report: VersionedTable, version: int
) -> None:
    """Overwrite the report with the monthly totals of the given target version."""
    totals = aggregate_sales(target.read(version), *MONTH_COLUMNS)
    report.overwrite(totals, details={"target_version": version})


def reload_touched_months(
    feed: DataFrame, target: VersionedTable, report: VersionedTable, batch_id: str
) -> DataFrame:
    """Load a batch into both tables and return before and after totals for the affected months.

    Existing orders are not read or rewritten: the batch's totals are added to the stored totals.
    The report is recomputed first only if it is missing or other jobs have made it stale.
    Rerunning with the same ``batch_id`` only completes any unfinished steps.
    """
    append_commit = append_orders(feed, target, batch_id)
    report_commit = report.write_of(
        _report_batch_id(append_commit)
    ) or _increment_report(report, target, append_commit)

    def select_metrics(totals: DataFrame, suffix: str) -> DataFrame:
        return totals.selectExpr(
            *MONTH_COLUMNS,
            f"num_rows AS rows_{suffix}",
            f"total_sales AS sales_{suffix}",
        )

    before = select_metrics(report.read(report_commit.version - 1), "before")
    affected_months = (
        target.rows_written(append_commit).select(*MONTH_COLUMNS).distinct()
    )
    after = join_null_safe(
        report.read(report_commit.version), affected_months, MONTH_COLUMNS, "left_semi"
    )
    return (
        join_null_safe(select_metrics(after, "after"), before, MONTH_COLUMNS, "left")
        .fillna({"rows_before": 0})
        .select(
            *MONTH_COLUMNS, "rows_before", "rows_after", "sales_before", "sales_after"
        )
    )


def _report_batch_id(append_commit: Commit) -> str:
    # Include the version so that a batch reloaded after a rollback is treated as new.
    return f"{append_commit.batch_id}@{append_commit.version}"


def _increment_report(
    report: VersionedTable, target: VersionedTable, append_commit: Commit
) -> Commit:
    last_load = report.last_load()
    if (
        last_load is None
        or int(last_load.details["target_version"]) != append_commit.version - 1
    ):
        publish_report(target, report, append_commit.version - 1)
    batch_totals = aggregate_sales(target.rows_written(append_commit), *MONTH_COLUMNS)
    return report.overwrite(
        roll_up(report.read().unionByName(batch_totals), *MONTH_COLUMNS),
        batch_id=_report_batch_id(append_commit),
        details={"target_version": append_commit.version},
    )
