"""Entry points for running the batch jobs on a data directory.

Each run writes to its own scratch schema and returns the results read back from it.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import changes as change_operators
from orderloom.operators.enrich import DERIVED_COLUMNS, enrich_sales
from orderloom.plans import (
    append,
    archive,
    audited_merge,
    cleaning,
    compaction,
    country_report,
    export,
    gate,
    ingest,
    merge,
    monthly,
    refresh,
    star_schema,
)
from orderloom.plans.batches import get_pending_batches
from orderloom.quality.reconcile import reconcile
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources import catalog
from orderloom.sources.inputs import (
    enriched_orders,
    input_path,
    order_changes,
    order_csv_lines,
    order_feed,
    raw_orders,
)
from orderloom.sources.scratch import scratch_folder, scratch_schema
from orderloom.sources.tables import VersionedTable
from orderloom.sources.trial_tables import TARGET, create_scratch_target, scratch_table


def _refresh(
    spark: SparkSession, data_dir: str, source: str, schema: str
) -> refresh.RefreshResult:
    catalog.register_parquet(spark, f"{schema}.{source}", input_path(data_dir, source))
    return refresh.run_refresh(spark, source, TARGET, schema=schema)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the enriched table."""
    return _refresh(spark, data_dir, "raw_orders", scratch_schema(spark)).target


def refresh_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return its table names, counts and timestamps."""
    return refresh.run_summary(
        _refresh(spark, data_dir, "raw_orders", scratch_schema(spark))
    )


def refresh_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a target with the old schema, then the new one, and return it flattened."""
    schema = scratch_schema(spark)
    _refresh(spark, data_dir, "raw_orders", schema)
    target_df = _refresh(spark, data_dir, "raw_orders_wide", schema).target
    flatten_exprs = {
        "ship_to": ["ship_to.city AS ship_city", "ship_to.postcode AS ship_postcode"],
        "coupons": ["array_size(coupons) AS num_coupons"],
    }
    return target_df.selectExpr(
        *(
            expr
            for name in target_df.columns
            for expr in flatten_exprs.get(name, [name])
        )
    )


def quality_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid orders, quarantine invalid ones, and return both with their destination."""
    target = scratch_table(spark)
    quarantine = target.companion("_quarantine")
    gate.run_gated_refresh(raw_orders(spark, data_dir), target, quarantine)
    published = target.read().withColumn("destination", F.lit("published"))
    quarantined = quarantine.read().withColumn("destination", F.lit("quarantined"))
    combined = published.unionByName(quarantined, allowMissingColumns=True)
    return combined.select(
        *ORDER_COLUMNS, "total_amount", "destination", "failed_rules"
    )


def publish_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned orders and return them with their source and repaired row counts."""
    target = scratch_table(spark, "cleaned_orders")
    cleaning.publish_cleaned_orders(raw_orders(spark, data_dir), target)
    return target.read().select(
        *ORDER_COLUMNS, "total_amount", "source_rows", "repaired_rows"
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders, then the feed, into a star schema and return facts joined to dimensions."""
    fact_table = scratch_table(spark, "sales")
    for load_no, source in enumerate((raw_orders, order_feed), start=1):
        star_schema.load_orders(source(spark, data_dir), fact_table, load_no)
    keys = [dimension.key for dimension in star_schema.DIMENSIONS]
    joined = star_schema.join_dimensions(fact_table.read(), fact_table)
    return joined.select("load_no", *keys, *ORDER_COLUMNS, *DERIVED_COLUMNS).drop(
        "processed_at"
    )


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV lines and return the quarantined ones."""
    source = scratch_table(spark, "orders")
    quarantine = source.companion("_quarantine")
    ingest.load_valid_lines(order_csv_lines(spark, data_dir), source, quarantine)
    return quarantine.read()


def export_processed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched orders partitioned by month and return each partition's totals."""
    enriched = enrich_sales(raw_orders(spark, data_dir), at=datetime.now(UTC))
    return export.export_by_month(enriched, scratch_folder(spark).path)


def _target_with_batches(spark: SparkSession, data_dir: str) -> VersionedTable:
    target = create_scratch_target(enriched_orders(spark, data_dir))
    append.append_batches(order_feed(spark, data_dir), target)
    return target


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed batch by batch and return the enriched table."""
    return _target_with_batches(spark, data_dir).read()


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed batch by batch and return the table's last five commits."""
    target = _target_with_batches(spark, data_dir)
    history = catalog.table_history(spark, str(target.name))
    return history.drop("batch_id", "restored_version", "details")


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the feed's orders that are not already in the enriched table."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    commit = append.append_new_orders(order_feed(spark, data_dir), target)
    return target.rows_written(commit).select(*ORDER_COLUMNS, "total_amount")


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order changes and return the enriched table."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    merge.merge_changes(order_changes(spark, data_dir), target)
    return target.read()


def merge_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order changes batch by batch and return the per-batch audit report."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    rejects = target.companion("_rejected_changes")
    audited_merge.merge_batches(order_changes(spark, data_dir), target, rejects)
    return audited_merge.batch_audit_report(target)


def rollback_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier batches, then merge and roll back the last one, and return the table."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    changes = order_changes(spark, data_dir)
    is_last_batch = F.col("batch_no") == changes.agg(F.max("batch_no")).first()[0]
    merge.merge_changes(changes.where(~is_last_batch), target)
    merge.merge_changes(changes.where(is_last_batch), target)
    target.undo_last_load()
    return target.read().select(*ORDER_COLUMNS, "total_amount")


def archive_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cancelled orders and return the active and archived rows, labelled by table."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    archive_table = target.companion("_archive")
    archive.archive_cancelled_orders(
        order_changes(spark, data_dir), target, archive_table
    )
    active = target.read().withColumn("stored_in", F.lit("target"))
    archived = archive_table.read().withColumn("stored_in", F.lit("archive"))
    return active.unionByName(archived, allowMissingColumns=True).selectExpr(
        *ORDER_COLUMNS,
        "total_amount",
        "stored_in",
        "cancelled_by AS change_id",
        "cancelled_at",
    )


def compact_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and merge batch by batch, compact the table, and return statistics per version."""
    target = _target_with_batches(spark, data_dir)
    changes = order_changes(spark, data_dir)
    backlog = merge.Backlog(changes, target)
    for batch in get_pending_batches(changes, target, "changes"):
        merge.merge_changes(batch.rows, target, track=True, backlog=backlog)
    versions = range(compaction.compact_table(target).version + 1)
    return reduce(
        DataFrame.union,
        (compaction.describe_version(target, version) for version in versions),
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order changes and reconcile each month against the pre-merge version."""
    target = create_scratch_target(enriched_orders(spark, data_dir))
    commit = merge.merge_changes(order_changes(spark, data_dir), target)
    return reconcile(
        target.read(commit.version - 1), target.read(), monthly.MONTH_COLUMNS
    )


def merge_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a diff of the orders modified by the changes."""
    changes = order_changes(spark, data_dir)
    return change_operators.merge_version_diff(raw_orders(spark, data_dir), changes)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each changed order with their validity intervals."""
    return change_operators.order_version_history(order_changes(spark, data_dir))


def reload_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a month-partitioned table; return affected months before and after."""
    target = scratch_table(spark, partition_by=monthly.MONTH_COLUMNS)
    report = target.companion("_by_month")
    initial_commit = target.overwrite(enriched_orders(spark, data_dir))
    monthly.publish_report(target, report, initial_commit.version)
    return monthly.reload_touched_months(
        order_feed(spark, data_dir), target, report, "feed"
    )


def incremental_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the country report and return its snapshot for each change batch."""
    report = scratch_table(spark, "sales_by_country")
    orders = enriched_orders(spark, data_dir)
    changes = order_changes(spark, data_dir)
    country_report.update_country_report(orders, changes, report)
    snapshots = report.read().where("batch_no IS NOT NULL")
    return snapshots.select(
        "batch_no", "country", "num_orders", "total_sales", "avg_order_value"
    )
