"""Batch-by-batch upserts of order changes, with audit metrics covering every change's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.changes import validate_change_keys
from orderloom.operators.skew import prefilter
from orderloom.plans.batches import filter_by_batches, get_pending_batches
from orderloom.plans.merge import (
    MERGE_KEYS,
    Backlog,
    to_target_rows,
    merge_table,
    upsert,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable

AUDIT_COLUMNS = {
    "batch_no": "int",
    "num_changes": "bigint",
    "num_rejected": "bigint",
    "num_updated": "bigint",
    "num_inserted": "bigint",
    "table_rows": "bigint",
    "total_revenue": "decimal(33,2)",
}


def merge_batches(
    changes: DataFrame,
    target: VersionedTable,
    rejects: VersionedTable,
    feed_name: str = "changes",
) -> None:
    """Merge each pending batch as a separate table version, in ascending ``batch_no`` order.

    Changes whose order id is null or duplicated within their batch are written to ``rejects``
    with a reason. Audit metrics are computed from the stored rows and committed with each
    merge, so an interrupted job resumes from the first uncommitted batch.
    """
    batches = get_pending_batches(changes, target, feed_name)
    if not batches:
        return
    validated = materialize(
        validate_change_keys(filter_by_batches(changes, batches)),
        partition_by=["batch_no"],
    )
    merge_table(validated.where("reason IS NOT NULL"), rejects, ["change_id"])
    outcome_counts = _count_outcomes(validated, target.read())
    backlog = Backlog(validated.where("reason IS NULL"), target)
    for batch in batches:
        accepted = (
            filter_by_batches(validated, [batch]).where("reason IS NULL").drop("reason")
        )
        existing = target.read()
        updates = to_target_rows(existing, accepted)
        retained, affected = backlog.split(existing, updates)
        staged = target.stage(upsert(affected, updates, MERGE_KEYS))
        row_count, revenue = (
            retained.rows.union(staged.rows)
            .agg(F.count("*"), F.sum("total_amount"))
            .first()
        )
        metrics = {
            **outcome_counts[batch.number],
            "table_rows": row_count,
            "total_revenue": revenue,
        }
        target.overwrite(
            staged,
            operation="merge",
            batch_id=batch.id,
            details=metrics,
            keeping=retained,
        )


def batch_audit_report(target: VersionedTable, feed_name: str = "changes") -> DataFrame:
    """Return each merged batch's change counts by outcome and post-merge row count and revenue."""
    matches_feed = F.col("batch_id").startswith(f"{feed_name}/")
    commits = target.history(only_in_effect=True).where(matches_feed)
    return commits.select(
        *(
            F.col("details")[name].cast(dtype).alias(name)
            for name, dtype in AUDIT_COLUMNS.items()
        )
    ).orderBy("batch_no")


def _count_outcomes(
    validated: DataFrame, existing: DataFrame
) -> dict[int, dict[str, int]]:
    """Count each batch's changes by outcome. A new order's first accepted change is an insert."""
    accepted = validated.where("reason IS NULL")
    existing_keys = (
        prefilter(existing, accepted, MERGE_KEYS).select(*MERGE_KEYS).distinct()
    )
    first_batches = accepted.groupBy(*MERGE_KEYS).agg(
        F.min("batch_no").alias("batch_no")
    )
    insert_counts = (
        first_batches.join(existing_keys, MERGE_KEYS, "left_anti")
        .groupBy("batch_no")
        .count()
    )
    outcome_counts = (
        validated.groupBy("batch_no")
        .agg(F.count("*").alias("num_changes"), F.count("reason").alias("num_rejected"))
        .join(
            insert_counts.withColumnRenamed("count", "num_inserted"), "batch_no", "left"
        )
        .fillna(0)
        .withColumn("num_updated", F.expr("num_changes - num_rejected - num_inserted"))
    )
    return {row.batch_no: row.asDict() for row in outcome_counts.collect()}
