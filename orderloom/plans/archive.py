"""Archival of cancelled orders from the enriched table."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.changes import get_latest_changes
from orderloom.operators.skew import join_lookup
from orderloom.plans.merge import MERGE_KEYS
from orderloom.quality.reconcile import VerificationError
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable


def archive_cancelled_orders(
    changes: DataFrame, target: VersionedTable, archive: VersionedTable
) -> int:
    """Archive all rows of orders whose latest change has quantity 0, and return the row count.

    That change's id and timestamp are added as ``cancelled_by`` and ``cancelled_at``. No rows move
    unless the archived and remaining counts sum to the original count. The archive is committed
    first, with the same batch id as the delete. If the delete never committed or was rolled back,
    the next run first rolls back the archive write, so no rows are lost or duplicated.
    """
    cancelled = materialize(
        get_latest_changes(
            changes.select(*MERGE_KEYS, "quantity", "changed_at", "change_id")
        )
        .where(F.col("quantity") == 0)
        .selectExpr(
            *MERGE_KEYS, "change_id AS cancelled_by", "changed_at AS cancelled_at"
        )
    )
    existing = target.read()
    rows_to_archive = join_lookup(existing, cancelled, MERGE_KEYS, "inner")
    archive.create_if_missing(rows_to_archive.schema)
    prefix = f"cancelled in {target.name}/"
    while (batch_id := archive.last_load().batch_id or "").startswith(prefix):
        if target.write_of(batch_id):
            break
        archive.undo_last_load()

    staged_archive = archive.stage(rows_to_archive, keep_layout=True)
    if not staged_archive.num_rows:
        return 0
    staged_target = target.stage(
        join_lookup(existing, cancelled.select(*MERGE_KEYS), MERGE_KEYS, "left_anti")
    )
    if staged_archive.num_rows + staged_target.num_rows != target.latest.table_rows:
        raise VerificationError(
            f"{staged_archive.num_rows} + {staged_target.num_rows} rows are not {target.name}"
        )
    batch_id = prefix + uuid4().hex
    archive.append(staged_archive, batch_id=batch_id)
    details = {"rows_deleted": staged_archive.num_rows}
    target.overwrite(
        staged_target, operation="delete", batch_id=batch_id, details=details
    )
    return staged_archive.num_rows
