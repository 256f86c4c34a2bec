"""Merge-on-read: expose changes immediately without rewriting the enriched table per batch.

The latest change per order is stored in the small table ``<target>_pending``. The view
``<target>_live`` is a fixed query that applies those changes to the target at read time.
Call ``settle`` to merge them into the target when a rewrite is worth the cost.
"""

from pyspark.sql import DataFrame

from orderloom.operators.changes import get_latest_changes
from orderloom.plans.merge import (
    to_target_rows,
    enable_change_tracking,
    merge_changes,
    filter_newer_changes,
)
from orderloom.sources.tables import VersionedTable

_LIVE_VIEW_SQL = """
    SELECT * FROM {target} WHERE order_id IS NULL
    UNION ALL
    SELECT stored.* FROM {target} AS stored
    LEFT ANTI JOIN {pending} AS pending ON stored.order_id = pending.order_id
    WHERE stored.order_id IS NOT NULL
    UNION ALL
    SELECT * FROM {pending}
"""


class LiveMerge:
    """Manages a target's pending changes and live view. Enables change tracking on the target."""

    def __init__(self, target: VersionedTable):
        enable_change_tracking(target)
        self.target = target
        self.view = target.name.with_suffix("_live")
        self._pending = target.companion("_pending")
        self._pending.create_if_missing(target.read().schema)
        view_sql = _LIVE_VIEW_SQL.format(
            target=target.name.sql, pending=self._pending.name.sql
        )
        target.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.view.sql} AS {view_sql}")

    def read(self) -> DataFrame:
        """Return the orders with all changes applied, including pending ones."""
        return self.target.spark.table(self.view.sql)

    def add(self, changes: DataFrame) -> None:
        """Upsert changes into the pending table, ignoring duplicate and stale ones."""
        current = self.target.read()
        incoming = to_target_rows(
            current, filter_newer_changes(get_latest_changes(changes), current)
        )
        latest_changes = get_latest_changes(self._pending.read().unionByName(incoming))
        self._pending.overwrite(latest_changes, replace_schema=False)

    def settle(self) -> None:
        """Flush pending changes to the target. The live view's results stay the same throughout."""
        if self._pending.latest.table_rows:
            merge_changes(self._pending.read(), self.target)
            self._pending.restore(0)
