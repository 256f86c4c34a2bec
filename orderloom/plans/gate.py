"""A refresh that publishes only valid orders and quarantines the rest."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.operators.enrich import enrich_sales
from orderloom.quality.reconcile import VerificationError
from orderloom.quality.rules import ORDER_RULES, Rules, with_failed_rules
from orderloom.schemas import require_sales_columns
from orderloom.sources.tables import VersionedTable


class QualityError(RuntimeError):
    """Raised when the share of invalid orders exceeds the threshold for publishing."""


def run_gated_refresh(
    orders: DataFrame,
    target: VersionedTable,
    quarantine: VersionedTable,
    rules: Rules = ORDER_RULES,
    *,
    max_invalid_share: float = 1.0,
    processed_at: datetime | None = None,
) -> None:
    """Overwrite ``target`` with enriched valid orders and ``quarantine`` with invalid orders.

    Quarantined rows keep their values and gain a ``failed_rules`` column. Neither table changes
    unless their combined row count matches the source. If more than ``max_invalid_share`` of the
    rows are invalid, only the quarantine table is published, so that they can be inspected.
    """
    require_sales_columns(orders)
    checked_orders = with_failed_rules(orders, rules)
    valid_orders = checked_orders.where("failed_rules IS NULL").drop("failed_rules")
    staged_valid = target.stage(enrich_sales(valid_orders, processed_at))
    staged_invalid = quarantine.stage(checked_orders.where("failed_rules IS NOT NULL"))

    source_count = orders.count()
    if staged_valid.num_rows + staged_invalid.num_rows != source_count:
        raise VerificationError(
            f"{staged_valid.num_rows} valid and {staged_invalid.num_rows} invalid rows, out of {source_count}"
        )
    quarantine.overwrite(staged_invalid)
    if staged_invalid.num_rows > max_invalid_share * source_count:
        raise QualityError(
            f"{staged_invalid.num_rows} of {source_count} rows are in {quarantine.name}"
        )
    target.overwrite(staged_valid)
