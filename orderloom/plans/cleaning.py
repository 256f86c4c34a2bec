"""Order cleaning job: standardize labels, null out placeholders, deduplicate and publish."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import WHITE_SPACE
from orderloom.operators.enrich import enrich_sales
from orderloom.quality.labels import LABEL_COLUMNS, standardize_labels
from orderloom.quality.reconcile import VerificationError
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.history import Commit
from orderloom.sources.tables import VersionedTable

# Sentinel values that source systems use for an unknown date.
PLACEHOLDER_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def clean_orders(
    orders: DataFrame, placeholders: Sequence[date] = PLACEHOLDER_DATES
) -> DataFrame:
    """Standardize labels, replace blank labels and placeholder dates with null, and deduplicate.

    ``source_rows`` counts the input rows behind each output row, and ``repaired_rows`` how many of
    them were modified. Rows with a null order id may be distinct orders, so all are retained.
    """
    order_struct = F.struct(*ORDER_COLUMNS)
    standardized = standardize_labels(
        orders.select(*ORDER_COLUMNS, order_struct.alias("original"))
    )
    cleaned_columns = {
        name: F.when(F.btrim(name, F.lit(WHITE_SPACE)) != "", F.col(name))
        for name in LABEL_COLUMNS
    }
    cleaned_columns["order_date"] = F.when(
        ~F.col("order_date").isin(*placeholders), F.col("order_date")
    )
    cleaned = standardized.withColumns(cleaned_columns).select(
        *ORDER_COLUMNS,
        F.lit(1).cast("bigint").alias("source_rows"),
        (order_struct != F.col("original")).cast("bigint").alias("repaired_rows"),
    )
    counts = (F.sum(name).alias(name) for name in ("source_rows", "repaired_rows"))
    deduplicated = (
        cleaned.where("order_id IS NOT NULL").groupBy(*ORDER_COLUMNS).agg(*counts)
    )
    return deduplicated.union(cleaned.where("order_id IS NULL"))


def publish_cleaned_orders(
    orders: DataFrame,
    target: VersionedTable,
    placeholders: Sequence[date] = PLACEHOLDER_DATES,
) -> Commit:
    """Overwrite the target with the cleaned, enriched orders if the source row counts reconcile."""
    staged = target.stage(enrich_sales(clean_orders(orders, placeholders)))
    actual_count = staged.rows.agg(F.sum("source_rows")).first()[0] or 0
    expected_count = orders.count()
    if actual_count != expected_count:
        raise VerificationError(
            f"the cleaned orders stand for {actual_count} of {expected_count} rows"
        )
    return target.overwrite(staged)
