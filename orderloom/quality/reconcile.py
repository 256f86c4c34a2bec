"""Checksum-based table reconciliation, which catches differences that row counts alone miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.columns import column, row_hash
from orderloom.schemas import ORDER_COLUMNS


class VerificationError(RuntimeError):
    """Raised when row contents or row counts do not match as expected."""


def require_same_rows(source: DataFrame, target: DataFrame) -> None:
    """Raise unless ``target`` has the same row count and all-column checksum as ``source``."""

    def summarize(df: DataFrame) -> Row:
        # Spark cannot hash map columns, so serialize them to JSON first.
        json_cols = {
            name: F.to_json(column(name))
            for name, dtype in df.dtypes
            if "map<" in dtype
        }
        return (
            df.withColumns(json_cols)
            .agg(F.count("*"), _checksum(source.columns))
            .first()
        )

    if (expected := summarize(source)) != (actual := summarize(target)):
        raise VerificationError(
            f"rows and checksum are {tuple(actual)}, not {tuple(expected)}"
        )


def reconcile(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Compare the row counts, sales and contents of two enriched tables, grouped by ``keys``.

    ``is_same`` is true if both sides have the same rows on ``compare_cols``, including
    duplicates. It uses an order-independent checksum (the sum of the 64-bit row hashes), so the
    input rows are neither joined nor shuffled.
    """

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("total_amount").alias(f"{prefix}_sales"),
            _checksum(compare_cols).alias(f"{prefix}_checksum"),
        )

    summaries = summarize(old, "old").unionByName(
        summarize(new, "new"), allowMissingColumns=True
    )
    comparison = summaries.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in summaries.columns if name not in keys)
    )
    is_same = F.expr("old_rows = new_rows AND old_checksum <=> new_checksum AS is_same")
    return comparison.fillna(0, ["old_rows", "new_rows"]).select(
        *keys, "old_rows", "new_rows", "old_sales", "new_sales", is_same
    )


def _checksum(columns: Sequence[str]) -> Column:
    return F.sum(row_hash(columns).cast("decimal(28,0)"))
