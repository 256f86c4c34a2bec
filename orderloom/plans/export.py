"""Export the enriched orders to a directory of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.exports import read_export, write_export


def export_by_month(
    enriched: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the export at ``path`` and return monthly totals read back from its files.

    Orders without a date go to a separate partition with null ``year`` and ``month``.
    """
    write_export(enriched, path, ("year", "month"), file_format)
    return (
        read_export(enriched.sparkSession, path)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("product_name").alias("num_products"),
            F.sum("total_amount").alias("total_sales"),
        )
    )
