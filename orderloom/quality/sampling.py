"""Random sampling of enriched orders for manual review of the enrichment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import join_lookup
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.scratch import materialize

STRATUM_COLUMNS = ("order_size", "price_category")


def stratified_sample(
    enriched: DataFrame, per_stratum: int = 100, seed: int = 7
) -> DataFrame:
    """Sample ``per_stratum`` rows per size and price band, keeping all rows of smaller strata.

    Every row, including each duplicate, gets a random sort key, and the rows with the lowest
    keys are selected. ``stratum_rows`` is the stratum's row count before sampling.
    """
    sizes = materialize(
        enriched.groupBy(*STRATUM_COLUMNS).agg(F.count("*").alias("stratum_rows"))
    )
    # Filter out high random keys before the sort. Oversampling keeps the probability of
    # having too few candidates below 1e-100.
    expected_candidates = 4 * per_stratum + 400
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS).orderBy("ticket")
    return (
        join_lookup(enriched, sizes, STRATUM_COLUMNS, "inner")
        .withColumn("ticket", F.rand(seed))
        .where(F.col("ticket") * F.col("stratum_rows") < expected_candidates)
        .withColumn("place", F.row_number().over(stratum_window))
        .where(F.col("place") <= per_stratum)
        .select(*ORDER_COLUMNS, "total_amount", *STRATUM_COLUMNS, "stratum_rows")
    )
