"""Approximate metrics from fixed-size sketches, avoiding the full shuffle exact values need."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.operators.percentiles import exact_percentiles
from orderloom.operators.skew import join_lookup
from orderloom.sources.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
LOG_REGISTERS = 14
# A KLL sketch of this size has a worst-case rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# A double has 15 significant digits, so amounts below this keep cent precision.
LARGEST_SKETCHED_AMOUNT = 10**13
# Each group's sketches are first merged into this many buckets, so that no single task has to
# merge a sketch from every input partition.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def approx_distinct_counts(enriched: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per country and year, with subtotals.

    The HyperLogLog sketches are built once and then unioned to produce the subtotals.
    """
    source_cols = {
        "approx_orders": "order_id",
        "approx_customers": "customer_id",
        "approx_products": "product_name",
    }

    def sketch(name: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), LOG_REGISTERS
        )

    partial_sketches = enriched.groupBy("country", "year", _merge_bucket()).agg(
        F.count("*").alias("num_rows"),
        *(sketch(name).alias(name) for name in source_cols.values()),
    )
    merge_exprs = [
        F.sum("num_rows").alias("num_rows"),
        *(F.hll_union_agg(name).alias(name) for name in source_cols.values()),
    ]
    grouped_by = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("year") == 1, "country")
        .otherwise("country,year")
    )
    return (
        partial_sketches.groupBy("country", "year")
        .agg(*merge_exprs)
        .rollup("country", "year")
        .agg(grouped_by.alias("grouped_by"), *merge_exprs)
        .select(
            "grouped_by",
            "country",
            "year",
            "num_rows",
            *(
                F.hll_sketch_estimate(name).alias(alias)
                for alias, name in source_cols.items()
            ),
        )
    )


def approx_amount_percentiles(enriched: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amounts per country and year.

    The sketch stores doubles, so groups whose amounts would lose precision are computed exactly.
    """
    keys = ["country", "year"]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    amount = F.col("total_amount").cast("double")
    sketches = (
        enriched.groupBy(*keys, _merge_bucket())
        .agg(
            F.count("total_amount").alias("num_amounts"),
            F.count_if(F.abs(amount) >= LARGEST_SKETCHED_AMOUNT).alias("too_large"),
            F.kll_sketch_agg_double(amount, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("num_amounts").alias("num_amounts"),
            F.sum("too_large").alias("too_large"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        estimate = F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100))
        estimate = cast_like(estimate, enriched, "total_amount")
        return F.when(F.col("num_amounts") > 0, estimate).alias(f"p{percent}")

    metrics = ["num_amounts", *map(estimate_percentile, percentiles.values())]
    groups = materialize(sketches.select(*keys, *metrics, "too_large"))
    estimates = groups.where("too_large = 0").drop("too_large")
    fallback_groups = groups.where("too_large > 0").select(*keys)
    if fallback_groups.isEmpty():
        return estimates
    fallback_orders = join_lookup(enriched, fallback_groups, keys, "left_semi")
    return estimates.union(
        exact_percentiles(fallback_orders, keys, "total_amount", percentiles)
    )


def approx_frequent_products(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts for products in at least ``min_share`` of the rows with a product name.

    The count error is less than ``min_share / 10`` of all rows. To avoid false negatives,
    products whose estimate is below the cutoff by at most that margin are also included.
    """
    threshold = 0.9 * min_share
    max_tracked = ceil(30 / min_share)
    top_k = ceil(2 / min_share)
    combine_sql = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        orders.where("product_name IS NOT NULL")
        .groupBy(_merge_bucket())
        .agg(
            F.count("*").alias("num_rows"),
            F.expr(f"approx_top_k_accumulate(product_name, {max_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so empty input yields no groups; combining zero sketches fails.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("num_rows").alias("total_rows"),
            F.expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("leaders"),
        )
        .select(F.inline("leaders").alias("product_name", "approx_rows"), "total_rows")
        .where(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )
