"""Price tier clustering and price elasticity estimation from transaction prices."""

from itertools import pairwise
from math import exp, ulp

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.orders import PRICE_CATEGORIES, Bands, is_paid_purchase
from orderloom.sources.facts import create_local_df
from orderloom.sources.scratch import materialize

# A log price within this many units in the last place of two centroids' midpoint counts as a tie.
TIE_ULPS = 16


def refit_price_tiers(orders: DataFrame, bands: Bands = PRICE_CATEGORIES) -> DataFrame:
    """Refit the price bands by clustering the positive prices.

    Runs k-means on log price, initialized from ``bands``, until no row is reassigned. Ties go to
    the cheaper band, and empty bands are dropped. ``typical_price`` is a band's geometric mean,
    and ``moved_rows`` counts its rows that were initially in another band.

    The orders are scanned once; each iteration aggregates materialized counts per distinct price.
    """
    price_counts = materialize(
        orders.where("price > 0")
        .groupBy("price")
        .count()
        .withColumns({"log_price": F.log("price"), "first_band": bands.label("price")})
    )
    tiers = _fit_tiers(price_counts)
    price_type = orders.schema["price"].dataType.simpleString()
    return create_local_df(
        orders.sparkSession,
        [(*tier[:4], exp(tier.centre), tier.moved_rows) for tier in tiers],
        f"price_category string, min_price {price_type}, max_price {price_type}, "
        "num_rows bigint, typical_price double, moved_rows bigint",
    )


def _fit_tiers(price_counts: DataFrame) -> list[Row]:
    previous_sizes, tiers = None, _summarize_tiers(price_counts, F.col("first_band"))
    # Tiers are contiguous price ranges, so unchanged sizes mean that no row was reassigned.
    while tiers and (sizes := [tier.num_rows for tier in tiers]) != previous_sizes:
        nearest_band = F.lit(tiers[0].band)
        for lower, upper in pairwise(tiers):
            tolerance = TIE_ULPS * ulp(max(abs(lower.centre), abs(upper.centre), 1))
            is_above_midpoint = (
                F.col("log_price") > (lower.centre + upper.centre) / 2 + tolerance
            )
            nearest_band = F.when(is_above_midpoint, upper.band).otherwise(nearest_band)
        previous_sizes, tiers = sizes, _summarize_tiers(price_counts, nearest_band)
    return tiers


def _summarize_tiers(price_counts: DataFrame, band: Column) -> list[Row]:
    """Collect one summary row per band, sorted by ascending price."""
    tiers = (
        price_counts.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("sum(count) AS num_rows"),
            F.expr("sum(count * log_price) / sum(count) AS centre"),
            F.expr("sum(if(band = first_band, 0, count)) AS moved_rows"),
        )
    )
    return sorted(tiers.collect(), key=lambda tier: tier.min_price)


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Estimate the price elasticity of demand for each category.

    ``elasticity`` is the least-squares slope of log quantity on log price with product fixed
    effects, so only within-product price changes count. The slope has a closed form: pooled
    covariance divided by pooled variance. It is null for categories in which no product has
    more than one distinct price.
    """
    log_price = F.log("price")
    log_quantity = F.log("quantity")
    weight = F.when(F.min("price") < F.max("price"), F.count("*"))
    return (
        orders.where(F.isnotnull("product_name") & is_paid_purchase())
        .groupBy("category", "product_name")
        .agg(
            F.count("*").alias("num_rows"),
            (weight * F.covar_pop(log_price, log_quantity)).alias("covariation"),
            (weight * F.var_pop(log_price)).alias("variation"),
        )
        .groupBy("category")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.count("*").alias("num_products"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
