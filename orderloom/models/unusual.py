"""Anomaly scoring of incoming orders against customer and product history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_lookup
from orderloom.quality.labels import (
    LABEL_COLUMNS,
    apply_spelling_corrections,
    build_spelling_corrections,
)
from orderloom.sources.scratch import materialize

# Weight of the prior: beyond this many orders, a product's or customer's own history dominates.
PRIOR_ORDERS = 5
# Minimum standard deviation in log space, so a discount on a fixed price is not an outlier.
MIN_SPREAD = 0.25


def score_order_anomalies(
    history: DataFrame, feed: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return every incoming order with anomaly scores; a higher ``score`` is more anomalous.

    Each component is a surprisal in nats, and is 0 for an expected or missing value:

    - ``quantity_score``: units bought or returned, compared with the customer's earlier orders
      and smoothed towards the product's mean when the customer has few;
    - ``price_score``: price compared with the product's price history, falling back to its
      category's if it has none;
    - ``country_score``: country compared with those of the customer's earlier orders.

    ``score`` is their sum and ``main_reason`` names the largest. A non-positive price or zero
    quantity always scores ``threshold``. ``flagged`` marks orders at or above the threshold.
    Labels that differ only in case, Unicode form or surrounding whitespace are treated as equal.
    """
    mean_log_units, log_units_variance = history.agg(
        F.avg(_log_units()), F.var_pop(_log_units())
    ).first()
    expected_log_units = _smoothed_log_units(
        "customer", _smoothed_log_units("product", F.lit(mean_log_units or 0.0))
    )
    country_rarity = (F.col("orders_at_home") + 0.5) / (
        F.coalesce("orders_here", F.lit(0)) + 0.5
    )
    price_stats = F.coalesce("product_prices", "category_prices")
    components = {
        "quantity": F.when(F.col("quantity") == 0, threshold).otherwise(
            _gaussian_surprisal(
                _log_units() - expected_log_units, F.lit(log_units_variance or 0.0)
            )
        ),
        "price": F.when(F.col("price") <= 0, threshold).otherwise(
            _gaussian_surprisal(
                F.log("price") - price_stats["usual"], price_stats["variance"]
            )
        ),
        "country": F.when(F.isnotnull("country"), F.log(country_rarity)),
    }
    scored = _with_profiles(feed, history).select(
        "delivered.*",
        *(
            F.coalesce(expr, F.lit(0.0)).alias(f"{name}_score")
            for name, expr in components.items()
        ),
    )
    score = sum(F.col(f"{name}_score") for name in components)
    top_component = F.greatest(
        *(
            F.struct(F.col(f"{name}_score").alias("size"), F.lit(name).alias("of"))
            for name in components
        )
    )
    return scored.withColumns(
        {
            "score": score,
            "main_reason": F.when(score > 0, top_component["of"]),
            "flagged": score >= threshold,
        }
    )


def _with_profiles(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Join historical category, product, customer and customer-country statistics to each order."""
    corrections = build_spelling_corrections(
        history.select(*LABEL_COLUMNS).union(feed.select(*LABEL_COLUMNS))
    )
    feed = apply_spelling_corrections(
        feed.withColumn("delivered", F.struct("*")), corrections
    )
    log_price = F.log("price")
    price_stats = F.struct(
        F.avg(log_price).alias("usual"), F.var_pop(log_price).alias("variance")
    )
    price_stats = F.when(F.count(log_price) > 0, price_stats)
    category_stats = materialize(
        apply_spelling_corrections(
            history.where("category IS NOT NULL"), corrections, ["category"]
        )
        .groupBy("category")
        .agg(price_stats.alias("category_prices"))
    )
    product_stats = materialize(
        apply_spelling_corrections(
            history.where("product_name IS NOT NULL"), corrections, ["product_name"]
        )
        .groupBy("product_name")
        .agg(
            price_stats.alias("product_prices"),
            F.count(_log_units()).alias("product_orders"),
            F.sum(_log_units()).alias("product_units"),
        )
    )
    customer_country_keys = ["customer_id", "country"]
    customer_country_stats = materialize(
        apply_spelling_corrections(
            history.where("customer_id IS NOT NULL"), corrections, ["country"]
        )
        .groupBy(customer_country_keys)
        .agg(
            F.count("country").alias("orders_here"),
            F.count(_log_units()).alias("customer_orders"),
            F.sum(_log_units()).alias("customer_units"),
        )
    )
    customer_stats = materialize(
        customer_country_stats.groupBy("customer_id").agg(
            F.max("orders_here").alias("orders_at_home"),
            F.sum("customer_orders").alias("customer_orders"),
            F.sum("customer_units").alias("customer_units"),
        )
    )
    feed = join_lookup(feed, category_stats, ["category"])
    feed = join_lookup(feed, product_stats, ["product_name"])
    feed = join_lookup(feed, customer_stats, ["customer_id"])
    return join_lookup(
        feed,
        customer_country_stats.select(*customer_country_keys, "orders_here"),
        customer_country_keys,
    )


def _log_units() -> Column:
    """Return the log of the absolute quantity; null for zero, like the log of a non-positive price."""
    return F.log(F.abs(F.col("quantity").cast("double")))


def _smoothed_log_units(entity: str, prior: Column) -> Column:
    """Return an entity's mean log units, shrunk towards ``prior`` if it has little or no history."""
    total, count = (
        F.coalesce(f"{entity}_{name}", F.lit(0)) for name in ("units", "orders")
    )
    return (total + PRIOR_ORDERS * prior) / (count + PRIOR_ORDERS)


def _gaussian_surprisal(deviation: Column, variance: Column) -> Column:
    """Return a value's Gaussian negative log-likelihood, relative to that of the mean."""
    return deviation * deviation / (2 * (variance + MIN_SPREAD**2))
