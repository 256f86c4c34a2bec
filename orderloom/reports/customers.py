"""Customer reports: running spend, cohort retention and returns.

A shared account can heavily skew the orders toward one customer ID, so no step here sorts all
rows of such a customer in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.operators.skew import HeavyKeys, join_lookup, prefilter
from orderloom.operators.sliced_window import SlicedWindow
from orderloom.operators.totals import aggregate_sales
from orderloom.sources.scratch import materialize

_ORDER_POSITION_KEYS = ("customer_id", "order_date", "order_id")


def customer_running_spend(enriched: DataFrame) -> DataFrame:
    """Compute the per-customer rank and running spend of each order with a customer and date.

    Orders are sorted by date, then by ID with nulls last. Tied rows share the same ``order_no``
    and ``spend_to_date``. ``days_since_previous`` is measured from the customer's previous
    distinct order date.
    """
    orders = enriched.where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    ).select(*_ORDER_POSITION_KEYS, "total_amount")
    heavy_keys = HeavyKeys.find(orders, ["customer_id"])
    if heavy_keys is None:
        return _running_spend(orders)
    non_skewed, skewed = heavy_keys.split(orders)
    return _running_spend(non_skewed).unionByName(_running_spend_skewed(skewed))


def _running_spend(orders: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    epoch_day = F.unix_date("order_date")
    running_window = customer_window.orderBy(epoch_day, F.asc_nulls_last("order_id"))
    earlier_days = customer_window.orderBy(epoch_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return orders.withColumns(
        {
            "order_no": F.rank().over(running_window).cast("bigint"),
            "spend_to_date": F.sum("total_amount").over(running_window),
            "days_since_previous": F.datediff(
                "order_date", F.max("order_date").over(earlier_days)
            ),
        }
    )


def _running_spend_skewed(orders: DataFrame) -> DataFrame:
    """Compute running spend for skewed customers once per order key, then join it to the rows."""
    order_totals = orders.groupBy(*_ORDER_POSITION_KEYS).agg(
        F.count("*").alias("rows"),
        F.count("total_amount").alias("amounts"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spend"),
    )
    running_window = SlicedWindow(
        ["customer_id"], ["order_date", F.isnull("order_id"), "order_id"]
    )
    sliced = running_window.slice_all(order_totals)
    metrics = running_window.with_sums(sliced, "rows", "amounts", "spend").select(
        *_ORDER_POSITION_KEYS,
        (F.col("rows_so_far") - F.col("rows") + 1).alias("order_no"),
        F.when(F.col("amounts_so_far") > 0, F.col("spend_so_far")).alias(
            "spend_to_date"
        ),
    )
    day_keys = ["customer_id", "order_date"]
    previous_day = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    date_gaps = (
        sliced.select(day_keys)
        .distinct()
        .withColumn("days_since_previous", F.datediff("order_date", previous_day))
    )
    metrics = materialize(join_lookup(metrics, materialize(date_gaps), day_keys))
    return join_lookup(orders, metrics, _ORDER_POSITION_KEYS)


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    orders = enriched.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    # With one row per customer and month, the row count equals the distinct customer count.
    active = aggregate_sales(
        orders, "customer_id", F.trunc("order_date", "month").alias("active_in")
    )
    first_month = F.min("active_in").over(Window.partitionBy("customer_id"))
    cohort_metrics = (
        active.withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", F.months_between("active_in", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            cast_like(F.sum("total_sales"), active, "total_sales").alias("total_sales"),
        )
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def return_matching(orders: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product on or before that date.

    A return is a row with a negative quantity. Ties between same-day purchases are broken by
    highest order ID, then highest price. The purchase columns are null for unmatched returns.

    This is an as-of join. Both sides are aggregated to one row per customer, product and day, a
    window forward-fills the latest purchase, and the result is joined back to the returns.
    """
    item_keys = ["customer_id", "product_name"]
    day_keys = [*item_keys, "order_date"]
    is_return = F.col("quantity") < 0
    returns = materialize(
        orders.where(is_return).select(
            "order_id", "order_date", *item_keys, "quantity", "price"
        )
    )
    purchase = F.when(
        F.col("quantity") > 0, F.struct("order_date", "order_id", "price")
    )
    latest_purchase = F.max("purchase").over(
        Window.partitionBy(item_keys).orderBy("order_date")
    )
    matches = (
        prefilter(orders.dropna(subset=day_keys), returns, item_keys)
        .groupBy(day_keys)
        .agg(
            F.max(purchase).alias("purchase"), F.bool_or(is_return).alias("has_return")
        )
        .withColumn("purchase", latest_purchase)
        .where("has_return AND purchase IS NOT NULL")
        .select(
            *day_keys,
            F.col("purchase.order_id").alias("purchase_order_id"),
            F.col("purchase.order_date").alias("purchase_date"),
            F.col("purchase.price").alias("purchase_price"),
            F.datediff("order_date", "purchase.order_date").alias("days_held"),
        )
    )
    return join_lookup(returns, materialize(matches), day_keys)


def product_return_rates(orders: DataFrame) -> DataFrame:
    """Compute the unit return rate and related metrics for each product with returns.

    ``num_unmatched`` counts returns with no matching purchase. ``num_overpaid`` counts returns
    refunded at more than the purchase price.
    """
    product_orders = orders.where("product_name IS NOT NULL")
    units_sold = product_orders.groupBy("product_name").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("units_sold")
    )
    return_metrics = (
        return_matching(product_orders)
        .groupBy("product_name")
        .agg(
            (-F.sum("quantity")).alias("units_returned"),
            F.count("*").alias("num_returns"),
            F.count_if(F.isnull("purchase_date")).alias("num_unmatched"),
            F.count_if(F.col("price") > F.col("purchase_price")).alias("num_overpaid"),
            F.avg("days_held").alias("avg_days_held"),
        )
    )
    return units_sold.join(return_metrics, "product_name").select(
        *units_sold.columns,
        "units_returned",
        F.try_divide("units_returned", "units_sold").alias("return_rate"),
        *return_metrics.columns[2:],
    )
