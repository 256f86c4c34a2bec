"""Data quality audits for raw orders: duplicates, category conflicts, outliers and date gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like, most_frequent
from orderloom.functions.orders import total_amount
from orderloom.operators.percentiles import exact_percentiles
from orderloom.operators.skew import join_lookup, prefilter
from orderloom.operators.totals import aggregate_sales
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.scratch import materialize


def duplicate_order_audit(orders: DataFrame) -> DataFrame:
    """Return one row per duplicated order ID.

    ``kind`` is ``copy`` if all rows with that ID are identical and ``conflict`` otherwise.
    ``surplus_amount`` is the revenue overcounted because of exact duplicates.
    """
    surplus = F.coalesce(F.col("sales") - total_amount(), F.lit(0))
    orders_with_id = orders.where("order_id IS NOT NULL")
    duplicate_ids = materialize(
        orders_with_id.groupBy("order_id").count().where("count > 1")
    )
    variants = (
        prefilter(orders_with_id, duplicate_ids, ["order_id"])
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"), F.sum(total_amount()).alias("sales"))
    )
    return (
        variants.groupBy("order_id")
        .agg(
            F.sum("copies").alias("num_rows"),
            F.count("*").alias("num_variants"),
            F.when(F.count("*") == 1, "copy").otherwise("conflict").alias("kind"),
            cast_like(F.sum(surplus), variants, "sales").alias("surplus_amount"),
        )
        .where("num_rows > 1")
    )


def category_conflicts(orders: DataFrame) -> DataFrame:
    """Find products in multiple categories, with the row count and sales outside the main one."""
    categorized = orders.where("product_name IS NOT NULL AND category IS NOT NULL")
    category_sales = aggregate_sales(
        categorized.withColumn("total_amount", total_amount()),
        "product_name",
        "category",
    )
    main_category = most_frequent(
        F.struct("category", "num_amounts", "total_sales"), "num_rows"
    )
    other_sales = F.when(
        F.sum("num_amounts") > main_category["num_amounts"],
        F.sum("total_sales") - F.coalesce(main_category["total_sales"], F.lit(0)),
    )
    return (
        category_sales.groupBy("product_name")
        .agg(
            F.count("*").alias("num_categories"),
            F.sum("num_rows").alias("num_rows"),
            main_category["category"].alias("main_category"),
            (F.sum("num_rows") - F.max("num_rows")).alias("other_rows"),
            cast_like(other_sales, category_sales, "total_sales").alias("other_sales"),
        )
        .where("num_categories > 1")
    )


def price_outliers(orders: DataFrame, factor: int = 10) -> DataFrame:
    """Find orders priced at least ``factor`` times above or below their product's exact median.

    These are usually caused by a misplaced decimal point. Only positive prices are considered.
    """
    priced_orders = orders.where("product_name IS NOT NULL AND price > 0").select(
        "order_id", "order_date", "product_name", "quantity", "price"
    )
    percentiles = {"min_price": 0, "median_price": 50, "max_price": 100}
    median = F.col("median_price")
    products_with_outliers = (
        exact_percentiles(priced_orders, ["product_name"], "price", percentiles)
        .where(
            (F.col("max_price") >= median * factor)
            | (F.col("min_price") * factor <= median)
        )
        .select("product_name", "median_price")
    )
    price = F.col("price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_lookup(
            priced_orders,
            materialize(products_with_outliers),
            ["product_name"],
            "inner",
        )
        .withColumn("direction", direction)
        .where("direction IS NOT NULL")
    )


def order_date_gaps(orders: DataFrame) -> DataFrame:
    """Find the gaps between consecutive order dates for each country.

    A gap may indicate a missing upload. The window runs over one row per country and day.
    """
    days = (
        orders.where("order_date IS NOT NULL")
        .select("country", "order_date")
        .distinct()
    )
    previous_day = F.lag("order_date").over(
        Window.partitionBy("country").orderBy("order_date")
    )
    return days.select(
        "country",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("order_date", 1).alias("gap_end"),
        (F.datediff("order_date", previous_day) - 1).alias("num_days"),
    ).where("num_days > 0")
