"""Product reports: top sellers, Pareto (ABC) analysis and year-over-year price-volume bridge."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.functions.orders import is_paid_purchase
from orderloom.operators.sliced_window import SlicedWindow
from orderloom.operators.totals import aggregate_sales


def top_products_by_country(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by sales in each country, breaking ties by name.

    Spark applies the limit in every task before it shuffles by country, so a country's task
    receives only the top ``n`` rows from each partition.
    """
    priced_orders = enriched.where(
        "product_name IS NOT NULL AND total_amount IS NOT NULL"
    )
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("total_sales"), "product_name"
    )
    return (
        aggregate_sales(priced_orders, "country", "product_name")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= n)
        .select("country", "position", "product_name", "total_sales", "total_units")
    )


def product_revenue_pareto(
    enriched: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive sales and assign ABC classes by cumulative sales share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of
    sales, in B if they account for less than ``b_percent``, and in C otherwise.
    """
    products = (
        aggregate_sales(enriched.where("product_name IS NOT NULL"), "product_name")
        .where(F.col("total_sales") > 0)
        .select(
            "product_name", "total_sales", F.lit(1).cast("bigint").alias("products")
        )
    )
    rank_window = SlicedWindow([], [-F.col("total_sales"), "product_name"])
    ranked = rank_window.with_sums(
        rank_window.slice_all(products), "products", "total_sales"
    )
    running_total = F.col("total_sales_so_far")
    total = F.col("total_sales_overall")
    prior_x100 = (running_total - F.col("total_sales")) * 100
    abc_class = F.when(prior_x100 < total * a_percent, "A").when(
        prior_x100 < total * b_percent, "B"
    )
    return ranked.select(
        "product_name",
        "total_sales",
        F.col("products_so_far").alias("position"),
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def price_volume_bridge(enriched: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Decompose each category's change in sales between two years into three effects.

    For products sold in both years, ``volume_effect`` is the change in units times the old
    average price, and ``price_effect`` is the remaining change. ``range_effect`` comes from
    products sold in only one of the years. Only paid purchases are included.
    """

    def sum_for_year(year: int, col_name: str) -> Column:
        return F.sum(F.when(F.col("year") == year, F.col(col_name)).otherwise(0))

    def is_in_year(year: int) -> Column:
        # A date range allows predicate pushdown, unlike a filter on the derived year column.
        order_date = F.col("order_date")
        return (order_date >= date(year, 1, 1)) & (order_date < date(year + 1, 1, 1))

    products = (
        enriched.where(
            is_paid_purchase() & (is_in_year(old_year) | is_in_year(new_year))
        )
        .groupBy("category", "product_name")
        .agg(
            sum_for_year(old_year, "quantity").alias("old_units"),
            sum_for_year(new_year, "quantity").alias("new_units"),
            sum_for_year(old_year, "total_amount").alias("old_sales"),
            sum_for_year(new_year, "total_amount").alias("new_sales"),
        )
    )
    old_units = F.col("old_units")
    new_units = F.col("new_units")
    sold_in_both_years = (old_units > 0) & (new_units > 0)
    sales_change = F.col("new_sales") - F.col("old_sales")
    volume_effect = _scale_to_cents(
        F.col("old_sales"), new_units - old_units, old_units
    )
    exprs = {
        "old_sales": F.col("old_sales"),
        "new_sales": F.col("new_sales"),
        "volume_effect": F.when(sold_in_both_years, volume_effect).otherwise(0),
        "price_effect": F.when(
            sold_in_both_years, sales_change - volume_effect
        ).otherwise(0),
        "range_effect": F.when(sold_in_both_years, 0).otherwise(sales_change),
    }
    return products.groupBy("category").agg(
        *(
            cast_like(F.sum(expr), products, "old_sales").alias(name)
            for name, expr in exprs.items()
        )
    )


def _scale_to_cents(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply a positive amount by a fraction and round to cents, half away from zero.

    Uses integer arithmetic, because decimal division would lose precision at six decimal places.
    """
    integer_type = "decimal(38,0)"
    dividend = (amount * 200).cast(integer_type) * F.abs(numerator) + denominator
    divisor = denominator.cast(integer_type) * 2
    cents = ((dividend - dividend % divisor) / divisor).cast(integer_type)
    return (F.when(numerator < 0, -cents).otherwise(cents) / 100).cast("decimal(33,2)")
