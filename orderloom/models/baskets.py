"""Frequent itemset mining for products that a customer orders on the same day.

Itemsets grow one item at a time, in item ID order. Each basket has one row per frequent itemset
it contains, listing the candidate items with higher IDs that could extend it. Candidates that
form infrequent itemsets are pruned, so even a huge basket never enumerates all its subsets.
MLlib's FP-growth cannot limit itemset size and would take exponential time on the baskets of a
shared account.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_lookup
from orderloom.sources.scratch import materialize

BASKET_KEY = ("customer_id", "order_date")


def frequent_product_sets(
    orders: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` products.

    A basket is one customer's purchases on one day. An itemset must reach ``min_support`` and
    appear in at least ``min_baskets`` baskets. ``lift`` is the ratio of its observed support to
    the support expected if its products were independent.
    """
    purchases = (
        orders.where("quantity > 0").select(*BASKET_KEY, "product_name").dropna()
    )
    total_baskets = purchases.select(*BASKET_KEY).distinct().count()
    min_count = max(min_baskets, ceil(total_baskets * Fraction(str(min_support))))
    is_frequent = F.col("count") >= min_count

    # A product's row count is an upper bound on its basket count, so prefilter on it to limit
    # basket size. Integer IDs are cheaper to shuffle than names.
    candidate_products = purchases.groupBy("product_name").count().where(is_frequent)
    item_id = F.monotonically_increasing_id().alias("item")
    products = materialize(candidate_products.select("product_name", item_id))
    baskets = materialize(
        join_lookup(purchases, products, ["product_name"], "inner")
        .groupBy(*BASKET_KEY)
        .agg(F.sort_array(F.collect_set("item")).alias("later"))
        .select("later")
    )
    item_counts = (
        baskets.select(F.explode("later").alias("item")).groupBy("item").count()
    )
    item_counts = materialize(item_counts.where(is_frequent))

    candidates = baskets.withColumn("items", F.array().cast("array<bigint>"))
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(
            _prune_candidates(candidates, levels[-1]) if levels else candidates
        )
        grouped = candidates.select("items", F.explode("later").alias("item")).groupBy(
            "items", "item"
        )
        levels.append(materialize(grouped.count().where(is_frequent)))
    itemsets = reduce(DataFrame.union, levels)
    itemsets = itemsets.select(
        F.array_append("items", F.col("item")).alias("items"), "count"
    )
    return _format_itemsets(
        itemsets, item_counts.join(products, "item"), total_baskets, max_size
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each of its candidate items except the last."""
    return (
        candidates.select("*", F.posexplode("later").alias("place", "item"))
        .where(F.col("place") < F.size("later") - 1)
        .select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        )
    )


def _prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only the candidate items that extend their itemset to a frequent one."""
    extensions = materialize(
        frequent.groupBy("items").agg(F.collect_list("item").alias("allowed"))
    )
    joined = join_lookup(
        candidates.where(F.size("later") > 1), extensions, ["items"], "inner"
    )
    return joined.select("items", F.array_intersect("later", "allowed").alias("later"))


def _format_itemsets(
    itemsets: DataFrame, products: DataFrame, total_baskets: int, max_size: int
) -> DataFrame:
    support = F.col("count") / total_baskets
    item_supports = products.select(
        "item", "product_name", support.alias("own_support")
    )
    named_itemsets = (
        itemsets.withColumn("item", F.explode("items"))
        .join(item_supports, "item")
        .groupBy("items", "count")
        .agg(
            F.sort_array(F.collect_list("product_name")).alias("names"),
            F.product("own_support").alias("by_chance"),
        )
    )
    return named_itemsets.select(
        *(F.get("names", i).alias(f"product_{i + 1}") for i in range(max_size)),
        F.col("count").alias("num_baskets"),
        support.alias("support"),
        (support / F.col("by_chance")).alias("lift"),
    )
