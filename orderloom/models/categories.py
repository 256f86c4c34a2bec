"""Predict a product's category from its name.

The features are the individual words and the full name. Each feature votes for its most frequent
category, weighted by how consistently and how often they co-occur. The model is a table of feature
weights rather than an in-memory vector, so it scales with the product catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import most_frequent
from orderloom.functions.text import distinct_words, normalize_text
from orderloom.operators.skew import join_lookup
from orderloom.sources.scratch import materialize

# Vote weights are confidences raised to this power, so that one discriminative word, such as the
# product type, outweighs the many uninformative words in a long description.
VOTE_WEIGHT_EXPONENT = 8


def predict_categories(labelled: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each distinct product name in the incoming orders.

    The model is trained only on ``labelled``, and ``is_new`` flags names not seen in training.
    Names with no known features fall back to the most frequent training category.
    """
    examples = materialize(
        labelled.where("product_name IS NOT NULL AND category IS NOT NULL")
        .groupBy("product_name", "category")
        .count()
        .withColumn("key", normalize_text("product_name"))
    )
    default_category = _majority_category(examples, by=[]).first().category
    names = materialize(
        incoming.where("product_name IS NOT NULL")
        .select("product_name")
        .distinct()
        .withColumn("key", normalize_text("product_name"))
    )
    features = names.select(
        "product_name", F.explode(_word_and_name_features()).alias("clue")
    )
    votes = join_lookup(
        features, materialize(_learn_feature_weights(examples)), ["clue"], "inner"
    )
    predictions = _majority_category(
        votes.withColumnRenamed("vote", "count"), by=["product_name"]
    )
    known_names = examples.select(
        "product_name", F.lit(True).alias("is_known")
    ).distinct()
    return (
        names.join(predictions, "product_name", "left")
        .join(known_names, "product_name", "left")
        .select(
            "product_name",
            F.isnull("is_known").alias("is_new"),
            F.coalesce("category", F.lit(default_category)).alias("predicted_category"),
        )
    )


def fill_categories(labelled: DataFrame, incoming: DataFrame) -> DataFrame:
    """Impute null or blank categories in the incoming orders with predictions.

    ``category_is_predicted`` flags the imputed rows. Rows without a product name are unchanged.
    """
    has_category = F.coalesce(F.trim("category") != "", F.lit(False))
    predictions = predict_categories(
        labelled.where(has_category), incoming.where(~has_category)
    )
    is_predicted = ~has_category & F.isnotnull("predicted_category")
    category = F.when(is_predicted, F.col("predicted_category")).otherwise(
        F.col("category")
    )
    return (
        join_lookup(incoming, materialize(predictions.drop("is_new")), ["product_name"])
        .withColumns({"category": category, "category_is_predicted": is_predicted})
        .drop("predicted_category")
    )


def _full_name_feature() -> Column:
    # Words never contain "=", so the prefix stops a one-word name from colliding with that word.
    return F.concat(F.lit("="), "key")


def _word_and_name_features() -> Column:
    return F.array_append(distinct_words("key"), _full_name_feature())


def _learn_feature_weights(examples: DataFrame) -> DataFrame:
    """Return one row per feature with its category and vote weight.

    Full-name features count orders. Word features count products, each under its majority
    category, so that best sellers and mislabelled orders do not bias shared words.
    """
    products = _majority_category(examples, by=["key"])
    occurrences = products.select(
        F.explode(distinct_words("key")).alias("clue"), "category"
    )
    words = _majority_category(occurrences.withColumn("count", F.lit(1)), by=["clue"])
    features = words.unionByName(
        products.withColumn("clue", _full_name_feature()).drop("key")
    )
    confidence = F.col("best") / (F.col("total") + 0.5)
    return features.select(
        "clue", "category", F.pow(confidence, VOTE_WEIGHT_EXPONENT).alias("vote")
    )


def _majority_category(counts: DataFrame, by: list[str]) -> DataFrame:
    """Return each group's top category by summed ``count``, with that sum and the group total."""
    return (
        counts.groupBy(*by, "category")
        .agg(F.sum("count").alias("count"))
        .groupBy(*by)
        .agg(
            most_frequent("category", "count").alias("category"),
            F.max("count").alias("best"),
            F.sum("count").alias("total"),
        )
    )
