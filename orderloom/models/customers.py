"""Customer segmentation and repeat-purchase propensity models.

Both aggregate the orders to one row per customer and materialize them before MLlib iterates.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import is_paid_purchase
from orderloom.sources.scratch import materialize


def customer_segments(
    enriched: DataFrame,
    first_day: date,
    last_day: date,
    num_segments: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) over a date range.

    Segments are k-means clusters of standardized recency, log purchase count and log sales.
    They are numbered from 1 by ascending mean sales.
    """
    customers = materialize(
        enriched.where(F.col("order_date").between(first_day, last_day))
        .where(F.isnotnull("customer_id") & is_paid_purchase())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(last_day), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("num_purchases"),
            F.sum("total_amount").alias("total_sales"),
        )
    )
    features = [F.col("recency_days"), F.log("num_purchases"), F.log("total_sales")]
    moments = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", F.lit(1))

    scaled = (
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(features, moments)
    )
    training = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(training)
    clustered = model.transform(training)
    mean_sales = dict(
        clustered.groupBy("prediction").agg(F.avg("total_sales")).collect()
    )
    clusters_by_sales = F.lit(sorted(mean_sales, key=mean_sales.get))
    segment = F.array_position(clusters_by_sales, F.col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))


def repeat_purchase_scores(
    orders: DataFrame, first_day: date, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict each customer's purchase probability in the ``horizon_days`` after ``cutoff``.

    A logistic regression is trained on the last horizon before the cutoff, with features as of
    its start and a label for whether the customer purchased during it. Scoring uses features as
    of the cutoff. Orders after the cutoff are never used.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    customers = materialize(
        orders.where(F.col("order_date").between(first_day, cutoff))
        .where("customer_id IS NOT NULL AND quantity > 0")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("num_purchases"),
            F.max("order_date").alias("last_order_date"),
            _customer_features(training_cutoff).alias("habits_then"),
            _customer_features(cutoff).alias("habits_now"),
        )
    )
    training = customers.where("habits_then IS NOT NULL").select(
        array_to_vector("habits_then").alias("features"),
        (F.col("last_order_date") > training_cutoff).cast("double").alias("label"),
    )
    num_examples, num_buyers = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_buyers < num_examples:
        model = LogisticRegression(regParam=1 / num_examples, maxIter=50, tol=1e-4).fit(
            training
        )
        weights = enumerate(model.coefficients.toArray().tolist())
        log_odds = sum(F.col("habits_now")[i] * weight for i, weight in weights)
        probability = 1 / (1 + F.exp(-log_odds - model.intercept))
    else:
        # With only one class in the training data, fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_buyers + 1) / (num_examples + 2))
    return customers.select(
        "customer_id",
        "num_purchases",
        "last_order_date",
        probability.alias("probability"),
    )


def _customer_features(as_of: date) -> Column:
    """Aggregate a customer's features as of a date. Returns null before their first purchase."""
    days_ago = F.datediff(F.lit(as_of), "order_date")
    order_age = F.when(days_ago >= 0, days_ago)
    counts = [
        F.count(order_age),
        F.count_if(order_age < 365),
        F.count_if(order_age < 91),
    ]
    recency = F.min(order_age)
    tenure = F.max(order_age)
    features = [recency / 365, *map(F.log1p, [recency, tenure, *counts])]
    return F.when(F.count(order_age) > 0, F.array(*features))
