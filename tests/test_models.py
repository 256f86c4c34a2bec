"""Tests that validate the models against brute-force implementations or holdout data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import chain, combinations
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.models import (
    baskets,
    categories,
    customers,
    pricing,
    queries,
    seasonality,
    unusual,
)
from orderloom.models.queries import (
    FIRST_DAY,
    FORECAST_CUTOFF,
    LAST_DAY,
    SCORING_CUTOFF,
)
from orderloom.operators.enrich import enrich_sales
from orderloom.sources.inputs import enriched_orders, order_feed, raw_orders
from tests.helpers import assert_same_rows, deliveries, connect_duckdb, orders, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.price_tier_refit,
        queries.seasonal_factors,
        queries.daily_sales_forecast,
        queries.forecast_accuracy,
        queries.customer_segments,
        queries.repeat_purchase_scores,
        queries.category_prediction,
        queries.fill_missing_categories,
        queries.unusual_order_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def reference_refit(prices):
    labels = ["Budget", "Standard", "Premium"]
    initial_tiers = [(price >= 100) + (price >= 500) for price in prices]
    previous_tiers, tiers = None, initial_tiers
    while tiers != previous_tiers:
        clusters = {tier: [] for tier in sorted(set(tiers))}
        for price, tier in zip(prices, tiers):
            clusters[tier].append(price)
        centroids = {
            tier: fmean(map(math.log, group)) for tier, group in clusters.items()
        }
        previous_tiers = tiers
        tiers = [
            min(centroids, key=lambda t: abs(centroids[t] - math.log(p)))
            for p in prices
        ]
    moved = Counter(
        tier for tier, initial in zip(tiers, initial_tiers) if tier != initial
    )
    return [
        (
            labels[tier],
            min(group),
            max(group),
            len(group),
            math.exp(centroids[tier]),
            moved[tier],
        )
        for tier, group in clusters.items()
    ]


def test_price_tiers_match_reference_implementation(spark, data_dir):
    prices = [
        row.price for row in raw_orders(spark, data_dir).where("price > 0").collect()
    ]
    assert_same_rows(queries.price_tier_refit(spark, data_dir), reference_refit(prices))


@pytest.mark.parametrize(
    "prices", ["5.00", "1.00 99.00 600.00", "99.00 100.00 499.00 500.00"]
)
def test_empty_price_tier_stays_empty(spark, prices):
    orders_df = orders(spark, *({"price": price} for price in prices.split()))
    tiers_df = pricing.refit_price_tiers(orders_df)
    assert_same_rows(
        tiers_df, reference_refit([row.price for row in orders_df.collect()])
    )
    assert tiers_df.where("price_category = 'Standard'").isEmpty()


def test_seasonal_model_matches_actual_totals_per_period(spark, data_dir):
    calendar = [
        FIRST_DAY + timedelta(days) for days in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    periods = {
        day: [
            ("year", day.year),
            ("month", day.month),
            ("day_of_week", day.isoweekday() % 7 + 1),
        ]
        for day in calendar
    }
    actual = Counter(
        (category, *period)
        for category, day in values(
            raw_orders(spark, data_dir), "category", "order_date"
        )
        for period in periods.get(day, [])
    )
    fitted = {
        row[:3]: row for row in queries.seasonal_factors(spark, data_dir).collect()
    }
    category_names = {key[0] for key in actual}
    assert len(fitted) == 22 * len(category_names)

    modelled = Counter()
    for name in category_names:
        for period_type, count in (("month", 12), ("day_of_week", 7)):
            factors = [
                fitted[name, period_type, period].factor
                for period in range(1, count + 1)
            ]
            assert fmean(factors) == pytest.approx(1)
        for day_periods in periods.values():
            expected = math.prod(fitted[name, *period].factor for period in day_periods)
            modelled.update({(name, *period): expected for period in day_periods})
    for key, row in fitted.items():
        assert row.num_rows == actual[key] == pytest.approx(modelled[key], rel=1e-10)
        assert (row.factor == 0) == (row.num_rows == 0)


def test_forecast_beats_daily_mean_baseline_on_holdout_days(spark, large_sample_dir):
    daily_totals = connect_duckdb(large_sample_dir).sql("""
        SELECT category, order_date, count(*), coalesce(CAST(sum(quantity * price) AS DOUBLE), 0)
        FROM raw_orders
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    """).fetchall()
    actual = {
        (category, day): np.array(metrics) for category, day, *metrics in daily_totals
    }
    means = Counter()
    for (category, day), metrics in actual.items():
        if FIRST_DAY <= day <= FORECAST_CUTOFF:
            means[category] += metrics / ((FORECAST_CUTOFF - FIRST_DAY).days + 1)

    forecast = queries.daily_sales_forecast(spark, large_sample_dir).collect()
    assert len({row[:2] for row in forecast}) == len(forecast) == 28 * len(means)
    errors = sum(abs(np.array(row[2:]) - actual.get(row[:2], 0)) for row in forecast)
    baseline_errors = sum(
        abs(means[row.category] - actual.get(row[:2], 0)) for row in forecast
    )
    assert all(errors <= 0.85 * baseline_errors)

    accuracy_df = queries.forecast_accuracy(spark, large_sample_dir)
    error_columns = ("rows_error", "sales_error", "mean_rows_error", "mean_sales_error")
    totals_df = accuracy_df.groupBy().sum(*error_columns)
    assert list(totals_df.first()) == pytest.approx([*errors, *baseline_errors])


def test_forecast_is_valid_and_ignores_orders_outside_training_window(spark, data_dir):
    forecast = queries.daily_sales_forecast(spark, data_dir).collect()
    assert all(0 <= value < math.inf for row in forecast for value in row[2:])
    in_training_window = F.col("order_date").between(FIRST_DAY, FORECAST_CUTOFF)
    df = enriched_orders(spark, data_dir).where(in_training_window)
    assert_same_rows(
        seasonality.daily_sales_forecast(df, FIRST_DAY, FORECAST_CUTOFF), forecast
    )


def test_forecast_extends_weekly_seasonality_across_year_boundary(spark):
    mondays = [date(2024, 11, 4) + timedelta(weeks=week) for week in range(9)]
    train_df = enrich_sales(
        orders(spark, *({"order_date": day} for day in mondays * 3))
    )
    forecast = seasonality.daily_sales_forecast(
        train_df, mondays[0], date(2024, 12, 31), 7
    )
    assert_same_rows(
        forecast.where("forecast_rows > 0"), [("Home", date(2025, 1, 6), 3.0, 30.0)]
    )


@pytest.mark.parametrize("large", [False, True])
def test_frequent_itemsets_match_brute_force_counts(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    names = [f"product {number}" for number in range(22)]
    transactions = [rng.sample(names, rng.choice([1, 2, 3, 5])) for _ in range(200)] + [
        names
    ] * 2
    rows = [
        {"customer_id": customer_id, "product_name": name}
        for customer_id, basket in enumerate(transactions)
        for name in basket * 2
    ]

    itemsets = (
        combinations(sorted(basket), size)
        for basket in transactions
        for size in (2, 3, 4)
    )
    counts = Counter(chain.from_iterable(itemsets))
    expected = [
        (*s, *[None] * (4 - len(s)), count) for s, count in counts.items() if count >= 3
    ]
    actual = baskets.frequent_product_sets(orders(spark, *rows))
    assert_same_rows(actual.drop("support", "lift"), expected)


def test_segments_have_lower_inertia_than_sales_quartiles(spark, sample_dir):
    segments_df = queries.customer_segments(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql("""
        SELECT customer_id, DATE '2025-12-31' - max(order_date), count(*), sum(quantity * price)
        FROM raw_orders
        WHERE year(order_date) BETWEEN 2023 AND 2025
            AND customer_id IS NOT NULL AND quantity > 0 AND price > 0
        GROUP BY customer_id
    """)
    assert_same_rows(segments_df.drop("segment"), expected.fetchall())

    pdf = segments_df.toPandas().astype({"total_sales": float})
    features = pd.concat(
        [pdf.recency_days, np.log(pdf[["num_purchases", "total_sales"]])], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2).sum().sum()
        )

    quartiles = (pdf.total_sales.rank(method="first") - 1) * 4 // len(pdf)
    assert compute_inertia(pdf.segment) <= 0.8 * compute_inertia(quartiles)
    mean_sales = pdf.groupby("segment").total_sales.mean()
    assert list(mean_sales.sort_values().index) == [1, 2, 3, 4]
    centroids = features.groupby(pdf.segment).mean().to_numpy()
    nearest = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest == pdf.segment).mean() >= 0.97


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_segment_count_is_capped_by_distinct_customer_profiles(spark, kinds):
    rows = (
        {"customer_id": number, "quantity": number % kinds + 1} for number in range(6)
    )
    actual = customers.customer_segments(
        enrich_sales(orders(spark, *rows)), FIRST_DAY, LAST_DAY
    )
    assert all(row.segment == row.customer_id % kinds + 1 for row in actual.collect())


def test_repeat_purchase_scores_beat_constant_baseline(spark, sample_dir):
    outcomes = connect_duckdb(sample_dir).sql("""
        SELECT
            customer_id,
            count(*) FILTER (order_date <= '2025-09-30') AS num_purchases,
            max(order_date) FILTER (order_date <= '2025-09-30'),
            bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31')
        FROM raw_orders
        WHERE customer_id IS NOT NULL AND quantity > 0 AND order_date >= '2023-01-01'
        GROUP BY customer_id
        HAVING num_purchases > 0
        ORDER BY customer_id
    """).fetchall()
    scores = sorted(queries.repeat_purchase_scores(spark, sample_dir).collect())
    assert [row[:3] for row in scores] == [row[:3] for row in outcomes]
    labels = np.array([row[3] for row in outcomes])
    probabilities = np.array([row.probability for row in scores])
    assert ((probabilities - labels) ** 2).mean() <= 0.85 * labels.var()

    train_df = raw_orders(spark, sample_dir).where(
        F.col("order_date") <= SCORING_CUTOFF
    )
    assert_same_rows(
        customers.repeat_purchase_scores(train_df, FIRST_DAY, SCORING_CUTOFF), scores
    )


def test_repeat_purchase_scores_with_minimal_training_data(spark, awkward_dir):
    new_customer_df = orders(spark, {"order_date": SCORING_CUTOFF})
    cold_start_df = customers.repeat_purchase_scores(
        new_customer_df, FIRST_DAY, SCORING_CUTOFF
    )
    assert values(cold_start_df, "probability") == [(0.5,)]
    scores = queries.repeat_purchase_scores(spark, awkward_dir).collect()
    assert scores and all(0 <= row.probability <= 1 for row in scores)


def test_category_prediction_beats_majority_baseline_including_unseen_names(
    spark, sample_dir
):
    labelled = values(
        raw_orders(spark, sample_dir).select("product_name", "category").dropna()
    )
    feed_rows = values(order_feed(spark, sample_dir), "product_name", "category")
    predictions = queries.category_prediction(spark, sample_dir).collect()
    train_names = {name for name, _ in labelled}
    feed_names = {name for name, _ in feed_rows if name is not None}
    expected_is_new = [(name, name not in train_names) for name in feed_names]
    assert_same_rows([row[:2] for row in predictions], expected_is_new)

    predicted = {row.product_name: row.predicted_category for row in predictions}
    ((majority_class, _),) = Counter(category for _, category in labelled).most_common(
        1
    )
    complete_rows = [row for row in feed_rows if None not in row]
    for rows in (
        complete_rows,
        [row for row in complete_rows if row[0] not in train_names],
    ):
        num_errors = sum(predicted[name] != category for name, category in rows)
        assert num_errors <= 0.25 * sum(
            majority_class != category for _, category in rows
        )


def test_discriminative_token_determines_category_regardless_of_position(spark):
    filler = " with a fine box and free delivery"
    examples = [(f"{brand} Kettle{filler}", "Kitchen") for brand in ("Ana", "Bo")]
    examples += [(f"{brand} Drone{filler}", "Gadgets") for brand in ("Ana", "Bo", "Cy")]
    train_df = orders(spark, *({"product_name": n, "category": c} for n, c in examples))
    expected = {
        f"Cy{filler * 300} KETTLE": "Kitchen",
        "unheard of": "Gadgets",
        "": "Gadgets",
    }
    test_df = orders(spark, *({"product_name": name} for name in [*expected, None]))
    predictions_df = categories.predict_categories(
        train_df, test_df.select("product_name")
    )
    assert (
        dict(values(predictions_df, "product_name", "predicted_category")) == expected
    )

    cold_start_df = categories.predict_categories(train_df.limit(0), test_df)
    assert values(cold_start_df, "is_new", "predicted_category") == [(True, None)] * 3


def test_only_missing_categories_are_imputed(spark):
    pen = {"product_name": "Pen", "category": "Paper"}
    train_df = orders(spark, {}, *[{"category": " "}] * 5, pen)
    feed_df = deliveries(
        spark,
        {"category": None},
        {"category": "", "product_name": "Red pen"},
        {"category": "Toys"},
        {"category": None, "product_name": None},
    )
    imputed_df = categories.fill_categories(train_df, feed_df).orderBy("delivery_id")
    assert imputed_df.columns == [*feed_df.columns, "category_is_predicted"]
    expected = [("Home", True), ("Paper", True), ("Toys", False), (None, False)]
    assert values(imputed_df, "category", "category_is_predicted") == expected


def test_each_anomaly_type_is_flagged_with_correct_reason(spark):
    history_df = orders(
        spark, *[{"quantity": 1}, {"quantity": 2, "price": "11.00"}] * 2000
    )
    anomalies = [
        ({"price": "1000.00"}, "price"),
        ({"price": "0.00"}, "price"),
        ({"quantity": -400}, "quantity"),
        ({"country": "Peru"}, "country"),
    ]
    inliers = [
        {},
        {"customer_id": 9, "product_name": "new"},
        dict.fromkeys(history_df.columns),
    ]
    feed_df = deliveries(spark, *(anomaly for anomaly, _ in anomalies), *inliers)
    scores = (
        unusual.score_order_anomalies(history_df, feed_df)
        .orderBy("delivery_id")
        .collect()
    )
    reasons = [row.main_reason if row.flagged else None for row in scores]
    assert reasons == [reason for _, reason in anomalies] + [None] * len(inliers)


def test_case_variants_and_unseen_names_do_not_affect_anomaly_flags(spark):
    history_df = orders(spark, *[{}, {"price": "11.00"}] * 3000)
    outliers = [{"product_name": name, "price": "1000.00"} for name in ("LAMP", "new")]
    feed_df = deliveries(
        spark, {"country": "CHILE"}, outliers[0] | {"category": None}, outliers[1]
    )
    scores_df = unusual.score_order_anomalies(history_df, feed_df).orderBy(
        "delivery_id"
    )
    expected = [
        ("Lamp", "CHILE", False),
        ("LAMP", "Chile", True),
        ("new", "Chile", True),
    ]
    assert values(scores_df, "product_name", "country", "flagged") == expected


@pytest.mark.parametrize("cheapest", [50, 55])
def test_price_equidistant_from_two_centroids_is_assigned_to_lower_tier(
    spark, cheapest
):
    orders_df = orders(
        spark, *({"price": str(cheapest * factor)} for factor in (1, 2, 8))
    )
    tiers = values(pricing.refit_price_tiers(orders_df), "price_category", "num_rows")
    assert tiers == [("Budget", 2), ("Standard", 1)]


def test_seasonal_factors_raise_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(seasonality, "MAX_SWEEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        queries.seasonal_factors(spark, awkward_dir).collect()


def test_forecast_converges_with_sparse_orders_in_partial_year(spark):
    days = [FIRST_DAY] * 50 + [date(2025, 6, 3)]
    sparse_df = enrich_sales(orders(spark, *({"order_date": day} for day in days)))
    assert (
        seasonality.daily_sales_forecast(
            sparse_df, FIRST_DAY, date(2025, 12, 3)
        ).count()
        == 28
    )


def test_injected_price_errors_are_flagged_with_few_false_positives(spark, sample_dir):
    # Every fiftieth price is corrupted for the test.
    is_corrupt = F.col("delivery_id") % 50 == 0
    feed_df = order_feed(spark, sample_dir).where(
        "price > 0 AND product_name IS NOT NULL"
    )
    feed_df = feed_df.withColumn(
        "price", F.col("price") * F.when(is_corrupt, 100).otherwise(1)
    )
    scores_df = unusual.score_order_anomalies(raw_orders(spark, sample_dir), feed_df)
    flag_rate = dict(
        values(scores_df.groupBy(is_corrupt).agg(F.avg(F.col("flagged").cast("int"))))
    )
    assert flag_rate[True] > 0.85 and flag_rate[False] < 0.02


def test_anomaly_scores_are_finite_and_match_on_large_data_path(
    spark, awkward_dir, request
):
    scores = queries.unusual_order_scores(spark, awkward_dir).collect()
    assert len(scores) == order_feed(spark, awkward_dir).count()
    assert all(0 <= row.score < math.inf for row in scores)
    request.getfixturevalue("as_if_large")
    assert_same_rows(queries.unusual_order_scores(spark, awkward_dir), scores)
