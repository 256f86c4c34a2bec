"""Seasonal decomposition and forecasting of orders by category.

Daily order counts are modelled as a yearly level times a month factor times a weekday factor.
Spark aggregates the orders to one row per category and day, and fits the categories in parallel.
Each fit receives at most one row per day in the date range.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_null_safe
from orderloom.operators.totals import aggregate_sales

TOLERANCE = 1e-13
MAX_SWEEPS = 1000
# With sparse orders in a partial year, some factors converge to zero very slowly. A forecast is
# considered converged once an iteration changes every daily count by less than this tolerance.
FORECAST_SLACK = 1e-4


def seasonal_factors(enriched: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit each category's ``year``, ``month`` and ``day_of_week`` factors over a date range.

    Month and weekday factors average 1, so a year's factor is its baseline daily order count.
    Fitted and actual counts have the same total in every period.
    """

    def fit_category(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(first_day, last_day)
        counts = _align_to_calendar(days, "num_rows", calendar)
        components = {
            "year": calendar.year,
            "month": calendar.month,
            "day_of_week": _day_of_week(calendar),
        }
        periods, codes = zip(
            *(np.unique(values, return_inverse=True) for values in components.values())
        )
        fitted = zip(components, periods, codes, _fit_factors(counts, codes))
        return pd.concat(
            pd.DataFrame(
                {
                    "category": key[0],
                    "kind": component,
                    "period": period,
                    "num_rows": np.bincount(code, counts).astype("int64"),
                    "factor": factors,
                }
            )
            for component, period, code, factors in fitted
        )

    schema = "category string, kind string, period int, num_rows bigint, factor double"
    days = _daily_totals(enriched, first_day, last_day)
    return days.groupBy("category").applyInPandas(fit_category, schema)


def daily_sales_forecast(
    enriched: DataFrame, first_day: date, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each category's daily row count and sales for the days after ``cutoff``.

    Only orders from ``first_day`` to ``cutoff`` are used. Years are counted back from the end
    of the horizon, so forecast days share their level with the latest observed days. Sales are
    the row count times the median daily sales per row, which is robust to data entry errors.
    """
    if not 0 < horizon_days <= 180:
        raise ValueError("horizon_days must be from 1 to 180")

    def forecast_category(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(first_day, cutoff + timedelta(days=horizon_days))
        past = slice(None, -horizon_days)
        future = slice(-horizon_days, None)
        years_back = np.arange(len(calendar))[::-1] // 365
        codes = [years_back, calendar.month.to_numpy(), _day_of_week(calendar)]
        counts = _align_to_calendar(days, "num_rows", calendar[past])
        factors = _fit_factors(counts, codes, FORECAST_SLACK)
        forecast_rows = np.prod(
            [factor[code[future]] for factor, code in zip(factors, codes)], axis=0
        )

        recent_mask = (years_back[past] == 0) & (counts > 0)
        sales_per_row = (
            _align_to_calendar(days, "sales", calendar[past])[recent_mask]
            / counts[recent_mask]
        )
        median_sales_per_row = (
            max(0.0, np.median(sales_per_row)) if recent_mask.any() else 0.0
        )
        return pd.DataFrame(
            {
                "category": key[0],
                "forecast_date": calendar[future].date,
                "forecast_rows": forecast_rows,
                "forecast_sales": forecast_rows * median_sales_per_row,
            }
        )

    schema = "category string, forecast_date date, forecast_rows double, forecast_sales double"
    days = _daily_totals(enriched, first_day, cutoff)
    return days.groupBy("category").applyInPandas(forecast_category, schema)


def forecast_accuracy(
    enriched: DataFrame, first_day: date, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Backtest a forecast made at ``cutoff`` against actual orders.

    Returns each category's total absolute error for both the forecast and a historical
    daily-mean baseline. Categories that underperform the baseline should be investigated.
    """
    num_days = (cutoff - first_day).days + 1
    baseline = (
        _daily_totals(enriched, first_day, cutoff)
        .groupBy("category")
        .agg(
            (F.sum("num_rows") / num_days).alias("mean_rows"),
            (F.sum("sales") / num_days).alias("mean_sales"),
        )
    )
    actual = _daily_totals(
        enriched, cutoff + timedelta(1), cutoff + timedelta(horizon_days)
    )
    forecast_vs_actual = join_null_safe(
        daily_sales_forecast(enriched, first_day, cutoff, horizon_days),
        actual.withColumnRenamed("order_date", "forecast_date"),
        ["category", "forecast_date"],
        "left",
    ).fillna(0, ["num_rows", "sales"])
    errors = {
        "rows_error": F.col("forecast_rows") - F.col("num_rows"),
        "mean_rows_error": F.col("mean_rows") - F.col("num_rows"),
        "sales_error": F.col("forecast_sales") - F.col("sales"),
        "mean_sales_error": F.col("mean_sales") - F.col("sales"),
    }
    return (
        join_null_safe(forecast_vs_actual, baseline, ["category"], "inner")
        .groupBy("category")
        .agg(
            F.sum("num_rows").alias("actual_rows"),
            *(F.sum(F.abs(error)).alias(name) for name, error in errors.items()),
        )
    )


def _daily_totals(enriched: DataFrame, first_day: date, last_day: date) -> DataFrame:
    orders_in_range = enriched.where(F.col("order_date").between(first_day, last_day))
    sales = F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)).alias("sales")
    days = aggregate_sales(orders_in_range, "category", "order_date")
    return days.select("category", "order_date", "num_rows", sales)


def _day_of_week(calendar: pd.DatetimeIndex) -> np.ndarray:
    """Return weekday numbers matching ``day_of_week``, from Sunday (1) to Saturday (7)."""
    return (calendar.dayofweek.to_numpy() + 1) % 7 + 1


def _align_to_calendar(
    days: pd.DataFrame, name: str, calendar: pd.DatetimeIndex
) -> np.ndarray:
    """Reindex column ``name`` to the calendar, filling days without orders with 0."""
    values = pd.Series(days[name].to_numpy(float), pd.to_datetime(days["order_date"]))
    return values.reindex(calendar).fillna(0.0).to_numpy()


def _fit_factors(
    counts: np.ndarray, codes: Sequence[np.ndarray], atol: float = 0
) -> list[np.ndarray]:
    """Fit a level and its seasonal factors by iterative proportional fitting.

    Each array in ``codes`` maps days to period indices, and the first one is for the level. The
    codes may extend beyond ``counts``; a seasonal period with no observed days gets factor 1.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    sizes = [code.max() + 1 for code in codes]
    codes = [code[: len(counts)] for code in codes]
    factors = [np.ones(size) for size in sizes]
    fitted = np.ones(len(counts))
    for _ in range(MAX_SWEEPS):
        previous = fitted
        for factor, code in zip(factors, codes):
            actual, expected = (
                np.bincount(code, weights, len(factor)) for weights in (counts, fitted)
            )
            scale = np.divide(
                actual, expected, out=np.zeros(len(factor)), where=expected > 0
            )
            factor *= scale
            fitted = fitted * scale[code]
        if np.allclose(fitted, previous, rtol=TOLERANCE, atol=atol):
            break
    else:
        raise ArithmeticError(
            f"the seasonal factors did not settle in {MAX_SWEEPS} sweeps"
        )
    for factor, code in zip(factors[1:], codes[1:]):
        observed = np.isin(np.arange(len(factor)), code)
        mean = factor[observed].mean()
        factor[:] = np.where(observed, factor / mean, 1.0)
        factors[0] *= mean
    return factors
