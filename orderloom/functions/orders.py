"""Column expressions derived from a single order."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column


@dataclass(frozen=True)
class Bands:
    """Labelled ranges for binning a numeric column.

    ``lower_bounds`` maps each label to its inclusive lower bound. Nulls and values below every
    bound are labelled ``lowest``. Spark orders NaN above every number, so NaN falls in the
    highest band.
    """

    lowest: str
    lower_bounds: Mapping[str, int | float | Decimal]

    @property
    def labels(self) -> list[str]:
        """All labels, from the lowest band to the highest."""
        return [self.lowest, *sorted(self.lower_bounds, key=self.lower_bounds.get)]

    def label(self, value: Column | str) -> Column:
        """Return the label of the band containing ``value``; never null."""
        value = as_column(value)
        band = F.lit(self.lowest)
        for label in self.labels[1:]:
            band = F.when(value >= self.lower_bounds[label], label).otherwise(band)
        return band


# Business-defined bands for order quantity and unit price.
ORDER_SIZES = Bands("Small", {"Medium": 5, "Large": 10})
PRICE_CATEGORIES = Bands("Budget", {"Standard": 100, "Premium": 500})


def total_amount(
    quantity: Column | str = "quantity", price: Column | str = "price"
) -> Column:
    """Compute the unrounded order total, which is exact for decimal prices."""
    return as_column(quantity) * as_column(price)


def order_year(date: Column | str = "order_date") -> Column:
    """Extract the calendar year."""
    return F.year(date)


def order_month(date: Column | str = "order_date") -> Column:
    """Extract the month, from 1 to 12."""
    return F.month(date)


def day_of_week(date: Column | str = "order_date") -> Column:
    """Extract the day of the week, from Sunday (1) to Saturday (7)."""
    return F.dayofweek(date)


def order_size(
    quantity: Column | str = "quantity", bands: Bands = ORDER_SIZES
) -> Column:
    """Categorize an order by quantity."""
    return bands.label(quantity)


def price_category(
    price: Column | str = "price", bands: Bands = PRICE_CATEGORIES
) -> Column:
    """Categorize an order by unit price, regardless of the order total."""
    return bands.label(price)


def processed_at(timestamp: datetime | None = None) -> Column:
    """Return the processing time: ``timestamp`` if given, otherwise the query execution time."""
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)


def is_paid_purchase() -> Column:
    """Check for a positive quantity and price, which excludes returns, gifts and incomplete rows."""
    return (F.col("quantity") > 0) & (F.col("price") > 0)
