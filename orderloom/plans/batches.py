"""Detection of feed batches that have not yet been committed to a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.tables import VersionedTable


@dataclass(frozen=True)
class Batch:
    """A feed batch: its number, the id recorded in table history, and its rows."""

    number: int
    id: str
    rows: DataFrame


def get_pending_batches(
    feed: DataFrame, table: VersionedTable, feed_name: str
) -> list[Batch]:
    """Return the batches not yet committed to the table under ``feed_name``, in ascending order.

    Only the batch numbers are collected to the driver.
    """
    batch_numbers = sorted(
        row.batch_no for row in feed.select("batch_no").distinct().collect()
    )
    return [
        Batch(batch_no, batch_id, feed.where(F.col("batch_no") == batch_no))
        for batch_no in batch_numbers
        if not table.write_of(batch_id := f"{feed_name}/{batch_no}")
    ]


def filter_by_batches(feed: DataFrame, batches: list[Batch]) -> DataFrame:
    """Return the rows of the given batches in a single scan."""
    return feed.where(F.col("batch_no").isin([batch.number for batch in batches]))
