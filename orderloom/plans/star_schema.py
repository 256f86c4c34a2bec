"""Star schema for orders: a fact table with product, country and date dimensions."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.enrich import enrich_sales
from orderloom.operators.skew import join_lookup, join_null_safe
from orderloom.operators.sliced_window import SlicedWindow
from orderloom.quality.reconcile import VerificationError
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.tables import VersionedTable


class Dimension(NamedTuple):
    """A dimension's name and the natural key columns that identify its members."""

    name: str
    columns: list[str]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"


DIMENSIONS = (
    Dimension("product", ["product_name", "category"]),
    Dimension("country", ["country"]),
    Dimension("date", ["order_date", "year", "month", "day_of_week"]),
)


def load_orders(orders: DataFrame, fact_table: VersionedTable, load_no: int) -> None:
    """Append orders to ``fact_table`` and new members to the ``<fact_table>_<dimension>`` tables.

    Strings are not normalized, and null is a valid member. Surrogate keys never change. Facts are
    published last, and only if each matches exactly one row in every dimension. A completed load
    is skipped, and an interrupted one reuses the members it already inserted.
    """
    batch_id = f"load/{load_no}"
    if fact_table.write_of(batch_id):
        return
    facts = enriched = enrich_sales(
        orders.select(F.lit(load_no).alias("load_no"), *ORDER_COLUMNS)
    )
    for dimension, dim_table in _dimension_tables(fact_table):
        _add_dimension_members(enriched, dimension, dim_table)
        facts = join_lookup(facts, dim_table.read(), dimension.columns).drop(
            *dimension.columns
        )
    staged = fact_table.stage(facts, keep_layout=True)
    counts = (
        orders.count(),
        staged.num_rows,
        join_dimensions(staged.rows, fact_table).count(),
    )
    if len(set(counts)) > 1:
        raise VerificationError(f"orders, facts and facts with members number {counts}")
    fact_table.append(staged, batch_id=batch_id)


def join_dimensions(facts: DataFrame, fact_table: VersionedTable) -> DataFrame:
    """Join fact rows to each dimension table on its surrogate key."""
    for dimension, dim_table in _dimension_tables(fact_table):
        facts = join_lookup(facts, dim_table.read(), [dimension.key], "inner")
    return facts


def _dimension_tables(
    fact_table: VersionedTable,
) -> Iterator[tuple[Dimension, VersionedTable]]:
    return (
        (dimension, fact_table.companion(f"_{dimension.name}"))
        for dimension in DIMENSIONS
    )


def _add_dimension_members(
    enriched: DataFrame, dimension: Dimension, dim_table: VersionedTable
) -> None:
    """Append new members, assigning surrogate keys in sort order after the last existing key."""
    new_members = enriched.select(*dimension.columns).distinct()
    last_key = 0
    if dim_table.latest:
        new_members = join_null_safe(
            new_members, dim_table.read(), dimension.columns, "left_anti"
        )
        last_key = dim_table.latest.table_rows
    window = SlicedWindow([], dimension.columns)
    sliced = window.slice_all(new_members).withColumn(
        "members", F.lit(1).cast("bigint")
    )
    surrogate_key = (F.col("members_so_far") + last_key).alias(dimension.key)
    dim_table.append(
        window.with_sums(sliced, "members").select(surrogate_key, *dimension.columns)
    )
