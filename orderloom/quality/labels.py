"""Detect and standardize spelling variants that split one label across multiple report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_text
from orderloom.operators.skew import join_lookup
from orderloom.sources.scratch import materialize

LABEL_COLUMNS = ("country", "category", "product_name")


def label_spellings(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Return each distinct spelling in ``columns`` with its row count and standard spelling.

    Spellings match if they differ only in case, Unicode form or leading and trailing whitespace.
    The most frequent variant is the standard spelling, with ties broken by ascending sort order.
    For pre-aggregated input, ``weight`` names the row count column.

    Rows are counted first, so only distinct spellings are normalized and ranked.
    """
    counts = (
        df.withColumn("_weight", F.col(weight) if weight else F.lit(1))
        .unpivot("_weight", list(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.sum("_weight").alias("num_rows"))
        .withColumn("key", normalize_text("spelling"))
    )
    window = Window.partitionBy("column_name", "key").orderBy(
        F.desc("num_rows"), "spelling"
    )
    standard_spelling = F.first("spelling").over(window).alias("standard_spelling")
    return counts.select("column_name", "spelling", standard_spelling, "num_rows")


def standardize_labels(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Replace each label in ``columns`` with its standard spelling."""
    return apply_spelling_corrections(
        df, build_spelling_corrections(df, columns, weight), columns
    )


def build_spelling_corrections(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Materialize the non-standard spellings from ``label_spellings`` as a lookup table."""
    return materialize(
        label_spellings(df, columns, weight).where("spelling != standard_spelling")
    )


def apply_spelling_corrections(
    df: DataFrame, corrections: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Apply the output of ``build_spelling_corrections`` to ``columns`` of any DataFrame."""
    for col_name in columns:
        lookup = corrections.where(F.col("column_name") == col_name).select(
            F.col("spelling").alias(col_name), "standard_spelling"
        )
        df = (
            join_lookup(df, lookup, [col_name])
            .withColumn(col_name, F.coalesce("standard_spelling", col_name))
            .drop("standard_spelling")
        )
    return df
