"""Input schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.functions.columns import column

ORDER = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", DateType()),
        StructField("customer_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DecimalType(12, 2)),
        StructField("country", StringType()),
    ]
)
ORDER_COLUMNS = tuple(ORDER.names)
# Column that stores the hash of ORDER_COLUMNS in tables that need to detect redelivered orders.
ORDER_HASH = "order_hash"

DELIVERY = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        *ORDER,
    ]
)

CHANGE = StructType(
    [
        StructField("change_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("changed_at", TimestampNTZType()),
        *ORDER,
    ]
)

CSV_LINE = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line_text", StringType()),
    ]
)


class SchemaError(ValueError):
    """Raised when an input schema is incompatible with the requested operation."""


def align_to_table_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Reorder columns to match a table's schema. Raise ``SchemaError`` if names or types differ."""
    expected, actual = (
        {field.simpleString() for field in schema}
        for schema in (table_schema, df.schema)
    )
    if expected != actual:
        raise SchemaError(
            "the rows do not fit the table: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(*map(column, table_schema.names))


def require_sales_columns(orders: DataFrame) -> None:
    """Require an ``order_date`` column and numeric ``quantity`` and ``price`` columns.

    Spark would otherwise silently cast strings to numbers or fail mid-write, depending on the
    session's ANSI setting. Column names are matched case-insensitively, as in Spark.
    """
    types = {field.name.lower(): field.dataType for field in orders.schema}
    missing = [
        name for name in ("order_date", "quantity", "price") if name not in types
    ]
    if missing:
        raise SchemaError(f"missing column(s): {', '.join(missing)}")
    for name in ("quantity", "price"):
        if not isinstance(types[name], NumericType):
            raise SchemaError(
                f"{name} must be numeric, but is {types[name].simpleString()}"
            )
