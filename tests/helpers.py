"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.settings import BROADCAST_BYTES, SKEW_THRESHOLD_ROWS
from orderloom.sources.facts import create_local_df
from orderloom.sources.history import History
from tests.datasets import TABLE_SCHEMAS

# Force small inputs through the large-data code paths: no broadcast joins, many skewed keys.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    SKEW_THRESHOLD_ROWS: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
}

DEFAULTS = {
    "order_id": 1,
    "order_date": date(2024, 1, 15),
    "customer_id": 1,
    "product_name": "Lamp",
    "category": "Home",
    "quantity": 1,
    "price": Decimal("10.00"),
    "country": "Chile",
    "batch_no": 1,
    "received_at": datetime(2024, 1, 15, 12),
    "changed_at": datetime(2024, 2, 1, 12),
}


def fill_defaults(rows):
    """Fill missing fields with defaults and convert string prices to ``Decimal``."""
    for row_number, row in enumerate(rows, start=1):
        row = {**DEFAULTS, "delivery_id": row_number, "change_id": row_number, **row}
        yield (
            row | {"price": Decimal(row["price"])}
            if isinstance(row["price"], str)
            else row
        )


def _frame(spark, schema, rows):
    full_rows = ([row[name] for name in schema.names] for row in fill_defaults(rows))
    return create_local_df(spark, full_rows, schema.toDDL())


def orders(spark, *rows):
    """Build an orders DataFrame from dicts that set only the fields relevant to the test."""
    return _frame(spark, schemas.ORDER, rows)


def deliveries(spark, *rows):
    return _frame(spark, schemas.DELIVERY, rows)


def changes(spark, *rows):
    return _frame(spark, schemas.CHANGE, rows)


def with_failing_column(rows, column_name="product_name"):
    """Replace a column with an expression that raises an error during task execution."""
    error_expr = F.when(F.rand() < 2, F.raise_error("disk on fire"))
    return rows.repartition(2).withColumn(
        column_name, error_expr.otherwise(F.col(column_name))
    )


def values(rows, *columns):
    """Collect the rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or tuple collections match in any order, with float tolerance."""
    actual, expected = (
        sorted(_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)


def _tuples(rows):
    if hasattr(rows, "toArrow"):
        return zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return map(tuple, rows)


def _sort_key(row):
    exact_keys = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | Decimal)
    ]
    exact_keys += [
        (False, f"{value:.2f}") for value in row if isinstance(value, Decimal)
    ]
    float_keys = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_keys, float_keys


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB reference query.

    Wall-clock timestamps cannot be reproduced in SQL, so they only need to be non-null.
    """
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    timestamp_columns = [
        name for name, dtype in result_df.dtypes if dtype == "timestamp"
    ]
    comparable_df = result_df.drop(*timestamp_columns)
    duckdb_to_spark = {
        "integer": "int",
        "varchar": "string",
        "timestamp": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert comparable_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(comparable_df, expected.fetchall())
    for name in timestamp_columns:
        assert result_df.where(F.isnull(name)).isEmpty()


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(monkeypatch, table, version):
    """Inject a crash just before ``version`` of ``table`` is committed and assert that it occurs."""
    original_add = History.add

    def add_or_crash(history, commit):
        if commit.version == version and history._folder.path.endswith(
            f"/{table}/history"
        ):
            raise SimulatedCrash("job stopped")
        original_add(history, commit)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="job stopped"):
        patch.setattr(History, "add", add_or_crash)
        yield
