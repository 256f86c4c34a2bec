"""Streaming results do not depend on input order, micro-batch boundaries or restarts."""

import random
from contextlib import contextmanager

import pytest

from orderloom import schemas
from orderloom.expected import read_expected_sql
from orderloom.plans.monthly import MONTH_COLUMNS
from orderloom.sources.inputs import parquet_stream
from orderloom.streaming import loads, running_reports, sinks
from orderloom.streaming.sinks import StreamOptions, await_all
from tests.datasets import HEADER, make_edge_case_tables, write_table
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    stopping_before,
)

TABLE_SCHEMAS = {
    "order_feed": schemas.DELIVERY,
    "order_changes": schemas.CHANGE,
    "order_csv_lines": schemas.CSV_LINE,
}


class MicroBatchSource:
    """File source that streams a table's shuffled rows as three files, one per micro-batch."""

    def __init__(self, spark, folder, name):
        self._name, self._inbox = name, folder / "inbox"
        self._inbox.mkdir()
        rows = make_edge_case_tables()[name]
        random.Random(5).shuffle(rows)
        self._parts = [rows[start::3] for start in range(3)]
        self.stream = parquet_stream(
            spark, str(self._inbox), TABLE_SCHEMAS[name], files_per_batch=1
        )
        self.options = StreamOptions(str(folder / "checkpoints"))

    def deliver(self, num_files):
        for _ in range(num_files):
            temp_file = self._inbox / "_unfinished"
            write_table(temp_file, self._name, self._parts.pop())
            temp_file.rename(self._inbox / f"{len(self._parts)}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "order_feed")


@pytest.fixture
def run_with_crash(monkeypatch):
    """Run a job, crash it right after it writes its second micro-batch, then restart it."""

    @contextmanager
    def crash_on_exit():
        yield
        raise SimulatedCrash("job stopped")

    def run(source, start_queries):
        source.deliver(1)
        await_all(*start_queries())
        source.deliver(2)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="job stopped"
        ):
            patch.setattr(sinks, "scratch_scope", crash_on_exit)
            await_all(*start_queries())
        await_all(*start_queries())

    return run


def check(result, name, data_dir):
    sql = read_expected_sql("streaming", name)
    assert_matches_sql(
        result.select(connect_duckdb(data_dir).sql(sql).columns), sql, data_dir
    )


def test_inbox_files_are_ingested_exactly_once(tmp_path, table, monkeypatch):
    inbox = tmp_path / "uploads"
    options = StreamOptions(str(tmp_path / "checkpoints"))
    inbox.mkdir()

    def upload_csv(order_id):
        # The last line of each file is intentionally malformed.
        (inbox / f"{order_id}.csv").write_text(
            f"{HEADER}\n{order_id},,,Lamp,,1,2.50,\nEND"
        )

    def ingest_new_files():
        await_all(
            loads.start_watching_inbox(
                str(inbox), table("source"), table("bad"), options
            )
        )

    upload_csv(1)
    ingest_new_files()
    upload_csv(2)
    with stopping_before(monkeypatch, "source", version=1):
        ingest_new_files()
    upload_csv(3)
    ingest_new_files()
    assert_same_rows(table("source").read().select("order_id"), [(1,), (2,), (3,)])
    quarantined = table("bad").read().select("file_id", "line_no")
    assert_same_rows(quarantined, [("1.csv", 3), ("2.csv", 3), ("3.csv", 3)])
    assert "None" not in table("source").latest.batch_id


def test_stream_deduplicates_across_restarts(feed, table, run_with_crash, awkward_dir):
    def start_queries():
        return [
            loads.start_deduplicating(
                feed.stream, table(partition_by=MONTH_COLUMNS), feed.options
            )
        ]

    run_with_crash(feed, start_queries)
    check(table().read(), "stream_drop_resends", awkward_dir)


def test_daily_category_sales(spark, schema, feed, table, run_with_crash, awkward_dir):
    start_queries = running_reports.start_daily_category_sales
    rejects_table = f"{schema}.set_aside"
    run_with_crash(
        feed, lambda: start_queries(feed.stream, table(), rejects_table, feed.options)
    )
    check(table().read(), "stream_daily_category_sales", awkward_dir)
    expected = [
        (row["delivery_id"], "late" if row["order_date"] else "undated")
        for row in make_edge_case_tables()["order_feed"]
        if not row["order_date"]
        or (row["received_at"].date() - row["order_date"]).days > 7
    ]
    assert_same_rows(
        spark.table(rejects_table).select("delivery_id", "reason"), expected
    )
