import inspect
from datetime import datetime

import pytest

from orderloom.cli.commands import STREAM_JOBS, get_named_queries
from orderloom.cli.main import main
from orderloom.sources.inputs import enriched_orders, input_path
from tests.datasets import HEADER
from tests.helpers import changes, deliveries, orders, values


@pytest.fixture
def run(spark, schema, capsys):
    def run_command(*args):
        main([*map(str, args), "--catalog", "spark_catalog", "--schema", schema])
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_table_lifecycle(run, table, tmp_path, awkward_dir):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "orders.csv").write_text(
        f"{HEADER}\n1,2024-01-15,7,Lamp,Home,2,10.50,Chile\n"
    )
    run("ingest", landing_dir)
    output = run("refresh")
    assert (
        "Sales by country" in output and "21.00" in output and "Run summary" in output
    )

    run("append", input_path(awkward_dir, "order_feed"), "--new-orders-only")
    run("merge", input_path(awkward_dir, "order_changes"))
    run("restore")
    run("compact")
    operations = [
        row[0] for row in values(table("enriched_orders").history(), "operation")
    ]
    assert operations == ["compact", "restore", "merge", "append", "overwrite"]
    assert "restore" in run("history", "--last", 2)
    assert len(run("unused", "--keep", 1).splitlines()) == 3
    assert "2024" in run("export", tmp_path / "processed")


def test_late_arriving_change_does_not_overwrite_newer_change(
    spark, run, table, tmp_path
):
    table("orders").overwrite(orders(spark, {}))
    run("gated-refresh")
    for month in (2, 1):
        change = {
            "change_id": month,
            "changed_at": datetime(2024, month, 1),
            "quantity": 2 - month,
        }
        changes(spark, change).write.parquet(str(tmp_path / str(month)))
        run("merge", tmp_path / str(month))
    assert values(table("enriched_orders").read(), "quantity") == [(0,)]
    assert run("archive", tmp_path / "2") == "1 rows moved\n"


def test_saves_full_reports_cleaned_orders_and_star_schema(spark, run, table):
    table("orders").overwrite(
        orders(spark, *({"country": f"Land {n}"} for n in range(71)))
    )
    run("refresh", "--store-reports")
    run("clean", "--target", "cleaned")
    run("star", "sales", "--load-no", 1)
    for name in ("enriched_orders_sales_by_country", "cleaned", "sales_country"):
        assert table(name).latest.table_rows == 71


def test_line_level_ingest_and_quality_gated_refresh(run, table, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    # Deliberately include one order with no price and one malformed line.
    lines = [
        HEADER,
        "1,2024-01-15,7,Lamp,Home,2,10.50,Chile",
        "2,2024-01-15,7,A,B,1,,Peru",
        "?",
    ]
    (landing_dir / "orders.csv").write_text("\n".join(lines))
    assert "loaded=2, quarantined=1" in run("ingest", landing_dir, "--by-line")
    run(
        "watch",
        landing_dir,
        "--source",
        "watched",
        "--checkpoints",
        tmp_path / "checkpoints",
    )
    run("gated-refresh", "--source", "watched")
    assert values(table("enriched_orders").read(), "order_id") == [(1,)]


def test_batch_loads_print_audit_totals_and_save_reports(spark, run, table, tmp_path):
    table("orders").overwrite(orders(spark, {}))
    feed_path = str(tmp_path / "feed")
    changes_path = str(tmp_path / "corrections")
    deliveries(spark, {}).write.parquet(feed_path)
    changes(spark, {"quantity": 7}).write.parquet(changes_path)

    for feed_name in ("shop", "shop", "market"):
        run("append", feed_path, "--feed-name", feed_name)
    assert "30.00" in run("reload-months", feed_path, "--batch-id", "late")
    assert "70.00" in run("merge", changes_path, "--audited")
    run("country-report", changes_path, "by_country")
    assert values(table("by_country").read().where("batch_no = 1"), "total_sales") == [
        (70,)
    ]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_each_stream_job_populates_its_table(
    spark, run, table, tmp_path, awkward_dir, empty_dir, job
):
    if job == "merge":
        table("output").overwrite(enriched_orders(spark, empty_dir))
    source_dir = input_path(
        awkward_dir, "order_changes" if job == "merge" else "order_feed"
    )
    run("stream", job, source_dir, "output", "--checkpoints", tmp_path)
    assert not spark.table("output").isEmpty()


def test_query_result_can_be_printed_or_saved(run, table, awkward_dir):
    assert "Medium" in run("query", "order_size_distribution", awkward_dir)
    run("query", "order_size_distribution", awkward_dir, "--save-as", "sizes")
    assert table("sizes").read().count() == 3


def test_every_named_query_has_docstring_and_standard_signature():
    for query in get_named_queries().values():
        assert query.__doc__ and list(inspect.signature(query).parameters) == [
            "spark",
            "data_dir",
        ]
