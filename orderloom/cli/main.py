"""The arguments of the subcommands, and the start of a run."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderloom.cli import commands
from orderloom.functions.columns import quote
from orderloom.settings import session_builder
from orderloom.sources.catalog import DELTA, PARQUET
from orderloom.sources.exports import FORMATS

DEFAULT_TABLES = {"source": "orders", "target": "enriched_orders"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    if args.catalog:
        spark.catalog.setCurrentCatalog(args.catalog)
    if args.schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(args.schema)}")
        spark.catalog.setCurrentDatabase(args.schema)
    args.run(spark, args)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to its function."""
    parser = ArgumentParser(prog="orderloom")
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *tables: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--catalog", help="catalog of the tables (default: the session's)"
        )
        options.add_argument(
            "--schema", help="schema of the tables, created if it is missing"
        )
        for table in tables:
            default = DEFAULT_TABLES[table]
            options.add_argument(
                f"--{table}", default=default, help=f"table (default: {default})"
            )
        return options

    options = add(commands.workflow)
    options.add_argument("inbox")
    options.add_argument("--run-id", required=True)

    options = add(commands.ingest, "source")
    options.add_argument("inbox")
    options.add_argument(
        "--by-line", action="store_true", help="quarantine lines, not files"
    )

    options = add(commands.refresh, "source", "target")
    options.add_argument("--format", choices=(PARQUET, DELTA), default=PARQUET)
    options.add_argument("--partition-by", nargs="*", metavar="COLUMN")
    options.add_argument(
        "--store-reports",
        action="store_true",
        help="keep each whole report as <target>_<report>",
    )

    add(commands.clean, "source", "target")

    options = add(commands.star, "source")
    options.add_argument("facts")
    options.add_argument("--load-no", type=int, required=True)

    options = add(commands.gated_refresh, "source", "target")
    options.add_argument("--max-invalid-share", type=float, default=1.0)

    options = add(commands.append, "target")
    options.add_argument("feed")
    options.add_argument(
        "--new-orders-only", action="store_true", help="skip known order ids"
    )
    _add_feed_name_option(options, "feed")

    options = add(commands.reload_months, "target")
    options.add_argument("feed")
    options.add_argument("--batch-id", required=True, help="a name for this delivery")

    options = add(commands.merge, "target")
    options.add_argument("changes")
    options.add_argument(
        "--audited", action="store_true", help="batch by batch, with rejects"
    )
    options.add_argument(
        "--untracked",
        action="store_true",
        help="add no columns; a later merge then always wins",
    )
    _add_feed_name_option(options, "changes")

    add(commands.archive, "target").add_argument("changes")

    options = add(commands.country_report, "source")
    options.add_argument("changes")
    options.add_argument("table")
    _add_feed_name_option(options, "changes")

    options = add(commands.watch, "source")
    options.add_argument("inbox")
    _add_stream_options(options)

    options = add(commands.stream)
    options.add_argument("job", choices=commands.STREAM_JOBS)
    options.add_argument("folder")
    options.add_argument("table")
    _add_stream_options(options)

    add(commands.history, "target").add_argument("--last", type=int, default=5)
    add(commands.restore, "target").add_argument("--version", type=int)
    add(commands.compact, "target")
    add(commands.unused, "target").add_argument("--keep", type=int, default=5)

    options = add(commands.export, "target")
    options.add_argument("folder")
    options.add_argument("--format", choices=FORMATS, default=PARQUET)

    options = add(commands.query)
    names = sorted(commands.get_named_queries())
    options.add_argument(
        "name", choices=names, metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument("--save-as", metavar="TABLE", help="store the whole result")
    return parser


def _add_feed_name_option(options: ArgumentParser, default: str) -> None:
    options.add_argument(
        "--feed-name",
        default=default,
        help="tells apart senders that use the same batch numbers",
    )


def _add_stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoints", required=True, help="shared folder for the progress"
    )
    options.add_argument(
        "--interval", help="keep running, and look this often, e.g. '5 minutes'"
    )
