"""The command line: ``tillhouse <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import Refused
from tillhouse.functions.dates import parse_day, parse_months, utc_now
from tillhouse.jobs import bronze, checks, lakehouse, marts, silver
from tillhouse.jobs.evaluation import evaluate
from tillhouse.jobs.ledger import Ledger
from tillhouse.jobs.raw import feed_root, land_folder
from tillhouse.jobs.reports import REPORTS, query_mart
from tillhouse.model import ALL_TABLES, MART_TABLES
from tillhouse.plans.questions import CONTROL_QUESTIONS, Question
from tillhouse.session import build_session
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.model_files import read_models
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.silver import SalesFileStream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]

_MART_SPECS_BY_NAME = {spec.name: spec for spec in MART_TABLES}


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a delivery's three CSV files into the raw area, skipping unchanged ones."""
    return land_folder(spark, args.source, args.root, args.feed_id, args.load_date)


def raw_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landed files."""
    return _build_raw_area(spark, args).files()


def load_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Type one delivery and store it as a batch, replacing any batch of that id."""
    load = bronze.load_delivery(
        _warehouse(spark, args),
        _build_raw_area(spark, args),
        args.load_date,
        args.batch_id,
    )
    return load.report(spark)


def load_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply one bronze batch to the dimensions, the calendar, the sales fact and the totals."""
    warehouse = _warehouse(spark, args)
    silver.load_batch(warehouse, args.batch_id, args.months, args.skip_totals)
    return silver.storage_report(warehouse)


def load_backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply every acceptable bronze batch to silver."""
    return silver.load_backlog(_warehouse(spark, args), passes=args.passes)


def rebuild_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all of silver from every bronze batch, complete or not."""
    warehouse = _warehouse(spark, args)
    silver.backfill(warehouse)
    return silver.storage_report(warehouse)


def recount_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the customer-article totals from the sales fact."""
    warehouse = _warehouse(spark, args)
    Ledger(warehouse).recount(args.customer_prefix)
    return silver.storage_report(warehouse)


def repair_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute just the totals that loads have skipped, and report the repairs by customer-id prefix."""
    return Ledger(_warehouse(spark, args)).repair(args.prefix_length)


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take batches out of bronze, silver and the marts, as if they had never been loaded."""
    warehouse = _warehouse(spark, args)
    lakehouse.rollback_batches(warehouse, args.batch_ids)
    return silver.storage_report(warehouse, ALL_TABLES)


def load_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts from silver, or revise them after some batches."""
    warehouse = _warehouse(spark, args)
    if args.after_batches:
        marts.refresh_marts(warehouse, args.after_batches)
    else:
        marts.rebuild_marts(warehouse)
    return marts.load_report(warehouse)


def load_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take deliveries through bronze, silver and the marts. Each becomes the batch named after its date."""
    raw = _build_raw_area(spark, args)
    deliveries = bronze.build_deliveries(args.load_dates or raw.load_dates())
    return lakehouse.load_all_layers(
        _warehouse(spark, args), raw, deliveries, args.incremental
    ).report(spark)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take the transaction files that have landed or changed since the last call to the fact and the totals."""
    feed = SalesFileStream(_warehouse(spark, args), _build_raw_area(spark, args))
    feed.catch_up(args.files_per_chunk)
    return feed.ingest.report()


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the findings of one data-quality check."""
    return checks.CHECKS[args.name].findings(_warehouse(spark, args))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the violations of all or some checks, and fail if there is any."""
    return checks.audit(_warehouse(spark, args), args.checks)


def check_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Hold the stored marts against semantic models in YAML files."""
    return checks.marts_published(
        _warehouse(spark, args), read_models(spark, args.models)
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a standing report."""
    return REPORTS[args.name](_warehouse(spark, args))


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a structured question from a mart, or that mart's control questions."""
    spec = _MART_SPECS_BY_NAME[args.mart]
    own = [Question("asked", args.measures, args.day, args.through, args.customer_id)]
    questions = own if args.measures else CONTROL_QUESTIONS[spec.name]
    return query_mart(_warehouse(spark, args), spec, questions)


def tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the tables in Spark's catalog, and list their columns, rows, files and bytes."""
    warehouse = _warehouse(spark, args)
    lakehouse.register_tables(warehouse, prefix=args.prefix)
    return lakehouse.build_table_inventory(warehouse, prefix=args.prefix)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the published tables, such as mart.sales_daily_channel."""
    lakehouse.register_tables(_warehouse(spark, args), prefix=args.prefix)
    return spark.sql(args.statement)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the responses of a service that turns questions into SQL."""
    return evaluate(spark, args.questions, args.responses, args.responses_format)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries over a dataset folder."""
    return args.name(spark, args.dataset)


# The commands that report rather than raise, each with the condition under which a result row means failure.
_FAILURE_CONDITIONS = {audit: "violations > 0", load_all: "status <> 'loaded'"}


def _dataset_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"tillhouse.queries.{name}")
    except (ImportError, AttributeError) as problem:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from problem


def _day_text(text: str) -> str:
    return parse_day(text).isoformat()


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.prefix)


def _build_raw_area(spark: SparkSession, args: Namespace) -> RawArea:
    return RawArea(
        spark, args.raw_root or feed_root(args.root, args.feed_id), args.multiline
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. The chosen command's function is the parsed ``run``."""
    result, warehouse, feed, raw = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many result rows to show (default: 50)",
    )
    warehouse.add_argument("--root", required=True, help="the warehouse folder")
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put this before the database names bronze, silver and mart",
    )
    feed.add_argument(
        "--feed-id", type=int, default=1, help="whose deliveries these are (default: 1)"
    )
    raw.add_argument(
        "--raw-root", help="the folder of the raw area (default: ROOT/raw/FEED_ID)"
    )
    raw.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks in fields; files are then not split",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *shared: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[*shared, result]
        )
        command.set_defaults(run=run)
        return command.add_argument

    option = add(land, warehouse, feed)
    option("--source", required=True, help="the folder that holds the delivered files")
    option(
        "--load-date",
        type=parse_day,
        default=utc_now().date(),
        help="yyyy-MM-dd (default: today in UTC)",
    )

    add(raw_files, warehouse, feed, raw)

    option = add(load_bronze, warehouse, feed, raw)
    option(
        "--load-date",
        type=parse_day,
        required=True,
        help="the date that the delivery landed under",
    )
    option(
        "--batch-id",
        required=True,
        help="any text; loading under an id that exists corrects that batch",
    )

    option = add(load_silver, warehouse)
    option("--batch-id", required=True, help="a batch that bronze holds")
    option(
        "--months",
        type=parse_months,
        default=[],
        help="only these months, as in 2020-08-01,2020-09-01",
    )
    option(
        "--skip-totals",
        action="store_true",
        help="leave the totals behind until the batch is loaded again",
    )

    option = add(load_backlog, warehouse)
    option(
        "--passes",
        type=int,
        default=1,
        help="split the batches over this many writes (default: 1)",
    )

    add(rebuild_silver, warehouse)

    option = add(recount_totals, warehouse)
    option(
        "--customer-prefix",
        default="",
        help="only for the customers whose id starts like this",
    )

    option = add(repair_totals, warehouse)
    option(
        "--prefix-length",
        type=int,
        default=2,
        help="report by this many characters of the id (default: 2)",
    )

    add(withdraw, warehouse)(
        "--batch-ids", nargs="+", required=True, help="the batches to take out"
    )

    option = add(load_marts, warehouse)
    option(
        "--after-batches",
        nargs="+",
        help="rewrite only the months that these batches reach",
    )

    option = add(load_all, warehouse, feed, raw)
    option(
        "--load-dates",
        type=parse_day,
        nargs="+",
        help="the deliveries to load (default: all that have landed)",
    )
    option(
        "--incremental",
        action="store_true",
        help="rewrite only the mart months that the deliveries reach",
    )

    option = add(stream, warehouse, feed, raw)
    option(
        "--files-per-chunk",
        type=int,
        help="commit after this many files (default: all that are waiting)",
    )

    option = add(audit, warehouse)
    option(
        "--checks",
        nargs="+",
        choices=checks.CHECKS,
        default=list(checks.CHECKS),
        help="which ones (default: all)",
    )

    add(check, warehouse)("name", choices=checks.CHECKS)
    add(check_models, warehouse)(
        "--models", required=True, help="a YAML file or a folder of them"
    )
    add(report, warehouse)("name", choices=REPORTS)

    option = add(ask, warehouse)
    option("mart", choices=_MART_SPECS_BY_NAME)
    option(
        "--measures",
        nargs="+",
        help="the mart columns to return (default: answer the control questions)",
    )
    option("--day", type=_day_text, help="the mart's date, yyyy-MM-dd")
    option(
        "--through",
        type=_day_text,
        help="the last date of a range that starts at --day",
    )
    option("--customer-id", help="only this customer")

    add(tables, warehouse)
    add(sql, warehouse)("statement")

    option = add(score)
    option(
        "--questions",
        required=True,
        help="a JSON array file of questions, or a folder of such files",
    )
    option("--responses", required=True, help="the table of responses")
    option(
        "--responses-format",
        default="parquet",
        help="its Spark format (default: parquet)",
    )

    option = add(query)
    option(
        "name",
        type=_dataset_query,
        help="its module and function, as in customers.customer_cohort_retention",
    )
    option("--dataset", required=True, help="the folder of Parquet tables")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if its input was refused or an audit found a violation."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except Refused as refusal:
        log.error("%s", refusal)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    failure = _FAILURE_CONDITIONS.get(args.run)
    return 1 if failure and not result.filter(failure).isEmpty() else 0
