"""The command line: one subcommand per job, and `query` for any single report."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally import queries
from presstally.jobs import publishers, rates, reporting, reviews
from presstally.jobs.refresh import refresh_from_deliveries
from presstally.session import build_session
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sources.files import Deliveries, read_folder, stream_folder
from presstally.sources.schemas import SCHEMAS
from presstally.streaming.store import ingest_workbooks

Arguments = argparse.Namespace

_PATH_OPTIONS = {
    "tables": "folder with one <name>.parquet per stored table",
    "files": "delivery folder with print/, store/ and office/, directly or per account",
    "workbooks": "folder of the store's monthly workbooks",
    "rates": "monthly exchange rates: a .parquet table, a CSV rate file or a folder of them",
    "quotes": "Parquet table of daily quotes",
    "output": "folder for tables, exports and statements",
}
# Instead of one delivery folder, each input can have a file or folder of its own.
_LOCATION_OPTIONS = {
    "print-reports": "the distributor's yearly reports",
    "workbooks": "the store's monthly workbooks",
    "catalog": "the title catalog",
    "ledger": "the ledger of direct sales",
    "roster": "the roster of authors",
}


def reports(outputs: Outputs, args: Arguments) -> DataFrame:
    """Write all tables, reports and statements from the stored tables."""
    return reporting.run_reports_from_tables(args.tables, outputs, _settings(args))


def reports_from_files(outputs: Outputs, args: Arguments) -> DataFrame:
    """Write all tables, reports and statements from delivered files."""
    deliveries = _deliveries_from_args(outputs.spark, args)
    fx_rates = rates.read_rates(outputs.spark, args.rates)
    return reporting.run_reports_from_files(
        deliveries, fx_rates, outputs, _settings(args)
    )


def publisher_reports(outputs: Outputs, args: Arguments) -> DataFrame:
    """Write all tables, reports and statements for each account apart, from its own files."""
    deliveries = _deliveries_from_args(outputs.spark, args, rate_files=args.rates)
    return publishers.run_publisher_reports(deliveries, outputs, _settings(args))


def refresh(outputs: Outputs, args: Arguments) -> DataFrame:
    """Apply deliveries to the stored tables, and reissue the statements that change."""
    deliveries = _deliveries_from_args(outputs.spark, args)
    changes = refresh_from_deliveries(args.tables, deliveries, outputs, _settings(args))
    return changes.groupBy("action").agg({"*": "count", "adjustment": "sum"})


def review(outputs: Outputs, args: Arguments) -> DataFrame:
    """Review print and e-book sales against the goal, at a fixed run rate."""
    deliveries = _deliveries_from_args(outputs.spark, args)
    fx_rates = rates.read_rates(outputs.spark, args.rates)
    return reviews.review_print_and_digital(
        deliveries, fx_rates, outputs, _settings(args), args.run_rate, args.statistics
    )


def digital_review(outputs: Outputs, args: Arguments) -> DataFrame:
    """Sum up lifetime e-book sales from a folder of workbooks."""
    files = read_folder(outputs.spark, args.workbooks)
    return reviews.review_digital(
        files, rates.read_rates(outputs.spark, args.rates), outputs
    )


def build_rates(outputs: Outputs, args: Arguments) -> DataFrame:
    """Build a CSV of monthly exchange rates from daily quotes."""
    quotes = outputs.spark.read.schema(SCHEMAS["fx_quotes"]).parquet(args.quotes)
    return rates.export_fx_table(quotes, args.first_month, args.last_month, outputs)


def watch_workbooks(outputs: Outputs, args: Arguments) -> None:
    """Load the workbooks that are new in a folder, once or continuously."""
    ingest_workbooks(
        stream_folder(outputs.spark, args.workbooks), outputs, args.every
    ).finish()


def query(outputs: Outputs, args: Arguments) -> None:
    """Run one query on the stored tables, and export its result as `<name>_result`."""
    run = available_queries()[args.name]
    offered = {"settings": _settings(args), "outputs": outputs}
    options = {
        k: v for k, v in offered.items() if k in inspect.signature(run).parameters
    }
    outputs.export(f"{args.name}_result", run(outputs.spark, args.tables, **options))


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """All functions of `presstally.queries` that are marked as a query, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member) and hasattr(member, "is_query")
    }


def build_parser() -> argparse.ArgumentParser:
    """The options of all commands. Each command is named and described by its function."""
    parser = argparse.ArgumentParser(
        prog="presstally", description="Sales and royalty reports."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for path in (*paths, "output"):
            options.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_OPTIONS[path]
            )
        options.add_argument(
            "--database", default=Outputs.database, help="database of the tables"
        )
        return options

    _add_settings_options(command(reports, "tables"))
    _add_delivery_options(command(reports_from_files, "rates"))
    _add_delivery_options(command(refresh, "tables"))
    _add_delivery_options(command(publisher_reports)).add_argument(
        "--rates",
        metavar="PATH",
        help="the accounts' CSV rate files, unless --files holds them",
    )
    add = _add_delivery_options(command(review, "rates")).add_argument
    add(
        "--run-rate",
        type=float,
        default=reviews.ASSUMED_MRR,
        help="assumed dollars per month",
    )
    add("--statistics", action="store_true", help="export summary statistics too")
    command(digital_review, "workbooks", "rates")
    span = command(build_rates, "quotes")
    for end in ("--first-month", "--last-month"):
        span.add_argument(end, required=True, type=_month, metavar="YYYY-MM")
    command(watch_workbooks, "workbooks").add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '5 minutes'",
    )
    names = sorted(available_queries())
    _add_settings_options(command(query, "tables")).add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print its summary if it has one."""
    args = build_parser().parse_args(argv)
    summary = args.job(
        Outputs(spark or build_session(), args.output, args.database), args
    )
    if summary is not None:
        summary.show(100, truncate=False)


def _add_delivery_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    add = options.add_argument_group(
        "deliveries: one folder, or a path per input"
    ).add_argument
    for name, description in {
        "files": _PATH_OPTIONS["files"],
        **_LOCATION_OPTIONS,
    }.items():
        add(f"--{name}", metavar="PATH", help=description)
    return _add_settings_options(options)


def _deliveries_from_args(
    spark: SparkSession, args: Arguments, rate_files: str | None = None
) -> Deliveries:
    office = dict(
        catalog=args.catalog, direct=args.ledger, authors=args.roster, rates=rate_files
    )
    if bool(args.files) == any([args.print_reports, args.workbooks, *office.values()]):
        raise SystemExit("Give either --files or a path for each input")
    if args.files:
        return Deliveries.from_folder(spark, args.files)
    return Deliveries.from_locations(spark, args.print_reports, args.workbooks, office)


def _add_settings_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    add = options.add_argument_group("terms of the run").add_argument
    add("--as-of", type=date.fromisoformat, default=date.today(), help="default: today")
    add("--statement-year", type=int, help="default: the year before")
    add(
        "--spot-rate",
        required=True,
        action="append",
        type=_spot_rate,
        metavar="GBP=1.25",
        help="dollars per unit of a currency in print reports; may be repeated",
    )
    add("--goal", type=float, default=Settings.monthly_goal, help="dollars per month")
    add(
        "--royalty-rate",
        type=float,
        default=Settings.royalty_rate,
        help="share of net revenue",
    )
    add(
        "--first-year",
        type=int,
        default=Settings.first_year,
        help="first column of cross-tabs",
    )
    add("--publisher", default=Settings.publisher, help="name on statements")
    add(
        "--require-channels", choices=("both", "any"), default=Settings.require_channels
    )
    add("--print-year", choices=("current", "latest"), default=Settings.print_year)
    add(
        "--dedupe-catalog",
        action="store_true",
        help="use only the first entry of each ISBN",
    )
    add(
        "--strict-rates",
        action="store_true",
        help="fail if a store line has no exchange rate",
    )
    return options


def _settings(args: Arguments) -> Settings:
    return Settings(
        as_of=args.as_of,
        statement_year=args.statement_year or args.as_of.year - 1,
        spot_rates=dict(args.spot_rate),
        monthly_goal=args.goal,
        royalty_rate=args.royalty_rate,
        first_year=args.first_year,
        publisher=args.publisher,
        require_channels=args.require_channels,
        print_year=args.print_year,
        dedupe_catalog=args.dedupe_catalog,
        strict_rates=args.strict_rates,
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _spot_rate(text: str) -> tuple[str, float]:
    currency, _, rate = text.partition("=")
    return currency, float(rate)
