"""Command-line interface: ``python -m tillhouse <command>``.

Exits with code 1 on a data error or a failed quality check, so a scheduler can act on it.
"""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.analytics.filters import OrderFilter
from tillhouse.errors import DataError
from tillhouse.plans import repair
from tillhouse.plans.audit import SUITES, audit
from tillhouse.plans.build import build_models, ensure_staging_views
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.ingest import FILE_SOURCES, extract_sources, ingest
from tillhouse.plans.preview import preview_build
from tillhouse.plans.refresh import refresh
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.seed import seed_environment
from tillhouse.plans.serving import MartReader
from tillhouse.quality.checks import RULES_SCHEMA, load_rules
from tillhouse.quality.evaluation import summarize_results
from tillhouse.ready_made import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.jdbc import Database
from tillhouse.sources.synthetic import DEFAULT_ROWS
from tillhouse.sources.tables import ParquetTableStore, TableStore
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    reads_sources = args.command == "ingest" or (
        args.command == "refresh" and not args.skip_ingest
    )
    if reads_sources and not args.csv:
        parser.error("--csv is needed to read the sources")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except DataError as error:
        log.error("%s", error)
        return 1


def _print_rows(df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    for row in chain([df.columns], df.toLocalIterator()):
        print(
            "|", " | ".join("" if value is None else str(value) for value in row), "|"
        )
    print()


def _write_or_print(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _print_rows(df)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _create_table_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    if args.database is None:
        return ParquetTableStore(args.csv)
    settings = storage.read_json(spark, args.database)
    if settings is None:
        raise FileNotFoundError(args.database)
    return Database(**settings)


def _extract(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    if args.delivery is None:
        return extract_sources(
            spark, args.csv, _create_table_store(spark, args), args.multiline
        )
    return Deliveries.from_folder(spark, args.csv, args.delivery).extract(args.delivery)


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate synthetic data for the four sources."""
    row_counts = {source: getattr(args, source) for source in DEFAULT_ROWS}
    seed_environment(
        spark,
        args.csv,
        _create_table_store(spark, args),
        row_counts,
        args.seed,
        args.anomaly,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four sources into staging tables."""
    warehouse = _warehouse(spark, args)
    ingest(warehouse, _extract(spark, args), origin=args.delivery, infer=args.infer)
    ensure_staging_views(warehouse)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality check suites on the warehouse."""
    if args.rules:
        rules = spark.read.json(
            args.rules, RULES_SCHEMA, multiLine=True, mode="FAILFAST"
        )
        checks = load_rules(rules)
    else:
        suite_names = ["staging", "mart_columns"] if args.all else args.suite
        checks = [
            check for name in SUITES if name in suite_names for check in SUITES[name]
        ]
    result = audit(_warehouse(spark, args), checks)
    _print_rows(summarize_results(result.to_frame(spark)).orderBy("total", "suite"))
    return 0 if result.ok else 1


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the views and marts from the staging tables."""
    log.info("rows stored: %s", build_models(_warehouse(spark, args)))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ingest, quality gate, build and test steps, and write the run report."""
    report = refresh(
        _warehouse(spark, args),
        partial(_extract, spark, args),
        skip_ingest=args.skip_ingest,
        quarantine=args.quarantine,
        infer=args.infer,
        origin=args.delivery,
    )
    log.info("refresh %s: %s", report.status, report.steps)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the orders that the next build would add, remove or update."""
    _write_or_print(preview_build(_warehouse(spark, args)), args.output)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fix misspelled labels in quarantined rows, and release those that then pass validation."""
    for source, df in replay_quarantine(_warehouse(spark, args)).items():
        log.info("%s: %d rows released", source, df.filter("reasons = ''").count())


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers, their orders and line items from every table and its older versions."""
    remaining_counts = erase_customers(
        _warehouse(spark, args), spark.read.parquet(args.customers)
    )
    log.info("rows left: %s", remaining_counts)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the last run, filter options, KPIs, orders and panels."""
    reader = MartReader(_warehouse(spark, args), cache=False)
    print(reader.last_run())
    selection = OrderFilter(
        args.start, args.end, args.countries, args.segments, args.statuses
    )
    sections = reader.sections(selection)
    outputs = {
        "sections": sections.orderBy(
            sections.section == "orders", "section", "position"
        )
    }
    if reader.is_built():
        panels = reader.panels(selection)
        outputs["panels"] = panels.orderBy(panels.panel == "day", "panel", "position")
    for name, df in outputs.items():
        _write_or_print(df, args.output and f"{args.output}/{name}")


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Simulate, repair or revert schema drift in the customer columns."""
    warehouse = _warehouse(spark, args)
    if args.action == "rehearse":
        repair.simulate_schema_drift(warehouse, "customers", repair.OLD_CUSTOMER_NAMES)
    elif args.action == "repair":
        repair.repair_view(warehouse, "customers", repair.OLD_CUSTOMER_NAMES)
    else:
        repair.restore_view(warehouse, "customers")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_print(discover_queries()[args.name](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        func, warehouse: bool = True, sources: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(func.__name__.lstrip("_"), help=func.__doc__)
        command.set_defaults(run=func)
        if warehouse:
            command.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
            command.add_argument(
                "--name", default="shop", help="prefix of its catalog databases"
            )
        if sources:
            command.add_argument(
                "--csv", required=not warehouse, help="folder of the CSV sources"
            )
            command.add_argument(
                "--database",
                help="JSON file with the url and options of the database that holds customers and"
                " products; without it they are Parquet tables in the CSV folder",
            )
        if warehouse and sources:
            command.add_argument(
                "--delivery",
                type=int,
                help="read all four sources as this numbered raw delivery",
            )
            command.add_argument(
                "--multiline",
                nargs="+",
                choices=FILE_SOURCES,
                default=(),
                help="the CSV sources whose quoted values may hold line breaks",
            )
            command.add_argument(
                "--infer", action="store_true", help="land 7 and 007 as one value"
            )
        return command

    seed = add_command(_seed, warehouse=False, sources=True)
    seed.add_argument("--seed", type=int, default=0)
    seed.add_argument(
        "--anomaly", action="store_true", help="give one line a negative price"
    )
    for source, count in DEFAULT_ROWS.items():
        seed.add_argument(
            f"--{source.replace('_', '-')}", type=int, default=count, metavar="ROWS"
        )

    add_command(_ingest, sources=True)
    add_command(_build)
    add_command(_replay)
    add_command(_erase).add_argument(
        "--customers", required=True, help="Parquet table of customer_id"
    )

    suites = add_command(_check).add_mutually_exclusive_group()
    suites.add_argument("--suite", nargs="+", choices=list(SUITES), default=["staging"])
    suites.add_argument(
        "--all", action="store_true", help="the staging checks and the mart tests"
    )
    suites.add_argument("--rules", help="JSON file with a list of your own rules")

    modes = add_command(_refresh, sources=True).add_mutually_exclusive_group()
    modes.add_argument(
        "--skip-ingest", action="store_true", help="start from the staging tables"
    )
    modes.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )

    dashboard = add_command(_dashboard)
    for date_option in ("--start", "--end"):
        dashboard.add_argument(date_option, type=date.fromisoformat)
    for facet in ("--countries", "--segments", "--statuses"):
        dashboard.add_argument(facet, nargs="*")

    add_command(_drift).add_argument(
        "action", choices=["rehearse", "repair", "restore"]
    )

    query = add_command(_query, warehouse=False)
    queries = discover_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in sorted(queries.items())
    )
    query.add_argument("name", choices=sorted(queries), metavar="NAME")
    query.add_argument("--data", required=True, help="the data folder")

    for report in (dashboard, add_command(_preview), query):
        report.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
    return parser
