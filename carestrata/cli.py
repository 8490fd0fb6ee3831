"""Command-line interface with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from carestrata import queries
from carestrata.config import ALL_RESOURCES, DateWindow, parse_resource_types
from carestrata.operators.audit import most_recent_calls, pending_fetches, plan_catch_up
from carestrata.operators.ingestion import plan_fetches
from carestrata.plans import bronze, daily, migration, raw
from carestrata.session import build_session
from carestrata.sources import servers
from carestrata.sources.catalog import Catalog

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5
_RECENT_CALLS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a failed fetch aborted the run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    spark, exit_code = spark or build_session(), 0
    try:
        options.run(spark, options)
    except raw.FetchesFailed as error:
        log.error("%s", error)
        exit_code = 1
    if getattr(options, "views", None):
        daily.publish_views(Catalog(spark, options.catalog), options.views)
    return exit_code


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    modules = (import_module(f"{queries.__name__}.{area}") for area in queries.AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the layers and the landing directory, and optionally import extracts."""
    catalog = Catalog(spark, options.catalog)
    catalog.create_namespaces()
    if options.data:
        if catalog.audit_log.exists() or catalog.table_names("bronze"):
            raise SystemExit(
                f"{catalog.root.path} is in use; import into a new catalog"
            )
        migration.import_extracts(catalog, options.data)


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Ingest data since the last successful fetch and process it through to gold."""
    catalog = Catalog(spark, options.catalog)
    now = datetime.now(timezone.utc)
    run_kwargs = {"keep_going": options.keep_going, "incremental": options.incremental}
    if options.responses:
        run_args = options.start_date, options.end_date, options.resources
        print(
            daily.run_daily(
                catalog, spark.read.parquet(options.responses), *run_args, **run_kwargs
            )
        )
    else:
        plan_df = _build_fetch_plan(catalog, options, catch_up=not options.start_date)
        resource_types = parse_resource_types(options.resources)
        print(
            daily.run_planned(
                catalog,
                plan_df,
                servers.fetch_pages(plan_df, now),
                now,
                resource_types,
                **run_kwargs,
            )
        )


def _raw(spark: SparkSession, options: Namespace) -> None:
    """Run only the raw stage: fetch, land and log the pages for a date window."""
    catalog = Catalog(spark, options.catalog)
    window = _parse_date_window(options)
    if options.responses:
        responses_df = spark.read.parquet(options.responses)
    else:
        plan_df = _build_fetch_plan(catalog, options, catch_up=False)
        responses_df = servers.fetch_pages(plan_df, datetime.now(timezone.utc))
    resource_types = parse_resource_types(options.resources)
    print(
        daily.land_responses(
            catalog, responses_df, window, resource_types, options.keep_going
        )
    )


def _bronze(spark: SparkSession, options: Namespace) -> None:
    """Run only the bronze stage: merge a date window's landed pages into the history tables."""
    catalog = Catalog(spark, options.catalog)
    print(
        daily.load_bronze(
            catalog,
            _parse_date_window(options),
            parse_resource_types(options.resources),
        )
    )


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Run only the silver stage: refresh the silver tables from the history tables."""
    catalog = Catalog(spark, options.catalog)
    print(
        daily.build_silver(
            catalog, parse_resource_types(options.resources), options.incremental
        )
    )


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Run only the gold stage: refresh the gold tables from silver."""
    print(daily.build_gold(Catalog(spark, options.catalog), options.incremental))


def _parse_date_window(options: Namespace) -> DateWindow:
    return DateWindow.parse(options.start_date, options.end_date)


def _build_fetch_plan(
    catalog: Catalog, options: Namespace, catch_up: bool
) -> DataFrame:
    """Plan the searches for a date window. ``catch_up`` backfills from each feed's last success."""
    spark = catalog.spark
    window = _parse_date_window(options)
    audit_df = catalog.audit_log.read()
    if options.feeds:
        feeds_df = spark.read.parquet(options.feeds)
    else:
        feeds_df = spark.sql(
            "SELECT 1L AS feed_id, :url AS base_url", {"url": options.server}
        )
    resource_types = parse_resource_types(options.resources)
    if catch_up:
        plan_df = plan_catch_up(
            feeds_df, audit_df, window.end, resource_types, look_back=True
        )
    else:
        plan_df = plan_fetches(feeds_df, window, resource_types)
    return pending_fetches(plan_df, audit_df) if options.only_missing else plan_df


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Reprocess landed pages (all of them by default) without calling a server."""
    window = (
        _parse_date_window(options) if options.start_date or options.end_date else None
    )
    print(
        daily.process_landed_pages(
            Catalog(spark, options.catalog),
            window,
            parse_resource_types(options.resources),
        )
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Repair history tables so each resource has one current row and contiguous intervals."""
    catalog = Catalog(spark, options.catalog)
    for resource_type in parse_resource_types(options.resources):
        print(f"{resource_type}: {bronze.repair(catalog, resource_type)} rows dropped")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table and list the directories that are no longer needed."""
    catalog = Catalog(spark, options.catalog)
    if options.pages:
        raw.compact_landing(catalog)
    for table in catalog.tables():
        table.compact()
    _expired(spark, options)


def _expired(spark: SparkSession, options: Namespace) -> None:
    """List the directories of superseded writes for an external cleanup job to delete."""
    for table in Catalog(spark, options.catalog).tables():
        for folder in table.unused_folders(options.keep_versions):
            print(folder)


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show table row counts, the latest API calls, and a preview of each silver table."""
    catalog = Catalog(spark, options.catalog)
    daily.get_row_counts(catalog).show()
    most_recent_calls(catalog.audit_log.read(), _RECENT_CALLS).show(_RECENT_CALLS)
    for resource_type in parse_resource_types(options.resources):
        catalog.silver(resource_type).read().orderBy("resource_id").show(_PREVIEW_ROWS)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a job or report on a directory of extracts, and show the result or save it as Parquet."""
    query = get_query_registry()[options.name]
    result_df = query(
        spark,
        options.data,
        **dict(_parse_parameter(query, text) for text in options.set),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the query parameter's annotated type."""
    name, _, text = assignment.partition("=")
    param_names = list(inspect.signature(query).parameters)[2:]
    if name not in param_names:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}, only {param_names}"
        )
    converters = {
        date: date.fromisoformat,
        datetime: _moment,
        DateWindow: lambda date_range: DateWindow.parse(*date_range.split("..")),
    }
    param_type = get_type_hints(query)[name]
    return name, converters.get(param_type, param_type)(text)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    catalog_args, date_args, resource_args, fetch_args, mode_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    catalog_args.add_argument(
        "--catalog", required=True, help="root folder of the four layers"
    )
    catalog_args.add_argument(
        "--views", metavar="NAME", help="then publish NAME_<layer>.* for SQL"
    )
    date_args.add_argument(
        "--start-date", default="", help="YYYY-MM-DD; two days before the end"
    )
    date_args.add_argument("--end-date", default="", help="YYYY-MM-DD; today in UTC")
    resource_args.add_argument(
        "--resources", default=ALL_RESOURCES, help="comma-separated types"
    )
    source_group = fetch_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--server", help="base URL of a single FHIR server, which is feed 1"
    )
    source_group.add_argument("--feeds", help="Parquet table of feed_id and base_url")
    source_group.add_argument(
        "--responses", help="Parquet table of responses that were fetched already"
    )
    fetch_args.add_argument(
        "--only-missing", action="store_true", help="skip days fetched in full"
    )
    fetch_args.add_argument(
        "--keep-going", action="store_true", help="go on despite failed fetches"
    )
    mode_args.add_argument(
        "--incremental", action="store_true", help="write only what changed"
    )

    parser = ArgumentParser(
        prog="carestrata", description="Refine paged FHIR records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup, catalog_args).add_argument(
        "--data", help="folder of extracts to import"
    )

    add_command(
        "daily", _daily, catalog_args, date_args, resource_args, fetch_args, mode_args
    )
    add_command("raw", _raw, catalog_args, date_args, resource_args, fetch_args)
    add_command("bronze", _bronze, catalog_args, date_args, resource_args)
    add_command("silver", _silver, catalog_args, resource_args, mode_args)
    add_command("gold", _gold, catalog_args, mode_args)
    add_command("replay", _replay, catalog_args, date_args, resource_args)
    add_command("repair", _repair, catalog_args, resource_args)
    compact_parser = add_command("compact", _compact, catalog_args)
    compact_parser.add_argument(
        "--pages", action="store_true", help="also copy the pages to raw.pages"
    )
    for cleanup_parser in (
        compact_parser,
        add_command("expired", _expired, catalog_args),
    ):
        cleanup_parser.add_argument(
            "--keep-versions", type=int, default=1, help="versions left readable"
        )
    add_command("status", _status, catalog_args, resource_args)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_query_registry()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of extracts")
    query_parser.add_argument("--output", help="new folder for the result")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query: moment=2026-03-08T12:00, window=2026-03-01..2026-03-07",
    )
    return parser
