"""The scheduled pipeline: load API responses through the raw, bronze, silver and gold layers.

Each layer reads only the persisted output of the previous one, and every step is idempotent, so a
run that fails at any point can be resumed by rerunning it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from carestrata.config import (
    ALL_RESOURCES,
    RESOURCE_TYPES,
    STANDARD_FIELDS,
    DateWindow,
    parse_resource_types,
)
from carestrata.functions.times import in_window
from carestrata.operators.ingestion import match_responses_to_plan
from carestrata.operators.versions import filter_by_type
from carestrata.plans import bronze, gold, raw, silver
from carestrata.schemas import API_RESPONSE_SCHEMA, FOLDER_KEY
from carestrata.session import map_concurrently
from carestrata.sources.catalog import LAYERS, Catalog, table_name
from carestrata.sources.tables import Table

# View name overrides, keyed by table name.
_VIEW_NAMES = {"audit_log": "pipeline_audit_log"}


@dataclass(frozen=True)
class RunReport:
    """Per-layer results of a run. ``silver`` and ``gold`` hold the row counts written per table."""

    bronze: bronze.LoadReport
    silver: dict[str, int]
    gold: dict[str, int]
    raw: raw.Ingestion | None = None


def run_daily(
    catalog: Catalog,
    responses: DataFrame,
    start_date: str = "",
    end_date: str = "",
    resources: str = ALL_RESOURCES,
    *,
    keep_going: bool = False,
    incremental: bool = False,
    today: date | None = None,
    load_time: datetime | None = None,
) -> RunReport:
    """Land the responses for a window of days and some resource types, and refine them to gold.

    A blank end date is today, and a blank start date two days before the end. A failed fetch stops
    the run before bronze with ``FetchesFailed``, unless ``keep_going`` is set. Silver and gold are
    overwritten, or with ``incremental`` only given the rows that changed.
    """
    window = DateWindow.parse(start_date, end_date, today)
    types = parse_resource_types(resources)
    ingestion = land_responses(catalog, responses, window, types, keep_going)
    report = process_landed_pages(
        catalog, window, types, load_time, incremental=incremental
    )
    return replace(report, raw=ingestion)


def run_planned(
    catalog: Catalog,
    plan: DataFrame,
    responses: DataFrame,
    run_at: datetime,
    types: Sequence[str] = RESOURCE_TYPES,
    *,
    keep_going: bool = False,
    incremental: bool = False,
) -> RunReport:
    """Run the pipeline like ``run_daily``, from a plan with separate dates per feed and type.

    Only the planned folders are landed and merged, and a search with no response counts as failed.
    Landing advances the watermarks used by the next plan, so the folders are recorded as pending
    first. If a run fails before the bronze load completes, the next run merges its folders.
    """
    schema = {name: API_RESPONSE_SCHEMA[name] for name in FOLDER_KEY}
    unmerged_folders = catalog.table("raw", "unmerged_folders", schema)
    unmerged_folders.append(plan.select(*FOLDER_KEY))
    catalog.create_namespaces()
    ingestion = raw.ingest(
        catalog, match_responses_to_plan(plan, responses, run_at), keep_going
    )
    pages = catalog.landing.read_folders(unmerged_folders.read())
    bronze_report = bronze.load_pages(catalog, pages, run_at, types)
    unmerged_folders.overwrite(unmerged_folders.read().limit(0))
    silver_counts = build_silver(catalog, types, incremental)
    return RunReport(
        bronze_report, silver_counts, build_gold(catalog, incremental), ingestion
    )


def land_responses(
    catalog: Catalog,
    responses: DataFrame,
    window: DateWindow,
    types: Sequence[str],
    keep_going: bool = False,
) -> raw.Ingestion:
    """Initialize the catalog if needed, and ingest the responses for the given dates and types.

    Types outside ``RESOURCE_TYPES`` cannot be requested, so they are also landed to avoid data loss.
    """
    catalog.create_namespaces()
    is_excluded = col("resource_type").isin(
        [
            resource_type
            for resource_type in RESOURCE_TYPES
            if resource_type not in types
        ]
    )
    selected_responses = responses.where(in_window("batch_date", window) & ~is_excluded)
    return raw.ingest(catalog, selected_responses, keep_going)


def process_landed_pages(
    catalog: Catalog,
    window: DateWindow | None = None,
    types: Sequence[str] = RESOURCE_TYPES,
    load_time: datetime | None = None,
    pages: DataFrame | None = None,
    incremental: bool = False,
) -> RunReport:
    """Process landed pages (all by default) through to gold without making API calls.

    The history and silver tables of other resource types are left unchanged.
    """
    bronze_report = load_bronze(catalog, window, types, load_time, pages)
    silver_counts = build_silver(catalog, types, incremental)
    return RunReport(bronze_report, silver_counts, build_gold(catalog, incremental))


def load_bronze(
    catalog: Catalog,
    window: DateWindow | None = None,
    types: Sequence[str] = RESOURCE_TYPES,
    load_time: datetime | None = None,
    pages: DataFrame | None = None,
) -> bronze.LoadReport:
    """Merge the landed pages for the given dates and types into the history tables.

    Pass ``pages`` to read from a page table, such as the compacted one, instead of the landed files.
    """
    if pages is None:
        pages = catalog.landing.read(window, types)
    else:
        pages = filter_by_type(
            pages.where(in_window("batch_date", window)) if window else pages, *types
        )
    return bronze.load_pages(
        catalog, pages, load_time or datetime.now(timezone.utc), types
    )


def build_silver(
    catalog: Catalog, types: Sequence[str] = RESOURCE_TYPES, incremental: bool = False
) -> dict[str, int]:
    """Refresh the silver tables for the given resource types from their history tables."""
    if incremental:
        return map_concurrently(
            catalog.spark,
            types,
            lambda resource_type: silver.sync_with_history(catalog, resource_type),
        )
    return silver.rebuild(
        catalog,
        {resource_type: STANDARD_FIELDS[resource_type] for resource_type in types},
    )


def build_gold(catalog: Catalog, incremental: bool = False) -> dict[str, int]:
    """Refresh the gold tables from silver."""
    return gold.follow(catalog) if incremental else gold.rebuild(catalog)


def get_row_counts(catalog: Catalog) -> DataFrame:
    """Count the landed page files and the rows in each table written by the daily job."""
    table_dfs = {
        name: table.read() for name, table in _get_existing_tables(catalog).items()
    }
    counts = (
        df.agg(lit(layer), lit(name), count("*"))
        for (layer, name), df in (
            {("raw", "landing"): catalog.landing.files()} | table_dfs
        ).items()
    )
    return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")


def publish_views(
    catalog: Catalog, db_prefix: str, layers: Sequence[str] = LAYERS
) -> list[str]:
    """Create or replace a view per table in ``<db_prefix>_<layer>``, and return the view names.

    SQL users and dashboards query the tables through these views. Call this after each task. No
    data is rewritten, superseded rows are hidden, and each view is replaced atomically.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", db_prefix, re.ASCII):
        raise ValueError(f"{db_prefix!r} cannot start the name of a database")
    spark = catalog.spark
    for layer in layers:
        escaped_location = re.sub(
            r"['\\]", r"\\\g<0>", (catalog.root / f"{layer}/_views").path
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db_prefix}_{layer} LOCATION '{escaped_location}'"
        )
    views = {
        f"{db_prefix}_{layer}.{_VIEW_NAMES.get(view, view)}": table
        for (layer, view), table in _get_existing_tables(catalog).items()
        if layer in layers
    }

    def publish_view(view: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {views[view].as_sql()}")

    return list(map_concurrently(spark, views, publish_view))


def _get_existing_tables(catalog: Catalog) -> dict[tuple[str, str], Table]:
    resource_tables = [table_name(resource_type) for resource_type in RESOURCE_TYPES]
    names_by_layer = {
        "raw": ["audit_log"],
        "bronze": resource_tables,
        "silver": resource_tables,
        "gold": gold.GOLD_TABLES,
    }
    tables = {
        (layer, name): catalog.table(layer, name)
        for layer in names_by_layer
        for name in names_by_layer[layer]
    }
    return {name: table for name, table in tables.items() if table.exists()}
