"""Jobs that read and validate page files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import DateWindow
from carestrata.operators import audit, drift, pages
from carestrata.plans import raw
from carestrata.queries import create_temp_catalog
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import load, load_documents, load_pages


def page_window_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "",
    end_date: str = "2026-03-14",
) -> DataFrame:
    """Read the page files in a date window and return metadata for each page."""
    landing = create_temp_catalog(spark, data_dir, "landed_pages").landing
    return pages.with_page_metadata(
        landing.read(DateWindow.parse(start_date, end_date))
    ).drop("body")


def bundle_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bundles to one row per entry, with canonical JSON and a hash of that JSON only."""
    return pages.flatten(load_pages(spark, data_dir))


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landing folder contains one complete pagination sequence."""
    return pages.check_page_chains(load_pages(spark, data_dir))


def page_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and landed counts per folder to detect missing or duplicate records."""
    return pages.reconcile_totals(load_pages(spark, data_dir))


def entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed entries and return the quarantined ones with their rejection reasons."""
    _, quarantine = raw.validate_pages(
        Catalog.temporary(spark), load_pages(spark, data_dir)
    )
    return quarantine.read().select(
        "source_file", "entry_index", "resource_id", "reason"
    )


def bronze_page_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each landed version to its first page and the API call that fetched that page."""
    return audit.page_lineage(
        load_pages(spark, data_dir), load(spark, data_dir, "audit_log")
    )


def bronze_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions in each landing folder that are not yet loaded into bronze history."""
    history_df = load(spark, data_dir, "resource_history")
    return pages.compute_load_backlog(load_pages(spark, data_dir), history_df)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the page files into a table and return a manifest of its contents."""
    table = raw.compact_landing(create_temp_catalog(spark, data_dir, "landed_pages"))
    return pages.build_page_manifest(table.read())


def resource_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in JSON paths and value types between staged resources and history."""
    history_df = load_documents(spark, data_dir, "resource_history")
    return drift.schema_drift(
        history_df, load_documents(spark, data_dir, "staged_resources")
    )
