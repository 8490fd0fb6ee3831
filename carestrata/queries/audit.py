"""Fetch planning and audit log reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import RESOURCE_TYPES, DateWindow, parse_resource_types
from carestrata.operators import audit, ingestion
from carestrata.plans import raw
from carestrata.queries import LANDED_DAYS, TODAY, create_temp_catalog
from carestrata.schemas import PAGE_KEY, FOLDER_KEY
from carestrata.sources.extracts import load, load_documents, load_pages


def extraction_plan(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2026-03-01",
    end_date: str = "2026-03-15",
    resources: str = "Condition, Patient,Foo,,Observation,encounter,Patient",
) -> DataFrame:
    """Plan a backfill with one search request per feed, requested type and day, in fetch order."""
    window = DateWindow.parse(start_date, end_date)
    resource_types = parse_resource_types(resources)
    return ingestion.plan_fetches(
        load(spark, data_dir, "feeds"), window, resource_types
    )


def fetch_paging_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetch followed the server's pagination links from first page to last."""
    return ingestion.check_pagination(load_documents(spark, data_dir, "api_responses"))


def audit_missing_days(
    spark: SparkSession, data_dir: str, window: DateWindow = LANDED_DAYS
) -> DataFrame:
    """Find planned batch dates that were never fully fetched and need another run."""
    plan = ingestion.plan_fetches(
        load(spark, data_dir, "feeds"), window, RESOURCE_TYPES
    )
    pending = audit.pending_fetches(plan, load(spark, data_dir, "audit_log"))
    return pending.select(*FOLDER_KEY, "state", "failure_count")


def audit_latest_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful API call for each feed and resource type."""
    return audit.latest_success(load(spark, data_dir, "audit_log"))


def audit_recent(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recently saved audit rows."""
    return audit.most_recent_calls(load(spark, data_dir, "audit_log"), limit)


def audit_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each failed fetch succeeded in a later run."""
    return audit.failure_recovery(load(spark, data_dir, "audit_log"))


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pages, records, failures and outcome of each feed's daily run."""
    return audit.run_summary(load(spark, data_dir, "audit_log"))


def incremental_high_water(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each feed's high-water mark (last successful day) and next extraction start date."""
    feeds = load(spark, data_dir, "feeds")
    return audit.high_water(feeds, load(spark, data_dir, "audit_log"), today)


def audit_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with the audit log: flag missing, unlogged, corrupt or mismatched."""
    return audit.reconcile_landing(
        load(spark, data_dir, "audit_log"), load_pages(spark, data_dir)
    )


def audit_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with ``run_at`` to a log without that column, and read with the merged schema."""
    catalog = create_temp_catalog(spark, data_dir, "audit_log")
    responses = load(spark, data_dir, "api_responses")
    raw.log_fetches(catalog, responses, ingestion.failed_fetches(responses))
    audit_log = catalog.audit_log.read()
    return audit_log.select(
        *PAGE_KEY, "extraction_timestamp", "record_count", "status", "run_at"
    )
