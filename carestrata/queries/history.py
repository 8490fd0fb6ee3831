"""Jobs that merge into, repair and query the SCD Type 2 history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from carestrata.config import DateWindow, utc_midnight
from carestrata.operators import history, scd2, versions
from carestrata.operators.silver import read_field_map
from carestrata.plans import bronze
from carestrata.queries import LANDED_DAYS, LOAD_TIME
from carestrata.schemas import RESOURCE_KEY, HISTORY_ROW_KEY
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import load, load_documents, get_table_path
from carestrata.sources.tables import Table

# FHIR's base resource type; its history table holds resources of all types.
_ANY_TYPE = "Resource"


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "resource_history")


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.get_delivered_versions(load(spark, data_dir, "staged_resources"))


def _create_history_table(catalog: Catalog, data_dir: str) -> Table:
    table = catalog.history(_ANY_TYPE)
    table.link(get_table_path(data_dir, "resource_history"))
    return table


def _read_validity_intervals(table: Table) -> DataFrame:
    df = table.read().where(isnotnull("resource_id"))
    return df.select(*HISTORY_ROW_KEY, "valid_to", "is_current")


def dedupe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate versions across overlapping deliveries, and count deliveries per version."""
    return versions.count_deliveries(load(spark, data_dir, "staged_resources"))


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying delivered resources as new, changed or unchanged."""
    return scd2.build_change_set(
        _load_history(spark, data_dir), _load_deliveries(spark, data_dir)
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each resource's latest delivery by content hash, even if older than the current row."""
    table = _create_history_table(Catalog.temporary(spark), data_dir)
    bronze.merge(table, _load_deliveries(spark, data_dir), LOAD_TIME)
    return _read_validity_intervals(table)


def scd2_merge_skip_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries, skipping late-arriving versions that would replace a newer one."""
    table = _create_history_table(Catalog.temporary(spark), data_dir)
    bronze.merge(table, _load_deliveries(spark, data_dir), LOAD_TIME, skip_late=True)
    return _read_validity_intervals(table)


def bronze_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed runs into the history, as if each had been merged on its run date."""
    table = _create_history_table(Catalog.temporary(spark), data_dir)
    bronze.backfill(table, _load_deliveries(spark, data_dir))
    return _read_validity_intervals(table)


def scd2_source_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by source update time, placing late-arriving versions in order."""
    existing = _load_history(spark, data_dir)
    staged = load(spark, data_dir, "staged_resources")
    return bronze.rebuild_on_source_time(
        Catalog.temporary(spark), existing, staged
    ).read()


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history so each resource has one current row and contiguous validity intervals."""
    catalog = Catalog.temporary(spark)
    table = _create_history_table(catalog, data_dir)
    bronze.repair(catalog, _ANY_TYPE)
    return table.read().select(
        *RESOURCE_KEY,
        "valid_from",
        "record_hash",
        "fhir_last_updated",
        "valid_to",
        "is_current",
    )


def scd2_content_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of content changes, collapsing versions that differ only in metadata."""
    return history.collapse_content_versions(
        load_documents(spark, data_dir, "resource_history")
    )


def scd2_version_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each resource's stored versions and link each to the previous version."""
    return history.number_versions(_load_history(spark, data_dir))


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = utc_midnight(2026, 3, 8)
) -> DataFrame:
    """Return a point-in-time snapshot of all stored resources."""
    return history.snapshot_as_of(_load_history(spark, data_dir), as_of)


def patient_summary_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = utc_midnight(2026, 3, 8)
) -> DataFrame:
    """Build a point-in-time patient summary from the history to reproduce an earlier report."""
    return history.summary_as_of(_load_history(spark, data_dir), as_of)


def scd2_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = utc_midnight(2026, 2, 15),
    end_time: datetime = utc_midnight(2026, 3, 15),
) -> DataFrame:
    """Return the net changes between two snapshots as a change feed for downstream consumers."""
    return history.snapshot_diff(_load_history(spark, data_dir), start_time, end_time)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose history rows violate SCD Type 2 invariants."""
    return history.find_integrity_violations(_load_history(spark, data_dir))


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of mapped fields that changed between consecutive versions."""
    field_map = read_field_map(load(spark, data_dir, "field_map"))
    return history.get_field_changes(
        load_documents(spark, data_dir, "resource_history"), field_map
    )


def history_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return up to ``limit`` current rows per resource type, with that type's row counts."""
    return history.preview_history(_load_history(spark, data_dir), limit)


def history_daily_counts(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DateWindow(date(2026, 1, 1), LANDED_DAYS.end),
) -> DataFrame:
    """Compute daily growth and churn for the history table."""
    return history.compute_daily_growth(_load_history(spark, data_dir), window)


def encounter_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize encounter status transitions and the time spent in each status."""
    return history.summarize_status_transitions(_load_history(spark, data_dir))


def encounter_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter version to the patient demographics as of its load time."""
    return history.join_encounters_to_patients_as_of(_load_history(spark, data_dir))
