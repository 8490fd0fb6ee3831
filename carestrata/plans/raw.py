"""Raw layer: write API responses to the landing zone, log calls, and compact or validate pages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from carestrata.operators import ingestion
from carestrata.operators.keyed import lookup
from carestrata.operators.pages import validate_entries
from carestrata.schemas import FETCH_KEY
from carestrata.sources.catalog import Catalog
from carestrata.sources.scratch import materialize_with_count, scratch_scope
from carestrata.sources.tables import Table, split

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ingestion:
    """Metrics from a single ``ingest`` call."""

    files_written: int
    rows_logged: int
    failed_fetches: int


class FetchesFailed(RuntimeError):
    """Raised for failed fetches, after successful ones are written and all fetches are logged."""

    def __init__(self, outcome: Ingestion) -> None:
        super().__init__(
            f"{outcome.failed_fetches} fetches failed; the audit log has the errors"
        )
        self.outcome = outcome


@scratch_scope()
def ingest(
    catalog: Catalog, responses: DataFrame, keep_going: bool = False
) -> Ingestion:
    """Write pages from successful fetches to the landing zone, then log all fetches.

    Idempotent: a rerun writes the same file contents and does not duplicate audit rows.
    If any fetch failed, raises ``FetchesFailed`` after all writes, unless ``keep_going`` is set.
    """
    failures, failure_count = materialize_with_count(
        ingestion.failed_fetches(responses)
    )
    files_written = catalog.landing.write(
        ingestion.select_pages_to_land(responses, failures)
    )
    outcome = Ingestion(
        files_written, log_fetches(catalog, responses, failures), failure_count
    )
    level = logging.WARNING if failure_count else logging.INFO
    log.log(level, "landed %d pages; %d fetches failed", files_written, failure_count)
    if failure_count and not keep_going:
        raise FetchesFailed(outcome)
    return outcome


def log_fetches(catalog: Catalog, responses: DataFrame, failures: DataFrame) -> int:
    """Append audit rows for fetches that are not already in the audit log."""
    audit_rows = ingestion.build_audit_rows(responses, failures, current_timestamp())
    audit_log = catalog.audit_log.read()
    if "run_at" in audit_log.columns:
        # Filter on the run_at range so predicate pushdown skips Parquet files from other runs.
        min_micros, max_micros = responses.agg(
            *(unix_micros(f("run_at")) for f in (F.min, F.max))
        ).first()
        bounds = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in (min_micros, max_micros)
        )
        logged_keys = (
            audit_log.where(col("run_at").between(*bounds))
            .select(*FETCH_KEY)
            .distinct()
        )
        audit_rows = lookup(audit_rows, logged_keys, FETCH_KEY, "left_anti")
    return catalog.audit_log.append(audit_rows)


def compact_landing(catalog: Catalog) -> Table:
    """Compact all page files into ``raw.pages``, partitioned by resource type and batch date."""
    partition_cols = ["resource_type", "batch_date"]
    table = catalog.table("raw", "pages", partition_by=partition_cols)
    # Rebalancing coalesces small partitions into one task and splits large ones across several.
    table.overwrite(catalog.landing.read().hint("rebalance", *partition_cols))
    return table


def validate_pages(catalog: Catalog, pages: DataFrame) -> tuple[Table, Table]:
    """Split entries into ``raw.valid_entries`` and ``raw.quarantine``, and return both tables."""
    valid_table = catalog.table("raw", "valid_entries")
    quarantine_table = catalog.table("raw", "quarantine")
    with split(validate_entries(pages), [isnull("reason")], catalog.root) as (
        accepted,
        rejected,
    ):
        quarantine_table.overwrite(rejected)
        valid_table.overwrite(accepted.drop("reason"))
    return valid_table, quarantine_table
