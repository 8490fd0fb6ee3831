"""The bronze layer: load pages into SCD Type 2 history tables and maintain those tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from carestrata.config import RESOURCE_TYPES
from carestrata.functions.times import format_iso_timestamp
from carestrata.operators import scd2
from carestrata.operators.audit import SOURCE_KEY, latest_success
from carestrata.operators.keyed import lookup
from carestrata.operators.pages import REJECT_COLUMNS, stage_entries
from carestrata.operators.versions import (
    deduplicate_versions,
    filter_by_type,
    with_update_time,
)
from carestrata.schemas import HISTORY_SCHEMA
from carestrata.session import map_concurrently, run_concurrently
from carestrata.sources.catalog import HISTORY_PARTITION_COLUMNS, Catalog
from carestrata.sources.scratch import materialize, scratch_scope
from carestrata.sources.tables import StagedWrite, Table, split

log = logging.getLogger(__name__)

# FHIR has about 150 resource types, and each gets a table. Far more indicates corrupt input.
MAX_RESOURCE_TYPES = 1_000


@dataclass(frozen=True)
class MergeReport:
    """Counts of incoming resources by merge action, and of existing rows closed."""

    new: int = 0
    changed: int = 0
    unchanged: int = 0
    late: int = 0
    closed_rows: int = 0

    @property
    def added_rows(self) -> int:
        """The number of versions inserted into the history."""
        return self.new + self.changed


@dataclass(frozen=True)
class LoadReport:
    """Merge results per resource type, and counts of rejected pages and entries."""

    merges: dict[str, MergeReport]
    unreadable_pages: int
    entries_without_id: int


def merge(
    history: Table,
    versions: DataFrame,
    load_time: datetime,
    skip_late: bool = False,
    calls: DataFrame | None = None,
) -> MergeReport:
    """Merge each resource's latest version into a history, closing and inserting rows in one write.

    Only the keys, hashes and timestamps of existing rows are read, and no row is rewritten. If
    ``calls`` is given, inserted versions get the API call metadata for their feed and resource type.
    """
    metrics = Observation()
    is_accepted = scd2.is_accepted()
    classified = scd2.classify_versions(history.read(), versions, skip_late)
    if calls is not None:
        payload = when(is_accepted, col("resource_json"))
        classified = _with_extraction_metadata(
            classified.withColumn("resource_json", payload), calls, load_time
        )
    observed = classified.observe(
        metrics,
        *(count_if(col("action") == action).alias(action) for action in scd2.ACTIONS),
        zeroifnull(F.sum("rows_to_close")).alias("closed_rows"),
    )
    history.upsert(scd2.to_current_rows(observed.where(is_accepted), load_time))
    report = MergeReport(**metrics.get)
    log.info("merged into %s: %s", history.path, report)
    return report


@scratch_scope()
def load_pages(
    catalog: Catalog,
    pages: DataFrame,
    load_time: datetime,
    types: Sequence[str] = RESOURCE_TYPES,
) -> LoadReport:
    """Flatten pages once, quarantine rejected entries, and merge the rest into each type's history.

    A table is created for each of ``types``, even if it has no pages, and for any other type in the
    input. Versions get their extraction metadata from the latest successful API call for their feed
    and resource type.
    """
    calls = materialize(latest_success(catalog.audit_log.read()))
    reject_metrics = Observation()
    entries = with_update_time(stage_entries(pages)).observe(
        reject_metrics,
        count_if(col("reason") == "unreadable_page").alias("unreadable_pages"),
        count_if(col("reason") == "no_id").alias("entries_without_id"),
    )
    conditions = [isnotnull("reason"), *_build_type_filters(types)]
    with split(entries, conditions, catalog.root) as (rejected, *valid_parts):
        catalog.rejected_entries.upsert(rejected.select(*REJECT_COLUMNS))
        parts_by_type = _map_types_to_parts(types, valid_parts)

        def merge_type(resource_type: str) -> MergeReport:
            versions = filter_by_type(
                parts_by_type[resource_type].drop("reason", "content").read(),
                resource_type,
            )
            return merge(
                catalog.history(resource_type), versions, load_time, calls=calls
            )

        report = LoadReport(
            map_concurrently(catalog.spark, parts_by_type, merge_type),
            **reject_metrics.get,
        )
    log.info("%s", report)
    return report


def _with_extraction_metadata(
    versions: DataFrame, calls: DataFrame, load_time: datetime
) -> DataFrame:
    url = col("api_url").alias("api_url_or_params")
    enriched = lookup(
        versions, calls.select(*SOURCE_KEY, "extraction_timestamp", url), SOURCE_KEY
    )
    extracted_at = coalesce(
        "extraction_timestamp", format_iso_timestamp(lit(load_time))
    )
    return enriched.withColumn("extraction_timestamp", extracted_at)


def _build_type_filters(types: Sequence[str]) -> list[Column]:
    return [col("resource_type") == resource_type for resource_type in types]


def _map_types_to_parts(
    types: Sequence[str], parts: Sequence[StagedWrite]
) -> dict[str, StagedWrite]:
    """Map each resource type to its staged write. Types not in ``types`` share the last one."""
    *expected_parts, catch_all_part = parts
    unexpected_types = []
    if catch_all_part.count:
        unexpected_types = (
            catch_all_part.read()
            .select("resource_type")
            .distinct()
            .take(MAX_RESOURCE_TYPES + 1)
        )
    if len(unexpected_types) > MAX_RESOURCE_TYPES:
        raise ValueError(f"the input has more than {MAX_RESOURCE_TYPES} resource types")
    return dict(zip(types, expected_parts)) | {
        resource_type: catch_all_part for (resource_type,) in sorted(unexpected_types)
    }


def import_histories(catalog: Catalog, rows: DataFrame) -> dict[str, int]:
    """Import an external history as one table per resource type, and return row counts by type."""
    conditions = _build_type_filters(RESOURCE_TYPES)
    with split(
        rows.select(*HISTORY_SCHEMA),
        conditions,
        catalog.root,
        HISTORY_PARTITION_COLUMNS,
    ) as parts:
        return {
            resource_type: catalog.history(resource_type).overwrite(
                part
                if resource_type in RESOURCE_TYPES
                else filter_by_type(part.read(), resource_type)
            )
            for resource_type, part in _map_types_to_parts(
                RESOURCE_TYPES, parts
            ).items()
        }


@scratch_scope()
def backfill(history: Table, delivered: DataFrame) -> int:
    """Replay missed runs as if each had been merged on schedule, and return the number of rows added.

    All runs are applied in a single write, so the backfill is atomic and rerunning it is a no-op.
    """
    pending = materialize(scd2.get_pending_runs(history.read(), delivered))
    return history.upsert(scd2.replay_runs(pending))


@scratch_scope()
def repair(catalog: Catalog, resource_type: str) -> int:
    """Overwrite a corrupt history with a repaired one, and return the number of rows dropped.

    Dropped rows are quarantined first, so a failure between the two writes loses no data.
    """
    history = catalog.history(resource_type)
    repaired = scd2.repair(history.read())
    is_retained = isnull("drop_reason")
    with split(repaired, [is_retained], catalog.root, HISTORY_PARTITION_COLUMNS) as (
        retained,
        dropped,
    ):
        catalog.dropped_rows(resource_type).upsert(dropped)
        history.overwrite(retained.drop("drop_reason"))
    return dropped.count


@scratch_scope()
def rebuild_on_source_time(
    catalog: Catalog, history: DataFrame, staged: DataFrame
) -> Table:
    """Rebuild ``bronze.source_time_history``, quarantining invalid rows in ``bronze.unplaced``.

    JSON payloads are written to ``bronze.source_time_contents`` for ``versions.with_content``.
    """
    all_versions = scd2.union_versions(history, staged)
    contents = deduplicate_versions(all_versions.where(isnull("reason")))
    _, quarantined_count = run_concurrently(
        catalog.spark,
        lambda: catalog.table("bronze", "source_time_contents").overwrite(contents),
        lambda: catalog.table("bronze", "unplaced").overwrite(
            all_versions.where(isnotnull("reason"))
        ),
    )
    target_table = catalog.table("bronze", "source_time_history")
    target_table.overwrite(scd2.build_source_time_history(all_versions))
    log.info(
        "set aside %d rows without id, content or readable update time",
        quarantined_count,
    )
    return target_table
