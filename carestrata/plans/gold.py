"""The gold layer: rebuild the reporting tables or update them incrementally from silver."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from carestrata.config import RESOURCE_TYPES
from carestrata.operators import gold
from carestrata.operators.silver import build_silver_updates
from carestrata.session import map_concurrently
from carestrata.sources.catalog import Catalog
from carestrata.sources.scratch import scratch_scope
from carestrata.sources.tables import SourceOffsets, Table


class GoldTableSpec(NamedTuple):
    """A gold table's primary key, build function and silver input types."""

    key: str
    build: Callable[..., DataFrame]
    types: Sequence[str]


GOLD_TABLES = {
    "patient_summary": GoldTableSpec(
        "patient_id", gold.patient_summary, RESOURCE_TYPES
    ),
    "encounter_detail": GoldTableSpec(
        "encounter_id", gold.encounter_detail, ("Encounter", "Patient")
    ),
    "condition_by_patient": GoldTableSpec(
        "condition_id", gold.condition_by_patient, ("Condition", "Patient")
    ),
}


def rebuild(
    catalog: Catalog,
    names: Sequence[str] = tuple(GOLD_TABLES),
    record_reader: Callable[[str], DataFrame] | None = None,
) -> dict[str, int]:
    """Overwrite the data and schema of gold tables, and return their row counts.

    Inputs come from the catalog's silver tables, with missing tables treated as empty, unless
    ``record_reader`` is given to supply the records for each resource type.
    """
    read = record_reader or (lambda resource_type: catalog.silver(resource_type).read())

    def rebuild_table(name: str) -> int:
        key, build, types = GOLD_TABLES[name]
        source_offsets = None if record_reader else _get_silver_changes(catalog, types)
        return catalog.gold(name, [key]).overwrite(
            build(*map(read, types)), source_offsets
        )

    return map_concurrently(catalog.spark, names, rebuild_table)


@scratch_scope()
def follow(
    catalog: Catalog, names: Sequence[str] = tuple(GOLD_TABLES)
) -> dict[str, int]:
    """Incrementally sync gold tables with silver, and return the number of rows written to each.

    The result matches a full rebuild, but if no silver table is more than one upsert ahead, only
    the affected rows are written. Source offsets are committed with each write, so changes are
    applied exactly once even after a failure.
    """

    def sync_table(name: str) -> int:
        key, build, types = GOLD_TABLES[name]
        table = catalog.gold(name, [key])
        latest_offsets = _get_silver_changes(catalog, types)
        committed_offsets = table.manifest().followed
        if committed_offsets == latest_offsets:
            return 0
        changes = [
            catalog.silver(resource_type).change_since(
                committed_offsets.get(resource_type)
            )
            for resource_type in types
        ]
        if not all(changes):
            return rebuild(catalog, [name])[name]
        if build is gold.patient_summary:
            return table.upsert(
                gold.summary_updates(table.read(), *changes), latest_offsets
            )
        return table.upsert(build(*gold.affected_records(*changes)), latest_offsets)

    return map_concurrently(catalog.spark, names, sync_table)


def refresh_summary(catalog: Catalog, delivered: DataFrame) -> Table:
    """Upsert incoming records into silver, and update the summary rows of affected patients.

    Safe to rerun after a failure at any point.
    """

    def upsert_silver(resource_type: str) -> int:
        return catalog.silver(resource_type).upsert(
            build_silver_updates(delivered, resource_type)
        )

    follow(catalog, ["patient_summary"])
    map_concurrently(catalog.spark, RESOURCE_TYPES, upsert_silver)
    follow(catalog, ["patient_summary"])
    return catalog.gold("patient_summary")


def _get_silver_changes(catalog: Catalog, types: Sequence[str]) -> SourceOffsets:
    return {
        resource_type: catalog.silver(resource_type).manifest().changes
        for resource_type in types
    }
