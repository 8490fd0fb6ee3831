"""Silver layer: rebuild or refresh the flattened tables, and publish typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.config import STANDARD_FIELDS, FieldMap
from carestrata.operators.silver import (
    get_changed_rows,
    build_silver_updates,
    build_silver_rows,
)
from carestrata.operators.typed import RAW_TEXT_COLUMNS, to_typed_observations
from carestrata.session import map_concurrently
from carestrata.sources.catalog import Catalog, table_name
from carestrata.sources.tables import StagedWrite, Table, split


def rebuild(
    catalog: Catalog, field_map: FieldMap, history: DataFrame | None = None
) -> dict[str, int]:
    """Overwrite the data and schema of each mapped type's table, and return row counts by type.

    Reads from the catalog's history tables unless ``history`` is provided.
    """

    def rebuild_table(resource_type: str) -> int:
        fields = field_map[resource_type]
        table = catalog.silver(resource_type)
        if history is not None:
            return table.overwrite(build_silver_rows(history, resource_type, fields))
        source = catalog.history(resource_type)
        is_standard = fields == STANDARD_FIELDS.get(resource_type)
        source_versions = (
            {"history": source.manifest().changes} if is_standard else None
        )
        return table.overwrite(
            build_silver_rows(source.every_write(), resource_type, fields),
            source_versions,
        )

    return map_concurrently(catalog.spark, field_map, rebuild_table)


def sync_with_history(catalog: Catalog, resource_type: str) -> int:
    """Sync a standard silver table with its history, and return the number of rows written.

    The result matches a full rebuild. A table exactly one merge behind is updated incrementally
    from the rows that merge added, which avoids reading and parsing the rest of the history.
    """
    history = catalog.history(resource_type)
    table = catalog.silver(resource_type)
    source_versions = {"history": history.manifest().changes}
    fields = STANDARD_FIELDS[resource_type]
    synced_versions = table.manifest().followed
    if synced_versions == source_versions:
        return 0
    if change := history.change_since(synced_versions.get("history")):
        return table.upsert(
            build_silver_rows(change.upserted, resource_type, fields), source_versions
        )
    return rebuild(catalog, {resource_type: fields})[resource_type]


def upsert_deliveries(
    catalog: Catalog, deliveries: DataFrame, resource_type: str
) -> int:
    """Upsert deliveries with a new hash into a standard silver table, and return the row count."""
    table = catalog.silver(resource_type)
    return table.upsert(
        get_changed_rows(build_silver_updates(deliveries, resource_type), table.read())
    )


def publish_typed(
    catalog: Catalog, resource_type: str, rows: DataFrame | StagedWrite
) -> Table:
    """Overwrite the typed table for a resource type."""
    table = catalog.table("silver", f"typed_{table_name(resource_type)}")
    table.overwrite(rows)
    return table


def split_observations(
    catalog: Catalog, observations: DataFrame
) -> tuple[Table, Table]:
    """Publish valid observations to the typed table and quarantine the rest with their raw text."""
    quarantine_table = catalog.table("silver", "quarantined_observation")
    typed_observations = to_typed_observations(observations)
    with split(typed_observations, [col("accepted")], catalog.root) as (
        accepted,
        rejected,
    ):
        quarantine_table.overwrite(rejected)
        return (
            publish_typed(catalog, "Observation", accepted.drop(*RAW_TEXT_COLUMNS)),
            quarantine_table,
        )
