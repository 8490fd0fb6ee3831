"""Table locations and layouts for each medallion layer."""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession

from carestrata.config import STANDARD_FIELDS
from carestrata.schemas import (
    AUDIT_LOG_SCHEMA,
    RESOURCE_KEY_ID_FIRST,
    HISTORY_SCHEMA,
    LINEAGE_COLUMNS,
    HISTORY_ROW_KEY,
    Schema,
)
from carestrata.session import prepare
from carestrata.sources.folders import Folder
from carestrata.sources.landing import LandingZone
from carestrata.sources.scratch import create_scratch_folder
from carestrata.sources.tables import TableLayout, Table

LAYERS = ("raw", "bronze", "silver", "gold")
# Partition closed rows separately from current ones so merges and silver builds never scan them.
HISTORY_PARTITION_COLUMNS = ["is_current"]


def table_name(resource_type: str) -> str:
    """Convert a resource type to a unique snake_case table name, such as ``care_plan``.

    Values that do not match the FHIR type name pattern are hashed to produce a path-safe name.
    """
    if re.fullmatch(r"[A-Z][A-Za-z]{0,63}", resource_type):
        return re.sub(r"\B(?=[A-Z])", "_", resource_type).lower()
    return f"other__{sha256(resource_type.encode()).hexdigest()[:16]}"


class Catalog:
    """A file-based catalog with one namespace per layer and one folder per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = prepare(spark)
        self.root = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Catalog:
        """Create an empty catalog on shared storage that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark).path)

    def create_namespaces(self) -> None:
        """Create the layer namespaces and the landing folder if they do not exist."""
        for layer in LAYERS:
            (self.root / layer).create()
        self.landing.folder.create()

    def table(
        self, layer: str, name: str, schema: Schema | None = None, **layout: object
    ) -> Table:
        """Return a table by layer and name. Reading an existing table needs no schema or layout."""
        return Table(self.root / f"{layer}/{name}", schema, TableLayout(**layout))

    def table_names(self, layer: str) -> list[str]:
        """List the names of the existing tables in a layer."""
        return [
            name
            for name in (self.root / layer).names()
            if self.table(layer, name).exists()
        ]

    def tables(self) -> list[Table]:
        """List the existing tables in all layers."""
        return [
            self.table(layer, name)
            for layer in LAYERS
            for name in self.table_names(layer)
        ]

    @property
    def landing(self) -> LandingZone:
        """The landing zone for unmodified page files from the FHIR servers."""
        return LandingZone(self.root / "raw/landing", self.root / "raw/arrivals")

    @property
    def audit_log(self) -> Table:
        """The append-only audit log, with one row per saved page or failed fetch."""
        return self.table("raw", "audit_log", AUDIT_LOG_SCHEMA)

    @property
    def rejected_entries(self) -> Table:
        """The table of unparseable pages and entries without an ID, which bronze cannot load."""
        return self.table(
            "raw", "rejected_entries", keys=["source_file", "entry_index"]
        )

    def history(self, resource_type: str) -> Table:
        """Return the bronze history table for a resource type."""
        layout = {
            "keys": RESOURCE_KEY_ID_FIRST,
            "partition_by": HISTORY_PARTITION_COLUMNS,
            "history": True,
        }
        return self.table("bronze", table_name(resource_type), HISTORY_SCHEMA, **layout)

    def dropped_rows(self, resource_type: str) -> Table:
        """Return the table of rows that repairs removed from a resource type's history."""
        name = f"{table_name(resource_type)}__dropped"
        return self.table(
            "bronze",
            name,
            HISTORY_SCHEMA,
            keys=HISTORY_ROW_KEY,
            partition_by=HISTORY_PARTITION_COLUMNS,
        )

    def silver(self, resource_type: str) -> Table:
        """Return the silver table of a type's current resources, with mapped fields as columns."""
        string_columns = ["resource_id", *STANDARD_FIELDS.get(resource_type, {})]
        schema = dict.fromkeys(string_columns, "string") | {
            name: HISTORY_SCHEMA[name] for name in LINEAGE_COLUMNS
        }
        return self.table(
            "silver", table_name(resource_type), schema, keys=["resource_id"]
        )

    def gold(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return a gold reporting table."""
        return self.table("gold", name, keys=keys)
