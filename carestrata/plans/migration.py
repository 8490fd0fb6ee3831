"""Migrate pipeline state from another deployment."""

from __future__ import annotations

from collections.abc import Sequence

from carestrata.plans import bronze
from carestrata.session import map_concurrently
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import load, load_pages

# Silver and gold are excluded because they can be rebuilt.
STATE_EXTRACTS = ("landed_pages", "audit_log", "resource_history")


def import_extracts(
    catalog: Catalog, data_dir: str, names: Sequence[str] = STATE_EXTRACTS
) -> None:
    """Import extracts unchanged: page files, the audit log, and one history table per type."""
    spark = catalog.spark

    def import_extract(name: str) -> None:
        if name == "landed_pages":
            catalog.landing.write(load_pages(spark, data_dir))
        elif name == "audit_log":
            catalog.audit_log.overwrite(load(spark, data_dir, name))
        elif name == "resource_history":
            bronze.import_histories(catalog, load(spark, data_dir, name))
        else:
            raise ValueError(f"{name} is not one of {STATE_EXTRACTS}")

    map_concurrently(spark, names, import_extract)
