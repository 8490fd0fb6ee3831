"""Build and parse FHIR references, the ``Patient/123`` strings that link resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, when

from carestrata.functions.text import ColumnOrName, as_column

_ID_PATTERN = r"[A-Za-z0-9.-]{1,64}"


def build_reference(
    resource_type: str, resource_id: ColumnOrName = "resource_id"
) -> Column:
    """Build the relative reference (``Type/id``) for a resource."""
    return concat(lit(f"{resource_type}/"), resource_id)


def target_id(reference: ColumnOrName, resource_type: str) -> Column:
    """Extract the ID from a relative, versioned or absolute reference to the type, else null."""
    pattern = rf"^(?:https?://[^ ]+/)?{resource_type}/({_ID_PATTERN})(?:/_history/{_ID_PATTERN})?\z"
    return nullif(regexp_extract(reference, pattern, 1), lit(""))


def reference_form(reference: ColumnOrName, resource_type: str) -> Column:
    """Classify a reference as ``relative``, ``versioned``, ``absolute`` or ``other``."""
    reference = as_column(reference)
    return (
        when(target_id(reference, resource_type).isNull(), "other")
        .when(~reference.startswith(f"{resource_type}/"), "absolute")
        .when(reference.contains("/_history/"), "versioned")
        .otherwise("relative")
    )
