"""Select and deduplicate resource versions in staged data and history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, min_by, struct

from carestrata.functions.text import sha256
from carestrata.functions.times import instant, format_iso_timestamp
from carestrata.operators.keyed import first_per_key, lookup
from carestrata.schemas import (
    RESOURCE_KEY_ID_FIRST,
    HISTORY_SCHEMA,
    VERSION_KEY,
    VERSION_CONTENT_SCHEMA,
    WRITE_COLUMN,
)

# The order in which a resource's rows were loaded into the history.
LOAD_ORDER = ["valid_from", "updated_at", "record_hash"]


def with_update_time(df: DataFrame) -> DataFrame:
    """Add the parsed ``updated_at``. The raw strings include UTC offsets, so never compare them."""
    return df.withColumn("updated_at", instant("fhir_last_updated"))


def recency_sort_key() -> Column:
    """Return a sort key that is greater for newer versions.

    The record hash is a deterministic tie-breaker for equal or null timestamps.
    """
    return struct("updated_at", "record_hash")


def with_version_columns(staged: DataFrame) -> DataFrame:
    """Add version metadata to staged rows, using the run time as the extraction timestamp."""
    return with_update_time(staged).withColumns(
        {
            "record_hash": sha256("resource_json"),
            "extraction_timestamp": format_iso_timestamp("run_at"),
            "api_url_or_params": lit(None).cast("string"),
        }
    )


def get_delivered_versions(staged: DataFrame) -> DataFrame:
    """Return staged rows that have an id and a JSON payload, with version metadata added."""
    return with_version_columns(
        staged.where(isnotnull("resource_id") & isnotnull("resource_json"))
    )


def get_stored_versions(history: DataFrame) -> DataFrame:
    """Return history rows that have a resource id, with ``updated_at`` added."""
    return with_update_time(history.where(isnotnull("resource_id")))


def filter_by_type(df: DataFrame, *types: str) -> DataFrame:
    """The rows of exactly these resource types."""
    return df.where(col("resource_type").isin(*types))


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str] = tuple(RESOURCE_KEY_ID_FIRST)
) -> DataFrame:
    """Return the latest version per key. Among duplicates, prefer the lowest ``source_file``."""
    order_by = [desc("updated_at"), desc("record_hash"), "source_file"]
    if "extraction_timestamp" in versions.columns:
        order_by.append("extraction_timestamp")
    return first_per_key(versions, keys, order_by)


def deduplicate_versions(df: DataFrame) -> DataFrame:
    """Return one row per version, with its JSON payload and unparsed update time."""
    return first_per_key(
        df.select(*VERSION_CONTENT_SCHEMA), VERSION_KEY, ["fhir_last_updated"]
    )


def with_content(intervals: DataFrame, contents: DataFrame) -> DataFrame:
    """Join version intervals to their content, producing a full history for silver and as-of reads."""
    joined = lookup(intervals, contents, VERSION_KEY)
    missing_columns = {
        name: lit(None).cast(HISTORY_SCHEMA[name])
        for name in HISTORY_SCHEMA.keys() - joined.columns
    }
    return joined.withColumns(missing_columns).select(*HISTORY_SCHEMA)


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return each resource's current row, if any. If there are several, keep the latest extraction.

    The input may be a table's ``every_write``, where later writes supersede rows from earlier ones.
    """
    order_by = [WRITE_COLUMN] if WRITE_COLUMN in history.columns else []
    order_by += ["extraction_timestamp", "updated_at", "record_hash", "valid_from"]
    current = get_stored_versions(history.where("is_current"))
    return first_per_key(
        current, RESOURCE_KEY_ID_FIRST, [desc(name) for name in order_by]
    )


def count_deliveries(staged: DataFrame) -> DataFrame:
    """Return delivery counts and the first and last run times for each distinct version."""
    per_run = (
        get_delivered_versions(staged)
        .groupBy(*VERSION_KEY, "run_at")
        .agg(count("*").alias("rows"), F.min("source_file").alias("source_file"))
    )
    return per_run.groupBy(*VERSION_KEY).agg(
        F.sum("rows").alias("delivery_count"),
        count("*").alias("run_count"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        min_by("source_file", "run_at").alias("source_file"),
    )
