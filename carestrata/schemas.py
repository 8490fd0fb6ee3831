"""Table schemas and key columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Keys for a landing folder, a page file within it, and a single fetch attempt for that folder.
FOLDER_KEY = ["feed_id", "resource_type", "batch_date"]
PAGE_KEY = [*FOLDER_KEY, "page_number"]
FETCH_KEY = ["feed_id", "run_at", "resource_type", "batch_date"]

# Keys for a resource, one of its versions, and one validity interval of that version.
RESOURCE_KEY = ["resource_type", "resource_id"]
VERSION_KEY = [*RESOURCE_KEY, "record_hash"]
HISTORY_ROW_KEY = [*VERSION_KEY, "valid_from"]
# Grouping and join key. Spark sorts by a prefix of the first column, so it needs high cardinality.
RESOURCE_KEY_ID_FIRST = ["resource_id", "resource_type"]
# Optional metadata column identifying the table write that produced a row.
WRITE_COLUMN = "_write"

Schema = dict[str, str]

API_RESPONSE_SCHEMA: Schema = {
    "feed_id": "bigint",
    "run_at": "timestamp",
    "resource_type": "string",
    "batch_date": "date",
    "page_number": "int",
    "api_url_or_params": "string",
    "extraction_timestamp": "string",
    "body": "string",
    "error_message": "string",
}

AUDIT_LOG_SCHEMA: Schema = {
    "feed_id": "bigint",
    "run_at": "timestamp",
    "resource_type": "string",
    "batch_date": "string",
    "page_number": "int",
    "api_url_or_params": "string",
    "extraction_timestamp": "string",
    "save_timestamp": "string",
    "record_count": "int",
    "status": "string",
    "error_message": "string",
}

HISTORY_SCHEMA: Schema = {
    "resource_type": "string",
    "resource_id": "string",
    "resource_json": "string",
    "fhir_last_updated": "string",
    "source_file": "string",
    "record_hash": "string",
    "extraction_timestamp": "string",
    "api_url_or_params": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

VERSION_CONTENT_SCHEMA: Schema = dict.fromkeys(
    [*VERSION_KEY, "resource_json", "fhir_last_updated"], "string"
)

# The columns that follow the mapped fields in every silver table.
LINEAGE_COLUMNS = [
    "fhir_last_updated",
    "extraction_timestamp",
    "api_url_or_params",
    "valid_from",
    "record_hash",
]


class TableChange(NamedTuple):
    """A snapshot of a keyed table (``before``) and the rows ``upserted`` since that snapshot."""

    before: DataFrame
    upserted: DataFrame


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
