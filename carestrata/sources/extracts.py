"""Readers for a folder of Parquet extracts, with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.session import prepare, ensure_min_partitions

# Maps each resource type to its flat record table.
RECORD_TABLES = {
    "Patient": "patients",
    "Encounter": "encounters",
    "Observation": "observations",
    "Condition": "conditions",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet extract."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's Parquet extract from ``data_dir``."""
    return prepare(spark).read.parquet(get_table_path(data_dir, table_name))


def load_records(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the given flat record tables (all four by default), keyed by table name."""
    return {
        name: load(spark, data_dir, name)
        for name in table_names or RECORD_TABLES.values()
    }


def load_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON documents with at least one partition per core.

    JSON compresses about tenfold and is slow to parse, so even a table that Spark would read in
    one task is worth repartitioning.
    """
    return ensure_min_partitions(
        load(spark, data_dir, table_name), spark.sparkContext.defaultParallelism
    )


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed pages, partitioned for parallel parsing."""
    return load_documents(spark, data_dir, "landed_pages")
