"""Streaming jobs that each process a full extract in micro-batches and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.plans import raw
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import load, load_pages, get_table_path
from carestrata.streaming import jobs
from carestrata.streaming.inputs import read_page_stream, replay_as_stream

NUM_BATCHES = 3


def stream_pages_to_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page files from the landing zone and append each distinct version exactly once."""
    catalog = Catalog.temporary(spark)
    catalog.landing.write(load_pages(spark, data_dir))
    return jobs.VersionLog(catalog).catch_up(
        read_page_stream(catalog.landing, NUM_BATCHES)
    )


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page files through bronze, silver and gold, and return the encounter detail table.

    The stream stops after processing the landed pages. Ingesting the API responses then overwrites
    or adds files, and a new job resumes processing given only the catalog's root path.
    """
    catalog = Catalog.temporary(spark)
    catalog.landing.write(load_pages(spark, data_dir))
    jobs.PagesToGold(catalog).catch_up(
        read_page_stream(catalog.landing, NUM_BATCHES - 1)
    )

    catalog = Catalog(spark, catalog.root.path)
    raw.ingest(catalog, load(spark, data_dir, "api_responses"), keep_going=True)
    jobs.PagesToGold(catalog).catch_up(read_page_stream(catalog.landing))
    return catalog.gold("encounter_detail").read()


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history from a stream with duplicate and out-of-order records."""
    stream_df = replay_as_stream(
        spark, get_table_path(data_dir, "staged_resources"), NUM_BATCHES
    )
    return jobs.SourceTimeHistory(Catalog.temporary(spark)).catch_up(stream_df)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, resource_type: str = "Encounter"
) -> DataFrame:
    """Upsert streamed resources into a silver table, ignoring stale versions."""
    stream_df = replay_as_stream(
        spark, get_table_path(data_dir, "staged_resources"), NUM_BATCHES
    )
    return jobs.SilverUpsert(Catalog.temporary(spark), resource_type).catch_up(
        stream_df
    )


def stream_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-patient counts, applying retractions when a record moves to another patient."""
    job = jobs.PatientCounts(Catalog.temporary(spark))
    job.catch_up(
        replay_as_stream(
            spark, get_table_path(data_dir, "staged_resources"), NUM_BATCHES
        )
    )
    return job.summary()


def stream_audit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, records and failures per resource type in ten-minute tumbling windows."""
    stream_df = replay_as_stream(
        spark, get_table_path(data_dir, "audit_log"), NUM_BATCHES
    )
    return jobs.CallMonitor(Catalog.temporary(spark)).catch_up(stream_df)
