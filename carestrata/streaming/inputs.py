"""File-based Structured Streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carestrata.session import ensure_min_partitions, get_task_count
from carestrata.sources.landing import FILE_COLUMNS, LandingZone
from carestrata.sources.scratch import create_scratch_folder


def read_page_stream(landing: LandingZone, num_batches: int | None = None) -> DataFrame:
    """Stream landing zone pages each time they are written, with the same schema as a batch read.

    The stream reads the arrivals log, so it picks up overwritten and empty files and never lists
    the page files. Each file's content is read when its micro-batch runs, not when it arrives.
    ``num_batches`` limits each micro-batch to about ``1 / num_batches`` of the existing arrivals.
    """
    spark = landing.spark
    arrivals_path = landing.arrivals.create().path
    reader = spark.readStream.schema(FILE_COLUMNS)
    if num_batches:
        existing_arrivals = spark.read.schema(FILE_COLUMNS).parquet(
            arrivals_path, recursiveFileLookup=True
        )
        num_files = max(len(existing_arrivals.inputFiles()), 1)
        reader = reader.option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
    arrivals = reader.parquet(arrivals_path, recursiveFileLookup=True)
    return landing.read_files(arrivals.repartition(get_task_count(spark), "path"))


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(spark: SparkSession, path: str, num_batches: int) -> DataFrame:
    """Replay a Parquet table as a stream of about ``num_batches`` micro-batches.

    Micro-batches consist of whole files, so a table with too few files to use every core in every
    batch is first copied into more files.
    """
    df = spark.read.parquet(path)
    min_files = num_batches * spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files < min_files:
        path = f"{create_scratch_folder(spark).path}/inbox"
        ensure_min_partitions(df, min_files).write.parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(num_files / num_batches)
    )
