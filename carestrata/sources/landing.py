"""The landing zone: one raw file per page, at ``feed/type/date/page_NNN.json``.

Spark's file sources do not fit this layout: they cannot control output file names, they silently
skip empty files, and they hold the whole listing in one process. Here listing, reading and writing
all run in tasks, and paths are repartitioned during directory traversal so that one large feed or
day does not skew a single task.

The task functions are closures over plain values, so executors do not need this package installed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    try_url_decode,
    url_encode,
    when,
)

from carestrata.config import DateWindow
from carestrata.functions.times import in_window
from carestrata.schemas import PAGE_KEY
from carestrata.session import setting, get_task_count
from carestrata.sources.folders import Folder
from carestrata.sources.scratch import materialize_with_metric

Batches = Iterator[pa.RecordBatch]

FILE_COLUMNS = "path string, size bigint"

_TASK_BYTES = 128 * 2**20
_READ_BATCH_BYTES = 4 * 2**20
# Spark's default Arrow batches hold up to 64 MB, and use several times that in a Python worker.
_WRITE_BATCH_BYTES = 2**20
# Concurrent reads or writes per task. Serial I/O would mostly wait on object store latency.
_OPEN_FILES = 16
_PAGE_FILE = r"(-?\d+)/([^/]+)/(\d{4}-\d\d-\d\d)/page_(-?\d+)(?:\.([^/]*))?\.json\z"


def page_file_name() -> Column:
    """Build a page's file name from its ``page_number``."""
    return format_string("page_%03d.json", "page_number")


def page_folder(resource_type: Column | str = "resource_type") -> Column:
    """Build the ``feed/type/date`` folder path, relative to the landing root."""
    return concat_ws("/", "feed_id", resource_type, "batch_date")


def with_address(files: DataFrame) -> DataFrame:
    """Filter to page files and parse the page key columns and ``source_file`` from ``path``."""
    relative_path, feed_id, resource_type, batch_date, page_number, original_name = (
        regexp_extract("path", _PAGE_FILE, group) for group in range(6)
    )
    source_file = coalesce(nullif(original_name, lit("")), relative_path)
    parsed_columns = {
        "source_file": try_url_decode(source_file),
        "feed_id": feed_id.try_cast("bigint"),
        "resource_type": try_url_decode(resource_type),
        "batch_date": batch_date.try_cast("date"),
        "page_number": page_number.try_cast("int"),
    }
    return files.where(col("path").rlike(_PAGE_FILE)).withColumns(parsed_columns)


def _page_path(pages: DataFrame) -> Column:
    name = page_file_name()
    if "source_file" in pages.columns:
        is_standard_path = col("source_file") == concat_ws("/", page_folder(), name)
        encoded_name = format_string(
            "page_%03d.%s.json", "page_number", url_encode("source_file")
        )
        name = when(is_standard_path, name).otherwise(encoded_name)
    return concat_ws("/", _folder_path(), name)


def _folder_path() -> Column:
    # Encode the resource type to prevent path traversal outside the landing root.
    safe_type = replace(url_encode("resource_type"), lit("."), lit("%2E"))
    return concat(lit("/"), page_folder(safe_type))


class LandingZone:
    """Page files on storage accessible to all executors: a shared mount, HDFS or an object store.

    The ``path`` and ``size`` of each file written are logged as Parquet under ``arrivals``.
    """

    def __init__(self, folder: Folder, arrivals: Folder) -> None:
        self.spark = folder.spark
        self.folder, self.arrivals = folder, arrivals
        self._uri = re.sub("^s3[an]:", "s3:", folder.uri)
        self._threads = 1 if self._uri.startswith("file:") else _OPEN_FILES

    def write(self, pages: DataFrame) -> int:
        """Write each ``body`` byte for byte to its page path and return the number of files.

        Each page is written to a hidden temporary file and then moved over any existing file, so
        readers never see a partial page and task retries are idempotent. A non-standard
        ``source_file`` is encoded in the file name and restored on read.
        """
        uri, threads = self._uri, self._threads

        def write_partition(batches: Batches) -> Batches:
            fs, root = FileSystem.from_uri(uri)

            def write_page(path: str, body: pa.BinaryScalar) -> int:
                folder = (root + path).rpartition("/")[0]
                temp_path = f"{folder}/.{uuid4().hex}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(body.as_buffer())
                fs.move(temp_path, root + path)
                return body.as_buffer().size

            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    sizes = list(
                        pool.map(write_page, batch["path"].to_pylist(), batch["body"])
                    )
                    yield pa.record_batch({"path": batch["path"], "size": sizes})

        self.folder.create()
        files = pages.select(
            _page_path(pages).alias("path"), col("body").cast("binary")
        )
        observation = Observation()
        arrivals = files.mapInArrow(write_partition, FILE_COLUMNS).observe(
            observation, count("*").alias("files")
        )
        max_bytes = str(_WRITE_BATCH_BYTES)
        with setting(
            pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes
        ):
            arrivals.write.parquet(f"{self.arrivals.path}/{uuid4().hex}")
        return observation.get["files"]

    def files(
        self, window: DateWindow | None = None, types: Sequence[str] | None = None
    ) -> DataFrame:
        """List the ``path``, ``size`` and page key of each page file for the given dates and types.

        Folders for other dates and types are pruned, and missing folders are ignored.
        """
        root = self.spark.range(1, numPartitions=1).select(lit("").alias("path"))
        folders = self._descend(self._spread(self._descend(root)), levels=2)
        parts = split("path", "/")
        if types is not None:
            folders = folders.where(try_url_decode(parts[2]).isin(*types))
        if window is not None:
            folders = folders.where(in_window(parts[3].try_cast("date"), window))
        return with_address(self._descend(self._spread(folders), to_files=True))

    def read(
        self, window: DateWindow | None = None, types: Sequence[str] | None = None
    ) -> DataFrame:
        """Read each page file, even if empty, as a row of ``source_file``, page key and ``body``."""
        return self._read_listed(self.files(window, types))

    def read_folders(self, folders: DataFrame) -> DataFrame:
        """Read the pages in the folders identified by ``feed_id, resource_type, batch_date``."""
        paths = self._spread(folders.select(_folder_path().alias("path"))).distinct()
        return self._read_listed(with_address(self._descend(paths, to_files=True)))

    def _read_listed(self, files: DataFrame) -> DataFrame:
        files, total_bytes = materialize_with_metric(
            files.select("path", "size"), F.sum("size")
        )
        num_partitions = max(
            get_task_count(self.spark), (total_bytes or 0) // _TASK_BYTES
        )
        return self.read_files(files.repartition(num_partitions, "path"))

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read pages from a batch or stream of ``path`` and ``size``, without repartitioning."""
        uri, threads = self._uri, self._threads

        def read_partition(batches: Batches) -> Batches:
            fs, root = FileSystem.from_uri(uri)

            def read_page(path: str) -> bytes:
                with fs.open_input_file(root + path) as file:
                    return file.read()

            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    end_offsets = zip(
                        batch["path"].to_pylist(), accumulate(batch["size"].to_pylist())
                    )
                    for _, chunk in groupby(
                        end_offsets, lambda item: item[1] // _READ_BATCH_BYTES
                    ):
                        paths = [path for path, _ in chunk]
                        yield pa.record_batch(
                            {"path": paths, "body": list(pool.map(read_page, paths))}
                        )

        pages = with_address(
            files.mapInArrow(read_partition, "path string, body binary")
        )
        return pages.select("source_file", *PAGE_KEY, col("body").cast("string"))

    def _spread(self, paths: DataFrame) -> DataFrame:
        return paths.repartition(get_task_count(self.spark), "path")

    def _descend(
        self, folders: DataFrame, levels: int = 1, to_files: bool = False
    ) -> DataFrame:
        """List the folders (or files, if ``to_files``) at depth ``levels`` below each ``path``."""
        uri = self._uri
        schema = pa.schema({"path": pa.string(), "size": pa.int64()})

        def list_descendants(batches: Batches) -> Batches:
            fs, root = FileSystem.from_uri(uri)

            def list_children(path: str) -> list[dict]:
                file_infos = fs.get_file_info(
                    FileSelector(root + path, allow_not_found=True)
                )
                return [
                    {"path": f"{path}/{info.base_name}", "size": info.size}
                    for info in file_infos
                    if info.is_file == to_files
                ]

            for batch in batches:
                for parent in batch.to_pylist():
                    entries = [parent]
                    for _ in range(levels):
                        entries = [
                            child
                            for entry in entries
                            for child in list_children(entry["path"])
                        ]
                    yield pa.RecordBatch.from_pylist(entries, schema)

        return folders.select("path").mapInArrow(list_descendants, FILE_COLUMNS)
