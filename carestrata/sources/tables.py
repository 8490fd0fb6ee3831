"""Parquet tables with atomic commits.

Spark's own overwrite deletes the old files first, and plain Parquet has no MERGE. Each write
therefore goes to a new folder and is committed by a versioned manifest listing the table's folders.
A failed job leaves only an unreferenced folder. Data files are never modified or deleted, so
previously read DataFrames stay valid. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, pmod, when

from carestrata.schemas import (
    WRITE_COLUMN,
    TableChange,
    Schema,
    to_ddl,
    empty_dataframe,
)
from carestrata.session import exceeds_broadcast_threshold
from carestrata.sources.folders import Folder, TemporaryFolder

log = logging.getLogger(__name__)

# At MAX_WRITES, all writes after the first are compacted together. The first is included too
# once the others hold at least FULL_MERGE_SHARE of the rows.
MAX_WRITES = 16
FULL_MERGE_SHARE = 0.1
BUCKETS = 256

_PART = "_part"
_BUCKET = "_bucket"
# ID of an initial write that references files outside the table's folder.
_LINKED = "0"

# Number of changes already processed from each upstream table, keyed by table name.
SourceOffsets = dict[str, int]


@dataclass(frozen=True)
class TableLayout:
    """A table's merge semantics and physical layout, stored in its manifest.

    With ``keys``, a write replaces existing rows with matching keys. With ``history`` (SCD Type 2),
    it instead closes their current rows at the write's earliest ``valid_from`` for that key. This
    is resolved on read, so closing a row does not require reading or rewriting it. ``bucket_by``
    enables bucket pruning in ``Table.read_for``.
    """

    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    history: bool = False


@dataclass(frozen=True)
class Manifest(TableLayout):
    """Metadata for one table version: its schema and the row count of each write, oldest first.

    ``changes`` counts the writes so far, excluding compactions. ``incremental`` means that the last
    write holds the latest change, and the preceding writes make up the previous snapshot.
    """

    version: int = 0
    schema: Schema = field(default_factory=dict)
    writes: dict[str, int] = field(default_factory=dict)
    linked_path: str = ""
    changes: int = 0
    incremental: bool = False
    followed: SourceOffsets = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data files staged by ``split``, which can be moved into a table without being rewritten."""

    folder: Folder
    schema: Schema
    count: int

    def read(self) -> DataFrame:
        """Read the staged rows. Only valid until the files are moved into a table."""
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(
            self.folder.path
        )

    def select(self, *columns: str) -> StagedWrite:
        """Return a staged write with only the given columns."""
        return replace(self, schema={name: self.schema[name] for name in columns})

    def drop(self, *columns: str) -> StagedWrite:
        """Return a staged write without the given columns."""
        return self.select(*(name for name in self.schema if name not in columns))


@contextmanager
def split(
    rows: DataFrame,
    conditions: Sequence[Column],
    near: Folder,
    partition_by: Sequence[str] = (),
) -> Iterator[list[StagedWrite]]:
    """Split rows in a single pass into one staged write per condition, plus one for unmatched rows.

    Each row is routed to the first condition it matches. ``near`` is a folder on the same file
    system as the target tables.
    """
    indexes = range(len(conditions) + 1)
    part_index = coalesce(*map(when, conditions, indexes), lit(indexes[-1]))
    observation = Observation()
    observed_df = rows.withColumn(_PART, part_index).observe(
        observation,
        *(count_if(col(_PART) == index).alias(str(index)) for index in indexes),
    )
    with TemporaryFolder(near.spark, near.path) as staging:
        observed_df.write.partitionBy(_PART, *partition_by).parquet(
            f"{staging.path}/rows"
        )
        yield [
            StagedWrite(
                (staging / f"rows/{_PART}={index}").create(), dict(rows.dtypes), count
            )
            for index, count in observation.get.items()
        ]


class Table:
    """A versioned Parquet table stored in a folder.

    Before the first write, it reads as an empty DataFrame with the given ``schema``. ``layout`` is
    only required by the job that creates the table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.path = folder.path
        self._schema, self._layout = schema, layout
        self._manifests = folder / "manifests"

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or version 0 if the table was never written."""
        # Versions are contiguous, so binary search is cheaper than listing every manifest of a
        # long-running stream.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not self._has(v),
        )
        return (
            self._version(first_missing - 1)
            if first_missing > 1
            else Manifest(**asdict(self._layout))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has(1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self.manifest(), slice(None))

    def last_written(self) -> DataFrame:
        """Read only the rows from the latest write."""
        return self._rows(self.manifest(), slice(-1, None))

    def change_since(self, changes: int | None) -> TableChange | None:
        """Return the change since offset ``changes`` if it is at most one upsert, otherwise None."""
        manifest = self.manifest()
        if changes not in (manifest.changes, manifest.changes - manifest.incremental):
            return None
        split_index = len(manifest.writes) - (manifest.changes - changes)
        return TableChange(
            self._rows(manifest, slice(split_index)),
            self._rows(manifest, slice(split_index, None)),
        )

    def every_write(self) -> DataFrame:
        """Read all rows as written, including superseded ones. ``_write`` increases with each write.

        Callers that already deduplicate by key can order by it and avoid the merge-on-read join.
        """
        manifest = self.manifest()
        return self._scan(manifest, list(manifest.writes)).drop(_BUCKET)

    def read_for(self, rows: DataFrame, exact: bool = True) -> DataFrame:
        """Read the stored rows that match ``rows`` on the ``bucket_by`` columns.

        Only matching buckets are scanned. Buckets are folders in a compacted table, and row ranges
        within the files of later writes.

        Callers that already join on those columns can pass ``exact=False``. If the keys are too
        large to broadcast, all rows are then returned, because filtering would neither prune
        buckets nor avoid a shuffle.
        """
        manifest = self.manifest()
        keys_df = rows.select(*manifest.bucket_by)
        if not exact and exceeds_broadcast_threshold(keys_df):
            return self._rows(manifest, slice(None))
        bucket_filter = None
        if any(manifest.writes.values()):
            bucket_filter = col(_BUCKET).isin(
                keys_df.agg(collect_set(_bucket(manifest))).first()[0]
            )
        stored_df = self._rows(manifest, slice(None), bucket_filter)
        return stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            *stored_df.columns
        )

    def as_sql(self) -> str:
        """Build a SQL query equivalent to ``read`` that depends only on the data files."""
        manifest = self.manifest()

        def build_select_list(available_columns: Sequence[str]) -> str:
            return ", ".join(
                f"CAST({f'`{name}`' if name in available_columns else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in self._columns(manifest).items()
            )

        def build_scan_sql(write_id: str) -> str:
            path = self._location(manifest, write_id)
            columns = self.spark.read.parquet(path).columns
            escaped_path = path.replace("`", "``")
            return f"SELECT {build_select_list(columns)}, '{write_id}' AS {WRITE_COLUMN} FROM parquet.`{escaped_path}`"

        writes = [write_id for write_id, count in manifest.writes.items() if count]
        if not writes:
            return f"SELECT {build_select_list([])} LIMIT 0"
        return _build_merge_on_read_sql(
            f"({' UNION ALL '.join(map(build_scan_sql, writes))})", manifest, writes
        )

    def link(self, path: str) -> None:
        """Initialize the table from external Parquet files without copying or modifying them."""
        rows = self.spark.read.parquet(path)
        manifest = self._changed(
            schema=dict(rows.dtypes), writes={_LINKED: rows.count()}
        )
        self._commit(
            replace(
                manifest, linked_path=Folder(self.spark, path).path, incremental=False
            )
        )

    def overwrite(
        self, rows: DataFrame | StagedWrite, followed: SourceOffsets | None = None
    ) -> int:
        """Replace the table's rows and schema. Like all writes, return the written row count."""
        return self._write(
            rows, self._changed(followed, schema={}, writes={}, incremental=False)
        )

    def append(self, rows: DataFrame | StagedWrite) -> int:
        """Append rows, merging schemas. Columns missing from old or new rows read as null."""
        if self._layout.keys or self.manifest().keys:
            raise ValueError(f"{self.path} has a key, so rows must be upserted")
        return self._write(rows, self._changed())

    def upsert(
        self, rows: DataFrame | StagedWrite, followed: SourceOffsets | None = None
    ) -> int:
        """Upsert rows, replacing or closing existing rows with the same key without rewriting them.

        An empty upsert is a no-op unless it creates the table or records ``followed`` offsets.
        """
        if not (self._layout.keys or self.manifest().keys):
            raise ValueError(f"{self.path} has no key to upsert on")
        self.tidy()
        return self._write(rows, self._changed(followed))

    def tidy(self) -> None:
        """Compact small writes once the table reaches ``MAX_WRITES``, to keep reads cheap."""
        row_counts = list(self.manifest().writes.values())
        if len(row_counts) >= MAX_WRITES:
            self._merge_writes(
                keep=int(sum(row_counts[1:]) < FULL_MERGE_SHARE * sum(row_counts))
            )

    def compact(self) -> str:
        """Compact all writes into a single folder of plain Parquet and return its path."""
        current = self.manifest()
        needs_bucketing = current.bucket_by and current.incremental
        if len(current.writes) != 1 or _LINKED in current.writes or needs_bucketing:
            self._merge_writes(keep=0)
        return self._location(manifest := self.manifest(), *manifest.writes)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List write folders that no retained version references and can no longer be committed.

        They are safe to delete once no reader is using an older version.
        """
        latest_version = self.manifest().version
        retained_versions = range(
            latest_version, max(latest_version - max(keep_versions, 1), 0), -1
        )
        referenced = {
            f"{WRITE_COLUMN}={write_id}"
            for version in retained_versions
            for write_id in self._version(version).writes
        }
        candidates = (
            n
            for n in self.folder.names()
            if f"{WRITE_COLUMN}=" < n < f"{WRITE_COLUMN}={latest_version + 1:010d}"
        )
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def _version(self, version: int) -> Manifest:
        return Manifest(**json.loads(self._manifests.read_text(f"{version:010d}.json")))

    def _has(self, version: int) -> bool:
        return self._manifests.has(f"{version:010d}.json")

    def _columns(self, manifest: Manifest) -> Schema:
        if not (schema := manifest.schema or self._schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return schema

    def _location(self, manifest: Manifest, write_id: str) -> str:
        return (
            manifest.linked_path
            if write_id == _LINKED
            else f"{self.path}/{WRITE_COLUMN}={write_id}"
        )

    def _rows(
        self, manifest: Manifest, write_slice: slice, predicate: Column | None = None
    ) -> DataFrame:
        writes = [
            write_id
            for write_id in list(manifest.writes)[write_slice]
            if manifest.writes[write_id]
        ]
        rows = self._scan(manifest, writes)
        rows = rows if predicate is None else rows.where(predicate)
        if manifest.keys and len(writes) > 1:
            return self.spark.sql(
                _build_merge_on_read_sql("{rows}", manifest, writes), rows=rows
            )
        return rows.drop(WRITE_COLUMN, _BUCKET)

    def _scan(self, manifest: Manifest, writes: list[str]) -> DataFrame:
        schema = self._columns(manifest) | (
            {_BUCKET: "int"} if manifest.bucket_by else {}
        )
        scans = [
            self.spark.read.schema(to_ddl(schema))
            .parquet(self._location(manifest, write_id))
            .select(*schema, lit(write_id).alias(WRITE_COLUMN))
            for write_id in writes
            if manifest.writes[write_id]
        ]
        if not scans:
            return empty_dataframe(self.spark, schema | {WRITE_COLUMN: "string"})
        return reduce(DataFrame.union, scans)

    def _changed(
        self, followed: SourceOffsets | None = None, **overrides: object
    ) -> Manifest:
        current = self.manifest()
        defaults = {"keys": self._layout.keys or current.keys, "incremental": True}
        updated = replace(current, changes=current.changes + 1, followed=followed or {})
        return replace(updated, **defaults | overrides)

    def _merge_writes(self, keep: int) -> None:
        current = self.manifest()
        retained_writes = dict(list(current.writes.items())[:keep])
        merged_df = self._rows(current, slice(keep, None))
        self._write(
            merged_df,
            replace(current, writes=retained_writes, incremental=False),
            whole=not keep,
        )

    def _write(
        self, rows: DataFrame | StagedWrite, base: Manifest, whole: bool = False
    ) -> int:
        columns = rows.schema if isinstance(rows, StagedWrite) else dict(rows.dtypes)
        type_mismatches = [
            name
            for name, dtype in columns.items()
            if base.schema.get(name, dtype) != dtype
        ]
        if type_mismatches:
            raise ValueError(
                f"columns {type_mismatches} have another type in {self.path}"
            )

        write_id = f"{base.version + 1:010d}-{uuid4().hex[:8]}"
        row_count = _write_data_files(rows, self._location(base, write_id), base, whole)
        if (
            row_count
            or base.followed
            or not (base.keys and base.incremental and base.writes)
        ):
            writes = base.writes | {write_id: row_count}
            self._commit(replace(base, schema=base.schema | columns, writes=writes))
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def _commit(self, manifest: Manifest) -> None:
        manifest = replace(manifest, version=manifest.version + 1)
        self._manifests.publish_text(
            f"{manifest.version:010d}.json", json.dumps(asdict(manifest))
        )


def _build_merge_on_read_sql(rows: str, manifest: Manifest, writes: list[str]) -> str:
    """Build SQL that merges the ``rows`` of the given writes into a table snapshot."""
    columns = ", ".join(f"`{name}`" for name in manifest.schema)
    if not manifest.keys or len(writes) == 1:
        return f"SELECT {columns} FROM {rows}"
    keys = [f"`{key}`" for key in manifest.keys]
    is_older_write = f"{WRITE_COLUMN} < '{writes[-1]}'"
    later_rows = f"{rows} WHERE {WRITE_COLUMN} > '{writes[0]}'"
    if not manifest.history:
        join_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in keys)
        return f"""
            SELECT {columns} FROM (SELECT * FROM {rows} WHERE {is_older_write}) old
            LEFT ANTI JOIN (SELECT * FROM {later_rows}) new ON {join_condition} AND new.{WRITE_COLUMN} > old.{WRITE_COLUMN}
            UNION ALL SELECT {columns} FROM {rows} WHERE NOT {is_older_write}"""

    key_columns = ", ".join(keys)
    valid_from_aggs = (
        f"min(valid_from) FILTER (WHERE {WRITE_COLUMN} = '{w}') AS `{w}`"
        for w in writes[1:]
    )
    valid_to_candidates = ", ".join(
        f"IF({WRITE_COLUMN} < '{write_id}', `{write_id}`, NULL)"
        for write_id in writes[1:]
    )
    next_valid_from = f"coalesce({valid_to_candidates})"
    scd_overrides = {
        "valid_to": f"coalesce({next_valid_from}, valid_to)",
        "is_current": f"{next_valid_from} IS NULL",
    }
    updated_columns = ", ".join(
        scd_overrides.get(name, f"`{name}`") for name in manifest.schema
    )
    is_closable = f"is_current <=> true AND {is_older_write}"
    # As in ``keyed.lookup``, adding the hash to the join keys lets AQE split a skewed key.
    return f"""
        SELECT {columns} FROM {rows} WHERE NOT ({is_closable})
        UNION ALL SELECT {updated_columns}
        FROM (SELECT *, xxhash64({key_columns}) AS _hash FROM {rows} WHERE {is_closable})
        LEFT JOIN (
            SELECT xxhash64({key_columns}) AS _hash, {key_columns}, {", ".join(valid_from_aggs)} FROM {later_rows} GROUP BY {key_columns})
        USING (_hash, {key_columns})"""


def _bucket(layout: TableLayout) -> Column:
    return pmod(F.hash(*layout.bucket_by), BUCKETS)


def _write_data_files(
    rows: DataFrame | StagedWrite, path: str, layout: TableLayout, whole: bool
) -> int:
    if isinstance(rows, StagedWrite):
        rows.folder.move_to(path)
        return rows.count
    observation = Observation()
    partition_by = list(layout.partition_by)
    if layout.bucket_by:
        rows = rows.withColumn(_BUCKET, _bucket(layout))
        # Partition by bucket only on full compaction; small writes would produce many tiny files.
        rows = (
            rows.hint("rebalance", _BUCKET)
            if whole
            else rows.sortWithinPartitions(_BUCKET)
        )
        partition_by += [_BUCKET] if whole else []
    rows.observe(observation, F.count("*").alias("rows")).write.partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get["rows"]
