"""Streaming jobs that incrementally maintain tables.

Spark replays the uncommitted micro-batch after a restart, so every job is idempotent. The resource
jobs compare each batch with the target table buckets that match its keys, and write only the
changes. They keep no other state, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    create_map,
    current_timestamp,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from carestrata.config import RESOURCE_TYPES, STANDARD_FIELDS
from carestrata.functions.documents import with_json_fields
from carestrata.functions.references import build_reference
from carestrata.functions.times import instant
from carestrata.operators import scd2
from carestrata.operators.audit import call_windows
from carestrata.operators.gold import COUNT_COLUMNS
from carestrata.operators.keyed import first_per_key
from carestrata.operators.pages import (
    rejected_entries,
    stage_entries,
    filter_valid_entries,
)
from carestrata.operators.silver import build_silver_updates, with_standard_fields
from carestrata.operators.versions import (
    with_version_columns,
    get_delivered_versions,
    deduplicate_versions,
    get_latest_versions,
    filter_by_type,
    with_content,
)
from carestrata.plans import gold
from carestrata.schemas import (
    HISTORY_SCHEMA,
    RESOURCE_KEY,
    HISTORY_ROW_KEY,
    VERSION_KEY,
    VERSION_CONTENT_SCHEMA,
    WRITE_COLUMN,
    Schema,
)
from carestrata.session import (
    exceeds_broadcast_threshold,
    setting,
    get_task_count,
    run_concurrently,
    unsorted_writes,
)
from carestrata.sources.catalog import Catalog, table_name
from carestrata.sources.scratch import materialize_with_count, scratch_scope
from carestrata.sources.tables import Table


def _string_schema(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


def _filter_newer_rows(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows that are new or newer for their key, with any old row in ``stored``."""
    joined_df = incoming_df.join(
        stored_df.select(*keys, struct(*stored_df.columns).alias("stored")),
        keys,
        "left",
    )
    stored_version = struct("stored.last_updated", "stored.record_hash")
    return joined_df.where(
        isnull("stored") | (struct("last_updated", "record_hash") > stored_version)
    )


def _keyed_layout_options(*keys: str) -> dict[str, Sequence[str]]:
    return {"keys": keys, "bucket_by": keys}


def _append_new_versions(table: Table, versions_df: DataFrame) -> int:
    """Deduplicate versions and append those not already in the version content table."""
    table.tidy()
    stored_df = table.read_for(versions_df, exact=False)
    return table.append(
        deduplicate_versions(versions_df).join(stored_df, VERSION_KEY, "left_anti")
    )


class StreamJob(ABC):
    """Base class for jobs that stream into ``table`` and checkpoint under its directory."""

    table: Table
    # Partition columns for the prepared batch, so that ``store`` can use partition pruning.
    batch_partitions: list[str] | None = None

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the rows that ``store`` needs."""

    @abstractmethod
    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        """Write prepared rows to the target tables."""

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, materializing it to parse once and give joins size statistics.

        Caching would do the same, but keep one partition, and so one file, per shuffle partition.
        """
        prepared_df = self.prepare(batch_df)
        partition_columns = self.batch_partitions
        with (
            unsorted_writes(batch_df.sparkSession)
            if partition_columns
            else nullcontext()
        ):
            materialized_df, row_count = materialize_with_count(
                prepared_df, partition_by=partition_columns
            )
        if row_count:
            self.store(materialized_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        spark = stream_df.sparkSession
        # Streaming shuffle partitions are never coalesced, and each keeps a state store open.
        with setting(spark, "spark.sql.shuffle.partitions", str(get_task_count(spark))):
            return writer.start(checkpointLocation=f"{self.table.path}/stream")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table's contents."""
        self.start(stream_df).awaitTermination()
        return self.table.read()


class VersionLog(StreamJob):
    """Ingest pages into ``bronze.versions``, storing each distinct resource version exactly once.

    Unparseable pages and entries without an id go to ``raw.rejected_arrivals``, for which this job
    is the only writer.
    """

    def __init__(self, catalog: Catalog) -> None:
        self.table = catalog.table(
            "bronze", "versions", VERSION_CONTENT_SCHEMA, bucket_by=VERSION_KEY
        )
        entry_key = ["source_file", "entry_index"]
        self.rejects = catalog.table("raw", "rejected_arrivals", keys=entry_key)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return stage_entries(batch_df)

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            prepared_df.sparkSession,
            lambda: _append_new_versions(self.table, filter_valid_entries(prepared_df)),
            lambda: self.rejects.upsert(rejected_entries(prepared_df).distinct()),
        )


class PagesToGold(VersionLog):
    """A ``VersionLog`` that also maintains the standard silver tables and the gold tables.

    Each resource reflects the newest version received so far. This job replaces the daily job's
    downstream layers, so the two must not share a catalog.
    """

    batch_partitions = ["reason", "silver_type"]

    def __init__(self, catalog: Catalog) -> None:
        super().__init__(catalog)
        self._catalog = catalog

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        type_col = col("resource_type")
        is_silver_eligible = isnull("reason") & type_col.isin(*RESOURCE_TYPES)
        return (
            super()
            .prepare(batch_df)
            .withColumn("silver_type", when(is_silver_eligible, type_col))
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        upserts = (
            partial(self._upsert_silver, prepared_df, resource_type)
            for resource_type in RESOURCE_TYPES
        )
        run_concurrently(
            prepared_df.sparkSession,
            partial(super().store, prepared_df, batch_id),
            *upserts,
        )
        gold.follow(self._catalog)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        versions_df = super().catch_up(stream_df)
        # Ensure the gold tables exist even if no pages arrived and no batch ran.
        gold.follow(self._catalog)
        return versions_df

    def _upsert_silver(self, prepared_df: DataFrame, resource_type: str) -> int:
        table = self._catalog.silver(resource_type)
        key = ["resource_id"]
        valid_df = filter_valid_entries(prepared_df).where(
            col("silver_type") == resource_type
        )
        entries_df = with_version_columns(
            valid_df.withColumn("run_at", current_timestamp())
        )
        writes_df = table.every_write().select(
            *key, "fhir_last_updated", "record_hash", WRITE_COLUMN
        )
        ids_df = entries_df.select(*key).distinct()
        # The semi join only filters the table before the shuffle if the ids can be broadcast.
        if not exceeds_broadcast_threshold(ids_df):
            writes_df = writes_df.join(ids_df, key, "left_semi")
        stored_df = first_per_key(writes_df, key, [desc(WRITE_COLUMN)])

        def filter_newer(incoming_df: DataFrame) -> DataFrame:
            time_columns = {"last_updated": instant("fhir_last_updated")}
            return _filter_newer_rows(
                stored_df.withColumns(time_columns),
                incoming_df.withColumns(time_columns),
                key,
            )

        return table.upsert(
            build_silver_updates(entries_df, resource_type, filter_newer)
        )


class SourceTimeHistory(StreamJob):
    """Maintain ``bronze.version_history`` from staged rows, as SCD2 on source update time.

    Late-arriving versions change validity intervals, so the JSON is stored separately in
    ``bronze.version_contents``.
    """

    def __init__(self, catalog: Catalog) -> None:
        schema = {
            name: HISTORY_SCHEMA[name]
            for name in (*HISTORY_ROW_KEY, "valid_to", "is_current")
        }
        bronze_table = partial(catalog.table, "bronze")
        self.table = bronze_table(
            "version_history", schema, keys=VERSION_KEY, bucket_by=RESOURCE_KEY
        )
        self.contents = bronze_table(
            "version_contents", VERSION_CONTENT_SCHEMA, bucket_by=VERSION_KEY
        )
        self.set_aside = bronze_table("unplaced_deliveries", keys=["batch_id", "row"])

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        versions_df = with_version_columns(batch_df).withColumn(
            "reason", scd2.source_time_reject_reason()
        )
        rejected_json = when(isnotnull("reason"), to_json(struct(*batch_df.columns)))
        min_columns = ("updated_at", "fhir_last_updated", "resource_json")
        return versions_df.groupBy(
            *VERSION_KEY, "reason", rejected_json.alias("row")
        ).agg(
            *(F.min(name).alias(name) for name in min_columns),
            count("*").alias("copies"),
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        valid_df = prepared_df.where(isnull("reason"))
        rejected_df = prepared_df.where(isnotnull("reason")).select(
            lit(batch_id).cast("bigint").alias("batch_id"), "row", "reason", "copies"
        )
        run_concurrently(
            prepared_df.sparkSession,
            lambda: _append_new_versions(self.contents, valid_df),
            lambda: self.set_aside.upsert(rejected_df),
        )
        self.table.upsert(
            scd2.merge_source_time_versions(self.table.read_for(valid_df), valid_df)
        )

    def history(self) -> DataFrame:
        """Return the validity intervals joined with their JSON, in the standard history schema."""
        return with_content(self.table.read(), self.contents.read())


class SilverUpsert(StreamJob):
    """Upsert staged rows into ``silver.latest_<type>``, never reverting to an older version."""

    def __init__(self, catalog: Catalog, resource_type: str) -> None:
        self._type = resource_type
        self._schema = _string_schema("resource_id", *STANDARD_FIELDS[resource_type])
        self._schema |= {"last_updated": "timestamp", "record_hash": "string"}
        name = f"latest_{table_name(resource_type)}"
        self.table = catalog.table(
            "silver", name, self._schema, **_keyed_layout_options("resource_id")
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        latest_df = with_standard_fields(
            get_latest_versions(
                filter_by_type(get_delivered_versions(batch_df), self._type)
            ),
            self._type,
        )
        return latest_df.withColumnRenamed("updated_at", "last_updated").select(
            *self._schema
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        updates_df = _filter_newer_rows(
            self.table.read_for(prepared_df), prepared_df, ["resource_id"]
        )
        self.table.upsert(updates_df.drop("stored"))


class PatientCounts(StreamJob):
    """Maintain per-patient record counts in ``gold.patient_counts`` from staged rows.

    A second table tracks each resource's current and previous patient reference. Its latest write
    acts as a change feed that is applied to the counts. The counts table records how many writes
    it has applied, so a crash between the two writes neither loses nor double-counts a change.
    """

    def __init__(self, catalog: Catalog) -> None:
        subjects_schema = _string_schema(*VERSION_KEY, "patient_ref", "former_ref") | {
            "last_updated": "timestamp"
        }
        counts_schema = {"patient_ref": "string", "patient_known": "boolean"}
        counts_schema |= dict.fromkeys(COUNT_COLUMNS.values(), "bigint")
        self.subjects = catalog.table(
            "silver",
            "resource_subjects",
            subjects_schema,
            **_keyed_layout_options(*RESOURCE_KEY),
        )
        self.table = catalog.table(
            "gold",
            "patient_counts",
            counts_schema,
            **_keyed_layout_options("patient_ref"),
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        latest_df = get_latest_versions(
            filter_by_type(get_delivered_versions(batch_df), *RESOURCE_TYPES)
        )
        latest_df = with_json_fields(latest_df, {"subject": "$.subject.reference"})
        is_patient = col("resource_type") == "Patient"
        patient_ref = when(is_patient, build_reference("Patient")).otherwise(
            col("subject")
        )
        return latest_df.select(
            *VERSION_KEY,
            col("updated_at").alias("last_updated"),
            patient_ref.alias("patient_ref"),
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        self._follow_moves()
        updates_df = _filter_newer_rows(
            self.subjects.read_for(prepared_df), prepared_df, RESOURCE_KEY
        )
        former_ref = col("stored.patient_ref").alias("former_ref")
        self.subjects.upsert(updates_df.select(*prepared_df.columns, former_ref))
        self._follow_moves()

    def _follow_moves(self) -> None:
        change_count = self.subjects.manifest().changes
        if self.table.manifest().followed.get("subjects", 0) >= change_count:
            return
        signed_refs = explode(create_map(lit(1), "patient_ref", lit(-1), "former_ref"))
        type_col = col("resource_type")
        delta_col = col("step")
        changes_df = self.subjects.last_written().select(
            type_col, signed_refs.alias("step", "patient_ref")
        )
        deltas_df = changes_df.dropna().select(
            "patient_ref",
            (type_col == "Patient").alias("patient_known"),
            *(
                when(type_col == resource_type, delta_col).otherwise(0).alias(name)
                for resource_type, name in COUNT_COLUMNS.items()
            ),
        )
        totals_df = (
            deltas_df.unionByName(self.table.read_for(deltas_df))
            .groupBy("patient_ref")
            .agg(
                bool_or("patient_known").alias("patient_known"),
                *(F.sum(name).alias(name) for name in COUNT_COLUMNS.values()),
            )
        )
        self.table.upsert(totals_df, {"subjects": change_count})

    def summary(self) -> DataFrame:
        """Return the counts, excluding unknown patients that no record references anymore."""
        return self.table.read().where(
            col("patient_known") | (greatest(*COUNT_COLUMNS.values()) > 0)
        )


class CallMonitor(StreamJob):
    """Count audited calls and failures per type and ten-minute window in ``raw.call_windows``.

    Spark's state store handles deduplication and running totals, so each batch contains only the
    updated windows. There is no watermark, because audit rows must count however late they arrive.
    """

    def __init__(self, catalog: Catalog) -> None:
        key_schema = {"resource_type": "string", "window_start": "timestamp"}
        count_columns = ["call_count", "page_count", "record_count", "failure_count"]
        schema = (
            key_schema
            | dict.fromkeys(count_columns, "bigint")
            | {"failure_rate": "double"}
        )
        self.table = catalog.table("raw", "call_windows", schema, keys=list(key_schema))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return super().start(call_windows(stream_df), interval)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(prepared_df)
