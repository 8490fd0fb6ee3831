"""SCD Type 2 history queries: point-in-time snapshots, version tracking and integrity checks."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from carestrata.config import RESOURCE_TYPES, DateWindow, FieldMap
from carestrata.functions.documents import CanonicalField, with_parsed_json
from carestrata.functions.references import build_reference
from carestrata.functions.text import sha256
from carestrata.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from carestrata.operators.calendar import daily_totals
from carestrata.operators.gold import patient_summary
from carestrata.operators.keyed import (
    first_per_key,
    lookup,
    top_n_per_key,
    where_computed,
)
from carestrata.operators.ordered import (
    next_non_null,
    order_within_keys,
    key_row_count,
    position,
    previous_non_null,
    scan,
)
from carestrata.operators.silver import (
    mapped_column_names,
    with_mapped_values,
    with_standard_fields,
)
from carestrata.operators.temporal import as_of_join
from carestrata.operators.versions import (
    LOAD_ORDER,
    filter_by_type,
    get_stored_versions,
)
from carestrata.schemas import RESOURCE_KEY_ID_FIRST, RESOURCE_KEY, VERSION_KEY
from carestrata.session import run_concurrently
from carestrata.sources.scratch import materialize


def _valid_at(as_of: datetime) -> Column:
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return (col("valid_from") <= as_of) & not_expired


def _select_load_order(history: DataFrame, *columns: str) -> DataFrame:
    """Select the resource key, load order columns and ``columns`` from the stored versions."""
    return get_stored_versions(history).select(*RESOURCE_KEY, *LOAD_ORDER, *columns)


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each resource as stored at ``as_of``; ``valid_rows`` above 1 indicates an overlap."""
    row = struct(
        "record_hash", "resource_json", "fhir_last_updated", "valid_from", "valid_to"
    )
    return (
        get_stored_versions(history.where(_valid_at(as_of)))
        .groupBy(*RESOURCE_KEY_ID_FIRST)
        .agg(
            max_by(row, struct(*LOAD_ORDER)).alias("row"),
            F.count("*").alias("valid_rows"),
        )
        .select(*RESOURCE_KEY, "row.*", "valid_rows")
    )


def summary_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Build the patient summary from the resource versions valid at ``as_of``."""

    def get_snapshot(resource_type: str) -> DataFrame:
        valid = get_stored_versions(
            filter_by_type(history, resource_type).where(_valid_at(as_of))
        )
        latest_first = [desc(name) for name in LOAD_ORDER]
        return first_per_key(
            with_standard_fields(valid, resource_type),
            RESOURCE_KEY_ID_FIRST,
            latest_first,
        )

    return patient_summary(*map(get_snapshot, RESOURCE_TYPES))


def snapshot_diff(history: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """Return the net resource changes (added, removed or changed) between two timestamps."""
    row = struct(*LOAD_ORDER)
    states = (
        get_stored_versions(history.where(_valid_at(before) | _valid_at(after)))
        .groupBy(*RESOURCE_KEY_ID_FIRST)
        .agg(
            F.max(when(_valid_at(before), row)).alias("old"),
            F.max(when(_valid_at(after), row)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["record_hash"].eqNullSafe(new["record_hash"]), "changed")
    )
    return states.where(change_type.isNotNull()).select(
        *RESOURCE_KEY,
        change_type.alias("change"),
        old["record_hash"].alias("old_hash"),
        new["record_hash"].alias("new_hash"),
        old["valid_from"].alias("old_valid_from"),
        new["valid_from"].alias("new_valid_from"),
    )


def number_versions(history: DataFrame) -> DataFrame:
    """Number each resource's versions in load order and flag previously seen content."""
    rows = _select_load_order(history, "valid_to", "is_current")
    numbered = scan(
        rows,
        RESOURCE_KEY_ID_FIRST,
        LOAD_ORDER,
        version=position(),
        version_count=key_row_count(),
        before=previous_non_null(struct("record_hash")),
    )
    repeated_versions = (
        rows.groupBy(*VERSION_KEY)
        .agg(
            F.min("valid_from").alias("first_seen"), F.count("*").alias("times_stored")
        )
        .where(col("times_stored") > 1)
    )
    return lookup(numbered, repeated_versions, VERSION_KEY).select(
        *RESOURCE_KEY,
        col("version").cast("int"),
        col("version_count").cast("int"),
        "record_hash",
        col("before.record_hash").alias("previous_hash"),
        coalesce(col("first_seen") < col("valid_from"), lit(False)).alias(
            "seen_before"
        ),
        "valid_from",
        "valid_to",
        "is_current",
    )


def collapse_content_versions(history: DataFrame) -> DataFrame:
    """Merge consecutive rows that differ only in ``meta``, which servers update on every save."""
    version_starts = (
        order_within_keys(
            _select_load_order(history, "resource_json"),
            RESOURCE_KEY_ID_FIRST,
            LOAD_ORDER,
        )
        .transform(_hash_content)
        .scan(
            row=position(),
            row_count=key_row_count(),
            content_before=previous_non_null("content"),
        )
        .where(~col("content").eqNullSafe(col("content_before")))
        .scan(version=position(), next=next_non_null(struct("row", "valid_from")))
    )
    return version_starts.rows().select(
        *RESOURCE_KEY,
        col("version").cast("int"),
        col("record_hash").alias("first_hash"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        (coalesce("next.row", col("row_count") + 1) - col("row")).alias("stored_rows"),
    )


def _hash_content(rows: DataFrame) -> DataFrame:
    """Replace the JSON with a hash that excludes ``meta``, dropping rows without a JSON object."""
    fields = {"content": CanonicalField("$", without="meta")}
    hashed = with_parsed_json(rows, "resource_json", "resource", fields).select(
        *RESOURCE_KEY, *LOAD_ORDER, sha256("resource.content").alias("content")
    )
    return where_computed(hashed, isnotnull("content"))


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Return resources that violate the SCD Type 2 rules, with a violation count per rule."""
    row = struct("valid_to", "record_hash", "updated_at")
    versions = _select_load_order(history, "valid_to", "is_current")
    rows = scan(
        versions, RESOURCE_KEY_ID_FIRST, LOAD_ORDER, before=previous_non_null(row)
    )
    previous = col("before")
    start = col("valid_from")
    end = col("valid_to")
    violations = {
        "bad_rows": (col("is_current") != end.isNull()) | (end < start),
        "gaps": previous["valid_to"] < start,
        "overlaps": previous.isNotNull()
        & coalesce(previous["valid_to"] > start, lit(True)),
        "repeats": previous["record_hash"] == col("record_hash"),
        "regressions": previous["updated_at"] > col("updated_at"),
    }
    counts = rows.groupBy(*RESOURCE_KEY).agg(
        count_if("is_current").alias("current_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts.where((col("current_rows") != 1) | (greatest(*violations) > 0))


def get_field_changes(history: DataFrame, field_map: FieldMap) -> DataFrame:
    """Return one row per mapped field that changed between consecutive versions of a resource."""
    changed_versions = (
        order_within_keys(
            _select_load_order(filter_by_type(history, *field_map), "resource_json"),
            RESOURCE_KEY_ID_FIRST,
            LOAD_ORDER,
        )
        .transform(
            lambda rows: with_mapped_values(rows, field_map).drop("resource_json")
        )
        .scan(version=position(), before=previous_non_null("values"))
        .where(col("before") != col("values"))
    )
    old_value = get("before", "index")
    return (
        changed_versions.rows()
        .select("*", posexplode("values").alias("index", "new_value"))
        .where(~old_value.eqNullSafe(col("new_value")))
        .select(
            *RESOURCE_KEY,
            col("version").cast("int"),
            get(mapped_column_names(field_map), "index").alias("column_name"),
            col("valid_from").alias("changed_at"),
            old_value.alias("old_value"),
            "new_value",
        )
    )


def preview_history(history: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` current rows per resource type, with that type's row counts."""
    is_eligible = col("is_current") & isnotnull("resource_id")
    totals = history.groupBy("resource_type").agg(
        count_if(is_eligible).alias("current_rows"), F.count("*").alias("stored_rows")
    )
    order_by = ["resource_id", "valid_from", "record_hash"]
    preview = top_n_per_key(
        history.where(is_eligible), ["resource_type"], order_by, limit
    )
    preview = preview.select(
        "resource_type", "position", "resource_id", "record_hash", "valid_from"
    )
    return preview.join(totals, "resource_type")


def compute_daily_growth(history: DataFrame, window: DateWindow) -> DataFrame:
    """Count added rows, closed rows and new resources per type and day, with end-of-day totals."""
    rows = get_stored_versions(history)
    start_day = utc_day("valid_from")
    end_day = utc_day("valid_to")
    # A row that ends before it starts is never counted as open.
    clamped_end_day = when(end_day.isNotNull(), greatest(start_day, end_day))
    event_days = create_map(
        lit("added"), start_day, lit("closed"), end_day, lit("left"), clamped_end_day
    )
    row_events = rows.select("resource_type", explode(event_days).alias("event", "day"))
    new_resource_events = rows.groupBy(*RESOURCE_KEY).agg(
        lit("new").alias("event"), F.min(start_day).alias("day")
    )

    def count(event: str) -> Column:
        return count_if(col("event") == event)

    return daily_totals(
        row_events.unionByName(new_resource_events.drop("resource_id")),
        "resource_type",
        window,
        flows={
            "added": count("added"),
            "closed": count("closed"),
            "new_resources": count("new"),
        },
        stocks={
            "open_rows": count("added") - count("left"),
            "known_resources": count("new"),
        },
    )


def summarize_status_transitions(history: DataFrame) -> DataFrame:
    """Aggregate encounter status transitions with counts and time spent in the prior status."""
    order_by = ["updated_at", "record_hash", "valid_from"]

    def extract_statuses(rows: DataFrame) -> DataFrame:
        rows = with_standard_fields(rows, "Encounter").select(
            "resource_id", *order_by, "status"
        )
        return where_computed(rows, isnotnull("updated_at") & isnotnull("status"))

    transitions = (
        order_within_keys(
            _select_load_order(filter_by_type(history, "Encounter"), "resource_json"),
            ["resource_id"],
            order_by,
        )
        .transform(extract_statuses)
        .scan(before=previous_non_null("status"))
        .where(~col("status").eqNullSafe(col("before")))
        .scan(since=previous_non_null("updated_at"))
        .where(isnotnull("since"))
        .rows()
    )
    duration_seconds = micros_between("since", "updated_at") / MICROS_PER_SECOND
    statuses = col("before").alias("from_status"), col("status").alias("to_status")
    return transitions.groupBy(*statuses).agg(
        F.count("*").alias("transition_count"),
        count_distinct("resource_id").alias("encounter_count"),
        avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def join_encounters_to_patients_as_of(history: DataFrame) -> DataFrame:
    """Join each encounter version to the latest patient version as of its load time."""
    rows = get_stored_versions(history)
    encounters = with_standard_fields(
        filter_by_type(rows, "Encounter"), "Encounter"
    ).select(
        col("resource_id").alias("encounter_id"),
        col("record_hash").alias("encounter_hash"),
        "valid_from",
        "status",
        "patient_ref",
    )
    demographics = ["family_name", "given_name", "gender"]
    patients = with_standard_fields(filter_by_type(rows, "Patient"), "Patient").select(
        build_reference("Patient").alias("patient_ref"), *LOAD_ORDER, *demographics
    )
    # The join reads both inputs several times, so materialize them to parse the JSON only once.
    encounters, patients = run_concurrently(
        history.sparkSession,
        partial(materialize, encounters),
        partial(materialize, patients),
    )
    return as_of_join(
        encounters, patients, ["patient_ref"], "valid_from", LOAD_ORDER
    ).select(
        *encounters.columns,
        col("match.record_hash").alias("patient_hash"),
        col("match.valid_from").alias("patient_valid_from"),
        *(f"match.{name}" for name in demographics),
    )
