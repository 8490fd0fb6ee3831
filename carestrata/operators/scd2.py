"""Build SCD Type 2 history, where each resource version is a row with a validity interval.

Merges return only the rows to insert. The history table closes a resource's current rows at the
start of the first inserted row, so intervals are contiguous and stored JSON is never rewritten.
The load time is passed as an argument so runs can be replayed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from carestrata.operators.keyed import lookup, where_computed
from carestrata.operators.ordered import (
    OrderedFrame,
    next_non_null,
    order_within_keys,
    position,
    previous_non_null,
)
from carestrata.operators.versions import (
    LOAD_ORDER,
    with_version_columns,
    get_latest_versions,
    recency_sort_key,
    get_stored_versions,
    with_update_time,
)
from carestrata.schemas import (
    RESOURCE_KEY_ID_FIRST,
    HISTORY_SCHEMA,
    RESOURCE_KEY,
    HISTORY_ROW_KEY,
    VERSION_KEY,
)
from carestrata.sources.scratch import materialize

ACTIONS = ("new", "changed", "unchanged", "late")

_SOURCE_TIME_ORDER = ["valid_from", "record_hash"]


def _common_current_hash() -> Column:
    """Aggregate to the hash shared by all current rows, or null if there is none."""
    current_hash = when(col("is_current"), col("record_hash"))
    all_hashed = count(current_hash) == count_if("is_current")
    return when(
        all_hashed & (F.min(current_hash) == F.max(current_hash)), F.max(current_hash)
    )


def classify_versions(
    history: DataFrame, versions: DataFrame, skip_late: bool = False
) -> DataFrame:
    """Return the latest incoming version of each resource with its merge action.

    ``action`` is ``new`` if there is no current row, ``unchanged`` if all current rows match its
    hash, and otherwise ``changed``, even if it is older. With ``skip_late`` it is compared with the
    latest current row instead, and is ``late`` if both have an update time and it is not newer.
    """
    current_state = (
        get_stored_versions(history.where("is_current"))
        .groupBy(*RESOURCE_KEY_ID_FIRST)
        .agg(
            count("*").alias("current_rows"),
            _common_current_hash().alias("common_hash"),
            F.max(recency_sort_key()).alias("stored"),
        )
    )
    action = when(isnull("current_rows"), "new")
    if skip_late:
        both_have_update_time = isnotnull("updated_at") & isnotnull("stored.updated_at")
        action = action.when(
            col("record_hash") == col("stored.record_hash"), "unchanged"
        )
        action = action.when(
            both_have_update_time & (recency_sort_key() < col("stored")), "late"
        )
    else:
        action = action.when(col("record_hash") == col("common_hash"), "unchanged")
    rows_to_close = when(col("action") == "changed", col("current_rows")).otherwise(0)
    return (
        get_latest_versions(versions)
        .join(current_state, RESOURCE_KEY_ID_FIRST, "left")
        .withColumn("action", action.otherwise("changed"))
        .withColumn("rows_to_close", rows_to_close)
        .drop("current_rows", "common_hash")
    )


def is_accepted() -> Column:
    """Check whether a classified version should be inserted into the history."""
    return col("action").isin("new", "changed")


def build_change_set(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Dry-run the merge, returning the action and the old and new hashes per incoming resource."""
    is_late = coalesce(col("updated_at") < col("stored.updated_at"), lit(False))
    return classify_versions(history, versions).select(
        *RESOURCE_KEY,
        "action",
        col("record_hash").alias("new_hash"),
        col("stored.record_hash").alias("old_hash"),
        "rows_to_close",
        is_late.alias("is_late"),
    )


def to_current_rows(versions: DataFrame, load_time: datetime) -> DataFrame:
    """Convert versions to current history rows that are valid from ``load_time``."""
    validity = {"valid_from": lit(load_time), "valid_to": lit(None).cast("timestamp")}
    return _with_current_flag(versions.withColumns(validity)).select(*HISTORY_SCHEMA)


def _with_current_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_current", isnull("valid_to"))


def _with_validity_intervals(rows: OrderedFrame) -> DataFrame:
    """Add a per-resource ``version`` number and set ``valid_to`` to the next ``valid_from``."""
    intervals = rows.scan(
        version=position(), valid_to=next_non_null("valid_from")
    ).rows()
    return _with_current_flag(intervals).withColumn(
        "version", col("version").cast("int")
    )


def get_pending_runs(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version per resource and run, for runs after the resource's last load."""
    load_state = (
        get_stored_versions(history)
        .groupBy(*RESOURCE_KEY_ID_FIRST)
        .agg(
            F.max("valid_from").alias("loaded_at"),
            _common_current_hash().alias("common_hash"),
        )
    )
    return (
        lookup(
            get_latest_versions(incoming, [*RESOURCE_KEY_ID_FIRST, "run_at"]),
            load_state,
            RESOURCE_KEY,
        )
        .where(isnull("loaded_at") | (col("run_at") > col("loaded_at")))
        .withColumnRenamed("run_at", "valid_from")
    )


def replay_runs(pending: DataFrame) -> DataFrame:
    """Compute in one pass the rows that merging each run from ``get_pending_runs`` would insert.

    After each merge, that run's version is the only current one, so a run inserts a row if and
    only if its hash differs from the previous run's.
    """
    runs = order_within_keys(pending, RESOURCE_KEY_ID_FIRST, ["valid_from"]).scan(
        hash_before=previous_non_null("record_hash")
    )
    is_unchanged = coalesce("hash_before", "common_hash").eqNullSafe(col("record_hash"))
    return _with_validity_intervals(runs.where(~is_unchanged)).select(*HISTORY_SCHEMA)


def union_versions(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Union stored and staged rows, setting ``reason`` on those invalid for source-time history."""
    columns = [
        *VERSION_KEY,
        "resource_json",
        "fhir_last_updated",
        "updated_at",
        "source_file",
    ]
    all_versions = (
        with_update_time(history)
        .select(*columns)
        .union(with_version_columns(staged).select(*columns))
    )
    return all_versions.withColumn("reason", source_time_reject_reason())


def source_time_reject_reason() -> Column:
    """Return the reason a version is excluded from source-time history, or null if it is valid."""
    return (
        when(isnull("resource_id"), "no_id")
        .when(isnull("record_hash"), "no_content")
        .when(isnull("updated_at"), "no_update_time")
    )


def build_source_time_history(all_versions: DataFrame) -> DataFrame:
    """Build a history from ``union_versions`` output, with intervals based on server update times.

    The result is unaffected by arrival order or duplicate deliveries.
    """

    def deduplicate_updates(rows: DataFrame) -> DataFrame:
        is_valid = isnotnull("record_hash") & isnotnull("valid_from")
        return where_computed(rows, is_valid).distinct()

    updates = all_versions.select(*VERSION_KEY, col("updated_at").alias("valid_from"))
    changes = (
        order_within_keys(
            updates.where(isnotnull("resource_id")),
            RESOURCE_KEY_ID_FIRST,
            _SOURCE_TIME_ORDER,
        )
        .transform(deduplicate_updates)
        .scan(hash_before=previous_non_null("record_hash"))
        .where(~col("hash_before").eqNullSafe(col("record_hash")))
    )
    return _with_validity_intervals(changes).select(
        *RESOURCE_KEY, "version", "record_hash", "valid_from", "valid_to", "is_current"
    )


def merge_source_time_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge ``versions`` into a source-time history with one row per hash; return the changed rows.

    A version is valid from its earliest update time, and a late-arriving version splits the
    interval it falls into. ``history`` only needs to contain the resources in ``versions``.
    """

    def deduplicate_by_hash(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*VERSION_KEY).agg(
            F.min("valid_from").alias("valid_from"), F.max("stored").alias("stored")
        )

    stored = history.select(
        *HISTORY_ROW_KEY, struct("valid_from", "valid_to").alias("stored")
    )
    incoming = versions.select(*VERSION_KEY, col("updated_at").alias("valid_from"))
    all_versions = materialize(stored.unionByName(incoming, allowMissingColumns=True))
    merged = _with_validity_intervals(
        order_within_keys(
            all_versions, RESOURCE_KEY_ID_FIRST, _SOURCE_TIME_ORDER
        ).transform(deduplicate_by_hash)
    )
    is_unchanged = col("stored").eqNullSafe(struct("valid_from", "valid_to"))
    return merged.where(~is_unchanged).select(
        *HISTORY_ROW_KEY, "valid_to", "is_current"
    )


def repair(history: DataFrame) -> DataFrame:
    """Return every row, either flagged with a ``drop_reason`` or with its interval made contiguous.

    Only the latest row per resource and load time is retained, and consecutive duplicate hashes
    are flagged for removal. The last retained row becomes current, regardless of its stored flag.
    """
    is_superseded = col("next_load").eqNullSafe(col("valid_from"))
    is_duplicate = col("before") == struct("record_hash")
    drop_reason = when(is_superseded, "same_load").when(is_duplicate, "repeat")
    is_retained = drop_reason.isNull()
    rows = (
        order_within_keys(
            get_stored_versions(history), RESOURCE_KEY_ID_FIRST, LOAD_ORDER
        )
        .scan(next_load=next_non_null("valid_from"))
        .scan(before=previous_non_null(when(~is_superseded, struct("record_hash"))))
        .scan(next_start=next_non_null(when(is_retained, col("valid_from"))))
        .rows()
    )
    repaired = rows.withColumns(
        {
            "drop_reason": drop_reason,
            "valid_to": when(is_retained, col("next_start")).otherwise(col("valid_to")),
            "is_current": when(is_retained, isnull("next_start")).otherwise(
                col("is_current")
            ),
        }
    )
    missing_id_rows = history.where(isnull("resource_id")).withColumn(
        "drop_reason", lit("no_id")
    )
    return repaired.select(*missing_id_rows.columns).union(missing_id_rows)
