"""Parse, flatten and validate landed pages (FHIR search bundles)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode_outer,
    substring,
    try_validate_utf8,
    when,
    zeroifnull,
)

from carestrata.functions.documents import (
    CanonicalField,
    ArrayLength,
    ArrayField,
    IntegerField,
    IsObject,
    TextField,
    with_parsed_json,
)
from carestrata.functions.text import sha256
from carestrata.functions.times import instant, utc_day
from carestrata.operators.keyed import lookup, where_computed
from carestrata.schemas import PAGE_KEY, FOLDER_KEY, VERSION_KEY

_BUNDLE_FIELDS = {
    "document_type": TextField("$.resourceType"),
    "total": IntegerField("$.total"),
    "entry_count": ArrayLength("$.entry"),
    "links": ArrayField(
        "$.link", {"relation": TextField("$.relation"), "url": TextField("$.url")}
    ),
}
_COMMON_ENTRY_FIELDS = {
    "resource_id": TextField("$.resource.id"),
    "fhir_last_updated": TextField("$.resource.meta.lastUpdated"),
    "declared_type": TextField("$.resource.resourceType"),
}
# Keep resources as JSON. They have no common schema, and inferring one per batch would make a
# resource's serialized form, and therefore its hash, depend on the other resources in the batch.
_RESOURCE_ENTRY_FIELDS = _COMMON_ENTRY_FIELDS | {
    "resource_json": CanonicalField("$.resource")
}
# Serializing JSON costs more than parsing it, so the resource is only serialized within its entry.
_FULL_ENTRY_FIELDS = _COMMON_ENTRY_FIELDS | {
    "has_resource": IsObject("$.resource"),
    "content": CanonicalField("$"),
}

# Columns retained for rejected pages and entries.
REJECT_COLUMNS = ["source_file", "entry_index", "resource_type", "reason", "content"]


def with_page_metadata(pages: DataFrame) -> DataFrame:
    """Add ``readable``, ``document_type``, ``total``, ``entry_count`` and ``next_url``.

    The last four are null for an unreadable page.
    """
    return _parse_bundles(pages).drop("bundle")


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry, with its page columns, canonical JSON and content hash.

    An empty or unreadable page produces one row with a null ``entry_index``.
    """
    exploded = _parse_bundles(
        pages, entries=ArrayField("$.entry", _RESOURCE_ENTRY_FIELDS)
    ).select("*", posexplode_outer("bundle.entries").alias("entry_index", "entry"))
    entries = exploded.select("*", "entry.*").drop("bundle", "entry")
    return entries.withColumn("record_hash", sha256("resource_json"))


def _parse_bundles(pages: DataFrame, **extra_fields: ArrayField) -> DataFrame:
    is_readable = isnotnull("bundle")
    next_link = get(
        F.filter("bundle.links", lambda link: link["relation"] == "next"), 0
    )
    return with_parsed_json(
        pages, try_validate_utf8("body"), "bundle", _BUNDLE_FIELDS | extra_fields
    ).withColumns(
        {
            "readable": is_readable,
            "document_type": col("bundle.document_type"),
            "total": col("bundle.total"),
            "entry_count": when(is_readable, zeroifnull("bundle.entry_count")),
            "next_url": next_link["url"],
        }
    )


def flatten(pages: DataFrame) -> DataFrame:
    """Return the entries of all readable pages; an empty page produces one row of null entry fields."""
    # Referencing entry_index prevents predicate pushdown, which would parse the JSON twice.
    on_readable_page = isnotnull("entry_index") | col("readable")
    return (
        explode_page_entries(pages)
        .where(on_readable_page)
        .select(
            "source_file",
            "entry_index",
            "resource_type",
            "resource_id",
            "fhir_last_updated",
            "resource_json",
            "record_hash",
        )
    )


def stage_entries(pages: DataFrame) -> DataFrame:
    """Stage valid entries and rejects for the bronze layer in a single pass.

    Rejects (unreadable pages and entries without an id) have a ``reason`` and ``content``, which
    holds the page body or the entry's resource. Both columns are null for valid entries.
    """
    reason = when(~col("readable"), "unreadable_page").when(
        isnull("resource_id"), "no_id"
    )
    content = when(col("readable"), col("resource_json")).otherwise(col("body"))
    return (
        explode_page_entries(pages)
        .where(isnotnull("entry_index") | ~col("readable"))
        .select(
            "source_file",
            "entry_index",
            "feed_id",
            "resource_type",
            "resource_id",
            "fhir_last_updated",
            "resource_json",
            "record_hash",
            reason.alias("reason"),
            when(reason.isNotNull(), content).alias("content"),
        )
    )


def filter_valid_entries(staged: DataFrame) -> DataFrame:
    """Return the staged entries that can be loaded as resource versions."""
    return staged.where(isnull("reason")).drop("entry_index", "reason", "content")


def rejected_entries(staged: DataFrame) -> DataFrame:
    """Return the staged rows that have a reject reason."""
    return staged.where(isnotnull("reason")).select(*REJECT_COLUMNS)


def validate_entries(pages: DataFrame) -> DataFrame:
    """Validate each entry, setting ``reason`` to the first failed rule or null if all pass.

    A page that is unreadable or not a bundle is rejected as a single row. ``content`` holds the
    entry's JSON, or the body of a rejected page.
    """
    page_reject_reason = when(~col("readable"), "unreadable_page").when(
        ~col("document_type").eqNullSafe("Bundle"), "not_a_bundle"
    )
    entries = posexplode_outer(when(isnull("page_fault"), col("bundle.entries")))
    exploded = (
        _parse_bundles(pages, entries=ArrayField("$.entry", _FULL_ENTRY_FIELDS))
        .withColumn("page_fault", page_reject_reason)
        .withColumn("body", when(isnotnull("page_fault"), col("body")))
        .select("*", entries.alias("entry_index", "entry"))
        .where(isnotnull("entry_index") | isnotnull("page_fault"))
        .withColumn("updated_on", utc_day(instant("entry.fhir_last_updated")))
    )
    return exploded.select(
        "source_file",
        *PAGE_KEY,
        "entry_index",
        "entry.resource_id",
        coalesce("page_fault", _entry_reject_reason()).alias("reason"),
        coalesce("body", "entry.content").alias("content"),
    )


def _entry_reject_reason() -> Column:
    return (
        when(isnull("entry.has_resource"), "no_resource")
        .when(
            ~col("entry.declared_type").eqNullSafe(col("resource_type")), "wrong_type"
        )
        .when(isnull("entry.resource_id"), "no_id")
        .when(isnull("updated_on"), "no_update_time")
        .when(col("updated_on") != col("batch_date"), "outside_day")
    )


def check_page_chains(pages: DataFrame) -> DataFrame:
    """Check that each folder's pages are contiguous from 1 and only the last lacks a next link.

    Pagination that ends early usually indicates stale pages from an earlier, longer fetch of the
    same day.
    """
    has_next_link = coalesce(col("next_url") != "", lit(False))
    is_terminal_page = col("readable") & ~has_next_link
    flagged_pages = with_page_metadata(pages).withColumns(
        {"continues": has_next_link, "ends": is_terminal_page}
    )
    folder_stats = flagged_pages.groupBy(*FOLDER_KEY).agg(
        count("*").alias("page_count"),
        F.max("page_number").alias("last_page"),
        (
            greatest(F.max("page_number"), lit(0))
            - count_distinct(when(col("page_number") > 0, col("page_number")))
        ).alias("missing_pages"),
        count_if(~col("readable")).alias("unreadable_pages"),
        (count_if("ends") - max_by("ends", "page_number").cast("int")).alias(
            "early_ends"
        ),
        max_by("continues", "page_number").alias("open_end"),
    )
    error_count = col("missing_pages") + col("unreadable_pages") + col("early_ends")
    return folder_stats.withColumn("complete", (error_count == 0) & ~col("open_end"))


def reconcile_totals(pages: DataFrame) -> DataFrame:
    """Reconcile each folder's distinct version count with the total reported by the server."""
    matching_type_hash = when(
        col("declared_type") == col("resource_type"), col("record_hash")
    )
    page_with_total = when(isnotnull("total"), col("page_number"))
    folder_stats = (
        explode_page_entries(pages)
        .withColumn("version", matching_type_hash)
        .groupBy(*FOLDER_KEY)
        .agg(
            min_by("total", page_with_total).alias("announced"),
            count("entry_index").alias("entry_count"),
            count_distinct("version").alias("version_count"),
            (count("version") - count_distinct("version")).alias("repeated_count"),
        )
    )
    count_diff = col("version_count") - col("announced").cast("decimal(20)")
    status = (
        when(count_diff < 0, "short")
        .when(count_diff == 0, "exact")
        .when(count_diff > 0, "surplus")
    )
    return folder_stats.withColumn("verdict", status.otherwise("unknown"))


def compute_load_backlog(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Count each folder's distinct landed versions and those never loaded into ``history``."""
    entries = where_computed(explode_page_entries(pages), isnotnull("resource_id"))
    landed_versions = entries.select(
        *FOLDER_KEY, "resource_id", "record_hash"
    ).distinct()
    stored_versions = history.select(*VERSION_KEY, lit(True).alias("stored")).distinct()
    is_pending = isnull("stored")
    return (
        lookup(landed_versions, stored_versions, VERSION_KEY)
        .groupBy(*FOLDER_KEY)
        .agg(
            count("*").alias("landed_versions"),
            count_if(is_pending).alias("waiting_versions"),
            F.min(when(is_pending, col("resource_id"))).alias("first_waiting_id"),
        )
    )


def build_page_manifest(pages: DataFrame) -> DataFrame:
    """Compute counts, sizes and an order-independent body checksum per resource type and day."""
    size_bytes = octet_length("body").cast("bigint")
    digest = conv(substring(sha256("body"), 1, 8), 16, 10).cast("bigint")
    return pages.groupBy("resource_type", "batch_date").agg(
        count("*").alias("page_count"),
        count_distinct("feed_id").alias("feed_count"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("largest_bytes"),
        F.sum(digest).alias("checksum"),
    )
