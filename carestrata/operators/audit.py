"""Audit log reports on successful, failed and pending fetches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    regexp_extract,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    window,
    zeroifnull,
)

from carestrata.config import RESOURCE_TYPES, DateWindow
from carestrata.functions.times import instant, utc_day, parse_date, seconds_between
from carestrata.operators.ingestion import (
    FAILED,
    SUCCESS,
    expand_feeds_by_type,
    plan_fetches_for_days,
)
from carestrata.operators.keyed import first_per_key, lookup, where_computed
from carestrata.operators.pages import with_page_metadata, explode_page_entries
from carestrata.operators.temporal import as_of_join
from carestrata.schemas import PAGE_KEY, FOLDER_KEY, VERSION_KEY

SOURCE_KEY = ["feed_id", "resource_type"]

# Matches the URL at the start of a logged call, excluding any trailing note.
_LEADING_URL = r"^https?://[^ ]+"


def _succeeded() -> Column:
    return col("status") == SUCCESS


def _failed() -> Column:
    return col("status") == FAILED


def _saved_record_count() -> Column:
    return F.sum(when(_succeeded(), col("record_count")).otherwise(0))


def latest_success(log: DataFrame) -> DataFrame:
    """Return the latest successful call per feed and type, extracting its URL as ``api_url``."""
    latest_first = [
        desc(name) for name in ("extraction_timestamp", "batch_date", "page_number")
    ]
    return first_per_key(log.where(_succeeded()), SOURCE_KEY, latest_first).select(
        *SOURCE_KEY,
        "extraction_timestamp",
        "batch_date",
        "page_number",
        "record_count",
        regexp_extract("api_url_or_params", _LEADING_URL, 0).alias("api_url"),
    )


def most_recent_calls(log: DataFrame, limit: int) -> DataFrame:
    """Return the most recently saved calls, ranked from 1. Failures (no save time) sort last."""
    order_by = [desc("save_timestamp"), desc("extraction_timestamp"), *PAGE_KEY]
    recent = log.orderBy(*order_by).limit(limit)
    return recent.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Aggregate page, record and failure counts and the overall outcome per feed and UTC day."""
    calls = log.distinct().withColumn("called_at", instant("extraction_timestamp"))
    return calls.groupBy("feed_id", utc_day("called_at").alias("run_date")).agg(
        count_if(_succeeded()).alias("page_count"),
        _saved_record_count().alias("record_count"),
        count_if(_succeeded() & (col("record_count") == 0)).alias("empty_pages"),
        count_if(_failed()).alias("failure_count"),
        count_distinct("resource_type").alias("type_count"),
        count_distinct("batch_date").alias("day_count"),
        F.min("called_at").alias("first_call"),
        F.max(instant("save_timestamp")).alias("last_save"),
        (count_if(_failed()) == 0).alias("succeeded"),
    )


def call_windows(log: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Count calls, pages, records and failures per resource type and tumbling call-time window.

    Supports batch and streaming input. Deduplicates on a row hash to keep streaming state small.
    """
    calls = log.select(
        unhex(sha2(to_json(struct("*")), 256)).alias("digest"),
        instant("extraction_timestamp").alias("called_at"),
        "resource_type",
        "status",
        "record_count",
    )
    window_counts = (
        calls.dropDuplicates(["digest"])
        .groupBy(
            "resource_type",
            window("called_at", duration)["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("call_count"),
            count_if(_succeeded()).alias("page_count"),
            _saved_record_count().alias("record_count"),
            count_if(_failed()).alias("failure_count"),
        )
    )
    return window_counts.withColumn(
        "failure_rate", col("failure_count") / col("call_count")
    )


def failure_recovery(log: DataFrame) -> DataFrame:
    """Match each failed fetch to the next successful call for the same feed, type and day."""
    called_at = instant("extraction_timestamp")
    detail_cols = [*PAGE_KEY, "extraction_timestamp", "error_message"]
    failures = (
        log.where(_failed())
        .select(*detail_cols, called_at.alias("failed_at"))
        .distinct()
    )
    successes = log.where(_succeeded()).select(
        *FOLDER_KEY, called_at.alias("recovered_at")
    )
    matched = as_of_join(
        failures, successes, FOLDER_KEY, "failed_at", ["recovered_at"], forward=True
    )
    return matched.select(
        *detail_cols,
        "match.recovered_at",
        seconds_between("failed_at", "match.recovered_at").alias("delay_seconds"),
        isnull("match").alias("is_open"),
    )


def pending_fetches(plan: DataFrame, log: DataFrame) -> DataFrame:
    """Return planned fetches with no success after their batch date; ``state`` gives the reason."""
    batch_date = parse_date("batch_date")
    attempt_key = struct("page_number", "extraction_timestamp")
    batch_status = log.groupBy(*SOURCE_KEY, batch_date.alias("batch_date")).agg(
        F.max(when(_succeeded(), utc_day(instant("extraction_timestamp")))).alias(
            "fetched_on"
        ),
        bool_or(_succeeded()).alias("fetched"),
        count_distinct(when(_failed(), attempt_key)).alias("failures"),
    )
    state = when(col("fetched"), "fetched_early").when(col("failures") > 0, "failed")
    return (
        plan.join(batch_status, FOLDER_KEY, "left")
        .where(isnull("fetched_on") | (col("fetched_on") <= col("batch_date")))
        .select(
            *plan.columns,
            state.otherwise("never_tried").alias("state"),
            zeroifnull("failures").alias("failure_count"),
        )
    )


def high_water(feeds: DataFrame, log: DataFrame, today: date) -> DataFrame:
    """Return the last successful batch date, next start date and first gap per feed and type."""
    # Deduplicate to one row per calendar day, so every window partition stays small.
    fetched_days = (
        log.where(_succeeded())
        .select(*SOURCE_KEY, parse_date("batch_date").alias("day"))
        .dropna(subset="day")
        .distinct()
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy(*SOURCE_KEY).orderBy("day"))
        )
    )
    day_after = date_add("day", 1)
    watermarks = fetched_days.groupBy(*SOURCE_KEY).agg(
        F.max("day").alias("high_water"),
        F.min(when(col("next_day") > day_after, day_after)).alias("first_gap"),
    )
    sources = feeds.select(
        "feed_id", explode(lit(list(RESOURCE_TYPES))).alias("resource_type")
    )
    lookback_start = lit(DateWindow.parse(today=today).start)
    return sources.join(watermarks, SOURCE_KEY, "left").select(
        *SOURCE_KEY,
        "high_water",
        coalesce(date_add("high_water", 1), lookback_start).alias("next_start"),
        "first_gap",
    )


def plan_catch_up(
    feeds: DataFrame,
    log: DataFrame,
    today: date,
    types: Sequence[str],
    look_back: bool = False,
) -> DataFrame:
    """Plan fetches for each feed and type from its last successful day through today.

    That day is refetched because it was still in progress. Without a prior success, the default
    lookback applies. With ``look_back``, the plan always covers at least the default lookback.
    """
    day = parse_date("batch_date")
    lookback_start = lit(DateWindow.parse(today=today).start)
    watermarks = (
        log.where(_succeeded() & (day <= today))
        .groupBy(*SOURCE_KEY)
        .agg(F.max(day).alias("mark"))
    )
    start = (
        least("mark", lookback_start) if look_back else coalesce("mark", lookback_start)
    )
    offsets = sequence(datediff(start, lit(today)), lit(0))
    days = transform(offsets, lambda offset: date_add(lit(today), offset))
    return plan_fetches_for_days(
        expand_feeds_by_type(feeds, types).join(watermarks, SOURCE_KEY, "left"), days
    )


def latest_call_per_page(log: DataFrame) -> DataFrame:
    """Return the latest successful call per page, since each success overwrites the page file."""
    successes = log.where(_succeeded()).withColumn(
        "batch_date", parse_date("batch_date")
    )
    return first_per_key(
        successes.dropna(subset=PAGE_KEY), PAGE_KEY, [desc("extraction_timestamp")]
    )


def reconcile_landing(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile the audit log with the landing folder, returning a state for every page key."""
    logged = latest_call_per_page(log).select(
        *PAGE_KEY, col("record_count").alias("logged_count")
    )
    landed = with_page_metadata(pages).select(
        *PAGE_KEY, "readable", col("entry_count").alias("landed_count")
    )
    state = (
        when(isnull("readable"), "not_landed")
        .when(~col("readable"), "unreadable")
        .when(isnull("logged_count"), "not_logged")
        .when(col("logged_count") != col("landed_count"), "count_differs")
        .otherwise("ok")
    )
    joined = logged.join(landed, PAGE_KEY, "full")
    return joined.select(
        *PAGE_KEY, "logged_count", "landed_count", state.alias("state")
    )


def page_lineage(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Trace each landed version to its first source file and the call that fetched that file."""
    page = struct("batch_date", "feed_id", "page_number", "source_file")
    versions = (
        where_computed(explode_page_entries(pages), isnotnull("resource_id"))
        .select(*VERSION_KEY, page.alias("page"))
        .distinct()
        .groupBy(*VERSION_KEY)
        .agg(count("*").alias("page_count"), F.min("page").alias("page"))
        .select(*VERSION_KEY, "page_count", "page.*")
    )
    call_cols = ["extraction_timestamp", "save_timestamp", "api_url_or_params"]
    lineage = lookup(
        versions, latest_call_per_page(log).select(*PAGE_KEY, *call_cols), PAGE_KEY
    )
    return lineage.select(*VERSION_KEY, "page_count", "source_file", *call_cols)
