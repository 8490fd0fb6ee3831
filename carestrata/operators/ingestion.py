"""Fetch planning and conversion of server responses into pages and audit rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from carestrata.config import PAGE_SIZE, DateWindow
from carestrata.functions.times import window_dates, format_iso_timestamp
from carestrata.operators.keyed import first_per_key, lookup
from carestrata.operators.pages import with_page_metadata, explode_page_entries
from carestrata.schemas import (
    PAGE_KEY,
    AUDIT_LOG_SCHEMA,
    FETCH_KEY,
    FOLDER_KEY,
    VERSION_KEY,
)
from carestrata.sources.landing import page_folder

# Audit log conventions: the status values, the page number recorded for every failed fetch,
# and the maximum error message length in characters.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
FAILED_PAGE_NUMBER = 2
MAX_ERROR_LENGTH = 1000


def plan_fetches(
    feeds: DataFrame, window: DateWindow, resource_types: Sequence[str]
) -> DataFrame:
    """Plan one search per feed, resource type and day, with half-open last-updated bounds."""
    return plan_fetches_for_days(
        expand_feeds_by_type(feeds, resource_types), window_dates(window)
    )


def expand_feeds_by_type(feeds: DataFrame, resource_types: Sequence[str]) -> DataFrame:
    """Return one row per feed and ``resource_type``, with the type's index in the fetch order."""
    type_array = lit(list(resource_types)).cast("array<string>")
    return feeds.select(
        "*", posexplode(type_array).alias("type_index", "resource_type")
    )


def plan_fetches_for_days(sources: DataFrame, days: Column) -> DataFrame:
    """Plan one search per row of ``expand_feeds_by_type`` and each of its ``days``."""
    planned = sources.select(
        "*", size(days).alias("days"), posexplode(days).alias("day_index", "batch_date")
    )
    return planned.select(
        *FOLDER_KEY,
        (col("type_index") * col("days") + col("day_index") + 1).alias("step"),
        concat_ws("/", "base_url", "resource_type").alias("search_url"),
        concat(lit("ge"), "batch_date").alias("lower_bound"),
        concat(lit("lt"), date_add("batch_date", 1)).alias("upper_bound"),
        lit(PAGE_SIZE).alias("page_size"),
        page_folder().alias("folder"),
    )


def match_responses_to_plan(
    plan: DataFrame, responses: DataFrame, run_at: datetime
) -> DataFrame:
    """Return responses to planned searches, adding a failed call for each search without one."""
    missing_responses = plan.join(
        responses.select(*FOLDER_KEY).distinct(), FOLDER_KEY, "left_anti"
    ).select(
        *FOLDER_KEY,
        lit(run_at).alias("run_at"),
        lit(1).alias("page_number"),
        format_iso_timestamp(lit(run_at)).alias("extraction_timestamp"),
        lit("the server gave no answer").alias("error_message"),
    )
    matched_responses = lookup(
        responses, plan.select(*FOLDER_KEY), FOLDER_KEY, "left_semi"
    )
    return matched_responses.unionByName(missing_responses, allowMissingColumns=True)


def summarize_fetch_outcomes(
    plan: DataFrame, responses: DataFrame, pages: DataFrame, added_versions: DataFrame
) -> DataFrame:
    """Return each planned search's outcome (``landed``, ``failed`` or ``unanswered``), with
    counts of the pages, entries and ``added_versions`` in its folder."""
    fetches = responses.groupBy(*FETCH_KEY).agg(
        bool_or(_is_failed_call()).alias("failed")
    )
    outcome = when(bool_and("failed"), "failed").otherwise("landed").alias("outcome")
    entries = explode_page_entries(pages).select(
        *FOLDER_KEY, "entry_index", "resource_id", "record_hash"
    )
    flagged_entries = lookup(
        entries,
        added_versions.select(*VERSION_KEY, col("record_hash").alias("added")),
        VERSION_KEY,
    )
    folder_counts = flagged_entries.groupBy(*FOLDER_KEY).agg(
        count_if(zeroifnull("entry_index") == 0).alias("page_count"),
        count("entry_index").alias("entry_count"),
        count_distinct("added").alias("added_count"),
    )
    outcomes = plan.select(*FOLDER_KEY).join(
        fetches.groupBy(*FOLDER_KEY).agg(outcome), FOLDER_KEY, "left"
    )
    return (
        outcomes.join(folder_counts, FOLDER_KEY, "left")
        .fillna({"outcome": "unanswered"})
        .fillna(0)
    )


def _is_failed_call() -> Column:
    return isnull("body") | isnotnull("error_message")


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Return one row per failed fetch, with the timestamp and error of its first failed call."""
    failed_calls = responses.where(_is_failed_call()).select(
        *FETCH_KEY,
        "page_number",
        "extraction_timestamp",
        substring("error_message", 1, MAX_ERROR_LENGTH).alias("error_message"),
    )
    return first_per_key(failed_calls, FETCH_KEY, ["page_number"]).drop("page_number")


def select_pages_to_land(responses: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the body for each page key from the latest run whose fetch is not in ``failures``.

    Fetches are all-or-nothing: successful pages are unusable if any other page failed.
    """
    successful = lookup(responses, failures, FETCH_KEY, "left_anti")
    return first_per_key(successful, PAGE_KEY, [desc("run_at")]).select(
        *PAGE_KEY, "body"
    )


def build_audit_rows(
    responses: DataFrame, failures: DataFrame, saved_at: Column
) -> DataFrame:
    """Build audit log rows: one per page of a successful fetch and one per failed fetch."""
    pages = with_page_metadata(responses.where(~_is_failed_call())).select(
        *FETCH_KEY,
        "page_number",
        "api_url_or_params",
        "extraction_timestamp",
        coalesce("entry_count", lit(0)).alias("record_count"),
    )
    success_rows = lookup(
        pages.distinct(), failures, FETCH_KEY, "left_anti"
    ).withColumns(
        {"status": lit(SUCCESS), "save_timestamp": format_iso_timestamp(saved_at)}
    )
    failure_rows = failures.withColumns(
        {
            "status": lit(FAILED),
            "page_number": lit(FAILED_PAGE_NUMBER),
            "record_count": lit(0),
        }
    )
    return success_rows.unionByName(failure_rows, allowMissingColumns=True).select(
        *(col(name).cast(data_type) for name, data_type in AUDIT_LOG_SCHEMA.items())
    )


def check_pagination(responses: DataFrame) -> DataFrame:
    """Check, per fetch, that each call followed the previous page's next link.

    Calls are matched to their expected links by aggregating on page number, which avoids
    shuffling all pages of a long fetch to a single task.
    """
    is_failed = _is_failed_call()
    null_link = lit(None).cast("string")
    next_link = when(~is_failed & (col("next_url") != ""), col("next_url"))
    page = col("page_number").cast("bigint")
    call = struct(col("api_url_or_params").alias("url"), is_failed.alias("failed"))
    call_and_link = array(
        struct(page.alias("page"), call.alias("call"), null_link.alias("link")),
        struct(
            (page + 1).alias("page"), lit(None).alias("call"), next_link.alias("link")
        ),
    )
    pages = (
        with_page_metadata(responses)
        .select(*FETCH_KEY, inline(call_and_link))
        .groupBy(*FETCH_KEY, "page")
        .agg(F.max("call").alias("call"), F.max("link").alias("link"))
    )
    link_followed = coalesce(col("call.url") == col("link"), lit(False))
    violations = {
        "failed_calls": col("call.failed"),
        "stray_calls": isnotnull("call") & (col("page") != 1) & ~link_followed,
        "unfollowed_links": isnotnull("link") & ~link_followed,
    }
    fetches = pages.groupBy(*FETCH_KEY).agg(
        count("call").alias("call_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return fetches.withColumn("complete", greatest(*violations) == 0)
