"""End-to-end pipeline runs, from API responses or landed pages through the medallion layers."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, lit, octet_length

from carestrata.config import (
    RESOURCE_TYPES,
    STANDARD_FIELDS,
    DateWindow,
    parse_resource_types,
    utc_midnight,
)
from carestrata.functions.text import sha256
from carestrata.operators.audit import plan_catch_up
from carestrata.operators.ingestion import (
    summarize_fetch_outcomes,
    failed_fetches,
    select_pages_to_land,
)
from carestrata.operators.silver import with_upsert_action
from carestrata.plans import bronze, daily, raw, silver
from carestrata.plans.migration import STATE_EXTRACTS
from carestrata.queries import LANDED_DAYS, LOAD_TIME, TODAY, create_temp_catalog
from carestrata.schemas import PAGE_KEY, AUDIT_LOG_SCHEMA, HISTORY_SCHEMA, VERSION_KEY
from carestrata.session import map_concurrently
from carestrata.sources.catalog import LAYERS, Catalog
from carestrata.sources.extracts import load, load_pages
from carestrata.sources.landing import page_file_name


def _union_histories(catalog: Catalog) -> DataFrame:
    tables = (catalog.table("bronze", name) for name in catalog.table_names("bronze"))
    return reduce(
        DataFrame.union, (table.read().select(*HISTORY_SCHEMA) for table in tables)
    )


def raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses as page files and return the appended audit log rows."""
    catalog = create_temp_catalog(spark, data_dir, "audit_log")
    raw.ingest(catalog, load(spark, data_dir, "api_responses"), keep_going=True)
    return catalog.audit_log.last_written().select(*AUDIT_LOG_SCHEMA)


def raw_landing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun landing over existing files and label each ``added``, ``replaced`` or ``kept``."""
    landing = create_temp_catalog(spark, data_dir, "landed_pages").landing
    responses_df = load(spark, data_dir, "api_responses")
    pages_df = select_pages_to_land(responses_df, failed_fetches(responses_df))
    landing.write(pages_df)

    existing_df = load(spark, data_dir, "landed_pages").selectExpr(
        *PAGE_KEY, "'replaced' AS outcome"
    )
    written_df = (
        pages_df.select(*PAGE_KEY)
        .join(existing_df, PAGE_KEY, "left")
        .fillna({"outcome": "added"})
    )
    stored_df = landing.read().select(
        *PAGE_KEY,
        page_file_name().alias("file_name"),
        sha256("body").alias("body_hash"),
        octet_length("body").cast("bigint").alias("body_bytes"),
    )
    return stored_df.join(written_df, PAGE_KEY, "left").fillna({"outcome": "kept"})


def bronze_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze history tables from all landed page files and return their rows."""
    catalog = create_temp_catalog(spark, data_dir, "landed_pages", "audit_log")
    bronze.load_pages(catalog, catalog.landing.read(), LOAD_TIME)
    return _union_histories(catalog)


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, window: DateWindow = LANDED_DAYS
) -> DataFrame:
    """Merge the pages in a date window into bronze and return the history without JSON payloads."""
    catalog = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS)
    bronze.load_pages(catalog, catalog.landing.read(window), LOAD_TIME)
    history_df = _union_histories(catalog).where(isnotnull("resource_id"))
    return history_df.select(
        *VERSION_KEY, "fhir_last_updated", "valid_from", "valid_to", "is_current"
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over its default date window and return the patient summary."""
    catalog = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS)
    responses_df = load(spark, data_dir, "api_responses")
    daily.run_daily(
        catalog, responses_df, keep_going=True, today=TODAY, load_time=LOAD_TIME
    )
    return catalog.gold("patient_summary").read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the bronze load, restart the job and return row counts per table.

    The first attempt lands all responses but merges only patients and encounters. The restart uses
    only the state persisted in the catalog's root directory.
    """
    catalog = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS)
    responses_df = load(spark, data_dir, "api_responses")
    window = DateWindow.parse(today=TODAY)
    merged_types = RESOURCE_TYPES[:2]
    daily.land_responses(catalog, responses_df, window, RESOURCE_TYPES, keep_going=True)
    bronze.load_pages(
        catalog, catalog.landing.read(window, merged_types), LOAD_TIME, merged_types
    )

    catalog = Catalog(spark, catalog.root.path)
    daily.run_daily(
        catalog, responses_df, keep_going=True, today=TODAY, load_time=LOAD_TIME
    )
    return daily.get_row_counts(catalog)


def daily_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then the next day's job with incremental silver and gold updates.

    Return all silver rows, labeled ``inserted``, ``updated`` or ``kept`` by the second run.
    """
    catalog, one_day = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS), timedelta(
        days=1
    )
    daily.process_landed_pages(
        catalog, DateWindow.parse(today=TODAY - one_day), load_time=LOAD_TIME - one_day
    )
    checkpoints = {
        res_type: catalog.silver(res_type).manifest().changes
        for res_type in RESOURCE_TYPES
    }

    catalog, responses_df = Catalog(spark, catalog.root.path), load(
        spark, data_dir, "api_responses"
    )
    daily.run_daily(
        catalog,
        responses_df,
        keep_going=True,
        incremental=True,
        today=TODAY,
        load_time=LOAD_TIME,
    )

    def get_upsert_actions(res_type: str) -> DataFrame:
        previous_df, upserted_df = catalog.silver(res_type).change_since(
            checkpoints[res_type]
        )
        actions_df = with_upsert_action(
            upserted_df, previous_df, ["record_hash", "valid_from"], untouched=True
        )
        return actions_df.withColumn("resource_type", lit(res_type))

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    silver_df = reduce(union_by_name, map(get_upsert_actions, RESOURCE_TYPES))
    return silver_df.select(
        *VERSION_KEY,
        "fhir_last_updated",
        "valid_from",
        "family_name",
        "patient_ref",
        "action",
    )


def outage_catch_up(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 20)
) -> DataFrame:
    """Backfill from each feed's last successful batch date and return daily outcomes and counts."""
    catalog = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS)
    load_time = utc_midnight(*today.timetuple()[:3])
    feeds_df = load(spark, data_dir, "feeds")
    responses_df = load(spark, data_dir, "api_responses")
    checkpoints = {
        res_type: catalog.history(res_type).manifest().changes
        for res_type in RESOURCE_TYPES
    }
    plan_df = plan_catch_up(feeds_df, catalog.audit_log.read(), today, RESOURCE_TYPES)
    daily.run_planned(catalog, plan_df, responses_df, load_time, keep_going=True)

    upserted_dfs = (
        catalog.history(res_type).change_since(checkpoints[res_type]).upserted
        for res_type in RESOURCE_TYPES
    )
    pages_df = catalog.landing.read_folders(plan_df)
    return summarize_fetch_outcomes(
        plan_df, responses_df, pages_df, reduce(DataFrame.unionByName, upserted_dfs)
    )


def layer_by_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers as separate tasks and count the rows in every published view after each task.

    Gold also runs once before silver to show that each task reads only persisted data.
    """
    catalog = create_temp_catalog(spark, data_dir, *STATE_EXTRACTS)
    window = DateWindow.parse(today=TODAY)
    responses_df = load(spark, data_dir, "api_responses")
    db_prefix = f"trial{uuid4().hex}"
    daily.build_silver(catalog)
    daily.build_gold(catalog)
    tasks = {
        "raw": lambda task_catalog: daily.land_responses(
            task_catalog, responses_df, window, RESOURCE_TYPES, keep_going=True
        ),
        "bronze": lambda task_catalog: daily.load_bronze(
            task_catalog, window, RESOURCE_TYPES, LOAD_TIME
        ),
        "silver": daily.build_silver,
        "gold": daily.build_gold,
    }

    def count_view_rows(view: str) -> tuple:
        table_name = view.removeprefix(f"{db_prefix}_")
        current_count = (
            count_if("is_current") if table_name.startswith("bronze.") else lit(None)
        )
        return table_name, *spark.table(view).agg(count("*"), current_count).first()

    row_counts = []
    try:
        views = daily.publish_views(catalog, db_prefix)
        for task_number, layer in enumerate(
            ["raw", "bronze", "gold", "silver", "gold"], 1
        ):
            tasks[layer](Catalog(spark, catalog.root.path))
            daily.publish_views(catalog, db_prefix, [layer])
            row_counts += [
                (task_number, *row)
                for row in map_concurrently(spark, views, count_view_rows).values()
            ]
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {db_prefix}_{layer} CASCADE")
    return spark.createDataFrame(
        row_counts, "task int, table_name string, row_count bigint, current_rows bigint"
    )


def selected_resources_run(
    spark: SparkSession,
    data_dir: str,
    resources: str = " Condition, Foo,patient,",
    window: DateWindow = LANDED_DAYS,
) -> DataFrame:
    """Process only the requested types, leaving the rest unchanged; return conditions by patient."""
    selected_types = parse_resource_types(resources)
    catalog = create_temp_catalog(spark, data_dir, "resource_history")
    silver.rebuild(
        catalog,
        {k: fields for k, fields in STANDARD_FIELDS.items() if k not in selected_types},
    )
    daily.process_landed_pages(
        catalog, window, selected_types, LOAD_TIME, load_pages(spark, data_dir)
    )
    return catalog.gold("condition_by_patient").read()


def replay_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from landed pages only and return the encounter detail."""
    catalog = Catalog.temporary(spark)
    daily.process_landed_pages(
        catalog, load_time=LOAD_TIME, pages=load_pages(spark, data_dir)
    )
    return catalog.gold("encounter_detail").read()
