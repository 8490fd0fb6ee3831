"""Tests for physical plan structure, which determines how jobs perform at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when, xxhash64

from carestrata.config import STANDARD_FIELDS
from carestrata.operators import care, gold, history, pages, scd2, silver, versions
from carestrata.operators.keyed import lookup
from carestrata.plans import bronze
from carestrata.plans import gold as gold_jobs
from carestrata.plans import silver as silver_jobs
from carestrata.queries import runs
from carestrata.sources.extracts import load, load_records
from carestrata.streaming import jobs
from tests.helpers import at, executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Provide a job runner that returns each Parquet write's plan. Broadcasts default to off."""

    def capture_plans(
        job, broadcast_conf: dict[str, str] = NO_BROADCAST_CONF
    ) -> list[str]:
        plans, write_parquet = [], DataFrameWriter.parquet

        def explain_and_write(writer, path: str, **options) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write_parquet(writer, path, **options)

        with settings(
            spark, FULL_PLAN_TEXT_CONF | broadcast_conf
        ), monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            job()
        return plans

    return capture_plans


def find_table_scans(table, plans: list[str]) -> list[str]:
    return [
        line for plan in plans for line in plan.splitlines() if f"{table.path}/" in line
    ]


def test_stored_json_is_not_shuffled_after_two_merges(
    spark, catalog, odd_dir, written_plans
):
    table = catalog.history("Patient")
    table.overwrite(
        versions.filter_by_type(load(spark, odd_dir, "resource_history"), "Patient")
    )
    staged = versions.filter_by_type(
        load(spark, odd_dir, "staged_resources"), "Patient"
    )

    def merge_page(page_number: int) -> None:
        incoming = versions.get_delivered_versions(
            staged.where(f"source_file = 'page_00{page_number}.json'")
        )
        assert bronze.merge(
            table, incoming, at(f"2026-04-0{page_number + 1}")
        ).closed_rows

    merge_page(0)
    merge_page(1)
    scans = find_table_scans(table, written_plans(lambda: merge_page(2)))
    assert scans and not any("resource_json" in scan for scan in scans)

    (plan,) = written_plans(lambda: silver_jobs.sync_with_history(catalog, "Patient"))
    post_shuffle, pre_shuffle = plan.split("Exchange ")
    shuffled_columns = re.search(r"Project \[(.*)", pre_shuffle)[1]
    assert "resource_json" not in post_shuffle + shuffled_columns and "Join" not in plan
    for scan in find_table_scans(table, [plan]):
        assert re.search(r"PartitionFilters: \[[^\]]*is_current", scan)


def test_summary_refresh_scans_two_columns_of_each_record_table_once(
    spark, catalog, odd_dir, written_plans
):
    silver_jobs.rebuild(
        catalog, STANDARD_FIELDS, load(spark, odd_dir, "resource_history")
    )
    gold_jobs.rebuild(catalog, ["patient_summary"])
    silver_paths = {
        resource_type: catalog.silver(resource_type).compact()
        for resource_type in STANDARD_FIELDS
    }
    incoming = versions.get_delivered_versions(load(spark, odd_dir, "staged_resources"))
    plans = written_plans(lambda: gold_jobs.refresh_summary(catalog, incoming))
    lines = "".join(plans).splitlines()
    for resource_type, path in silver_paths.items():
        read_schemas = [
            line.partition("ReadSchema: ")[2] for line in lines if path in line
        ]
        assert read_schemas == ["struct<resource_id:string,patient_ref:string>"] * (
            resource_type != "Patient"
        )


def test_incremental_run_result_scans_each_silver_write_once(spark, odd_dir):
    result = runs.daily_run_incremental(spark, odd_dir)
    with settings(spark, FULL_PLAN_TEXT_CONF | NO_BROADCAST_CONF):
        plan = executed_plan(result)
    writes = re.findall(r"silver/\w+/_write=\d+", plan)
    assert len(writes) == len(set(writes)) > len(STANDARD_FIELDS)
    assert count_shuffles(plan) <= len(writes)


def test_each_table_scans_only_its_subset_of_page_batch(
    spark, catalog, odd_dir, written_plans
):
    job = jobs.PagesToGold(catalog)
    landed = load(spark, odd_dir, "landed_pages")
    encounters = catalog.silver("Encounter")

    def apply_batch(batch_id: int, broadcast_limit: str) -> list[str]:
        batch = landed.where(f"pmod(page_number, 3) = {batch_id}")
        plans = written_plans(
            lambda: job.apply(batch, batch_id),
            dict.fromkeys(NO_BROADCAST_CONF, broadcast_limit),
        )
        return [plan for plan in plans if "resource_json" in plan]

    def find_plan_scanning(table, plans: list[str]) -> str:
        (plan,) = (plan for plan in plans if find_table_scans(table, [plan]))
        return plan

    apply_batch(0, "10m")
    broadcast_plans = apply_batch(1, "10m")
    shuffle_plans = apply_batch(2, "1")
    for table in (encounters, job.table):
        assert re.search(
            "BroadcastHashJoin .* LeftSemi", find_plan_scanning(table, broadcast_plans)
        )
        plan = find_plan_scanning(table, shuffle_plans)
        assert (
            len(find_table_scans(table, [plan])),
            plan.count("FileScan"),
            count_shuffles(plan),
        ) == (2, 3, 2)
    plan = find_plan_scanning(encounters, shuffle_plans)
    assert re.search(r"PartitionFilters: \[[^\]]*= Encounter", plan)
    assert plan.index("parseJson") < plan.index("SortMergeJoin")


def test_patient_summary_scans_one_column_of_each_record_table(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(gold.patient_summary(**load_records(spark, sample_dir)))
    assert plan.count("ReadSchema: struct<patient_ref:string>") == 3
    assert "partial_count" in plan and count_shuffles(plan) == 2


def test_silver_pushes_filters_and_group_limit_below_single_shuffle(
    spark, catalog, sample_dir
):
    table = catalog.history("Patient")
    table.overwrite(load(spark, sample_dir, "resource_history"))
    patients = silver.build_silver_rows(
        table.read(), "Patient", STANDARD_FIELDS["Patient"]
    )
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = executed_plan(patients)
    assert re.search(r"PartitionFilters: \[[^\]]*is_current", plan)
    assert "EqualTo(resource_type,Patient)" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert count_shuffles(plan) == plan.count("parseJson") == 1


def test_flattening_parses_each_page_once_without_a_shuffle(spark, sample_dir):
    for operator in (pages.flatten, pages.stage_entries, pages.validate_entries):
        plan = executed_plan(operator(load(spark, sample_dir, "landed_pages")))
        assert (plan.count("parseJson"), count_shuffles(plan)) == (1, 0)


def test_validation_serializes_each_entry_to_json_once(spark, sample_dir):
    plan = executed_plan(
        pages.validate_entries(load(spark, sample_dir, "landed_pages"))
    )
    assert plan.count("StructsToJson") == 1


def test_dry_run_does_not_read_stored_json(spark, sample_dir):
    incoming = versions.get_delivered_versions(
        load(spark, sample_dir, "staged_resources")
    )
    stored = load(spark, sample_dir, "resource_history")
    with settings(spark, FULL_PLAN_TEXT_CONF | NO_BROADCAST_CONF):
        plan = executed_plan(scd2.build_change_set(stored, incoming))
    (scan,) = (line for line in plan.splitlines() if "resource_history" in line)
    assert "resource_json" not in scan and count_shuffles(plan) == 2


def test_chained_windows_share_one_shuffle_and_one_sort(spark, sample_dir):
    stored = load(spark, sample_dir, "resource_history")
    timeline = care.patient_timeline(**load_records(spark, sample_dir))
    for result in (
        scd2.repair(stored),
        history.collapse_content_versions(stored),
        timeline,
    ):
        plan = executed_plan(result)
        assert count_shuffles(plan) == plan.count(" Sort [") == 1
        assert plan.count("parseJson") <= 1


def test_lookup_against_aggregate_uses_skew_join(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    records = spark.range(150_000).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        plan = executed_plan(lookup(records, records.groupBy("key").count(), ["key"]))
    assert "skew=true" in plan
