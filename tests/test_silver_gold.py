"""Tests for the tables persisted by the silver and gold jobs, beyond their returned rows."""

import pytest

from carestrata.config import STANDARD_FIELDS
from carestrata.operators import silver as silver_operators
from carestrata.operators.versions import get_delivered_versions, filter_by_type
from carestrata.plans import bronze, daily, gold, silver
from carestrata.schemas import LINEAGE_COLUMNS
from carestrata.sources.extracts import load
from tests.helpers import (
    at,
    make_dataframe,
    sort_nulls_first,
    rows,
    stop_before_publishing,
    make_input_table,
)


def test_changed_field_map_overwrites_schema(spark, catalog, odd_dir):
    history = load(spark, odd_dir, "resource_history")
    for fields in (
        {"status": "$.status"},
        {"starts": "$.period.start", "ends": "$.period.end"},
    ):
        counts = silver.rebuild(catalog, {"CarePlan": fields}, history)
        stored = catalog.table("silver", "care_plan").read()
        assert stored.columns == ["resource_id", *fields, *LINEAGE_COLUMNS]
        assert counts["CarePlan"] == stored.count() > 0


def test_oversized_field_map_is_rejected(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(silver_operators, "MAX_MAPPED_FIELDS", 5)
    with pytest.raises(ValueError, match="field map"):
        silver_operators.read_field_map(load(spark, odd_dir, "field_map"))


def test_sync_with_history_matches_full_rebuild(spark, catalog, odd_dir):
    history = catalog.history("Encounter")
    table = catalog.silver("Encounter")
    history.overwrite(
        filter_by_type(load(spark, odd_dir, "resource_history"), "Encounter")
    )
    incoming = filter_by_type(
        get_delivered_versions(load(spark, odd_dir, "staged_resources")), "Encounter"
    )

    def merge_page(page_number: int) -> int:
        versions = incoming.where(f"source_file = 'page_00{page_number}.json'")
        return bronze.merge(
            history, versions, at(f"2026-04-0{page_number + 1}")
        ).added_rows

    def sync_and_verify() -> int:
        rows_written = silver.sync_with_history(catalog, "Encounter")
        fields = STANDARD_FIELDS["Encounter"]
        rebuilt = silver_operators.build_silver_rows(
            history.read(), "Encounter", fields
        )
        assert rows(table.read()) == rows(rebuilt)
        return rows_written

    assert sync_and_verify() == table.read().count()
    assert 0 < merge_page(0) == sync_and_verify() < table.read().count()
    assert sync_and_verify() == 0
    assert merge_page(1) and merge_page(2)
    assert sync_and_verify() == table.read().count()


def test_silver_upsert_is_idempotent(spark, catalog, odd_dir):
    incoming = get_delivered_versions(load(spark, odd_dir, "staged_resources"))
    assert silver.upsert_deliveries(catalog, incoming, "Observation") > 0
    assert silver.upsert_deliveries(catalog, incoming, "Observation") == 0


def test_upsert_action_handles_nulls_duplicate_ids_and_empty_inputs(spark):
    schema = "resource_id string, record_hash string, status string"
    unmatched = [("d", "1", "old"), ("d", "2", "old"), (None, "1", "old")]
    matched = [("a", "1", "old"), ("b", None, "old")]
    expected = [
        ("a", "1", "new", "kept"),
        ("a", "2", None, "updated"),
        ("b", None, "new", "kept"),
        ("c", None, None, "inserted"),
        (None, "1", "new", "inserted"),
    ]
    target_df = make_dataframe(spark, schema, *unmatched, *matched)
    source_df = make_dataframe(spark, schema, *(row[:3] for row in expected))
    assert rows(
        silver_operators.with_upsert_action(source_df, target_df)
    ) == sort_nulls_first(expected)

    def get_merged_rows(source, target) -> list[tuple]:
        return rows(silver_operators.with_upsert_action(source, target, untouched=True))

    assert get_merged_rows(source_df, target_df) == sort_nulls_first(
        expected + [(*row, "kept") for row in unmatched]
    )
    assert get_merged_rows(source_df.limit(0), target_df) == [
        (*row, "kept") for row in rows(target_df)
    ]
    assert get_merged_rows(source_df, target_df.limit(0)) == [
        (*row, "inserted") for row in rows(source_df)
    ]


def test_quarantined_observations_preserve_raw_values(spark, catalog):
    valid = {"resource_id": "1", "patient_ref": "Patient/1", "code_text": "Pulse"}
    invalid = valid | {
        "resource_id": "2",
        "value_quantity": "<0.5",
        "effective_datetime": "soon",
    }
    observations = make_input_table(
        spark, "observations", valid | {"value_quantity": "60"}, invalid
    )
    typed, quarantine = silver.split_observations(catalog, observations)
    assert rows(typed.read(), "observation_id", "value_quantity") == [("1", 60.0)]
    quarantined = rows(quarantine.read(), "value_text", "effective_text", "problems")
    assert quarantined == [("<0.5", "soon", "bad_value,bad_time")]


def test_incremental_silver_and_gold_match_full_rebuild(spark, catalog, odd_dir):
    bronze.import_histories(catalog, load(spark, odd_dir, "resource_history"))
    pages = load(spark, odd_dir, "landed_pages")

    def process_batch(batch_id: int) -> daily.RunReport:
        batch = pages.where(f"page_number % 2 = {batch_id}")
        return daily.process_landed_pages(catalog, None, pages=batch, incremental=True)

    process_batch(0)
    assert all(process_batch(1).gold.values())
    rerun = process_batch(1)
    assert not any(rerun.silver.values()) and not any(rerun.gold.values())

    tables = [
        *map(catalog.silver, STANDARD_FIELDS),
        *map(catalog.gold, gold.GOLD_TABLES),
    ]
    assert [len(table.manifest().writes) for table in tables] == [2] * 7
    incremental_rows = [rows(table.read()) for table in tables]
    daily.build_silver(catalog)
    daily.build_gold(catalog)
    assert incremental_rows == [rows(table.read()) for table in tables]


def test_summary_refresh_matches_full_rebuild_after_crash(spark, catalog, odd_dir):
    silver.rebuild(catalog, STANDARD_FIELDS, load(spark, odd_dir, "resource_history"))
    gold.rebuild(catalog, ["patient_summary"])
    summary = catalog.gold("patient_summary")
    before = rows(summary.read())
    incoming = get_delivered_versions(load(spark, odd_dir, "staged_resources"))
    with stop_before_publishing(catalog.silver("Encounter")):
        gold.refresh_summary(catalog, incoming)
    gold.refresh_summary(catalog, incoming)
    refreshed = rows(summary.read())

    assert gold.rebuild(catalog, ["patient_summary"]) == {
        "patient_summary": len(refreshed)
    }
    assert before != refreshed == rows(summary.read())
