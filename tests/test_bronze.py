"""Tests for merging, backfilling and repairing bronze history tables using synthetic patients."""

from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from carestrata.operators.drift import schema_drift
from carestrata.operators.history import (
    collapse_content_versions,
    find_integrity_violations,
)
from carestrata.operators.pages import flatten
from carestrata.operators.silver import build_silver_rows
from carestrata.operators.versions import get_delivered_versions
from carestrata.plans import bronze
from carestrata.plans.bronze import MergeReport
from carestrata.schemas import HISTORY_SCHEMA, HISTORY_ROW_KEY
from carestrata.sources.extracts import load
from tests.helpers import (
    at,
    bundle,
    page,
    resource,
    rows,
    staged,
    stop_before_publishing,
    make_input_table,
)

FIRST, SECOND, THIRD = (at(f"2026-03-{day}") for day in (15, 16, 17))


def delivered(spark, *versions: tuple):
    """Build delivered Patient versions from (id, last_updated[, run_at]) tuples."""
    records = (
        staged(resource("Patient", key, last_updated), *run)
        for key, last_updated, *run in versions
    )
    return get_delivered_versions(make_input_table(spark, "staged_resources", *records))


def read_validity_intervals(table) -> list[tuple]:
    columns = "resource_id", "valid_from", "valid_to", "is_current", "fhir_last_updated"
    return rows(table.read(), *columns)


def test_record_hash_ignores_json_formatting_and_other_entries(spark):
    bodies = [
        '{"entry": [{"resource": {"id": "é", "value": 5}}]}',
        '{"entry": [{"resource":{"value":5.00,\n"id":"\\u00e9"}}, {"resource": {"value": 5.5}}]}',
    ]
    pages = make_input_table(
        spark, "landed_pages", *(page("Patient", b, n) for n, b in enumerate(bodies))
    )
    first_row, second_row = rows(
        flatten(pages).where("entry_index = 0"), "resource_json", "record_hash"
    )
    assert first_row == second_row and first_row[0] == '{"id":"é","value":5}'


def test_flatten_preserves_raw_ids_and_rejects_pages_with_trailing_text(spark):
    bodies = [
        '{"entry": [{"resource": {"id": 1.50}}, {"resource": {"id": "a"}}, 7]}',
        '{"entry": [{"resource": {"id": "forged"}}]},"end of document"] junk',
    ]
    pages = make_input_table(
        spark, "landed_pages", *(page("Patient", b, n) for n, b in enumerate(bodies))
    )
    actual = rows(flatten(pages), "entry_index", "resource_id", "resource_json")
    assert actual == [
        (0, "1.50", '{"id":1.5}'),
        (1, "a", '{"id":"a"}'),
        (2, None, None),
    ]


def test_page_with_large_attachment_loads_without_data_loss(spark, catalog):
    large_patient = resource(
        "Patient", "huge", gender="other", photo=[{"data": "A" * 25_000_000}]
    )
    landed_page = page(
        "Patient", bundle(large_patient, resource("Patient", "small", gender="male"))
    )
    bronze.load_pages(
        catalog,
        make_input_table(spark, "landed_pages", landed_page),
        FIRST,
        ["Patient"],
    )
    history = catalog.history("Patient").read()
    patients = build_silver_rows(history, "Patient", {"gender": "$.gender"})
    assert rows(patients, "resource_id", "gender") == [
        ("huge", "other"),
        ("small", "male"),
    ]
    assert collapse_content_versions(history).count() == 2


def test_schema_drift_handles_deep_nesting_and_long_numbers(spark):
    depth = 50_000
    nested_json = f'{{"a": {"[" * depth}{"9" * 5_000}{"]" * depth}}}'
    nested_df = make_input_table(
        spark,
        "staged_resources",
        {"resource_type": "Patient", "resource_json": nested_json},
    )
    actual = rows(
        schema_drift(nested_df.limit(0), nested_df), "json_path", "value_type", "drift"
    )
    assert actual == [("$.a" + "[]" * depth, "number", "new")]


def test_reverting_to_earlier_content_creates_new_version(spark, catalog):
    history = catalog.history("Patient")
    loads = [(FIRST, "2024"), (SECOND, "2025"), (THIRD, "2024"), (THIRD, "2024")]
    reports = [
        bronze.merge(history, delivered(spark, ("a", year)), load_time)
        for load_time, year in loads
    ]
    changed_report = MergeReport(changed=1, closed_rows=1)
    assert reports == [
        MergeReport(new=1),
        changed_report,
        changed_report,
        MergeReport(unchanged=1),
    ]
    assert read_validity_intervals(history) == [
        ("a", FIRST, SECOND, False, "2024"),
        ("a", SECOND, THIRD, False, "2025"),
        ("a", THIRD, None, True, "2024"),
    ]


def test_merge_closes_and_inserts_versions_atomically(spark, catalog):
    history = catalog.history("Patient")
    bronze.merge(history, delivered(spark, *((key, "2025") for key in "abcd")), FIRST)
    before = read_validity_intervals(history)
    batch = delivered(spark, ("a", "2026"), ("b", "2025"), ("c", "2024"), ("e", None))
    with stop_before_publishing(history):
        bronze.merge(history, batch, SECOND, skip_late=True)
    assert read_validity_intervals(history) == before

    report = bronze.merge(history, batch, SECOND, skip_late=True)
    assert report == MergeReport(new=1, changed=1, unchanged=1, late=1, closed_rows=1)
    assert history.manifest().version == 2
    assert rows(find_integrity_violations(history.read())) == []


def test_backfill_matches_incremental_merges(spark, catalog, tiny_slices):
    rng = Random(0)
    runs = [f"2026-03-{day}" for day in range(10, 15)]
    update_times = ["2024", "2025", "2025-01", "bad", None]
    versions = [
        (rng.choice("aaabcdefgh"), rng.choice(update_times), run) for run in runs * 12
    ]
    incremental = catalog.history("Patient")
    backfilled = catalog.history("Resource")
    for run in runs:
        batch = delivered(
            spark, *(version for version in versions if version[2] == run)
        )
        for table in [incremental, backfilled] if run == runs[0] else [incremental]:
            bronze.merge(table, batch, at(run))

    with stop_before_publishing(backfilled):
        bronze.backfill(backfilled, delivered(spark, *versions))
    assert bronze.backfill(backfilled, delivered(spark, *versions)) > 0
    assert bronze.backfill(backfilled, delivered(spark, *versions)) == 0
    assert rows(backfilled.read()) == rows(incremental.read())
    for _, group in groupby(read_validity_intervals(backfilled), lambda row: row[0]):
        intervals = list(group)
        assert all(old[2] == new[1] and not old[3] for old, new in pairwise(intervals))
        assert intervals[-1][2:4] == (None, True)


def test_repair_is_lossless_and_idempotent(spark, catalog, odd_dir):
    corrupt_df = load(spark, odd_dir, "resource_history")
    history = catalog.history("Resource")
    history.overwrite(corrupt_df)
    with stop_before_publishing(history):
        bronze.repair(catalog, "Resource")
    assert rows(history.read()) == rows(corrupt_df)

    assert bronze.repair(catalog, "Resource") > 0
    repaired_df = history.read()
    assert bronze.repair(catalog, "Resource") == 0
    assert rows(history.read()) == rows(repaired_df)
    dropped_df = catalog.dropped_rows("Resource").read().drop("drop_reason")
    assert rows(repaired_df.unionByName(dropped_df), *HISTORY_ROW_KEY) == rows(
        corrupt_df, *HISTORY_ROW_KEY
    )
    violations_df = find_integrity_violations(repaired_df).drop(
        "resource_type", "resource_id", "regressions"
    )
    assert set(rows(violations_df)) <= {(1, 0, 0, 0, 0)}


def test_load_pages_reports_and_quarantines_rejected_entries(spark, catalog):
    entries = (
        resource("Patient", "a"),
        resource("Patient", "a"),
        resource("Patient", None),
    )
    pages = (
        page("Patient", bundle(*entries)),
        page("Patient", "", 2),
        page("Encounter", bundle()),
    )
    for patient_report in (MergeReport(new=1), MergeReport(unchanged=1)):
        pages_df = make_input_table(spark, "landed_pages", *pages)
        report = bronze.load_pages(catalog, pages_df, FIRST, ["Patient", "Encounter"])
        expected_merges = {"Patient": patient_report, "Encounter": MergeReport()}
        assert report == bronze.LoadReport(
            expected_merges, unreadable_pages=1, entries_without_id=1
        )
    assert catalog.table_names("bronze") == ["encounter", "patient"]
    rejected_rows = rows(catalog.rejected_entries.read(), "entry_index", "reason")
    assert rejected_rows == [(None, "unreadable_page"), (2, "no_id")]


def test_import_creates_one_table_per_resource_type(
    spark, catalog, odd_dir, monkeypatch
):
    source_df = load(spark, odd_dir, "resource_history").select(*HISTORY_SCHEMA)
    counts = bronze.import_histories(catalog, source_df)
    assert sorted(counts.items()) == rows(source_df.groupBy("resource_type").count())
    for resource_type in ("Patient", "patient"):
        expected_df = source_df.where(col("resource_type") == resource_type)
        assert rows(catalog.history(resource_type).read()) == rows(expected_df)
    monkeypatch.setattr(bronze, "MAX_RESOURCE_TYPES", 1)
    with pytest.raises(ValueError, match="resource types"):
        bronze.import_histories(catalog, source_df)
