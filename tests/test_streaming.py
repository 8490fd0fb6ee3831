"""Tests for crash recovery, duplicates and late data in streaming jobs, on synthetic records."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carestrata.operators.silver import build_silver_rows
from carestrata.sources import tables
from carestrata.streaming import jobs
from carestrata.streaming.inputs import (
    read_page_stream,
    read_parquet_stream,
    replay_as_stream,
)
from tests.helpers import (
    patient_reference,
    at,
    bundle,
    page,
    resource,
    rows,
    settings,
    staged,
    stop_before_publishing,
    make_input_table,
)
from tests.odd_tables import SCHEMAS


def make_staged_batch(spark, *resources: dict):
    return make_input_table(spark, "staged_resources", *map(staged, resources))


def test_version_log_deduplicates_across_new_and_overwritten_pages(spark, catalog):
    new = resource("Patient", "ana", "2026")
    old = resource("Patient", "ana", "2020")
    batches = [
        [page("Patient", bundle(new, new)), page("Patient", "{", 2)],
        [
            page("Patient", bundle(dict(reversed(new.items())), old)),
            page("Patient", "", 4),
        ],
    ]
    for pages, expected in zip(batches, ([("2026",)], [("2020",), ("2026",)])):
        for _ in range(2):
            catalog.landing.write(make_input_table(spark, "landed_pages", *pages))
        versions = jobs.VersionLog(catalog).catch_up(read_page_stream(catalog.landing))
        assert rows(versions, "fhir_last_updated") == expected
    assert rows(jobs.VersionLog(catalog).rejects.read(), "content") == [("",), ("{",)]
    assert not catalog.rejected_entries.exists()


def test_pages_to_gold_recovers_from_crash(spark, catalog):
    def make_page_batch(*resources: dict):
        pages = (
            page(item["resourceType"], bundle(item), n)
            for n, item in enumerate(resources)
        )
        return make_input_table(spark, "landed_pages", *pages)

    job = jobs.PagesToGold(catalog)
    encounter = resource("Encounter", "e", "2025", **patient_reference("ana"))
    job.apply(make_page_batch(encounter), 0)
    stale = resource("Encounter", "e", "2024", **patient_reference("ben"))
    second_batch = make_page_batch(resource("Patient", "ana", gender="female"), stale)
    with stop_before_publishing(catalog.gold("patient_summary")):
        job.apply(second_batch, 1)
    jobs.PagesToGold(catalog).apply(second_batch, 1)
    assert job.table.read().count() == 3
    assert rows(catalog.gold("encounter_detail").read(), "gender") == [("female",)]
    assert rows(catalog.gold("patient_summary").read(), "encounter_count") == [(1,)]


@pytest.mark.parametrize("broadcast_limit", ["1", "10m"])
def test_edge_case_pages_produce_same_tables_with_and_without_broadcast(
    spark, catalog, broadcast_limit
):
    def make_encounter(year: str | None, resource_id: str | None = "e") -> dict:
        return resource("Encounter", resource_id, year, status=year)

    # Synthetic cases: duplicates, missing IDs and timestamps, unexpected resource types,
    # and malformed or empty pages.
    batches = [
        [
            page(
                "Encounter",
                bundle(
                    make_encounter("2020"),
                    make_encounter("2020"),
                    make_encounter(None, "f"),
                ),
            ),
            page("Encounter", bundle(make_encounter("2020", None)), 2),
            page("encounter", bundle(make_encounter("2030"))),
            page("", bundle(make_encounter("2030"))),
        ],
        [],
        [
            page("Encounter", bundle(make_encounter("2026"))),
            page("Patient", "{"),
            page("Patient", None, 2),
        ],
        [
            page(
                "Encounter",
                bundle(
                    make_encounter("2023"),
                    make_encounter("2026"),
                    make_encounter("2021", "f"),
                ),
            )
        ],
        [
            page(
                "Encounter", bundle(make_encounter("2023"), make_encounter(None, "f"))
            ),
            page("Patient", bundle(), 3),
        ],
    ]
    job = jobs.PagesToGold(catalog)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch_id, pages in enumerate(batches):
            job.apply(make_input_table(spark, "landed_pages", *pages), batch_id)
    detail = catalog.gold("encounter_detail").read()
    assert rows(detail, "encounter_id", "status") == [("e", "2026"), ("f", "2021")]
    assert list(catalog.silver("Encounter").manifest().writes.values()) == [2, 1, 1]
    assert rows(job.table.read(), "resource_type") == [
        ("",),
        *[("Encounter",)] * 5,
        ("encounter",),
    ]
    assert rows(job.rejects.read(), "reason") == [
        ("no_id",),
        *[("unreadable_page",)] * 2,
    ]


def test_upsert_prunes_buckets_by_batch_keys(spark, catalog, monkeypatch):
    monkeypatch.setattr(tables, "BUCKETS", 16)
    job = jobs.SilverUpsert(catalog, "Patient")
    job.apply(
        make_staged_batch(spark, *(resource("Patient", str(n)) for n in range(500))), 0
    )
    folder = Path(job.table.compact().removeprefix("file:"))
    (bucket,) = (
        spark.read.parquet(str(folder))
        .where("resource_id = '7'")
        .select("_bucket")
        .first()
    )
    other_files = [
        path
        for path in folder.glob("*/*.parquet")
        if path.parent.name != f"_bucket={bucket}"
    ]
    assert len(other_files) == 15
    for path in other_files:
        path.write_text("deliberately corrupted, so that reading it fails")

    for batch_id, year in enumerate(["2020", "2027"], 1):
        job.apply(make_staged_batch(spark, resource("Patient", "7", year)), batch_id)
    assert list(job.table.manifest().writes.values()) == [500, 1]


def test_late_version_splits_validity_interval_once(spark, catalog):
    job = jobs.SourceTimeHistory(catalog)
    for batch_id, years in [
        (0, ["2020", "2026"]),
        *[(1, ["2023", "2026", "unknown"])] * 2,
    ]:
        job.apply(
            make_staged_batch(
                spark, *(resource("Patient", "ana", year) for year in years)
            ),
            batch_id,
        )
        assert job.table.read().where("is_current").count() == 1
    first, second, third = (at(f"{year}-01-01") for year in (2020, 2023, 2026))
    intervals = rows(job.table.read(), "valid_from", "valid_to")
    assert intervals == [(first, second), (second, third), (third, None)]
    assert job.table.manifest().changes == 2
    current = build_silver_rows(
        job.history(), "Patient", {"updated": "$.meta.lastUpdated"}
    )
    assert rows(current, "updated") == [("2026",)] and job.contents.read().count() == 3
    assert rows(job.set_aside.read(), "reason") == [("no_update_time",)]


def test_batch_cleans_up_temporary_checkpoints(spark, catalog, tiny_slices):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(checkpoint_dir))
    versions = (resource("Patient", "hot", str(year)) for year in range(2000, 2020))
    jobs.SourceTimeHistory(catalog).apply(make_staged_batch(spark, *versions), 0)
    assert set(os.listdir(checkpoint_dir)) == before


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(spark, catalog):
    job = jobs.SilverUpsert(catalog, "Patient")
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        job.apply(
            make_staged_batch(spark, *(resource("Patient", str(n)) for n in range(50))),
            0,
        )
    assert len(job.table.read().inputFiles()) == 1


def test_silver_upsert_replaces_entire_row_and_ignores_stale_versions(spark, catalog):
    job = jobs.SilverUpsert(catalog, "Encounter")
    old = resource(
        "Encounter", "e", "2025", status="planned", **patient_reference("ana")
    )
    new = resource("Encounter", "e", "2026", status="finished")
    for batch_id, version in enumerate([old, new, old, new]):
        job.apply(make_staged_batch(spark, version), batch_id)
    assert rows(job.table.read(), "status", "patient_ref") == [("finished", None)]
    assert list(job.table.manifest().writes.values()) == [1, 1]


@pytest.mark.parametrize("stop", ["between_writes", "after_compaction"])
def test_reassigned_encounter_is_counted_once_after_restart(
    spark, catalog, monkeypatch, stop
):
    job = jobs.PatientCounts(catalog)
    encounter = resource("Encounter", "e", "2025", **patient_reference("unknown"))
    reassigned = make_staged_batch(
        spark, resource("Encounter", "e", "2026", **patient_reference("ana"))
    )
    job.apply(make_staged_batch(spark, encounter, resource("Patient", "ana")), 0)
    if stop == "between_writes":
        with stop_before_publishing(job.table):
            job.apply(reassigned, 1)
    else:
        job.apply(reassigned, 1)
        monkeypatch.setattr(tables, "MAX_WRITES", 2)
        job.subjects.tidy()
    jobs.PatientCounts(catalog).apply(reassigned, 1)
    assert rows(job.summary()) == [("Patient/ana", True, 1, 0, 0)]


def test_call_monitor_deduplicates_across_batches_and_accepts_late_rows(
    spark, catalog, tmp_path
):
    def make_audit_row(timestamp: str) -> dict:
        defaults = {"resource_type": "Patient", "record_count": 7, "status": "SUCCESS"}
        return defaults | {"extraction_timestamp": timestamp}

    input_dir = tmp_path / "inbox"
    schema = make_input_table(spark, "audit_log").schema
    input_dir.mkdir()
    early_call = make_audit_row("2026-03-01T10:09:59Z")
    late_calls = [early_call, early_call | {"status": "FAILED"}, make_audit_row("")]
    for batch_id, calls in enumerate(
        [[early_call, make_audit_row("2026-03-14T10:10:00Z")], late_calls]
    ):
        batch = pa.Table.from_pylist(calls, SCHEMAS["audit_log"])
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        windows = jobs.CallMonitor(catalog).catch_up(
            read_parquet_stream(spark, str(input_dir), schema)
        )
    assert rows(windows.drop("resource_type")) == [
        (at("2026-03-01T10:00:00"), 2, 1, 7, 1, 0.5),
        (at("2026-03-14T10:10:00"), 1, 1, 7, 0, 0.0),
    ]


def test_replay_as_stream_emits_all_rows_across_micro_batches(
    spark, sample_dir, tmp_path
):
    path = f"{sample_dir}/audit_log.parquet"
    batch_sizes = []
    writer = replay_as_stream(spark, path, 3).writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    writer = writer.foreachBatch(lambda batch, _: batch_sizes.append(batch.count()))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, spark.read.parquet(path).count())
