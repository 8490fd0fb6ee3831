"""Tests for the daily job and its CLI using a small synthetic dataset."""

from datetime import datetime, timedelta, timezone

import pytest

from carestrata import cli
from carestrata.plans import daily
from carestrata.sources import servers
from tests import odd_tables
from tests.helpers import (
    DAY,
    patient_reference,
    at,
    bundle,
    page,
    resource,
    make_response,
    rows,
    stop_before_publishing,
    make_input_table,
)

RESPONSES = [
    make_response("Patient", bundle(resource("Patient", "ana", gender="female"))),
    make_response(
        "Encounter",
        bundle(
            *(resource("Encounter", key, **patient_reference("ana")) for key in "ab")
        ),
    ),
    make_response(
        "Observation", bundle(resource("Observation", "a", **patient_reference("ana")))
    ),
    make_response("Condition", None, error_message="timed out"),
]
EXPECTED_SUMMARY = [("ana", None, None, "female", None, None, 2, 1, 0)]


@pytest.fixture
def command(spark, catalog):
    def run_command(name: str, *args: str) -> int:
        return cli.main([name, "--catalog", catalog.root.path, *args], spark)

    return run_command


def test_rerun_recovers_from_interrupted_bronze_load(spark, catalog):
    responses = make_input_table(spark, "api_responses", *RESPONSES)
    with stop_before_publishing(catalog.history("Observation")):
        daily.run_daily(catalog, responses, keep_going=True, today=DAY)
    assert catalog.table_names("bronze") == ["condition", "encounter", "patient"]
    assert catalog.table_names("silver") == catalog.table_names("gold") == []

    report = daily.run_daily(catalog, responses, keep_going=True, today=DAY)
    assert (report.raw.rows_logged, report.raw.failed_fetches) == (0, 1)
    assert [merge.added_rows for merge in report.bronze.merges.values()] == [0, 0, 1, 0]
    assert list(report.silver.values()) == [1, 2, 1, 0]
    assert report.gold == {
        "patient_summary": 1,
        "encounter_detail": 2,
        "condition_by_patient": 0,
    }
    assert rows(catalog.gold("patient_summary").read()) == EXPECTED_SUMMARY
    assert catalog.audit_log.read().count() == len(RESPONSES)


def test_unrequested_resource_types_are_unchanged(spark, catalog):
    def process_pages(resource_type: str, family_name: str) -> None:
        patient_page = page(
            "Patient",
            bundle(resource("Patient", "ana", name=[{"family": family_name}])),
        )
        condition_page = page(
            "Condition", bundle(resource("Condition", "c", **patient_reference("ana")))
        )
        pages = make_input_table(spark, "landed_pages", patient_page, condition_page)
        daily.process_landed_pages(
            catalog, types=[resource_type], load_time=at("2026-03-16"), pages=pages
        )

    process_pages("Patient", "Berg")
    process_pages("Condition", "Dahl")
    assert rows(catalog.gold("condition_by_patient").read(), "family_name") == [
        ("Berg",)
    ]
    assert catalog.history("Patient").manifest().version == 1
    assert catalog.silver("Patient").manifest().version == 1


def test_failed_fetch_aborts_command_unless_keep_going_is_set(
    spark, catalog, command, tmp_path
):
    data_dir = odd_tables.write(tmp_path, {"api_responses": RESPONSES})
    args = "--responses", f"{data_dir}/api_responses.parquet", "--end-date", str(DAY)
    assert command("daily", *args) == 1
    assert catalog.root.names() == ["bronze", "gold", "raw", "silver"]
    assert catalog.audit_log.exists() and catalog.table_names("bronze") == []

    assert command("daily", *args, "--keep-going", "--views", "clinic") == 0
    assert rows(spark.table("clinic_gold.patient_summary")) == EXPECTED_SUMMARY
    assert rows(spark.table("clinic_silver.encounter"), "resource_id") == [
        ("a",),
        ("b",),
    ]
    assert rows(spark.table("clinic_silver.condition")) == []


def test_only_missing_skips_already_fetched_days(catalog, command, monkeypatch):
    body = bundle(resource("Patient", "ana"))
    monkeypatch.setattr(servers, "http_transport", lambda: lambda url: body)
    args = (
        "--server",
        "https://fhir.example",
        "--resources",
        "Patient",
        "--only-missing",
    )
    assert command("daily", *args, "--end-date", "2020-03-03") == 0
    assert command("daily", *args, "--end-date", "2020-03-04", "--incremental") == 0
    assert rows(catalog.audit_log.read(), "batch_date") == [
        (f"2020-03-0{n}",) for n in "1234"
    ]
    for table in (catalog.history("Patient"), catalog.silver("Patient")):
        assert rows(table.read(), "resource_id") == [("ana",)]


def test_outage_days_are_backfilled_after_interrupted_run(
    catalog, command, monkeypatch
):
    response_template = bundle(resource("Patient", "DAY"))

    def make_fake_transport():
        return lambda url: response_template.replace(
            "DAY", url.partition("=ge")[2][:10]
        )

    monkeypatch.setattr(servers, "http_transport", make_fake_transport)
    days = [
        str(datetime.now(timezone.utc).date() - timedelta(days_ago))
        for days_ago in range(6, -1, -1)
    ]
    args = "--server", "https://fhir.example", "--resources", "Patient"
    assert command("raw", *args, "--start-date", days[0], "--end-date", days[0]) == 0
    with stop_before_publishing(catalog.history("Patient")):
        command("daily", *args)
    assert command("daily", *args) == 0
    patients = rows(catalog.gold("patient_summary").read(), "patient_id")
    assert patients[: len(days)] == [(day,) for day in days]


def test_layers_run_separately_and_views_exclude_replaced_rows(
    spark, catalog, command, tmp_path
):
    date_args = ("--end-date", str(DAY))
    common_args = ("--resources", "Patient", "--views", "alone")
    for gender in ("female", "other"):
        body = bundle(resource("Patient", "ana", gender=gender))
        (tmp_path / gender).mkdir()
        data_dir = odd_tables.write(
            tmp_path / gender, {"api_responses": [make_response("Patient", body)]}
        )
        args_by_layer = {
            "raw": [
                "--responses",
                f"{data_dir}/api_responses.parquet",
                *date_args,
                *common_args,
            ],
            "bronze": [*date_args, *common_args],
            "silver": ["--incremental", *common_args],
            "gold": ["--incremental", *common_args[2:]],
        }
        for completed_count, (layer, args) in enumerate(args_by_layer.items(), 1):
            assert command(layer, *args) == 0
            assert gender == "other" or not any(
                map(catalog.table_names, list(args_by_layer)[completed_count:])
            )

    assert rows(spark.table("alone_raw.pipeline_audit_log")) == rows(
        catalog.audit_log.read()
    )
    assert rows(spark.table("alone_bronze.patient")) == rows(
        catalog.history("Patient").read()
    )
    assert rows(spark.table("alone_bronze.patient"), "is_current") == [
        (False,),
        (True,),
    ]
    for view in ("alone_silver.patient", "alone_gold.patient_summary"):
        assert rows(spark.table(view), "gender") == [("other",)]
    assert len(catalog.silver("Patient").manifest().writes) == 2


def test_imported_catalog_supports_repair_replay_and_compaction(
    catalog, command, odd_dir, capsys
):
    assert command("setup", "--data", odd_dir) == 0
    with pytest.raises(SystemExit, match="in use"):
        command("setup", "--data", odd_dir)
    assert command("repair", "--resources", "Patient") == 0
    assert command("replay", "--resources", "Patient") == 0
    history = catalog.history("Patient")
    current_ids = rows(history.read().where("is_current"), "resource_id")
    assert current_ids == rows(catalog.gold("patient_summary").read(), "patient_id")

    before = rows(history.read())
    assert command("compact", "--pages") == command("status") == 0
    assert rows(history.read()) == before and len(history.manifest().writes) == 1
    assert rows(catalog.table("raw", "pages").read()) == rows(catalog.landing.read())
    stdout = capsys.readouterr().out
    assert history.unused_folders()[0] in stdout and "patient_summary" in stdout


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "recent")
    assert (
        cli.main(
            ["query", "audit_recent", "--data", odd_dir, "--output", output_path], spark
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 20


def test_query_accepts_parameter_overrides(spark, sample_dir, tmp_path):
    def count_query_rows(query_name: str, override: str) -> int:
        output_path = str(tmp_path / query_name)
        options = "--data", sample_dir, "--output", output_path, "--set", override
        cli.main(["query", query_name, *options], spark)
        return spark.read.parquet(output_path).count()

    assert count_query_rows("audit_recent", "count=3") == 3
    assert count_query_rows("scd2_as_of", "moment=2001-01-01T12:00") == 0
    assert (
        count_query_rows("audit_missing_days", "window=2001-01-01..2001-01-05")
        == 3 * 4 * 5
    )
    with pytest.raises(SystemExit, match="no parameter"):
        count_query_rows("audit_recent", "moment=2001-01-01")


def test_publish_views_rejects_invalid_prefix(catalog):
    with pytest.raises(ValueError):
        daily.publish_views(catalog, "two words")
