"""Check reports on a small clinic dataset against manually calculated results.

The data is synthetic and designed to cover ties, nulls and boundary values in each report.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from carestrata.cli import get_query_registry
from carestrata.operators.versions import get_current_rows
from tests import odd_tables
from tests.helpers import (
    patient_reference,
    at,
    bundle,
    sort_nulls_first,
    page,
    resource,
    rows,
    make_input_table,
)


def records(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def march(day: int) -> date:
    return date(2026, 3, day)


def midnight(month_and_day: str | None):
    return month_and_day and at(f"2026-{month_and_day}")


EARLY = "2026-03-02T03:00:00Z"
LATE = "2026-03-03T23:59:59Z"
AUDIT_LOG = records(
    "batch_date page_number extraction_timestamp save_timestamp record_count api_url_or_params",
    *[("2026-03-01", 1, EARLY, "2026-03-02T03:00:01Z", 2, "https://h.example/1")] * 2,
    ("2026-03-03", 1, LATE, "2026-03-04T00:00:00Z", 0, "_count=50"),
    (
        "2026-03-03",
        2,
        LATE,
        "2026-03-04T00:00:00Z",
        5,
        "https://h.example/2 second try",
    ),
    resource_type="Patient",
    status="SUCCESS",
) + records(
    "resource_type batch_date page_number extraction_timestamp record_count status",
    ("Patient", "2026-03-01", 2, "2026-03-02T02:59:58.5Z", 0, "FAILED"),
    ("Patient", "2026-03-02", 2, EARLY, 0, "FAILED"),
    ("Patient", "2026-03-03", 2, LATE, 0, "FAILED"),
    ("Encounter", "no day", None, "soon", 1, "SUCCESS"),
)

ANA = resource("Patient", "ana", "2026-03-01")
MIXED_ENTRIES = [
    ANA,
    resource("Patient", "ben", "2026-03-01T23:30:00-01:00"),
    resource("Encounter", "stray", "2026-03-01"),
    resource("Patient", None, "2026-03-01"),
    None,
    resource("Patient", "cy", "soon"),
]
NEXT_PAGE_URL = "https://h.example/more"
LANDED_PAGES = [
    page(
        "Patient",
        bundle(ANA, ANA, next_url=NEXT_PAGE_URL)[:-1] + ', "total": 3}',
        1,
        march(1),
    ),
    page("Patient", bundle(*MIXED_ENTRIES), 3, march(1)),
    page("Patient", "{", 1, march(3)),
    page("Encounter", '{"resourceType": "OperationOutcome", "total": 0}', 1, march(1)),
    page(
        "Encounter", bundle(next_url=NEXT_PAGE_URL)[:-1] + ', "total": 7}', 2, march(1)
    ),
    page("Condition", bundle(), 1, march(1)),
]
SOURCE_FILES = [landed_page["source_file"] for landed_page in LANDED_PAGES]


def stored(resource_type: str, *versions: tuple) -> list[dict]:
    return [
        {
            "resource_type": resource_type,
            "resource_id": resource_id,
            "record_hash": record_hash,
            "valid_from": midnight(valid_from),
            "valid_to": midnight(valid_to),
            "is_current": valid_to is None or resource_type == "Observation",
            "fhir_last_updated": last_updated,
            "resource_json": json.dumps(payload) if payload else "{",
        }
        for resource_id, record_hash, valid_from, valid_to, last_updated, payload in versions
    ]


BERG_DEMOGRAPHICS = {"name": [{"family": "Berg", "given": ["Ana"]}], "gender": "female"}
PLANNED, FINISHED = (
    {"status": status, **patient_reference("a")} for status in ("planned", "finished")
)
PANEL_JSON = """{"code": {"text": 1.50}, "effectiveDateTime": "2026", "component": [
    {"code": {"text": 1.50}, "valueQuantity": {"value": 120.0, "unit": "mmHg"}},
    7, {"valueQuantity": {"value": "<5"}}]}"""
HISTORY = [
    *stored(
        "Patient",
        (
            "a",
            "h1",
            "02-01",
            "03-08",
            "2026-01",
            BERG_DEMOGRAPHICS | {"meta": {"versionId": "1"}},
        ),
        (
            "a",
            "h2",
            "03-08",
            "03-10",
            "2026-02",
            {"meta": {"versionId": "2"}} | BERG_DEMOGRAPHICS,
        ),
        (
            "a",
            "h3",
            "03-11",
            None,
            "2026-01",
            {"name": [{"family": "Dahl"}], "active": True},
        ),
        ("b", "h5", "03-01", None, None, None),
        ("b", "h4", "03-01", None, "2026", {"gender": "male", "birthDate": "1990"}),
        (None, "h0", "03-01", None, None, None),
    ),
    *stored(
        "Encounter",
        ("e", "e1", "02-01", "03-08", "2026-03-01T00:00:00Z", PLANNED),
        ("e", "e2", "03-08", "03-09", "2026-03-01T00:00:01.5Z", FINISHED),
        ("e", "e1", "03-09", None, "2026-03-01T00:00:00Z", PLANNED),
    ),
    stored("Observation", ("o", "p1", "02-01", "03-15", None, None))[0]
    | {"resource_json": PANEL_JSON},
]

TABLES = {
    "feeds": [{"feed_id": 1, "base_url": "https://h.example"}],
    "audit_log": [row | {"feed_id": 1} for row in AUDIT_LOG],
    "landed_pages": LANDED_PAGES,
    "resource_history": HISTORY,
    "staged_resources": records(
        "resource_type resource_json",
        *[("Encounter", '{"status": "x", "n": [1, null, []]}')] * 2,
    ),
    "field_map": records(
        "resource_type column_name json_path",
        ("Patient", "family", "$.name[0].family"),
        ("Patient", "gender", "$.gender"),
    ),
    "patients": records(
        "resource_id family_name given_name gender birth_date active",
        ("a", " Berg ", "Ana", "female", "1989-12-31", "true"),
        ("b", "", None, " MALE", "1990", "yes"),
        ("c", None, None, "female", "1980-02-30", None),
        ("d", None, None, "female", "1980-02", None),
    ),
    "encounters": records(
        "resource_id status class_code patient_ref period_start period_end",
        (
            "1",
            "finished",
            "IMP",
            "Patient/a",
            "2026-01-01T00:00:00Z",
            "2026-01-02T00:00:00Z",
        ),
        (
            "2",
            "finished",
            "IMP",
            "Patient/a",
            "2026-02-01",
            "2026-02-01T02:00:00+01:00",
        ),
        ("3", "finished", "IMP", "Patient/a", "2026-02-01", "2026-02-01"),
        ("4", "in-progress", None, "Patient/x", "2026-03-14T23:00:00-02:00", None),
        (
            "5",
            "finished",
            "AMB",
            "https://h.example/Patient/b",
            "2026-01-05",
            "2026-01-04",
        ),
        ("6", None, "AMB", None, None, ""),
    ),
    "observations": records(
        "resource_id status patient_ref encounter_ref value_quantity value_unit effective_datetime",
        (
            "1",
            "final",
            "Patient/a",
            "Encounter/1",
            "60",
            "/min",
            "2026-01-01T10:00:00Z",
        ),
        ("2", None, "Patient/a", None, "6.5e1", "/min", "2026-02-01"),
        (
            "3",
            "final",
            "Patient/a",
            "Encounter/9",
            "70",
            "/min",
            "2026-02-01T01:00:00+01:00",
        ),
        ("4", "entered-in-error", "Patient/b", "Encounter/1", "<5", None, "soon"),
        ("5", "final", "Patient/a", "Encounter/1/_history/2", "70", None, "2026-01-02"),
        code_text="Pulse",
    ),
    "conditions": records(
        "resource_id clinical_status code_text patient_ref onset_datetime recorded_date",
        (
            "1",
            " Active",
            "Asthma ",
            "Patient/a",
            "2020-05-31T23:00:00-02:00",
            "2020-05-30",
        ),
        ("2", "relapse", "asthma", "Patient/a", None, "2026-02"),
        ("3", "resolved", "Flu", "Patient/x", "2019", "never"),
        ("4", None, " ", "Patient/a", None, None),
    ),
}


class WorkedExample(NamedTuple):
    """Expected rows of a report after filtering by `where` and selecting `columns`."""

    columns: str
    expected: list[tuple]
    where: str = "true"


ONSET = at("2020-06-01T01:00")
EXAMPLES = {
    "audit_latest_success": WorkedExample(
        "resource_type extraction_timestamp page_number record_count api_url",
        [
            ("Encounter", "soon", None, 1, None),
            ("Patient", LATE, 2, 5, "https://h.example/2"),
        ],
    ),
    "audit_recent": WorkedExample(
        "position batch_date page_number status",
        [
            (1, "2026-03-03", 1, "SUCCESS"),
            (2, "2026-03-03", 2, "SUCCESS"),
            (3, "2026-03-01", 1, "SUCCESS"),
            (4, "2026-03-01", 1, "SUCCESS"),
            (5, "no day", None, "SUCCESS"),
            (6, "2026-03-03", 2, "FAILED"),
            (7, "2026-03-02", 2, "FAILED"),
            (8, "2026-03-01", 2, "FAILED"),
        ],
    ),
    "audit_run_summary": WorkedExample(
        "run_date page_count record_count empty_pages failure_count day_count last_save succeeded",
        [
            (None, 1, 1, 0, 0, 1, None, True),
            (march(2), 1, 2, 0, 2, 2, at("2026-03-02T03:00:01"), False),
            (march(3), 2, 5, 1, 1, 1, midnight("03-04"), False),
        ],
    ),
    "audit_failure_recovery": WorkedExample(
        "batch_date recovered_at delay_seconds is_open",
        [
            ("2026-03-01", at("2026-03-02T03:00"), 1, False),
            ("2026-03-02", None, None, True),
            ("2026-03-03", None, None, True),
        ],
    ),
    "audit_missing_days": WorkedExample(
        "batch_date state failure_count",
        [
            (march(2), "failed", 1),
            (march(3), "fetched_early", 1),
            (march(4), "never_tried", 0),
        ],
        "resource_type = 'Patient' AND day(batch_date) <= 4",
    ),
    "incremental_high_water": WorkedExample(
        "resource_type high_water next_start first_gap",
        [
            ("Condition", None, march(13), None),
            ("Encounter", None, march(13), None),
            ("Observation", None, march(13), None),
            ("Patient", march(3), march(4), march(2)),
        ],
    ),
    "audit_landing_reconciliation": WorkedExample(
        "batch_date page_number logged_count landed_count state",
        [
            (march(1), 1, 2, 2, "ok"),
            (march(1), 3, None, 6, "not_logged"),
            (march(3), 1, 0, None, "unreadable"),
            (march(3), 2, 5, None, "not_landed"),
        ],
        "resource_type = 'Patient'",
    ),
    "bronze_page_lineage": WorkedExample(
        "resource_id page_count source_file extraction_timestamp",
        [
            ("ana", 2, SOURCE_FILES[0], EARLY),
            ("ben", 1, SOURCE_FILES[1], None),
            ("stray", 1, SOURCE_FILES[1], None),
        ],
        "resource_id != 'cy'",
    ),
    "bronze_first_load": WorkedExample(
        "source_file extraction_timestamp api_url_or_params valid_from valid_to is_current",
        [(SOURCE_FILES[0], LATE, "https://h.example/2", midnight("03-16"), None, True)],
        "resource_id = 'ana'",
    ),
    "page_chain_check": WorkedExample(
        "resource_type last_page missing_pages unreadable_pages early_ends open_end complete",
        [
            ("Condition", 1, 0, 0, 0, False, True),
            ("Encounter", 2, 0, 0, 1, True, False),
            ("Patient", 1, 0, 1, 0, False, False),
            ("Patient", 3, 1, 0, 0, False, False),
        ],
    ),
    "page_total_reconciliation": WorkedExample(
        "resource_type announced entry_count version_count repeated_count verdict",
        [
            ("Condition", None, 0, 0, 0, "unknown"),
            ("Encounter", 0, 0, 0, 0, "exact"),
            ("Patient", None, 0, 0, 0, "unknown"),
            ("Patient", 3, 8, 4, 2, "surplus"),
        ],
    ),
    "entry_validation": WorkedExample(
        "source_file entry_index resource_id reason",
        [
            (SOURCE_FILES[1], 1, "ben", "outside_day"),
            (SOURCE_FILES[1], 2, "stray", "wrong_type"),
            (SOURCE_FILES[1], 3, None, "no_id"),
            (SOURCE_FILES[1], 4, None, "no_resource"),
            (SOURCE_FILES[1], 5, "cy", "no_update_time"),
            (SOURCE_FILES[2], None, None, "unreadable_page"),
            (SOURCE_FILES[3], None, None, "not_a_bundle"),
        ],
    ),
    "resource_schema_drift": WorkedExample(
        "json_path value_type stored_rows staged_rows drift",
        [
            ("$.n[]", "null", 0, 2, "new"),
            ("$.n[]", "number", 0, 2, "new"),
            ("$.status", "string", 3, 2, "shared"),
            ("$.subject.reference", "string", 3, 0, "gone"),
        ],
        "resource_type = 'Encounter'",
    ),
    "scd2_version_number": WorkedExample(
        "resource_id version version_count record_hash previous_hash seen_before",
        [
            ("b", 1, 2, "h5", None, False),
            ("b", 2, 2, "h4", "h5", False),
            ("e", 1, 3, "e1", None, False),
            ("e", 2, 3, "e2", "e1", False),
            ("e", 3, 3, "e1", "e2", True),
        ],
        "resource_id IN ('b', 'e')",
    ),
    "scd2_as_of": WorkedExample(
        "resource_id record_hash valid_rows",
        [("a", "h2", 1), ("b", "h4", 2), ("e", "e2", 1), ("o", "p1", 1)],
    ),
    "scd2_snapshot_diff": WorkedExample(
        "resource_id change old_hash new_hash",
        [
            ("a", "changed", "h1", "h3"),
            ("b", "added", None, "h4"),
            ("o", "removed", "p1", None),
        ],
    ),
    "scd2_integrity_check": WorkedExample(
        "resource_id current_rows bad_rows gaps overlaps repeats regressions",
        [
            ("a", 1, 0, 1, 0, 0, 1),
            ("b", 2, 0, 0, 1, 0, 0),
            ("e", 1, 0, 0, 0, 0, 1),
            ("o", 1, 1, 0, 0, 0, 0),
        ],
    ),
    "scd2_content_versions": WorkedExample(
        "resource_id version first_hash valid_to stored_rows",
        [
            ("a", 1, "h1", midnight("03-11"), 2),
            ("a", 2, "h3", None, 1),
            ("b", 1, "h4", None, 1),
            ("e", 1, "e1", midnight("03-08"), 1),
            ("e", 2, "e2", midnight("03-09"), 1),
            ("e", 3, "e1", None, 1),
            ("o", 1, "p1", None, 1),
        ],
    ),
    "field_change_log": WorkedExample(
        "resource_id version column_name old_value new_value",
        [
            ("a", 3, "family", "Berg", "Dahl"),
            ("a", 3, "gender", "female", None),
            ("b", 2, "gender", None, "male"),
        ],
    ),
    "history_preview": WorkedExample(
        "position resource_id record_hash current_rows stored_rows",
        [(1, "a", "h3", 3, 6), (2, "b", "h4", 3, 6), (3, "b", "h5", 3, 6)],
        "resource_type = 'Patient'",
    ),
    "history_daily_counts": WorkedExample(
        "day added closed new_resources open_rows known_resources",
        [
            (march(1), 2, 0, 1, 3, 2),
            (march(7), 0, 0, 0, 3, 2),
            (march(8), 1, 1, 0, 3, 2),
            (march(10), 0, 1, 0, 2, 2),
            (march(11), 1, 0, 0, 3, 2),
        ],
        "resource_type = 'Patient' AND month(day) = 3 AND day(day) IN (1, 7, 8, 10, 11)",
    ),
    "encounter_status_transitions": WorkedExample(
        "*", [("planned", "finished", 1, 1, 1.5, 1.5)]
    ),
    "encounter_patient_as_of": WorkedExample(
        "valid_from status patient_hash family_name given_name",
        [
            (midnight("02-01"), "planned", "h1", "Berg", "Ana"),
            (midnight("03-08"), "finished", "h2", "Berg", "Ana"),
            (midnight("03-09"), "planned", "h2", "Berg", "Ana"),
        ],
    ),
    "silver_patient": WorkedExample(
        "resource_id family_name gender birth_date active record_hash",
        [
            ("a", "Dahl", None, None, "true", "h3"),
            ("b", None, "male", "1990", None, "h4"),
        ],
    ),
    "observation_components": WorkedExample(
        "component_index panel_text effective_at component_text value_quantity value_unit",
        [
            (0, "1.50", midnight("01-01"), "1.50", 120.0, "mmHg"),
            (1, "1.50", midnight("01-01"), None, None, None),
            (2, "1.50", midnight("01-01"), None, None, None),
        ],
    ),
    "typed_patients": WorkedExample(
        "*",
        [
            ("a", "Berg", "Ana", "female", date(1989, 12, 31), "day", True, 0),
            ("b", None, None, "male", date(1990, 1, 1), "year", None, 1),
            ("c", None, None, "female", None, None, None, 1),
            ("d", None, None, "female", date(1980, 2, 1), "month", None, 0),
        ],
    ),
    "typed_encounters": WorkedExample(
        "encounter_id period_start period_state duration_seconds",
        [
            ("1", midnight("01-01"), "closed", 86_400),
            ("2", midnight("02-01"), "closed", 3_600),
            ("3", midnight("02-01"), "closed", 0),
            ("4", at("2026-03-15T01:00"), "open", None),
            ("5", midnight("01-05"), "reversed", None),
            ("6", None, "unreadable", None),
        ],
    ),
    "typed_conditions": WorkedExample(
        "code_text clinical_status onset_at onset_precision recorded_precision days_to_record",
        [
            ("Asthma", "active", ONSET, "time", "day", -2),
            ("asthma", "relapse", None, None, "month", None),
            ("Flu", "resolved", at("2019-01-01"), "year", None, None),
            (None, None, None, None, None, None),
        ],
    ),
    "quality_violations": WorkedExample(
        "column_name rule row_count violations first_id",
        [
            ("birth_date", "bad_time", 4, 1, "c"),
            ("family_name", "missing", 4, 3, "b"),
            ("period_end", "before_start", 6, 1, "5"),
            ("period_end", "missing", 6, 2, "4"),
            ("patient_ref", "unmatched", 6, 2, "4"),
            ("encounter_ref", "unmatched", 5, 2, "3"),
            ("value_quantity", "bad_number", 5, 1, "4"),
            ("effective_datetime", "bad_time", 5, 1, "4"),
            ("patient_ref", "unmatched", 4, 1, "3"),
            ("recorded_date", "bad_time", 4, 1, "3"),
        ],
        "violations > 0 AND (rule != 'missing' OR column_name IN ('family_name', 'period_end'))",
    ),
    "reference_resolution": WorkedExample(
        "table_name resource_id form target_id resolved",
        [
            ("conditions", "3", "relative", "x", False),
            ("encounters", "4", "relative", "x", False),
            ("encounters", "5", "absolute", "b", True),
            ("observations", "3", "relative", "9", False),
            ("observations", "5", "versioned", "1", True),
        ],
        "form != 'relative' OR NOT resolved",
    ),
    "gold_encounter_detail": WorkedExample(
        "encounter_id period_end family_name given_name gender",
        [
            ("3", "2026-02-01", " Berg ", "Ana", "female"),
            ("4", None, None, None, None),
            ("5", "2026-01-04", None, None, None),
            ("6", "", None, None, None),
        ],
        "encounter_id >= '3'",
    ),
    "gold_patient_summary": WorkedExample(
        "patient_id encounter_count observation_count condition_count",
        [("a", 3, 4, 3), ("b", 0, 1, 0), ("c", 0, 0, 0), ("d", 0, 0, 0)],
    ),
    "condition_status_counts": WorkedExample(
        "*",
        [
            ("Patient/a", True, 2, 0, 1, ["Asthma ", "asthma"], ONSET),
            ("Patient/x", False, 0, 1, 0, [], at("2019-01-01")),
        ],
    ),
    "condition_prevalence": WorkedExample("*", [("asthma", "female", 1980, 1, 2, 0.5)]),
    "encounter_observation_rollup": WorkedExample(
        "encounter_id observation_count code_count last_observed other_patient_count",
        [
            ("1", 2, 1, at("2026-01-01T10:00"), 1),
            *((key, 0, 0, None, 0) for key in "23456"),
        ],
    ),
    "latest_observations": WorkedExample(
        "value_unit observation_id latest_value previous_value previous_at reading_count",
        [
            (None, "5", 70.0, None, None, 1),
            ("/min", "3", 70.0, 65.0, midnight("02-01"), 3),
        ],
    ),
    "patient_timeline": WorkedExample(
        "position resource_type resource_id seconds_since_previous",
        [
            (1, "Condition", "1", None),
            (2, "Encounter", "1", 2_040 * 86_400 - 3_600),
            (3, "Observation", "1", 10 * 3_600),
            (4, "Observation", "5", 14 * 3_600),
            (5, "Encounter", "2", 30 * 86_400),
            (6, "Encounter", "3", 0),
            (7, "Observation", "2", 0),
            (8, "Observation", "3", 0),
            (9, "Condition", "2", 0),
        ],
    ),
    "observation_encounter_match": WorkedExample(
        "observation_id encounter_id", [("2", "3"), ("3", "3"), ("5", "1")]
    ),
    "encounter_monthly_cube": WorkedExample(
        "level month encounter_count patient_count mean_hours",
        [
            (3, None, 1, 0, None),
            (3, "2026-01", 2, 1, 24.0),
            (3, "2026-02", 2, 1, 0.5),
            (3, "2026-03", 1, 0, None),
            (7, None, 6, 1, pytest.approx(25 / 3)),
        ],
        "level IN (3, 7)",
    ),
    "encounter_daily_census": WorkedExample(
        "*",
        [
            (date(2026, 1, 1), "IMP", 1, 1, 1),
            (date(2026, 1, 2), "IMP", 1, 0, 1),
            (date(2026, 2, 1), "IMP", 2, 2, 1),
            (march(15), None, 1, 1, 1),
        ],
    ),
    "encounter_readmissions": WorkedExample(
        "encounter_id next_encounter_id gap_seconds readmitted",
        [
            ("1", "2", 30 * 86_400, True),
            ("2", None, None, False),
            ("3", None, None, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = odd_tables.write(tmp_path_factory.mktemp("clinic"), TABLES)
    queries = get_query_registry()

    def run_query(name: str) -> list[tuple]:
        columns, _, predicate = EXAMPLES[name]
        return rows(queries[name](spark, data_dir).where(predicate), *columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == sort_nulls_first(EXAMPLES[name].expected)


def test_get_current_rows_ranks_by_extraction_time_update_time_hash_then_load_time(
    spark,
):
    early, late = midnight("01-01"), midnight("02-01")
    ranked_records = records(
        "resource_id extraction_timestamp fhir_last_updated record_hash valid_from",
        ("extraction", "2026-02", "2020", "a", early),
        ("extraction", "2026-01", "2026", "b", late),
        ("hash", None, "2026", "b", early),
        ("hash", None, "2026-01-01T00:00:00Z", "a", late),
        ("instant", None, "2026-01-01T09:00:00Z", "a", early),
        ("instant", None, "2026-01-01T10:00:00+02:00", "b", late),
        ("load", None, None, "a", late),
        ("load", None, "soon", "a", early),
        resource_type="Patient",
        is_current=True,
    )
    history_df = make_input_table(spark, "resource_history", *ranked_records)
    expected_df = make_input_table(spark, "resource_history", *ranked_records[::2])
    assert rows(get_current_rows(history_df), *history_df.columns) == rows(expected_df)
