"""Tests for fetching, landing and audit logging, using mock responses and no network calls."""

from datetime import date
from io import BytesIO
from urllib.error import URLError

import pytest

from carestrata.config import DateWindow
from carestrata.operators import ingestion
from carestrata.plans import raw
from carestrata.sources import landing, servers
from carestrata.sources.catalog import Catalog
from tests.helpers import (
    DAY,
    at,
    bundle,
    sort_nulls_first,
    page,
    resource,
    make_response,
    rows,
    make_input_table,
)

ANA = resource("Patient", "ana")
BEN = resource("Patient", "ben")


def test_pages_round_trip_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_READ_BATCH_BYTES", 10)
    bodies = ["", " \r\n", '{\n "a": "é😀"\r\n}\n', "\x00", "x" * 200_000] * 4
    pages = [
        page("Patient", body, page_number)
        for page_number, body in enumerate(bodies, 990)
    ]
    pages += [
        page("../../Odd type+", "{}"),
        page("Patient", "{}") | {"source_file": "old/a b.txt"},
    ]
    landing_zone = Catalog(spark, str(tmp_path / "with space")).landing
    pages_df = make_input_table(spark, "landed_pages", *pages)

    assert landing_zone.write(pages_df) == len(pages)
    assert rows(landing_zone.read()) == rows(pages_df)
    root = tmp_path / "with space/raw/landing"
    assert (root / "1/Patient/2026-03-14/page_992.json").read_bytes() == bodies[
        2
    ].encode()
    assert len(list(root.glob("*/*/*/*"))) == len(pages)


def test_landing_write_limits_arrow_batch_size(spark, catalog, monkeypatch):
    pages = [page("Patient", "x" * 100_000, page_number) for page_number in range(120)]
    pages_df = make_input_table(spark, "landed_pages", *pages).coalesce(1)
    map_in_arrow = type(pages_df).mapInArrow
    oversized_count = spark.sparkContext.accumulator(0)

    def track_batch_size(batch):
        oversized_count.add(int(batch.nbytes > 2 * 2**20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(pages_df), "mapInArrow", spy_map_in_arrow)
    assert catalog.landing.write(pages_df) == len(pages)
    assert oversized_count.value == 0
    assert rows(catalog.landing.read()) == rows(pages_df)


def test_landing_read_returns_only_page_files_matching_window_and_types(
    spark, catalog, tmp_path
):
    assert rows(catalog.landing.read()) == []
    included = page("Patient", "{}")
    excluded = page("Patient", "{}", day=date(2026, 3, 1)), page("Condition", "{}")
    catalog.landing.write(make_input_table(spark, "landed_pages", included, *excluded))
    for non_page_file in (
        "notes.txt",
        "1/Patient/notes.txt",
        "1/Patient/2026-03-14/.unfinished",
    ):
        (tmp_path / "catalog/raw/landing" / non_page_file).touch()
    result = catalog.landing.read(
        DateWindow(DAY, date(2026, 3, 20)), ["Patient", "Encounter"]
    )
    assert rows(result, "source_file") == [(included["source_file"],)]


def test_ingest_saves_pages_and_audit_log_before_raising_fetch_error(spark, catalog):
    responses = make_input_table(
        spark,
        "api_responses",
        make_response("Patient", bundle(ANA, BEN)),
        make_response("Patient", bundle(ANA), run_at=at("2026-03-15T09:00:00")),
        make_response("Encounter", bundle()),
        make_response("Encounter", None, 2, error_message="é" * 3000),
    )
    with pytest.raises(raw.FetchesFailed, match="1 fetches failed"):
        raw.ingest(catalog, responses)
    expected_log = [
        ("FAILED", 0, "é" * 1000),
        ("SUCCESS", 1, None),
        ("SUCCESS", 2, None),
    ]
    assert (
        rows(catalog.audit_log.read(), "status", "record_count", "error_message")
        == expected_log
    )
    assert rows(catalog.landing.read(), "resource_type", "body") == [
        ("Patient", bundle(ANA))
    ]

    rerun = raw.ingest(catalog, responses, keep_going=True)
    assert rerun == raw.Ingestion(files_written=1, rows_logged=0, failed_fetches=1)


def test_every_entry_is_either_valid_or_quarantined(spark, catalog):
    stale = resource("Patient", "old", "2020")
    pages = page("Patient", bundle(ANA, ANA, stale)), page("Patient", '{"entry": [', 2)
    valid, quarantine = raw.validate_pages(
        catalog, make_input_table(spark, "landed_pages", *pages)
    )
    assert rows(valid.read(), "entry_index", "resource_id") == [(0, "ana"), (1, "ana")]
    truncated, outside_day = rows(quarantine.read(), "entry_index", "reason", "content")
    assert truncated == (None, "unreadable_page", '{"entry": [')
    assert outside_day[:2] == (2, "outside_day") and '"id":"old"' in outside_day[2]


@pytest.mark.parametrize("total", ["1", "1e0"], ids=["usual parser", "exact parser"])
def test_malformed_entries_are_quarantined_with_reason_and_content(
    spark, catalog, total
):
    # Synthetic entries and resources that are not JSON objects, though some resemble one.
    non_objects = ['"{}"', "[{}]", "[]", "7", "true", '"null"']
    reasons = dict.fromkeys([*non_objects, "{}", '{"resource":null}'], "no_resource")
    reasons |= {f'{{"resource":{value}}}': "no_resource" for value in non_objects}
    reasons['{"resource":{}}'] = "wrong_type"
    reasons['{"resource":{"id":null,"note":"é\\n\\"","resourceType":"Patient"}}'] = (
        "no_id"
    )
    body = f'{{"resourceType":"Bundle","total":{total},"entry":[{",".join(reasons)},null]}}'
    landed_page = page("Patient", body)
    empty_pages = (
        page("Patient", None, 2),
        page("Patient", "{}", 3),
        page("Patient", bundle(), 4),
    )
    pages = make_input_table(
        spark, "landed_pages", landed_page, landed_page, *empty_pages
    )

    valid, quarantine = raw.validate_pages(catalog, pages)
    expected = [*reasons.items(), (None, "no_resource")] * 2
    expected += [(None, "unreadable_page"), ("{}", "not_a_bundle")]
    assert rows(quarantine.read(), "content", "reason") == sort_nulls_first(expected)
    assert rows(valid.read()) == []


def test_searches_paginate_and_fail_independently(spark):
    def build_search_url(resource_type: str) -> str:
        date_filter = "_lastUpdated=ge2026-03-14&_lastUpdated=lt2026-03-15"
        return f"https://fhir.example/{resource_type}?_count=50&{date_filter}&_sort=_lastUpdated"

    body_by_url = {
        build_search_url("Patient"): bundle(ANA, next_url="https://fhir.example/more"),
        "https://fhir.example/more": bundle(BEN),
        build_search_url("Encounter"): bundle(next_url="https://fhir.example/gone"),
        build_search_url("Observation"): bundle(
            next_url=build_search_url("Observation")
        ),
        build_search_url("Condition"): "<html>",
    }
    feeds = make_input_table(
        spark, "feeds", {"feed_id": 1, "base_url": "https://fhir.example"}
    )
    resource_types = ["Patient", "Encounter", "Observation", "Condition"]
    plan = ingestion.plan_fetches(feeds, DateWindow(DAY, DAY), resource_types)
    responses = servers.fetch_pages(plan, at("2026-03-15"), body_by_url.__getitem__)

    patients = responses.where("resource_type = 'Patient'")
    assert rows(patients, "api_url_or_params", "body") == list(body_by_url.items())[:2]
    pagination = ingestion.check_pagination(responses)
    assert rows(
        pagination, "resource_type", "call_count", "failed_calls", "complete"
    ) == [
        ("Condition", 1, 1, False),
        ("Encounter", 2, 1, False),
        ("Observation", 2, 1, False),
        ("Patient", 2, 0, True),
    ]


def test_http_transport_makes_three_attempts_with_backoff(monkeypatch):
    delays, outcomes = (
        [],
        [URLError("busy"), TimeoutError(), b"{}"] + [URLError("down")] * 3,
    )

    def fake_urlopen(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("application/fhir+json", 30)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return BytesIO(outcome)

    monkeypatch.setattr(servers, "urlopen", fake_urlopen)
    monkeypatch.setattr(servers, "sleep", delays.append)
    get = servers.http_transport()
    assert (get("https://fhir.example"), delays) == ("{}", [2, 4])
    with pytest.raises(URLError, match="down"):
        get("https://fhir.example")
    outcomes += [b'{"entry": [', b"{}"]
    assert get("https://fhir.example") == "{}"
    with pytest.raises(ValueError, match="refusing"):
        get("file:///pages/page_001.json")
