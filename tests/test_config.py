"""Tests for job parameter parsing and for table and column naming."""

from datetime import date, datetime, timezone

import pytest

from carestrata.config import DateWindow, parse_resource_types
from carestrata.operators.silver import column_names
from carestrata.sources.catalog import table_name


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("", "", ("2026-02-27", "2026-03-01")),
        (" ", "2024-03-01 ", ("2024-02-28", "2024-03-01")),
        ("2026-01-05", "", ("2026-01-05", "2026-03-01")),
        ("2026-01-05", "2026-01-05", ("2026-01-05", "2026-01-05")),
    ],
)
def test_blank_dates_default_to_last_three_days(start, end, expected):
    window = DateWindow.parse(start, end, today=date(2026, 3, 1))
    assert (str(window.start), str(window.end)) == expected


def test_end_date_defaults_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    assert before <= DateWindow.parse().end <= datetime.now(timezone.utc).date()


@pytest.mark.parametrize(
    ("start", "end"), [("2026-03-02", "2026-03-01"), ("2026-02-30", "")]
)
def test_rejects_invalid_date_windows(start, end):
    with pytest.raises(ValueError):
        DateWindow.parse(start, end)


def test_parse_resource_types_returns_exact_matches_in_fetch_order():
    assert parse_resource_types("Condition, Patient,Foo,,encounter,Patient") == (
        "Patient",
        "Condition",
    )
    assert parse_resource_types("") == ()


def test_table_names_are_unique_and_sanitized():
    resource_types = [
        "Patient",
        "CarePlan",
        "Careplan",
        "patient",
        "PATIENT",
        "../Patient",
        "",
        "Pätient",
    ]
    names = [table_name(resource_type) for resource_type in resource_types]
    assert names[:3] == ["patient", "care_plan", "careplan"]
    assert len(set(names)) == len(resource_types)
    assert all(name.isidentifier() and name.islower() for name in names)


def test_mapped_column_names_do_not_collide():
    fields = dict.fromkeys(["status", "Status", "record_hash", "a.b", "a b", ""], "$")
    assert column_names(fields) == [
        "status",
        "Status_",
        "record_hash_",
        "a_b",
        "a_b_",
        "_",
    ]
