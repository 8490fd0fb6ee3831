"""What a run covers: resource types, days, and the fields that silver extracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

# Resource types included in a full run, in fetch order.
RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")
ALL_RESOURCES = ",".join(RESOURCE_TYPES)

# Entries requested per page, and days covered when no start date is given.
PAGE_SIZE = 50
LOOKBACK_DAYS = 3

FieldMap = dict[str, dict[str, str]]

# Standard silver columns for each resource type, mapped to their FHIR R4 JSON paths.
STANDARD_FIELDS: FieldMap = {
    "Patient": {
        "family_name": "$.name[0].family",
        "given_name": "$.name[0].given[0]",
        "gender": "$.gender",
        "birth_date": "$.birthDate",
        "active": "$.active",
    },
    "Encounter": {
        "status": "$.status",
        "class_code": "$.class.code",
        "patient_ref": "$.subject.reference",
        "period_start": "$.period.start",
        "period_end": "$.period.end",
    },
    "Observation": {
        "status": "$.status",
        "code_text": "$.code.text",
        "patient_ref": "$.subject.reference",
        "encounter_ref": "$.encounter.reference",
        "value_quantity": "$.valueQuantity.value",
        "value_unit": "$.valueQuantity.unit",
        "effective_datetime": "$.effectiveDateTime",
    },
    "Condition": {
        "clinical_status": "$.clinicalStatus.coding[0].code",
        "code_text": "$.code.text",
        "patient_ref": "$.subject.reference",
        "onset_datetime": "$.onsetDateTime",
        "recorded_date": "$.recordedDate",
    },
}


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of UTC dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(
        cls, start: str = "", end: str = "", today: date | None = None
    ) -> DateWindow:
        """Parse job parameters. A blank end means today; a blank start uses ``LOOKBACK_DAYS``."""
        end_date = _parse_date(end) or today or datetime.now(timezone.utc).date()
        return cls(
            _parse_date(start) or end_date - timedelta(LOOKBACK_DAYS - 1), end_date
        )


def _parse_date(text: str) -> date | None:
    return date.fromisoformat(text.strip()) if text.strip() else None


def parse_resource_types(resources: str) -> tuple[str, ...]:
    """Return the distinct known types in a comma-separated list (exact match), in fetch order."""
    requested_types = set(map(str.strip, resources.split(",")))
    return tuple(filter(requested_types.__contains__, RESOURCE_TYPES))


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)
