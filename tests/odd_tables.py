"""Generate small input tables dominated by edge cases.

All people, servers and records are synthetic, and malformed strings are intentional. Values are
sampled from small pools so that ties, duplicates and key collisions are common.
"""

import json
from datetime import date, datetime, timedelta, timezone
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from carestrata.config import RESOURCE_TYPES, STANDARD_FIELDS
from carestrata.schemas import (
    PAGE_KEY,
    API_RESPONSE_SCHEMA,
    AUDIT_LOG_SCHEMA,
    HISTORY_SCHEMA,
    LINEAGE_COLUMNS,
    HISTORY_ROW_KEY,
)
from carestrata.sources.extracts import RECORD_TABLES

_TYPES = {
    "feed_id": pa.int64(),
    "batch_date": pa.date32(),
    "is_current": pa.bool_(),
    **dict.fromkeys(["page_number", "record_count"], pa.int32()),
    **dict.fromkeys(["run_at", "valid_from", "valid_to"], pa.timestamp("us", "UTC")),
}


def _schema(*names: str, **type_overrides: pa.DataType) -> pa.Schema:
    return pa.schema(
        {name: (_TYPES | type_overrides).get(name, pa.string()) for name in names}
    )


SCHEMAS = {
    "feeds": _schema("feed_id", "base_url"),
    "field_map": _schema("resource_type", "column_name", "json_path"),
    "api_responses": _schema(*API_RESPONSE_SCHEMA),
    "landed_pages": _schema("source_file", *PAGE_KEY, "body"),
    "audit_log": _schema(
        *(name for name in AUDIT_LOG_SCHEMA if name != "run_at"), batch_date=pa.string()
    ),
    "staged_resources": _schema(*list(HISTORY_SCHEMA)[:5], "run_at"),
    "resource_history": _schema(*HISTORY_SCHEMA),
    **{
        name: _schema("resource_id", *STANDARD_FIELDS[kind], *LINEAGE_COLUMNS)
        for kind, name in RECORD_TABLES.items()
    },
}

RESOURCE_TYPE_CHOICES = [*RESOURCE_TYPES * 4, "CarePlan", "patient"]
IDS = ["100"] * 9 + ["1", "01", "a", "A", "é", "😀", "ｚ", "", " 1", *"bcdefghij"]
REFERENCES = [f"Patient/{patient_id}" for patient_id in IDS] + [
    "Patient/nobody",
    "Patient/a/_history/2",
    "https://fhir.example/r4/Patient/a",
    "patient/a",
    "Patient/a\n",
    "  ",
    None,
]
TIMESTAMPS = [
    "2026-03-13T10:00:00Z",
    "2026-03-13T15:30:00+05:30",
    "2026-03-13T10:00:00.5Z",
    "2026-03-13T10:00:00.000001",
    "2026-03-12T23:30:00-01:00",
    "2026-03-14",
    "2026-03",
    "2026",
    "2026-02-11T10:00:00Z",
    "2025-09-28T02:50:00",
    "2025-04-05T14:00:00Z",
    "2023-12-31T23:59:59.999999Z",
    "1969-12-31T23:59:59.5Z",
    "1582-10-10",
    "9999-12-31",
] * 2 + [
    "2026-02-30",
    "2026-03-13T25:00:00Z",
    "2026-03-13 10:00:00",
    " 2026",
    "soon",
    "",
    None,
]
NAMES = [
    "Ana",
    " ana ",
    "Anna",
    "Änna",
    "An",
    "Annika",
    "李",
    'O"Neil\\\t\n',
    "",
    "  ",
    None,
]
FIELD_VALUES = {
    "family_name": ["Berg"] * 6 + NAMES,
    "given_name": NAMES,
    "gender": ["male", "female", " Female ", "unknown", "x", "", None],
    "birth_date": ["1980-02-29"] * 6
    + ["1981-02-29", "1980-02", "1980", "2031", TIMESTAMPS[0], None],
    "active": ["true", "false", "True", None],
    "status": ["finished", "in-progress"] * 2
    + ["entered-in-error", "Finished", "", None],
    "class_code": ["IMP", "IMP", "AMB", "EMER", "imp", None],
    "patient_ref": REFERENCES,
    "encounter_ref": [
        "Encounter/100",
        "Encounter/a",
        "Encounter/none",
        "Encounter/",
        "",
        None,
    ],
    "code_text": ["Pulse", "Pulse", " pulse", "Größe", "😀", "ｚ", "", " ", None],
    "value_quantity": [
        "5",
        "5.50",
        "-0",
        "+1e3",
        "1e999",
        "NaN",
        "<0.5",
        "12,5",
        " 5",
        "",
        None,
    ],
    "value_unit": ["kg", "kg", "", None],
    "clinical_status": ["active", " Relapse ", "resolved", "unknown", "", None],
}
MALFORMED_JSON = [
    "",
    "   ",
    '{"entry": [{"resource": {"id": "1"',
    "[]",
    "null",
    '{"id": "1"} and on',
]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table in SCHEMAS to Parquet, leaving it empty if no rows are provided."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _deduplicate_by_key(records: list[dict], key_columns: list[str]) -> list[dict]:
    return list(
        {
            tuple(record[name] for name in key_columns): record for record in records
        }.values()
    )


class TableGenerator(Random):
    """Random test table generator that is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.resources = [
            self.resource(self.choice(RESOURCE_TYPE_CHOICES)) for _ in range(220)
        ]

    def tables(self) -> dict[str, list[dict]]:
        responses = _deduplicate_by_key(
            [self.call() for _ in range(70)], ["run_at", *PAGE_KEY]
        )
        audit_rows = _deduplicate_by_key(
            [self.audit_row() for _ in range(200)], [*PAGE_KEY, "extraction_timestamp"]
        )
        return {
            "feeds": [
                {"feed_id": n, "base_url": f"https://{n}.example/r4/"}
                for n in (1, 2, 9)
            ],
            "field_map": self.field_map(),
            "api_responses": responses + responses[::5],
            "landed_pages": _deduplicate_by_key(
                [self.page() for _ in range(70)], ["source_file"]
            ),
            "audit_log": audit_rows + audit_rows[::5],
            "staged_resources": [self.version() for _ in range(300)],
            "resource_history": _deduplicate_by_key(
                [self.version() for _ in range(400)], HISTORY_ROW_KEY
            ),
            **{name: self.records(kind) for kind, name in RECORD_TABLES.items()},
        }

    def value(self, column: str) -> str | None:
        return self.choice(FIELD_VALUES.get(column, TIMESTAMPS))

    def rarely(self, default, *alternatives):
        return self.choice(alternatives) if self.random() < 0.15 else default

    def moment(self) -> datetime:
        offset_days = self.choice([-70, -14, -14, 0, 7, 7, 8, 10.5, 13, 14])
        return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(offset_days)

    def resource(self, kind: str) -> dict:
        quantity = {"value": self.choice([5, 0.25, -120.5, "<1", True]), "unit": "kg"}
        link = {
            "type": "replaced-by",
            "other": {"reference": self.value("patient_ref")},
        }
        identifiers = product(["urn:a", "urn:b", ""], [*"1234567", "", None])
        fields = {
            "id": self.choice(IDS),
            "meta": {"lastUpdated": self.choice(TIMESTAMPS)},
            "resourceType": kind,
            "name": [
                {"family": self.value("family_name"), "given": self.sample(NAMES, 2)}
            ],
            "gender": self.value("gender"),
            "birthDate": self.value("birth_date"),
            "active": self.choice([True, False, "yes"]),
            "identifier": [
                {"system": s, "value": v} for s, v in self.sample([*identifiers], 2)
            ],
            "link": self.rarely([{"type": "seealso"}, link], link, [], [7]),
            "status": self.value("status"),
            "class": self.rarely(
                {"code": self.value("class_code")}, "IMP", [{"code": "IMP"}]
            ),
            "subject": {"reference": self.value("patient_ref")},
            "period": {
                "start": self.choice(TIMESTAMPS),
                "end": self.choice(TIMESTAMPS),
            },
            "code": {
                "text": self.rarely(self.value("code_text"), {"nested": [1, []]}, 12)
            },
            "effectiveDateTime": self.choice(TIMESTAMPS),
            "valueQuantity": quantity,
            "component": self.rarely(
                [{"valueQuantity": quantity}] * 2, [], {}, [None, 3, {}]
            ),
        }
        if self.random() < 0.25:
            fields = {name: fields[name] for name in ("id", "meta", "resourceType")}
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() < 0.93
        }
        return {"kind": kind, "content": sampled_fields}

    def address(self) -> dict:
        return {
            "feed_id": self.choice([1, 1, 2]),
            "resource_type": self.choice(RESOURCE_TYPE_CHOICES),
            "batch_date": date(2026, 3, 13)
            + timedelta(self.choice([-14, -2, 0, 0, 1, 2])),
            "page_number": self.choice([1, 1, 1, 2, 2, 3, 1000]),
        }

    def body(self, kind: str) -> str:
        candidates = [
            item["content"] for item in self.resources if item["kind"] == kind
        ] or [{}]
        entries = [
            {"resource": item} for item in self.choices(candidates, k=self.randrange(9))
        ]
        entries += self.rarely(
            [], [{}, None, 5], [{"resource": None}, {"resource": "text"}]
        )
        link = {
            "relation": self.rarely("next", "Next"),
            "url": self.rarely("https://a", "", None),
        }
        bundle = {
            "entry": self.rarely(entries, None, {}, []),
            "total": self.rarely(len(entries), None, "5", 1.5, 0),
            "link": self.choice(
                [[{"relation": "self", "url": "https://b"}, link], [], None]
            ),
            "resourceType": self.rarely("Bundle", "OperationOutcome", None),
        }
        json_options = {
            "indent": self.choice([None, 1]),
            "ensure_ascii": self.random() < 0.5,
        }
        return self.rarely(json.dumps(bundle, **json_options), *MALFORMED_JSON)

    def page(self) -> dict:
        page_key = self.address()
        path_template = (
            "{feed_id}/{resource_type}/{batch_date}/page_{page_number:03d}.json"
        )
        body = self.body(page_key["resource_type"])
        return page_key | {
            "source_file": path_template.format(**page_key),
            "body": body,
        }

    def call(self) -> dict:
        failure = self.rarely({}, {"body": None}, {"error_message": "é\n" * 700})
        return self.page() | {
            "run_at": datetime(
                2026, 3, 15, self.choice([3, 3, 9]), tzinfo=timezone.utc
            ),
            "api_url_or_params": self.rarely("https://a", "https://c", None),
            "extraction_timestamp": f"2026-03-15T03:00:{self.randrange(60):02d}Z",
            **failure,
        }

    def audit_row(self) -> dict:
        page_key = self.address()
        return page_key | {
            "batch_date": self.rarely(
                str(page_key["batch_date"]), "2026-3-13", "2026-02-30", ""
            ),
            "page_number": self.rarely(page_key["page_number"], None),
            "api_url_or_params": self.choice(
                ["https://a?b (again)", "_count=50", "HTTP://", None]
            ),
            "extraction_timestamp": self.choice(TIMESTAMPS) or "2026-03-15T00:00:00Z",
            "save_timestamp": self.choice(TIMESTAMPS),
            "record_count": self.randrange(4),
            "status": self.choice(["SUCCESS"] * 4 + ["FAILED"] * 2 + ["success"]),
            "error_message": self.choice(["timed out", None]),
        }

    def version(self) -> dict:
        resource = self.choice(self.resources)
        content = resource["content"]
        resource_json = json.dumps(
            content, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        valid_to = self.choice([None, self.moment()])
        return {
            "resource_type": resource["kind"],
            "resource_id": content.get("id"),
            "resource_json": self.rarely(resource_json, None, None, *MALFORMED_JSON),
            "fhir_last_updated": self.rarely(
                content.get("meta", {}).get("lastUpdated"), *TIMESTAMPS
            ),
            "source_file": f"page_{self.randrange(3):03d}.json",
            "record_hash": self.rarely(
                sha256(resource_json.encode()).hexdigest(), None
            ),
            "extraction_timestamp": self.choice(TIMESTAMPS[:3]),
            "api_url_or_params": self.choice(["https://a", None]),
            "run_at": self.moment(),
            "valid_from": self.moment(),
            "valid_to": valid_to,
            "is_current": self.rarely(valid_to is None, True, False),
        }

    def field_map(self) -> list[dict]:
        edge_case_fields = {
            "Patient": {"second given": "$.name[0].given[1]", "Gender": "$.Gender"},
            "patient": {"record_hash": "$.id", "a.b": "$.name"},
            "CarePlan": {"whole": "$.period"},
            "Procedure": {"status": "$.status"},
        }
        return [
            {"resource_type": kind, "column_name": name, "json_path": path}
            for field_map in (STANDARD_FIELDS, edge_case_fields)
            for kind, fields in field_map.items()
            for name, path in fields.items()
        ]

    def records(self, kind: str) -> list[dict]:
        ids = [
            *dict.fromkeys(IDS),
            *(f"n{n}" for n in range(40 if kind == "Patient" else 300)),
        ]
        lineage = {
            "extraction_timestamp": "2026",
            "valid_from": self.moment(),
            "record_hash": "0",
        }
        return [
            {"resource_id": resource_id, **lineage}
            | {name: self.value(name) for name in STANDARD_FIELDS[kind]}
            for resource_id in ids
        ]
