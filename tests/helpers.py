"""Helpers for building test inputs and comparing results with each other or with reference SQL."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.odd_tables import SCHEMAS

DAY = date(2026, 3, 14)


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_dataframe(spark, schema: str, *values):
    """Build a DataFrame with one row per tuple or scalar value."""
    columns = dict(column.split(" ", 1) for column in schema.split(", "))
    tuples = [value if isinstance(value, tuple) else (value,) for value in values]
    data = {name: [row[index] for row in tuples] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(data), schema)


def make_input_table(spark, name: str, *records: dict):
    """Build a DataFrame with the named input table's schema. Omitted fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), SCHEMAS[name]))


def resource(
    kind: str, resource_id: str, updated: str | None = "2026-03-14", **fields
) -> dict:
    """Build a synthetic FHIR resource."""
    return {
        "resourceType": kind,
        "id": resource_id,
        "meta": {"lastUpdated": updated},
        **fields,
    }


def patient_reference(patient_id: str) -> dict:
    """Build the ``subject`` field that links a resource to its patient."""
    return {"subject": {"reference": f"Patient/{patient_id}"}}


def bundle(*resources: dict, next_url: str | None = None) -> str:
    """Serialize resources as a FHIR Bundle, for use as a page body."""
    links = [{"relation": "next", "url": next_url}] if next_url else []
    entries = [{"resource": item} for item in resources]
    return json.dumps({"resourceType": "Bundle", "link": links, "entry": entries})


def page(
    kind: str, body: str | None, number: int = 1, day: date = DAY, feed_id: int = 1
) -> dict:
    """Build the record for a landed page."""
    page_key = {
        "feed_id": feed_id,
        "resource_type": kind,
        "batch_date": day,
        "page_number": number,
    }
    return {
        "source_file": f"{feed_id}/{kind}/{day}/page_{number:03d}.json",
        "body": body,
        **page_key,
    }


def make_response(kind: str, body: str | None, number: int = 1, **overrides) -> dict:
    """Build an API response record."""
    request_metadata = {
        "run_at": at("2026-03-15T03:00:00"),
        "api_url_or_params": f"https://fhir.example/{kind}?page={number}",
        "extraction_timestamp": f"2026-03-15T03:00:{number:02d}Z",
    }
    return page(kind, body, number) | request_metadata | overrides


def staged(item: dict, run: str = "2026-03-15") -> dict:
    """Build the staged row for a resource."""
    return {
        "resource_type": item["resourceType"],
        "resource_id": item["id"],
        "resource_json": json.dumps(item, sort_keys=True, separators=(",", ":")),
        "fhir_last_updated": item["meta"]["lastUpdated"],
        "source_file": "page_001.json",
        "run_at": at(run),
    }


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_nulls_first(zip(*columns))


def rows(df, *columns) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted nulls first, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, data_dir) -> list[tuple]:
    """Return a query's results in the same sort order as ``rows``."""
    return _sorted_rows(run_sql(query, data_dir))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    base_types = (
        str(dtype).partition("[")[0].partition("<")[0] for dtype in table.schema.types
    )
    return [
        (name, dtype.removeprefix("large_"))
        for name, dtype in zip(table.column_names, base_types)
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert _columns(actual) == _columns(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df, query: str, data_dir) -> None:
    """Assert that a DataFrame matches the query's column names, types and rows."""
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(table):
    """Crash the table's next write after its files are written but before they are committed."""
    folder_type = type(table.folder)
    original_publish = folder_type.publish_text

    def publish_or_crash(folder, name: str, text: str) -> None:
        if folder.path.startswith(f"{table.path}/"):
            raise SimulatedCrash(table.path)
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folder_type, "publish_text", publish_or_crash)
        yield
