"""Shared DuckDB SQL fragments for timestamps, numbers, JSON fields, entries and current rows.

The queries favour clarity over performance so that they independently verify the Spark jobs.
"""

from carestrata.config import STANDARD_FIELDS

LOAD_TIME = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"
RESOURCE_KEY = "resource_type, resource_id"
PAGE_KEY = "feed_id, resource_type, batch_date, page_number"
RESOURCE_TYPES_ARRAY = "['Patient', 'Encounter', 'Observation', 'Condition']"
LATEST_FIRST_ORDER = "updated_at DESC NULLS LAST, record_hash DESC NULLS LAST"
LOAD_ORDER_WINDOW = f"PARTITION BY {RESOURCE_KEY} ORDER BY valid_from, updated_at NULLS FIRST, record_hash NULLS FIRST"

_TIME_PATTERN = (
    r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)


def instant(expr: str) -> str:
    """Return SQL that parses a FHIR date or datetime string as a timestamp, or NULL if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}(-\d\d(-\d\d({_TIME_PATTERN})?)?)?')
        AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr} || CASE
            WHEN length({expr}) = 4 THEN '-01-01T00:00:00Z'
            WHEN length({expr}) = 7 THEN '-01T00:00:00Z'
            WHEN length({expr}) = 10 THEN 'T00:00:00Z'
            WHEN regexp_matches({expr}, '(Z|[+-]\d\d:\d\d)$') THEN ''
            ELSE 'Z' END AS TIMESTAMPTZ) END"""


def try_parse_date(expr: str) -> str:
    """Return SQL that parses a full ``YYYY-MM-DD`` string as a date, or NULL for anything else."""
    return utc_day(instant(f"(CASE WHEN length({expr}) = 10 THEN {expr} END)"))


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, including the fractional part."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, rounded down.

    Uses integer arithmetic because a double loses precision for intervals spanning centuries.
    """
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({micros} // 1000000 - CAST({micros} % 1000000 < 0 AS INT))"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or NULL if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def trim_to_null(expr: str) -> str:
    """Return SQL that trims surrounding spaces and converts an empty result to NULL."""
    return f"nullif(trim({expr}, ' '), '')"


def try_parse_json_object(expr: str) -> str:
    """Return SQL that parses a string as a single JSON object, or NULL for anything else."""
    parsed = f"TRY_CAST({expr} AS JSON)"
    return f"(CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END)"


def field(json_path: str) -> str:
    """Return SQL that extracts the string at ``json_path`` from ``resource_json``."""
    return f"json_extract_string(TRY_CAST(resource_json AS JSON), '{json_path}')"


def silver_columns_sql(resource_type: str) -> str:
    """Return the select list of standard silver columns for a resource type."""
    json_paths = STANDARD_FIELDS[resource_type]
    return ", ".join(f"{field(path)} AS {name}" for name, path in json_paths.items())


def entries(pages_table: str = "landed_pages") -> str:
    """Return the CTEs ``parsed`` (one row per page) and ``entries`` (one row per bundle entry)."""
    return rf"""
    parsed AS (
        SELECT *, {try_parse_json_object("body")} AS doc, doc IS NOT NULL AS readable,
            json_extract(doc, '$.entry[*]') AS items, CAST(len(items) AS INT) AS entry_count,
            CASE WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT')
                THEN CAST(doc ->> '$.total' AS BIGINT) END AS total,
            [link ->> '$.url' FOR link IN json_extract(doc, '$.link[*]')
                IF (link ->> '$.relation') = 'next'][1] AS next_url
        FROM {pages_table}),
    entries AS (
        SELECT *, resource ->> '$.id' AS resource_id,
            resource ->> '$.meta.lastUpdated' AS fhir_last_updated,
            {instant("fhir_last_updated")} AS updated_at,
            nullif(regexp_replace(json_normalize(resource),
                '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g'), 'null') AS resource_json,
            sha256(resource_json) AS record_hash
        FROM (
            SELECT source_file, {PAGE_KEY}, doc ->> '$.resourceType' AS document_type,
                CAST(generate_subscripts(items, 1) - 1 AS INT) AS entry_index,
                json_extract(unnest(items), '$.resource') AS resource
            FROM parsed))"""


STORED_CTE = f"""
    stored AS (
        SELECT *, {instant("fhir_last_updated")} AS updated_at
        FROM resource_history WHERE resource_id IS NOT NULL)"""

CURRENT_ROWS_CTES = f"""{STORED_CTE},
    live AS (
        SELECT * FROM stored WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY {RESOURCE_KEY}
            ORDER BY extraction_timestamp DESC, {LATEST_FIRST_ORDER}, valid_from DESC) = 1)"""

DELIVERED_CTES = f"""
    delivered AS (
        SELECT *, sha256(resource_json) AS record_hash, {instant("fhir_last_updated")} AS updated_at
        FROM staged_resources WHERE resource_id IS NOT NULL AND resource_json IS NOT NULL),
    newest AS (
        SELECT * FROM delivered
        QUALIFY row_number() OVER (PARTITION BY {RESOURCE_KEY} ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

CALLS_CTES = f"""
    calls AS (
        SELECT *, body IS NULL OR error_message IS NOT NULL AS bad,
            bool_or(bad) OVER (PARTITION BY feed_id, run_at, resource_type, batch_date) AS failed
        FROM (SELECT DISTINCT * FROM api_responses)),
    fetched AS (
        SELECT {PAGE_KEY}, arg_max(body, run_at) AS body FROM calls WHERE NOT failed GROUP BY ALL),
    appended AS (
        SELECT feed_id, run_at, resource_type, CAST(batch_date AS VARCHAR) AS batch_date,
            page_number, api_url_or_params, extraction_timestamp,
            CAST(coalesce(json_array_length({try_parse_json_object("body")}, '$.entry'), 0) AS INT)
                AS record_count,
            'SUCCESS' AS status, error_message
        FROM calls WHERE NOT failed
        UNION ALL
        SELECT feed_id, run_at, resource_type, CAST(batch_date AS VARCHAR), 2, NULL,
            extraction_timestamp, 0, 'FAILED', left(error_message, 1000)
        FROM calls WHERE bad
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, run_at, resource_type, batch_date ORDER BY page_number) = 1)"""


def merged(accepted_table: str) -> str:
    """Return the ``merged`` CTE: an SCD2 merge of ``accepted_table`` into ``stored`` at load time."""
    return f"""
    merged AS (
        SELECT {RESOURCE_KEY}, s.record_hash, s.fhir_last_updated, valid_from,
            if(is_current AND a.resource_id IS NOT NULL, {LOAD_TIME}, valid_to) AS valid_to,
            is_current AND a.resource_id IS NULL AS is_current
        FROM stored s LEFT JOIN {accepted_table} a USING ({RESOURCE_KEY})
        UNION ALL
        SELECT {RESOURCE_KEY}, record_hash, fhir_last_updated, {LOAD_TIME}, NULL, true
        FROM {accepted_table})"""


def is_unchanged(version_alias: str) -> str:
    """Return SQL that checks that a version's resource has current rows and all match its hash."""
    return f"""coalesce((
        SELECT bool_and(s.record_hash IS NOT DISTINCT FROM {version_alias}.record_hash) FROM stored s
        WHERE s.is_current AND s.resource_type = {version_alias}.resource_type
            AND s.resource_id = {version_alias}.resource_id), false)"""


def record_counts(resources_table: str, subject_ref: str) -> str:
    """Return SQL that counts the encounters, observations and conditions for ``subject_ref``."""
    return ", ".join(
        f"""(SELECT count(*) FROM (
                SELECT resource_type, {field("$.subject.reference")} AS subject FROM {resources_table}) r
            WHERE r.resource_type = '{resource_type}' AND r.subject = {subject_ref}) AS {resource_type.lower()}_count"""
        for resource_type in ("Encounter", "Observation", "Condition")
    )
