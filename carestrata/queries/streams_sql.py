"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from carestrata.queries.runs_sql import encounter_detail_sql
from carestrata.queries.terms_sql import (
    DELIVERED_CTES,
    RESOURCE_KEY,
    entries,
    field,
    silver_columns_sql,
    instant,
)

STREAM_PAGES_TO_VERSIONS = f"""
    WITH {entries()}
    SELECT DISTINCT {RESOURCE_KEY}, record_hash, resource_json, fhir_last_updated
    FROM entries WHERE resource_id IS NOT NULL"""

STREAM_LANDING_TO_GOLD = encounter_detail_sql(
    "(FROM landed_pages UNION ALL BY NAME FROM fetched)"
)

STREAM_SCD2_HISTORY = f"""
    WITH {DELIVERED_CTES},
    versions AS (
        SELECT {RESOURCE_KEY}, record_hash, min(updated_at) AS valid_from
        FROM delivered WHERE updated_at IS NOT NULL GROUP BY ALL)
    SELECT *, lead(valid_from) OVER (
        PARTITION BY {RESOURCE_KEY} ORDER BY valid_from, record_hash) AS valid_to,
        valid_to IS NULL AS is_current
    FROM versions"""

STREAM_SILVER_UPSERT = f"""
    WITH {DELIVERED_CTES}
    SELECT resource_id, {silver_columns_sql("Encounter")}, updated_at AS last_updated, record_hash
    FROM newest WHERE resource_type = 'Encounter'"""

STREAM_PATIENT_SUMMARY = f"""
    WITH {DELIVERED_CTES}
    SELECT if(resource_type = 'Patient', 'Patient/' || resource_id, {field("$.subject.reference")})
            AS patient_ref,
        bool_or(resource_type = 'Patient') AS patient_known,
        count(*) FILTER (resource_type = 'Encounter') AS encounter_count,
        count(*) FILTER (resource_type = 'Observation') AS observation_count,
        count(*) FILTER (resource_type = 'Condition') AS condition_count
    FROM newest
    WHERE resource_type IN ('Patient', 'Encounter', 'Observation', 'Condition')
        AND patient_ref IS NOT NULL
    GROUP BY 1"""

STREAM_AUDIT_WINDOWS = f"""
    WITH calls AS (SELECT DISTINCT *, {instant("extraction_timestamp")} AS called_at FROM audit_log)
    SELECT resource_type, to_timestamp(floor(epoch(called_at) / 600) * 600) AS window_start,
        count(*) AS call_count, count(*) FILTER (status = 'SUCCESS') AS page_count,
        CAST(sum(if(status = 'SUCCESS', calls.record_count, 0)) AS BIGINT) AS record_count,
        count(*) FILTER (status = 'FAILED') AS failure_count,
        failure_count / call_count AS failure_rate
    FROM calls WHERE called_at IS NOT NULL GROUP BY 1, 2"""
