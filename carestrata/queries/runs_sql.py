"""DuckDB reference SQL for the expected output of the end-to-end pipeline runs."""

from carestrata.queries.terms_sql import (
    PAGE_KEY,
    CALLS_CTES,
    RESOURCE_TYPES_ARRAY,
    CURRENT_ROWS_CTES,
    LOAD_TIME,
    LATEST_FIRST_ORDER,
    RESOURCE_KEY,
    entries,
    field,
    silver_columns_sql,
    is_unchanged,
    merged,
    record_counts,
    try_parse_date,
)

_CANDIDATES_CTE = f"""
    candidates AS (
        SELECT * FROM entries WHERE resource_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {RESOURCE_KEY} ORDER BY {LATEST_FIRST_ORDER}, source_file) = 1)"""

_CONTENTS_CTES = f"""{_CANDIDATES_CTE}, {CURRENT_ROWS_CTES},
    accepted AS (SELECT * FROM candidates c WHERE NOT {is_unchanged("c")}),
    contents AS (
        SELECT {RESOURCE_KEY}, resource_json FROM accepted
        UNION ALL
        SELECT {RESOURCE_KEY}, resource_json FROM live ANTI JOIN accepted USING ({RESOURCE_KEY}))"""

_LANDED_DAYS_FILTER = "batch_date BETWEEN '2026-03-01' AND '2026-03-14'"
_DAILY_WINDOW_FILTER = "batch_date BETWEEN '2026-03-13' AND '2026-03-15'"

_FOLDER_KEY = "feed_id, resource_type, batch_date"
_VERSION_COLUMNS = f"{RESOURCE_KEY}, record_hash, fhir_last_updated, resource_json"

_LANDING_CTE = f"""
    landing AS (
        SELECT '' AS source_file, {PAGE_KEY}, coalesce(f.body, l.body) AS body
        FROM landed_pages l FULL JOIN fetched f USING ({PAGE_KEY}))"""

_DAILY_RUN_CTES = f"""{CALLS_CTES}, {_LANDING_CTE}, {entries(f"landing WHERE {_DAILY_WINDOW_FILTER}")}, {_CONTENTS_CTES}"""

# Excludes save_timestamp, which is set at write time.
APPENDED_AUDIT_ROWS = f"WITH {CALLS_CTES} SELECT * FROM appended"

RAW_LANDING_RERUN = f"""
    WITH {CALLS_CTES}
    SELECT {PAGE_KEY}, printf('page_%03d.json', page_number) AS file_name,
        sha256(coalesce(f.body, l.body)) AS body_hash,
        strlen(coalesce(f.body, l.body)) AS body_bytes,
        CASE WHEN f.body IS NULL THEN 'kept' WHEN l.body IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome
    FROM landed_pages l FULL JOIN fetched f USING ({PAGE_KEY})"""

BRONZE_FIRST_LOAD = f"""
    WITH {entries()}, {_CANDIDATES_CTE},
    stamps AS (
        SELECT * FROM audit_log WHERE status = 'SUCCESS'
        QUALIFY row_number() OVER (PARTITION BY feed_id, resource_type
            ORDER BY extraction_timestamp DESC, batch_date DESC, page_number DESC NULLS LAST) = 1)
    SELECT {RESOURCE_KEY}, resource_json, fhir_last_updated, source_file, record_hash,
        coalesce(extraction_timestamp, '2026-03-16T00:00:00Z') AS extraction_timestamp,
        regexp_extract(api_url_or_params, '^https?://[^ ]+') AS api_url_or_params,
        {LOAD_TIME} AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current
    FROM candidates LEFT JOIN stamps USING (feed_id, resource_type)"""

BRONZE_INCREMENTAL_LOAD = f"""
    WITH {entries(f"landed_pages WHERE {_LANDED_DAYS_FILTER}")}, {_CONTENTS_CTES}, {merged("accepted")}
    SELECT * FROM merged"""

DAILY_RUN = f"""
    WITH {_DAILY_RUN_CTES}
    SELECT resource_id AS patient_id, {silver_columns_sql("Patient")},
        {record_counts("contents", "'Patient/' || p.resource_id")}
    FROM contents p WHERE resource_type = 'Patient'"""

_TYPE_COUNTS_CTES = f"""{_DAILY_RUN_CTES},
    types AS (
        SELECT kind,
            (SELECT count(*) FROM resource_history WHERE resource_type = kind) AS old_versions,
            (SELECT count(*) FROM accepted WHERE resource_type = kind) AS added,
            (SELECT count(*) FROM resource_history WHERE resource_type = kind AND is_current)
                AS old_current,
            (SELECT count(*) FROM stored SEMI JOIN accepted USING ({RESOURCE_KEY})
                WHERE resource_type = kind AND is_current) AS closed,
            (SELECT count(*) FROM live WHERE resource_type = kind) AS old_resources,
            (SELECT count(*) FROM contents WHERE resource_type = kind) AS resources
        FROM (SELECT unnest({RESOURCE_TYPES_ARRAY}) AS kind))"""

DAILY_RUN_RESTART = f"""
    WITH {_TYPE_COUNTS_CTES}
    SELECT 'raw' AS layer, 'landing' AS table_name, count(*) AS row_count FROM (
        SELECT {PAGE_KEY} FROM landed_pages
        UNION SELECT {PAGE_KEY} FROM fetched WHERE {_DAILY_WINDOW_FILTER})
    UNION ALL
    SELECT 'raw', 'audit_log', (SELECT count(*) FROM audit_log) + count(*)
    FROM appended WHERE {_DAILY_WINDOW_FILTER}
    UNION ALL SELECT 'bronze', lower(kind), old_versions + added FROM types
    UNION ALL SELECT 'silver', lower(kind), resources FROM types
    UNION ALL SELECT 'gold', 'patient_summary', resources FROM types WHERE kind = 'Patient'
    UNION ALL SELECT 'gold', 'encounter_detail', resources FROM types WHERE kind = 'Encounter'
    UNION ALL SELECT 'gold', 'condition_by_patient', resources FROM types WHERE kind = 'Condition'
    """

LAYER_BY_LAYER_RUN = f"""
    WITH {_TYPE_COUNTS_CTES},
    tasks AS (SELECT CAST(unnest(range(1, 6)) AS INT) AS task),
    reports(kind, report) AS (VALUES ('Patient', 'patient_summary'),
        ('Encounter', 'encounter_detail'), ('Condition', 'condition_by_patient'))
    SELECT task, 'raw.pipeline_audit_log' AS table_name,
        (SELECT count(*) FROM audit_log) + (SELECT count(*) FROM appended WHERE {_DAILY_WINDOW_FILTER})
            AS row_count,
        CAST(NULL AS BIGINT) AS current_rows
    FROM tasks
    UNION ALL
    SELECT task, 'bronze.' || lower(kind), old_versions + if(task >= 2, added, 0),
        old_current + if(task >= 2, added - closed, 0)
    FROM tasks, types
    UNION ALL
    SELECT task, 'silver.' || lower(kind), if(task >= 4, resources, old_resources), NULL
    FROM tasks, types
    UNION ALL
    SELECT task, 'gold.' || report, if(task = 5, resources, old_resources), NULL
    FROM tasks, types JOIN reports USING (kind)"""

DAILY_RUN_INCREMENTAL = f"""
    WITH {CALLS_CTES}, {CURRENT_ROWS_CTES},
    first_newest AS (
        WITH {entries("landed_pages WHERE batch_date BETWEEN '2026-03-12' AND '2026-03-14'")},
        {_CANDIDATES_CTE} SELECT * FROM candidates),
    second_newest AS (
        WITH {_LANDING_CTE}, {entries(f"landing WHERE {_DAILY_WINDOW_FILTER}")}, {_CANDIDATES_CTE}
        SELECT * FROM candidates),
    first_added AS (SELECT * FROM first_newest c WHERE NOT {is_unchanged("c")}),
    second_added AS (
        SELECT c.* FROM second_newest c LEFT JOIN first_added f USING ({RESOURCE_KEY})
        WHERE NOT coalesce(f.record_hash = c.record_hash, {is_unchanged("c")})),
    between_runs AS (
        SELECT {_VERSION_COLUMNS}, {LOAD_TIME} - INTERVAL 24 HOURS AS valid_from FROM first_added
        UNION ALL
        SELECT {_VERSION_COLUMNS}, valid_from FROM live ANTI JOIN first_added USING ({RESOURCE_KEY})),
    afterwards AS (
        SELECT *, 'kept' AS action FROM between_runs ANTI JOIN second_added USING ({RESOURCE_KEY})
        UNION ALL
        SELECT {_VERSION_COLUMNS}, {LOAD_TIME}, if(known, 'updated', 'inserted') FROM second_added
        LEFT JOIN (SELECT {RESOURCE_KEY}, true AS known FROM between_runs) USING ({RESOURCE_KEY}))
    SELECT {RESOURCE_KEY}, record_hash, fhir_last_updated, valid_from,
        if(resource_type = 'Patient', {field("$.name[0].family")}, NULL) AS family_name,
        if(resource_type = 'Patient', NULL, {field("$.subject.reference")}) AS patient_ref, action
    FROM afterwards WHERE resource_type IN {RESOURCE_TYPES_ARRAY}"""

OUTAGE_CATCH_UP = f"""
    WITH {CALLS_CTES},
    marks AS (
        SELECT feed_id, resource_type, max(day) AS mark
        FROM (SELECT *, {try_parse_date("batch_date")} AS day FROM audit_log WHERE status = 'SUCCESS')
        WHERE day <= '2026-03-20' GROUP BY ALL),
    planned AS (
        SELECT feed_id, resource_type, CAST(unnest(generate_series(
            coalesce(mark, '2026-03-18'), DATE '2026-03-20', INTERVAL 1 DAY)) AS DATE) AS batch_date
        FROM (SELECT feed_id, unnest({RESOURCE_TYPES_ARRAY}) AS resource_type FROM feeds)
        LEFT JOIN marks USING (feed_id, resource_type)),
    {_LANDING_CTE}, {entries(f"landing SEMI JOIN planned USING ({_FOLDER_KEY})")}, {_CONTENTS_CTES},
    outcomes AS (
        SELECT {_FOLDER_KEY}, if(bool_and(failed), 'failed', 'landed') AS told FROM calls GROUP BY ALL),
    files AS (
        SELECT {_FOLDER_KEY}, count(*) AS pages, sum(entry_count) AS held FROM parsed GROUP BY ALL),
    gains AS (
        SELECT {_FOLDER_KEY}, count(DISTINCT record_hash) AS added
        FROM entries SEMI JOIN accepted USING ({RESOURCE_KEY}, record_hash) GROUP BY ALL)
    SELECT {_FOLDER_KEY}, coalesce(told, 'unanswered') AS outcome, coalesce(pages, 0) AS page_count,
        CAST(coalesce(held, 0) AS BIGINT) AS entry_count, coalesce(added, 0) AS added_count
    FROM planned LEFT JOIN outcomes USING ({_FOLDER_KEY}) LEFT JOIN files USING ({_FOLDER_KEY})
    LEFT JOIN gains USING ({_FOLDER_KEY})"""

SELECTED_RESOURCES_RUN = f"""
    WITH {entries(f"landed_pages WHERE resource_type = 'Condition' AND {_LANDED_DAYS_FILTER}")},
    {_CONTENTS_CTES},
    c AS (SELECT *, {silver_columns_sql("Condition")} FROM contents WHERE resource_type = 'Condition'),
    p AS (SELECT *, {silver_columns_sql("Patient")} FROM contents WHERE resource_type = 'Patient')
    SELECT c.resource_id AS condition_id, patient_ref, family_name, given_name, code_text,
        clinical_status, onset_datetime, recorded_date
    FROM c LEFT JOIN p ON patient_ref = 'Patient/' || p.resource_id"""


def encounter_detail_sql(pages_relation: str) -> str:
    """Build the encounter detail query from the latest entry per resource in ``pages_relation``."""
    return f"""
    WITH {CALLS_CTES}, {entries(pages_relation)}, {_CANDIDATES_CTE},
    e AS (SELECT *, {silver_columns_sql("Encounter")} FROM candidates WHERE resource_type = 'Encounter'),
    p AS (SELECT *, {silver_columns_sql("Patient")} FROM candidates WHERE resource_type = 'Patient')
    SELECT e.resource_id AS encounter_id, status, class_code, period_start, period_end,
        patient_ref, family_name, given_name, gender
    FROM e LEFT JOIN p ON patient_ref = 'Patient/' || p.resource_id"""


REPLAY_FROM_LANDING = encounter_detail_sql("landed_pages")
