"""DuckDB reference SQL for the expected output of the history jobs."""

from carestrata.queries.terms_sql import (
    DELIVERED_CTES,
    LOAD_ORDER_WINDOW,
    LATEST_FIRST_ORDER,
    RESOURCE_KEY,
    STORED_CTE,
    field,
    silver_columns_sql,
    is_unchanged,
    try_parse_json_object,
    merged,
    record_counts,
    seconds_between,
    utc_day,
)

_LATEST_CURRENT_CTE = f"""
    newest_current AS (
        SELECT {RESOURCE_KEY}, record_hash AS old_hash, updated_at AS old_time,
            count(*) OVER (PARTITION BY {RESOURCE_KEY}) AS current_rows
        FROM stored WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY {RESOURCE_KEY} ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


def _snapshot_as_of_sql(as_of_date: str) -> str:
    as_of_ts = f"TIMESTAMPTZ '{as_of_date} 00:00:00+00'"
    return f"""
        SELECT {RESOURCE_KEY}, record_hash, resource_json, fhir_last_updated, valid_from, valid_to,
            count(*) OVER (PARTITION BY {RESOURCE_KEY}) AS valid_rows
        FROM stored WHERE valid_from <= {as_of_ts} AND (valid_to IS NULL OR valid_to > {as_of_ts})
        QUALIFY row_number() OVER (
            PARTITION BY {RESOURCE_KEY} ORDER BY valid_from DESC, {LATEST_FIRST_ORDER}) = 1"""


DEDUPE_VERSIONS = f"""
    WITH {DELIVERED_CTES}
    SELECT {RESOURCE_KEY}, record_hash, count(*) AS delivery_count, count(DISTINCT run_at) AS run_count,
        min(run_at) AS first_run_at, max(run_at) AS last_run_at,
        first(source_file ORDER BY run_at, source_file) AS source_file
    FROM delivered GROUP BY ALL"""

SCD2_CHANGE_SET = f"""
    WITH {STORED_CTE}, {DELIVERED_CTES}, {_LATEST_CURRENT_CTE},
    judged AS (
        SELECT *, CASE WHEN current_rows IS NULL THEN 'new'
            WHEN {is_unchanged("n")} THEN 'unchanged' ELSE 'changed' END AS action
        FROM newest n LEFT JOIN newest_current USING ({RESOURCE_KEY}))
    SELECT {RESOURCE_KEY}, action, record_hash AS new_hash, old_hash,
        if(action = 'changed', current_rows, 0) AS rows_to_close,
        coalesce(updated_at < old_time, false) AS is_late
    FROM judged"""

SCD2_MERGE = f"""
    WITH {STORED_CTE}, {DELIVERED_CTES},
    accepted AS (SELECT * FROM newest n WHERE NOT {is_unchanged("n")}), {merged("accepted")}
    SELECT * EXCLUDE (fhir_last_updated) FROM merged"""

SCD2_MERGE_SKIP_LATE = f"""
    WITH {STORED_CTE}, {DELIVERED_CTES}, {_LATEST_CURRENT_CTE},
    accepted AS (
        SELECT * FROM newest LEFT JOIN newest_current USING ({RESOURCE_KEY})
        WHERE current_rows IS NULL OR record_hash IS DISTINCT FROM old_hash AND (
            updated_at IS NULL OR old_time IS NULL OR updated_at > old_time
            OR updated_at = old_time AND record_hash > coalesce(old_hash, ''))),
    {merged("accepted")}
    SELECT * EXCLUDE (fhir_last_updated) FROM merged"""

BRONZE_RUN_BACKFILL = f"""
    WITH {STORED_CTE}, {DELIVERED_CTES},
    runs AS (
        SELECT * FROM delivered d
        WHERE NOT EXISTS (
            SELECT 1 FROM stored s WHERE s.resource_type = d.resource_type
                AND s.resource_id = d.resource_id AND s.valid_from >= d.run_at)
        QUALIFY row_number() OVER (PARTITION BY {RESOURCE_KEY}, run_at ORDER BY {LATEST_FIRST_ORDER}) = 1),
    compared AS (
        SELECT *, lag(record_hash) OVER (PARTITION BY {RESOURCE_KEY} ORDER BY run_at) AS hash_before
        FROM runs),
    added AS (
        SELECT {RESOURCE_KEY}, record_hash, run_at,
            lead(run_at) OVER (PARTITION BY {RESOURCE_KEY} ORDER BY run_at) AS next_run
        FROM compared c WHERE NOT coalesce(hash_before = record_hash, {is_unchanged("c")})),
    firsts AS (SELECT {RESOURCE_KEY}, min(run_at) AS closed_at FROM added GROUP BY ALL)
    SELECT {RESOURCE_KEY}, record_hash, valid_from,
        if(is_current, coalesce(closed_at, valid_to), valid_to) AS valid_to,
        is_current AND closed_at IS NULL AS is_current
    FROM stored LEFT JOIN firsts USING ({RESOURCE_KEY})
    UNION ALL SELECT *, next_run IS NULL FROM added"""

SCD2_SOURCE_TIME_HISTORY = f"""
    WITH {STORED_CTE}, {DELIVERED_CTES},
    pooled AS (
        SELECT {RESOURCE_KEY}, updated_at, record_hash FROM stored
        UNION SELECT {RESOURCE_KEY}, updated_at, record_hash FROM delivered),
    changes AS (
        SELECT * FROM pooled WHERE updated_at IS NOT NULL AND record_hash IS NOT NULL
        QUALIFY record_hash IS DISTINCT FROM
            lag(record_hash) OVER (PARTITION BY {RESOURCE_KEY} ORDER BY updated_at, record_hash))
    SELECT {RESOURCE_KEY}, CAST(row_number() OVER w AS INT) AS version, record_hash,
        updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
        valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY {RESOURCE_KEY} ORDER BY updated_at, record_hash)"""

SCD2_REPAIR = f"""
    WITH {STORED_CTE},
    loads AS (
        SELECT * FROM stored QUALIFY row_number() OVER (
            PARTITION BY {RESOURCE_KEY}, valid_from ORDER BY {LATEST_FIRST_ORDER}) = 1),
    kept AS (
        SELECT * FROM loads WINDOW w AS ({LOAD_ORDER_WINDOW})
        QUALIFY row_number() OVER w = 1 OR record_hash IS DISTINCT FROM lag(record_hash) OVER w)
    SELECT {RESOURCE_KEY}, valid_from, record_hash, fhir_last_updated,
        lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
    FROM kept WINDOW w AS ({LOAD_ORDER_WINDOW})"""

SCD2_CONTENT_VERSIONS = rf"""
    WITH {STORED_CTE},
    contents AS (
        SELECT *, regexp_replace(
            json_normalize(json_remove({try_parse_json_object("resource_json")}, '$.meta')),
            '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS content
        FROM stored WHERE content IS NOT NULL),
    flagged AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER ({LOAD_ORDER_WINDOW}) AS starts
        FROM contents),
    numbered AS (
        SELECT *, CAST(count_if(starts) OVER ({LOAD_ORDER_WINDOW}) AS INT) AS version FROM flagged)
    SELECT {RESOURCE_KEY}, version, max(record_hash) FILTER (starts) AS first_hash,
        min(valid_from) AS valid_from,
        lead(min(valid_from)) OVER (PARTITION BY {RESOURCE_KEY} ORDER BY version) AS valid_to,
        count(*) AS stored_rows
    FROM numbered GROUP BY {RESOURCE_KEY}, version"""

SCD2_VERSION_NUMBER = f"""
    WITH {STORED_CTE}
    SELECT {RESOURCE_KEY}, CAST(row_number() OVER ({LOAD_ORDER_WINDOW}) AS INT) AS version,
        CAST(count(*) OVER (PARTITION BY {RESOURCE_KEY}) AS INT) AS version_count, record_hash,
        lag(record_hash) OVER ({LOAD_ORDER_WINDOW}) AS previous_hash,
        record_hash IS NOT NULL AND row_number() OVER (
            PARTITION BY {RESOURCE_KEY}, record_hash ORDER BY valid_from) > 1 AS seen_before,
        valid_from, valid_to, is_current
    FROM stored"""

SCD2_AS_OF = f"WITH {STORED_CTE} {_snapshot_as_of_sql('2026-03-08')}"

PATIENT_SUMMARY_AS_OF = f"""
    WITH {STORED_CTE}, contents AS ({_snapshot_as_of_sql("2026-03-08")})
    SELECT resource_id AS patient_id, {silver_columns_sql("Patient")},
        {record_counts("contents", "'Patient/' || p.resource_id")}
    FROM contents p WHERE resource_type = 'Patient'"""

SCD2_SNAPSHOT_DIFF = f"""
    WITH {STORED_CTE}, a AS ({_snapshot_as_of_sql("2026-02-15")}), b AS ({_snapshot_as_of_sql("2026-03-15")})
    SELECT {RESOURCE_KEY},
        CASE WHEN a.valid_from IS NULL THEN 'added' WHEN b.valid_from IS NULL THEN 'removed'
            WHEN a.record_hash IS DISTINCT FROM b.record_hash THEN 'changed' END AS change,
        a.record_hash AS old_hash, b.record_hash AS new_hash,
        a.valid_from AS old_valid_from, b.valid_from AS new_valid_from
    FROM a FULL JOIN b USING ({RESOURCE_KEY}) WHERE change IS NOT NULL"""

SCD2_INTEGRITY_CHECK = f"""
    WITH {STORED_CTE},
    paired AS (
        SELECT *, lead(valid_from) OVER w AS next_from, lead(record_hash) OVER w AS next_hash,
            lead(updated_at) OVER w AS next_time
        FROM stored WINDOW w AS ({LOAD_ORDER_WINDOW}))
    SELECT {RESOURCE_KEY}, count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (is_current <> (valid_to IS NULL) OR valid_to < valid_from) AS bad_rows,
        count(*) FILTER (valid_to < next_from) AS gaps,
        count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS "overlaps",
        count(*) FILTER (record_hash = next_hash) AS repeats,
        count(*) FILTER (next_time < updated_at) AS regressions
    FROM paired GROUP BY ALL
    HAVING current_rows <> 1 OR bad_rows + gaps + "overlaps" + repeats + regressions > 0"""

FIELD_CHANGE_LOG = f"""
    WITH {STORED_CTE},
    numbered AS (
        SELECT *, CAST(row_number() OVER ({LOAD_ORDER_WINDOW}) AS INT) AS version FROM stored),
    mapped AS (
        SELECT *, json_extract_string(TRY_CAST(resource_json AS JSON), json_path) AS new_value
        FROM numbered JOIN field_map USING (resource_type))
    SELECT {RESOURCE_KEY}, version, column_name, valid_from AS changed_at,
        lag(new_value) OVER (PARTITION BY {RESOURCE_KEY}, column_name ORDER BY version) AS old_value,
        new_value
    FROM mapped QUALIFY version > 1 AND old_value IS DISTINCT FROM new_value"""

HISTORY_PREVIEW = """
    SELECT resource_type,
        CAST(row_number() OVER (PARTITION BY resource_type
            ORDER BY resource_id, valid_from, record_hash NULLS FIRST) AS INT) AS position,
        resource_id, record_hash, valid_from,
        count(*) OVER (PARTITION BY resource_type) AS current_rows, stored_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY resource_type) AS stored_rows FROM resource_history)
    WHERE is_current AND resource_id IS NOT NULL QUALIFY position <= 5"""

HISTORY_DAILY_COUNTS = f"""
    WITH {STORED_CTE},
    dated AS (
        SELECT *, {utc_day("valid_from")} AS opens, {utc_day("valid_to")} AS closes,
            min(opens) OVER (PARTITION BY {RESOURCE_KEY}) AS arrives
        FROM stored)
    SELECT resource_type, day, count(*) FILTER (opens = day) AS added,
        count(*) FILTER (closes = day) AS closed,
        count(DISTINCT resource_id) FILTER (arrives = day) AS new_resources,
        count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_rows,
        count(DISTINCT resource_id) FILTER (opens <= day) AS known_resources
    FROM dated, (SELECT DATE '2026-01-01' + CAST(range AS INT) AS day FROM range(73))
    GROUP BY ALL"""

ENCOUNTER_STATUS_TRANSITIONS = f"""
    WITH {STORED_CTE},
    spells AS (
        SELECT *, {field("$.status")} AS status FROM stored
        WHERE resource_type = 'Encounter' AND updated_at IS NOT NULL AND status IS NOT NULL
        QUALIFY status IS DISTINCT FROM lag(status) OVER (
            PARTITION BY resource_id ORDER BY updated_at, record_hash NULLS FIRST, valid_from)),
    moves AS (
        SELECT resource_id, status AS from_status, lead(status) OVER w AS to_status,
            {seconds_between("updated_at", "lead(updated_at) OVER w")} AS lasted
        FROM spells WINDOW w AS (
            PARTITION BY resource_id ORDER BY updated_at, record_hash NULLS FIRST, valid_from))
    SELECT from_status, to_status, count(*) AS transition_count,
        count(DISTINCT resource_id) AS encounter_count, avg(lasted) AS mean_seconds,
        max(lasted) AS max_seconds
    FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

ENCOUNTER_PATIENT_AS_OF = f"""
    WITH {STORED_CTE},
    e AS (SELECT *, {silver_columns_sql("Encounter")} FROM stored WHERE resource_type = 'Encounter'),
    p AS (SELECT *, {silver_columns_sql("Patient")} FROM stored WHERE resource_type = 'Patient')
    SELECT e.resource_id AS encounter_id, e.record_hash AS encounter_hash, e.valid_from, status,
        patient_ref, p.record_hash AS patient_hash, p.valid_from AS patient_valid_from,
        family_name, given_name, gender
    FROM e LEFT JOIN p ON patient_ref = 'Patient/' || p.resource_id AND p.valid_from <= e.valid_from
    QUALIFY row_number() OVER (PARTITION BY e.resource_id, e.record_hash, e.valid_from ORDER BY
        p.valid_from DESC, p.updated_at DESC NULLS LAST, p.record_hash DESC NULLS LAST) = 1"""
