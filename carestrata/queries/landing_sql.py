"""DuckDB reference SQL for the expected output of the landing zone jobs."""

from carestrata.queries.terms_sql import (
    PAGE_KEY,
    RESOURCE_KEY,
    entries,
    try_parse_json_object,
    utc_day,
)

_FOLDER_KEY = "feed_id, resource_type, batch_date"

PAGE_WINDOW_SCAN = f"""
    WITH {entries()}
    SELECT source_file, {PAGE_KEY}, readable, doc ->> '$.resourceType' AS document_type, total,
        entry_count, next_url
    FROM parsed WHERE batch_date BETWEEN '2026-03-12' AND '2026-03-14'"""

BUNDLE_FLATTEN = f"""
    WITH {entries()}
    SELECT source_file, entry_index, p.resource_type, resource_id, fhir_last_updated,
        resource_json, record_hash
    FROM parsed p LEFT JOIN entries USING (source_file) WHERE readable"""

PAGE_CHAIN_CHECK = f"""
    WITH {entries()},
    flagged AS (
        SELECT *, coalesce(next_url <> '', false) AS continues,
            max(page_number) OVER (PARTITION BY {_FOLDER_KEY}) AS highest
        FROM parsed),
    folders AS (
        SELECT {_FOLDER_KEY}, count(*) AS page_count, highest AS last_page,
            greatest(highest, 0) - count(DISTINCT page_number) FILTER (page_number > 0)
                AS missing_pages,
            count(*) FILTER (NOT readable) AS unreadable_pages,
            count(*) FILTER (readable AND NOT continues AND page_number < highest) AS early_ends,
            bool_or(continues AND page_number = highest) AS open_end
        FROM flagged GROUP BY {_FOLDER_KEY}, highest)
    SELECT *, missing_pages + unreadable_pages + early_ends = 0 AND NOT open_end AS complete
    FROM folders"""

PAGE_TOTAL_RECONCILIATION = f"""
    WITH {entries()},
    folders AS (
        SELECT {_FOLDER_KEY}, arg_min(total, page_number) AS announced,
            CAST(coalesce(sum(entry_count), 0) AS BIGINT) AS entry_count
        FROM parsed GROUP BY ALL),
    own AS (
        SELECT {_FOLDER_KEY}, count(*) AS copies, count(DISTINCT record_hash) AS versions
        FROM entries WHERE (resource ->> '$.resourceType') = resource_type GROUP BY ALL)
    SELECT folders.*, coalesce(versions, 0) AS version_count,
        coalesce(copies - versions, 0) AS repeated_count,
        CASE WHEN announced IS NULL THEN 'unknown' WHEN version_count < announced THEN 'short'
            WHEN version_count = announced THEN 'exact' ELSE 'surplus' END AS verdict
    FROM folders LEFT JOIN own USING ({_FOLDER_KEY})"""

ENTRY_VALIDATION = f"""
    WITH {entries()}
    SELECT source_file, entry_index, resource_id, CASE
        WHEN json_type(resource) IS DISTINCT FROM 'OBJECT' THEN 'no_resource'
        WHEN (resource ->> '$.resourceType') IS DISTINCT FROM resource_type THEN 'wrong_type'
        WHEN resource_id IS NULL THEN 'no_id'
        WHEN updated_at IS NULL THEN 'no_update_time'
        WHEN {utc_day("updated_at")} <> batch_date THEN 'outside_day' END AS reason
    FROM entries WHERE document_type = 'Bundle' AND reason IS NOT NULL
    UNION ALL
    SELECT source_file, NULL, NULL, if(readable, 'not_a_bundle', 'unreadable_page')
    FROM parsed WHERE (doc ->> '$.resourceType') IS DISTINCT FROM 'Bundle'"""

BRONZE_PAGE_LINEAGE = f"""
    WITH {entries()},
    versions AS (
        SELECT *, count(DISTINCT source_file) OVER same AS page_count
        FROM entries WHERE resource_id IS NOT NULL
        WINDOW same AS (PARTITION BY {RESOURCE_KEY}, record_hash)
        QUALIFY row_number() OVER (same ORDER BY batch_date, feed_id, page_number) = 1)
    SELECT v.resource_type, resource_id, record_hash, page_count, source_file,
        extraction_timestamp, save_timestamp, api_url_or_params
    FROM versions v LEFT JOIN audit_log a
        ON status = 'SUCCESS' AND a.feed_id = v.feed_id AND a.resource_type = v.resource_type
        AND a.page_number = v.page_number AND a.batch_date = CAST(v.batch_date AS VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY v.resource_type, resource_id, record_hash
        ORDER BY extraction_timestamp DESC) = 1"""

BRONZE_BACKLOG = f"""
    WITH {entries()},
    versions AS (
        SELECT DISTINCT {_FOLDER_KEY}, resource_id, record_hash, NOT EXISTS (
            SELECT 1 FROM resource_history h WHERE h.resource_type = e.resource_type
                AND h.resource_id = e.resource_id AND h.record_hash = e.record_hash) AS waiting
        FROM entries e WHERE resource_id IS NOT NULL)
    SELECT {_FOLDER_KEY}, count(*) AS landed_versions, count(*) FILTER (waiting) AS waiting_versions,
        min(resource_id) FILTER (waiting) AS first_waiting_id
    FROM versions GROUP BY ALL"""

LANDING_COMPACTION = """
    SELECT resource_type, batch_date, count(*) AS page_count,
        count(DISTINCT feed_id) AS feed_count, CAST(sum(strlen(body)) AS BIGINT) AS total_bytes,
        max(strlen(body)) AS largest_bytes,
        CAST(sum(CAST('0x' || left(sha256(body), 8) AS BIGINT)) AS BIGINT) AS checksum
    FROM landed_pages GROUP BY ALL"""

RESOURCE_SCHEMA_DRIFT = f"""
    WITH RECURSIVE documents AS (
        SELECT row_number() OVER () AS row_id, *, {try_parse_json_object("resource_json")} AS doc FROM (
            SELECT resource_type, resource_json, true AS stored FROM resource_history
            UNION ALL SELECT resource_type, resource_json, false FROM staged_resources)),
    nodes AS (
        SELECT row_id, resource_type, stored, '$' AS json_path, doc AS node FROM documents
        UNION ALL
        SELECT row_id, resource_type, stored,
            json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
        FROM nodes, json_each(node) child WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
    SELECT resource_type, json_path,
        CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
        count(DISTINCT row_id) FILTER (stored) AS stored_rows,
        count(DISTINCT row_id) FILTER (NOT stored) AS staged_rows,
        CASE WHEN stored_rows = 0 THEN 'new' WHEN staged_rows = 0 THEN 'gone'
            ELSE 'shared' END AS drift
    FROM nodes WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT') GROUP BY 1, 2, 3"""
