"""DuckDB reference queries for the fetch planning and audit jobs."""

from carestrata.queries.terms_sql import (
    PAGE_KEY,
    CALLS_CTES,
    RESOURCE_TYPES_ARRAY,
    entries,
    instant,
    utc_day,
    try_parse_date,
    whole_seconds_between,
)

_AUDIT_LOG_CTE = f"""
    log AS (
        SELECT DISTINCT *, {instant("extraction_timestamp")} AS called_at,
            {try_parse_date("batch_date")} AS batch_day, status = 'SUCCESS' AS good,
            status = 'FAILED' AS failed
        FROM audit_log)"""

EXTRACTION_PLAN = """
    SELECT feed_id, resource_type, batch_date,
        CAST(row_number() OVER (PARTITION BY feed_id ORDER BY place, batch_date) AS INT) AS step,
        base_url || '/' || resource_type AS search_url, 'ge' || batch_date AS lower_bound,
        'lt' || (batch_date + 1) AS upper_bound, 50 AS page_size,
        feed_id || '/' || resource_type || '/' || batch_date AS folder
    FROM feeds,
        (VALUES ('Patient', 1), ('Observation', 2), ('Condition', 3)) types(resource_type, place),
        (SELECT DATE '2026-03-01' + CAST(range AS INT) AS batch_date FROM range(15))"""

_FETCH_KEY = "feed_id, run_at, resource_type, batch_date"

FETCH_PAGING_CHECK = f"""
    WITH {CALLS_CTES}, {entries("(SELECT '' AS source_file, * FROM calls)")},
    links AS (
        SELECT {_FETCH_KEY}, page_number + 1 AS page_number, next_url AS api_url_or_params,
            true AS linked
        FROM parsed WHERE NOT bad AND next_url <> '')
    SELECT {_FETCH_KEY}, count(bad) AS call_count, count(*) FILTER (bad) AS failed_calls,
        count(*) FILTER (linked IS NULL AND page_number <> 1) AS stray_calls,
        count(*) FILTER (bad IS NULL) AS unfollowed_links,
        failed_calls + stray_calls + unfollowed_links = 0 AS complete
    FROM calls FULL JOIN links USING ({_FETCH_KEY}, page_number, api_url_or_params)
    GROUP BY 1, 2, 3, 4"""

AUDIT_MISSING_DAYS = f"""
    WITH {_AUDIT_LOG_CTE},
    planned AS (
        SELECT feed_id, resource_type, DATE '2026-03-01' + CAST(range AS INT) AS batch_day
        FROM feeds, (SELECT unnest({RESOURCE_TYPES_ARRAY}) AS resource_type), range(14))
    SELECT feed_id, resource_type, batch_day AS batch_date,
        CASE WHEN bool_or(good) THEN 'fetched_early' WHEN bool_or(failed) THEN 'failed'
            ELSE 'never_tried' END AS state,
        count(*) FILTER (failed) AS failure_count
    FROM planned LEFT JOIN log USING (feed_id, resource_type, batch_day)
    GROUP BY 1, 2, 3 HAVING count(*) FILTER (good AND {utc_day("called_at")} > batch_day) = 0"""

AUDIT_LATEST_SUCCESS = """
    SELECT feed_id, resource_type, extraction_timestamp, batch_date, page_number, record_count,
        regexp_extract(api_url_or_params, '^https?://[^ ]+') AS api_url
    FROM audit_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY feed_id, resource_type
        ORDER BY extraction_timestamp DESC, batch_date DESC, page_number DESC NULLS LAST) = 1"""

AUDIT_RECENT = """
    SELECT CAST(row_number() OVER (
        ORDER BY save_timestamp DESC NULLS LAST, extraction_timestamp DESC, feed_id,
            resource_type, batch_date, page_number NULLS FIRST) AS INT) AS position, *
    FROM audit_log QUALIFY position <= 20"""

AUDIT_FAILURE_RECOVERY = f"""
    WITH {_AUDIT_LOG_CTE},
    failures AS (
        SELECT *, (
            SELECT min(s.called_at) FROM log s
            WHERE s.good AND s.called_at > f.called_at AND s.feed_id = f.feed_id
                AND s.resource_type = f.resource_type AND s.batch_date = f.batch_date
            ) AS recovered_at
        FROM log f WHERE failed)
    SELECT {PAGE_KEY}, extraction_timestamp, error_message, recovered_at,
        {whole_seconds_between("called_at", "recovered_at")} AS delay_seconds,
        recovered_at IS NULL AS is_open
    FROM failures"""

AUDIT_RUN_SUMMARY = f"""
    WITH {_AUDIT_LOG_CTE}
    SELECT feed_id, {utc_day("called_at")} AS run_date, count(*) FILTER (good) AS page_count,
        CAST(sum(if(good, log.record_count, 0)) AS BIGINT) AS record_count,
        count(*) FILTER (good AND log.record_count = 0) AS empty_pages,
        count(*) FILTER (failed) AS failure_count, count(DISTINCT resource_type) AS type_count,
        count(DISTINCT batch_date) AS day_count, min(called_at) AS first_call,
        max({instant("save_timestamp")}) AS last_save, failure_count = 0 AS succeeded
    FROM log GROUP BY 1, 2"""

INCREMENTAL_HIGH_WATER = f"""
    WITH {_AUDIT_LOG_CTE},
    marks AS (
        SELECT feed_id, resource_type, max(batch_day) AS high_water, list(batch_day) AS days
        FROM log WHERE good AND batch_day IS NOT NULL GROUP BY ALL)
    SELECT feed_id, resource_type, high_water,
        coalesce(high_water + 1, DATE '2026-03-13') AS next_start,
        list_min([d + 1 FOR d IN days IF d < high_water AND NOT list_contains(days, d + 1)])
            AS first_gap
    FROM (SELECT feed_id, unnest({RESOURCE_TYPES_ARRAY}) AS resource_type FROM feeds)
        LEFT JOIN marks USING (feed_id, resource_type)"""

AUDIT_LANDING_RECONCILIATION = f"""
    WITH {_AUDIT_LOG_CTE}, {entries()},
    logged AS (
        SELECT feed_id, resource_type, batch_day AS batch_date, page_number,
            arg_max(record_count, extraction_timestamp) AS logged_count
        FROM log WHERE good AND page_number IS NOT NULL AND batch_day IS NOT NULL
        GROUP BY 1, 2, 3, 4)
    SELECT {PAGE_KEY}, logged_count, entry_count AS landed_count,
        CASE WHEN body IS NULL THEN 'not_landed' WHEN NOT readable THEN 'unreadable'
            WHEN logged_count IS NULL THEN 'not_logged'
            WHEN logged_count <> entry_count THEN 'count_differs' ELSE 'ok' END AS state
    FROM logged FULL JOIN parsed USING ({PAGE_KEY})"""

AUDIT_APPEND_NEW_COLUMN = f"""
    WITH {CALLS_CTES}
    SELECT {PAGE_KEY}, extraction_timestamp, record_count, status, run_at
    FROM (SELECT * FROM audit_log UNION ALL BY NAME SELECT * FROM appended)"""
