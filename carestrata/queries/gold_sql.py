"""DuckDB reference queries for the gold tables and clinical reports."""

from carestrata.queries.terms_sql import (
    DELIVERED_CTES,
    CURRENT_ROWS_CTES,
    RESOURCE_KEY,
    instant,
    number,
    record_counts,
    seconds_between,
    trim_to_null,
    utc_day,
    whole_seconds_between,
)

_PATIENT_JOIN_CONDITION = "patient_ref = 'Patient/' || p.resource_id"
_NORMALIZED_STATUS = f"lower({trim_to_null('clinical_status')})"
_IS_ACTIVE = f"{_NORMALIZED_STATUS} IN ('active', 'recurrence', 'relapse')"
_VISITS_CTE = f"""
    visits AS (
        SELECT *, {instant("period_start")} AS starts, {instant("period_end")} AS ends
        FROM encounters)"""
_OBSERVED_CTE = f"""
    observed AS (SELECT *, {instant("effective_datetime")} AS effective_at FROM observations)"""

GOLD_PATIENT_SUMMARY = f"""
    SELECT resource_id AS patient_id, family_name, given_name, gender, birth_date, active,
        (SELECT count(*) FROM encounters WHERE {_PATIENT_JOIN_CONDITION}) AS encounter_count,
        (SELECT count(*) FROM observations WHERE {_PATIENT_JOIN_CONDITION}) AS observation_count,
        (SELECT count(*) FROM conditions WHERE {_PATIENT_JOIN_CONDITION}) AS condition_count
    FROM patients p"""

GOLD_ENCOUNTER_DETAIL = f"""
    SELECT e.resource_id AS encounter_id, status, class_code, period_start, period_end,
        patient_ref, family_name, given_name, gender
    FROM encounters e LEFT JOIN patients p ON {_PATIENT_JOIN_CONDITION}"""

GOLD_CONDITION_BY_PATIENT = f"""
    SELECT c.resource_id AS condition_id, patient_ref, family_name, given_name, code_text,
        clinical_status, onset_datetime, recorded_date
    FROM conditions c LEFT JOIN patients p ON {_PATIENT_JOIN_CONDITION}"""


def _patient_summary_sql(source_table: str) -> str:
    return f"""
        SELECT resource_id AS patient_id, {record_counts(source_table, "'Patient/' || p.resource_id")}
        FROM {source_table} p WHERE resource_type = 'Patient'"""


GOLD_INCREMENTAL_REFRESH = f"""
    WITH {CURRENT_ROWS_CTES}, {DELIVERED_CTES},
    refreshed AS (
        SELECT {RESOURCE_KEY}, coalesce(n.resource_json, l.resource_json) AS resource_json
        FROM live l FULL JOIN newest n USING ({RESOURCE_KEY})),
    a AS ({_patient_summary_sql("live")}), b AS ({_patient_summary_sql("refreshed")})
    SELECT patient_id, if(a.patient_id IS NULL, 'inserted', 'updated') AS action,
        b.encounter_count, b.observation_count, b.condition_count,
        a.encounter_count AS old_encounter_count, a.observation_count AS old_observation_count,
        a.condition_count AS old_condition_count
    FROM (SELECT * FROM b EXCEPT SELECT * FROM a) b LEFT JOIN a USING (patient_id)"""

PATIENT_SUMMARY_EXTENDED = f"""
    WITH {_OBSERVED_CTE}
    SELECT resource_id AS patient_id,
        nullif(concat_ws(' ', {trim_to_null("given_name")}, {trim_to_null("family_name")}), '')
            AS patient_name,
        gender, birth_date,
        (SELECT count(*) FROM encounters WHERE {_PATIENT_JOIN_CONDITION}) AS total_encounters,
        (SELECT count(*) FROM conditions WHERE {_PATIENT_JOIN_CONDITION}) AS total_conditions,
        (SELECT {utc_day("max(effective_at)")} FROM observed WHERE {_PATIENT_JOIN_CONDITION})
            AS last_observation_date
    FROM patients p"""

CONDITION_STATUS_COUNTS = f"""
    SELECT patient_ref, p.resource_id IS NOT NULL AS known_patient,
        count(*) FILTER ({_IS_ACTIVE}) AS active_count,
        count(*) FILTER ({_NORMALIZED_STATUS} IN ('inactive', 'remission', 'resolved')) AS inactive_count,
        count(*) - active_count - inactive_count AS other_count,
        list_sort(list_distinct(list(if({_IS_ACTIVE}, code_text, NULL)))) AS active_problems,
        min({instant("onset_datetime")}) AS first_onset
    FROM conditions LEFT JOIN patients p ON {_PATIENT_JOIN_CONDITION}
    WHERE patient_ref IS NOT NULL GROUP BY 1, 2"""

CONDITION_PREVALENCE = f"""
    WITH strata AS (
        SELECT *, CAST(year({utc_day(instant("birth_date"))}) // 10 * 10 AS INT) AS birth_decade,
            count(*) OVER (PARTITION BY gender, birth_decade) AS population
        FROM patients)
    SELECT lower({trim_to_null("code_text")}) AS condition_name, gender, birth_decade,
        count(DISTINCT p.resource_id) AS affected, population, affected / population AS prevalence
    FROM conditions JOIN strata p ON {_PATIENT_JOIN_CONDITION}
    WHERE {_IS_ACTIVE} AND condition_name IS NOT NULL GROUP BY 1, 2, 3, population"""

ENCOUNTER_OBSERVATION_ROLLUP = f"""
    WITH {_OBSERVED_CTE}
    SELECT e.resource_id AS encounter_id, e.patient_ref, count(o.resource_id) AS observation_count,
        count(DISTINCT code_text) AS code_count, min(effective_at) AS first_observed,
        max(effective_at) AS last_observed,
        count(*) FILTER (o.patient_ref <> e.patient_ref) AS other_patient_count
    FROM encounters e LEFT JOIN observed o ON encounter_ref = 'Encounter/' || e.resource_id
    GROUP BY 1, 2"""

LATEST_OBSERVATIONS = f"""
    WITH {_OBSERVED_CTE},
    readings AS (
        SELECT *, {number("value_quantity")} AS amount FROM observed
        WHERE patient_ref IS NOT NULL AND code_text IS NOT NULL AND amount IS NOT NULL
            AND effective_at IS NOT NULL AND status IS DISTINCT FROM 'entered-in-error')
    SELECT patient_ref, code_text, value_unit, resource_id AS observation_id,
        amount AS latest_value, effective_at AS latest_at, lead(amount) OVER w AS previous_value,
        lead(effective_at) OVER w AS previous_at,
        count(*) OVER (PARTITION BY patient_ref, code_text, value_unit) AS reading_count
    FROM readings
    WINDOW w AS (PARTITION BY patient_ref, code_text, value_unit
        ORDER BY effective_at DESC, resource_id DESC)
    QUALIFY row_number() OVER w = 1"""

PATIENT_TIMELINE = f"""
    WITH {_VISITS_CTE}, {_OBSERVED_CTE},
    happenings AS (
        SELECT 1 AS place, 'Encounter' AS resource_type, resource_id, patient_ref,
            starts AS event_at, class_code AS label
        FROM visits
        UNION ALL
        SELECT 2, 'Observation', resource_id, patient_ref, effective_at, code_text FROM observed
        UNION ALL
        SELECT 3, 'Condition', resource_id, patient_ref,
            coalesce({instant("onset_datetime")}, {instant("recorded_date")}), code_text
        FROM conditions)
    SELECT p.resource_id AS patient_id, row_number() OVER w AS position, resource_type,
        h.resource_id, event_at, label,
        {whole_seconds_between("lag(event_at) OVER w", "event_at")} AS seconds_since_previous
    FROM happenings h JOIN patients p ON {_PATIENT_JOIN_CONDITION} WHERE event_at IS NOT NULL
    WINDOW w AS (PARTITION BY patient_ref ORDER BY event_at, place, h.resource_id)"""

OBSERVATION_ENCOUNTER_MATCH = f"""
    WITH {_VISITS_CTE}, {_OBSERVED_CTE}
    SELECT o.resource_id AS observation_id, o.patient_ref, effective_at,
        v.resource_id AS encounter_id, starts AS encounter_start
    FROM observed o ANTI JOIN encounters e ON encounter_ref = 'Encounter/' || e.resource_id
        LEFT JOIN visits v ON v.patient_ref = o.patient_ref AND effective_at BETWEEN starts AND ends
    QUALIFY row_number() OVER (
        PARTITION BY o.resource_id ORDER BY starts DESC, v.resource_id DESC) = 1"""

ENCOUNTER_MONTHLY_CUBE = f"""
    WITH {_VISITS_CTE},
    facts AS (
        SELECT strftime({utc_day("starts")}, '%Y-%m') AS month, class_code, gender, p.resource_id,
            if(starts <= ends, {seconds_between("starts", "ends")} / 3600, NULL) AS hours
        FROM visits LEFT JOIN patients p ON {_PATIENT_JOIN_CONDITION})
    SELECT CAST(grouping(month, class_code, gender) AS INT) AS level, month, class_code, gender,
        count(*) AS encounter_count, count(DISTINCT resource_id) AS patient_count,
        avg(hours) AS mean_hours
    FROM facts GROUP BY CUBE (month, class_code, gender) HAVING count(*) > 0"""

ENCOUNTER_DAILY_CENSUS = f"""
    WITH {_VISITS_CTE},
    spans AS (
        SELECT *, {utc_day("starts")} AS first_day, coalesce({utc_day("ends")},
            if(status = 'finished', first_day, DATE '9999-12-31')) AS last_day
        FROM visits
        WHERE status IN ('finished', 'in-progress') AND (ends IS NULL OR ends >= starts)),
    days AS (SELECT DATE '2024-01-01' + CAST(range AS INT) AS day FROM range(805))
    SELECT day, class_code, count(*) AS encounter_count,
        count(*) FILTER (first_day = day) AS started_count,
        count(DISTINCT patient_ref) AS patient_count
    FROM days JOIN spans ON day BETWEEN first_day AND last_day GROUP BY ALL"""

ENCOUNTER_READMISSIONS = f"""
    WITH {_VISITS_CTE},
    stays AS (
        SELECT v.resource_id AS encounter_id, p.resource_id AS patient_id, starts, ends
        FROM visits v JOIN patients p ON {_PATIENT_JOIN_CONDITION} WHERE class_code = 'IMP' AND starts <= ends)
    SELECT s.encounter_id, s.patient_id, s.ends AS discharged_at,
        n.encounter_id AS next_encounter_id, {whole_seconds_between("s.ends", "n.starts")} AS gap_seconds,
        coalesce({seconds_between("s.ends", "n.starts")} <= 30 * 86400, false) AS readmitted
    FROM stays s LEFT JOIN stays n ON n.patient_id = s.patient_id AND n.starts > s.ends
    QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.starts, n.encounter_id) = 1"""
