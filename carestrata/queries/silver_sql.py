"""DuckDB reference queries for the silver jobs."""

from carestrata.config import STANDARD_FIELDS
from carestrata.queries.terms_sql import (
    DELIVERED_CTES,
    CURRENT_ROWS_CTES,
    field,
    silver_columns_sql,
    instant,
    number,
    trim_to_null,
    utc_day,
    whole_seconds_between,
)
from carestrata.sources.extracts import RECORD_TABLES


def _silver_table_sql(resource_type: str) -> str:
    return f"""
        WITH {CURRENT_ROWS_CTES}
        SELECT resource_id, {silver_columns_sql(resource_type)}, fhir_last_updated, extraction_timestamp,
            api_url_or_params, valid_from, record_hash
        FROM live WHERE resource_type = '{resource_type}'"""


def _date_precision_sql(expr: str) -> str:
    return f"""CASE WHEN {instant(expr)} IS NOT NULL THEN CASE length({expr})
        WHEN 4 THEN 'year' WHEN 7 THEN 'month' WHEN 10 THEN 'day' ELSE 'time' END END"""


SILVER_PATIENT = _silver_table_sql("Patient")
SILVER_ENCOUNTER = _silver_table_sql("Encounter")
SILVER_OBSERVATION = _silver_table_sql("Observation")
SILVER_CONDITION = _silver_table_sql("Condition")

SILVER_FROM_FIELD_MAP = f"""
    WITH {CURRENT_ROWS_CTES}
    SELECT resource_type, resource_id, column_name,
        json_extract_string(TRY_CAST(resource_json AS JSON), json_path) AS field_value
    FROM live JOIN field_map USING (resource_type)"""

SILVER_INCREMENTAL_REFRESH = f"""
    WITH {CURRENT_ROWS_CTES}, {DELIVERED_CTES},
    upserted AS (
        SELECT resource_id, CASE WHEN l.resource_id IS NULL THEN 'inserted'
                WHEN n.resource_id IS NULL OR n.record_hash = l.record_hash THEN 'kept'
                ELSE 'updated' END AS action,
            if(action = 'kept', l.resource_json, n.resource_json) AS resource_json,
            coalesce(n.record_hash, l.record_hash) AS record_hash
        FROM live l FULL JOIN newest n USING (resource_type, resource_id)
        WHERE resource_type = 'Observation')
    SELECT resource_id, {silver_columns_sql("Observation")}, record_hash, action FROM upserted"""

TYPED_PATIENTS = f"""
    WITH typed AS (
        SELECT *, lower({trim_to_null("gender")}) AS folded,
            if(folded IN ('male', 'female', 'other', 'unknown'), folded, NULL) AS sex,
            if(length(birth_date) <= 10, {utc_day(instant("birth_date"))}, NULL) AS born,
            CASE active WHEN 'true' THEN true WHEN 'false' THEN false END AS in_use,
            nullif({_date_precision_sql("birth_date")}, 'time') AS birth_precision
        FROM patients)
    SELECT resource_id AS patient_id, {trim_to_null("family_name")} AS family_name,
        {trim_to_null("given_name")} AS given_name, sex AS gender, born AS birth_date, birth_precision,
        in_use AS active,
        CAST(typed.gender IS NOT NULL AND sex IS NULL AS INT)
            + CAST(typed.birth_date IS NOT NULL AND born IS NULL AS INT)
            + CAST(typed.active IS NOT NULL AND in_use IS NULL AS INT) AS invalid_fields
    FROM typed"""

TYPED_ENCOUNTERS = f"""
    WITH typed AS (
        SELECT *, {instant("period_start")} AS starts, {instant("period_end")} AS ends, CASE
            WHEN period_start IS NOT NULL AND starts IS NULL THEN 'unreadable'
            WHEN period_end IS NOT NULL AND ends IS NULL THEN 'unreadable'
            WHEN starts IS NULL THEN 'no_start' WHEN ends IS NULL THEN 'open'
            WHEN ends < starts THEN 'reversed' ELSE 'closed' END AS period_state
        FROM encounters)
    SELECT resource_id AS encounter_id, status, class_code, patient_ref, starts AS period_start,
        ends AS period_end, period_state,
        if(period_state = 'closed', {whole_seconds_between("starts", "ends")}, NULL) AS duration_seconds
    FROM typed"""

TYPED_OBSERVATIONS = f"""
    WITH typed AS (
        SELECT *, {number("value_quantity")} AS amount,
            {instant("effective_datetime")} AS effective_at,
            concat_ws(',', if({trim_to_null("patient_ref")} IS NULL, 'no_patient', NULL),
                if({trim_to_null("code_text")} IS NULL, 'no_code', NULL),
                if(value_quantity IS NOT NULL AND amount IS NULL, 'bad_value', NULL),
                if(effective_datetime IS NOT NULL AND effective_at IS NULL, 'bad_time', NULL)
            ) AS problems
        FROM observations)
    SELECT resource_id AS observation_id, status, code_text, patient_ref, encounter_ref,
        amount AS value_quantity, value_unit, effective_at, problems, problems = '' AS accepted
    FROM typed"""

TYPED_CONDITIONS = f"""
    SELECT resource_id AS condition_id, patient_ref, {trim_to_null("code_text")} AS code_text,
        lower({trim_to_null("clinical_status")}) AS clinical_status,
        {instant("onset_datetime")} AS onset_at, {_date_precision_sql("onset_datetime")} AS onset_precision,
        {instant("recorded_date")} AS recorded_at,
        {_date_precision_sql("recorded_date")} AS recorded_precision,
        CASE WHEN onset_precision IN ('day', 'time') AND recorded_precision IN ('day', 'time')
            THEN CAST({utc_day("recorded_at")} - {utc_day("onset_at")} AS INT) END AS days_to_record
    FROM conditions"""

OBSERVATION_COMPONENTS = f"""
    WITH {CURRENT_ROWS_CTES},
    panels AS (
        SELECT *, json_extract(TRY_CAST(resource_json AS JSON), '$.component[*]') AS parts
        FROM live WHERE resource_type = 'Observation'),
    components AS (
        SELECT *, generate_subscripts(parts, 1) AS place, unnest(parts) AS part FROM panels)
    SELECT resource_id AS observation_id, CAST(place - 1 AS INT) AS component_index,
        {field("$.subject.reference")} AS patient_ref, {field("$.code.text")} AS panel_text,
        {instant(field("$.effectiveDateTime"))} AS effective_at,
        part ->> '$.code.text' AS component_text,
        {number("(part ->> '$.valueQuantity.value')")} AS value_quantity,
        part ->> '$.valueQuantity.unit' AS value_unit
    FROM components"""

# (source table, reference column, target resource type, target table)
_FOREIGN_KEYS = [
    ("encounters", "patient_ref", "Patient", "patients"),
    ("observations", "patient_ref", "Patient", "patients"),
    ("observations", "encounter_ref", "Encounter", "encounters"),
    ("conditions", "patient_ref", "Patient", "patients"),
]
_TIME_COLUMNS = [
    ("patients", "birth_date"),
    ("encounters", "period_start"),
    ("encounters", "period_end"),
    ("observations", "effective_datetime"),
    ("conditions", "onset_datetime"),
    ("conditions", "recorded_date"),
]


def _rule_check_sql(
    table: str, column: str, rule: str, violation_predicate: str = "true"
) -> str:
    is_violation = f"{trim_to_null(column)} IS {'' if rule == 'missing' else 'NOT'} NULL AND {violation_predicate}"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
            count(*) AS row_count, count(*) FILTER (bad) AS violations,
            min(resource_id) FILTER (bad) AS first_id
        FROM (SELECT resource_id, {is_violation} AS bad FROM {table})"""


_IS_PERIOD_REVERSED = f"{instant('period_end')} < {instant('period_start')}"
_REFERENCE_TARGETS_TEMPLATE = "SELECT '{}/' || resource_id FROM {}"
_IS_NOT_NUMERIC = f"{number('value_quantity')} IS NULL"

QUALITY_VIOLATIONS = " UNION ALL ".join(
    [
        *(
            _rule_check_sql(table, column, "missing")
            for resource_type, table in RECORD_TABLES.items()
            for column in STANDARD_FIELDS[resource_type]
        ),
        *(
            _rule_check_sql(table, column, "bad_time", f"{instant(column)} IS NULL")
            for table, column in _TIME_COLUMNS
        ),
        _rule_check_sql(
            "observations", "value_quantity", "bad_number", _IS_NOT_NUMERIC
        ),
        _rule_check_sql(
            "encounters", "period_end", "before_start", _IS_PERIOD_REVERSED
        ),
        *(
            _rule_check_sql(
                table,
                column,
                "unmatched",
                f"{column} NOT IN ({_REFERENCE_TARGETS_TEMPLATE.format(target_type, target_table)})",
            )
            for table, column, target_type, target_table in _FOREIGN_KEYS
        ),
    ]
)


def _reference_resolution_sql(
    table: str, column: str, target_type: str, target_table: str
) -> str:
    id_pattern = "[A-Za-z0-9.-]{1,64}"
    relative_pattern = f"{target_type}/({id_pattern})"
    version_pattern = f"/_history/{id_pattern}"
    return f"""
        SELECT *, coalesce(target_id IN (SELECT resource_id FROM {target_table}), false) AS resolved
        FROM (
            SELECT '{table}' AS table_name, resource_id, '{column}' AS column_name, CASE
                WHEN regexp_full_match({column}, '{relative_pattern}') THEN 'relative'
                WHEN regexp_full_match({column}, '{relative_pattern}{version_pattern}') THEN 'versioned'
                WHEN regexp_full_match({column}, 'https?://[^ ]+/{relative_pattern}({version_pattern})?')
                    THEN 'absolute'
                ELSE 'other' END AS form,
                if(form = 'other', NULL, regexp_extract({column}, '{relative_pattern}({version_pattern})?$', 1))
                    AS target_id
            FROM {table} WHERE {column} IS NOT NULL)"""


REFERENCE_RESOLUTION = " UNION ALL ".join(
    _reference_resolution_sql(*foreign_key) for foreign_key in _FOREIGN_KEYS
)
