"""Cast silver string columns to typed columns. Invalid values become null; their rows are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from carestrata.functions.documents import ArrayField, TextField, with_parsed_json
from carestrata.functions.text import normalize_text, is_blank, number, trim_to_null
from carestrata.functions.times import instant, time_precision, utc_day, seconds_between
from carestrata.operators.versions import get_current_rows, filter_by_type

# FHIR's administrative genders.
GENDERS = ("male", "female", "other", "unknown")

# Columns that preserve the raw strings of an invalid observation, mapped to their source columns.
RAW_TEXT_COLUMNS = {
    "value_text": "value_quantity",
    "effective_text": "effective_datetime",
}

_COMPONENT_FIELDS = {
    "text": TextField("$.code.text"),
    "value": TextField("$.valueQuantity.value"),
    "unit": TextField("$.valueQuantity.unit"),
}
_PANEL_FIELDS = {
    "patient_ref": TextField("$.subject.reference"),
    "text": TextField("$.code.text"),
    "effective": TextField("$.effectiveDateTime"),
    "component": ArrayField("$.component", _COMPONENT_FIELDS),
}


def to_typed_patients(patients: DataFrame) -> DataFrame:
    """Return patients with trimmed names, validated gender, and parsed birth date and precision."""
    gender = normalize_text("gender")
    birth_text = when(~col("birth_date").contains("T"), col("birth_date"))
    typed_columns = {
        "gender": when(gender.isin(*GENDERS), gender),
        "birth_date": utc_day(instant(birth_text)),
        "active": when(col("active").isin("true", "false"), col("active") == "true"),
    }
    invalid_flags = [
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in typed_columns.items()
    ]
    return patients.select(
        col("resource_id").alias("patient_id"),
        trim_to_null("family_name").alias("family_name"),
        trim_to_null("given_name").alias("given_name"),
        typed_columns["gender"].alias("gender"),
        typed_columns["birth_date"].alias("birth_date"),
        time_precision(birth_text).alias("birth_precision"),
        typed_columns["active"].alias("active"),
        sum(invalid_flags).alias("invalid_fields"),
    )


def to_typed_encounters(encounters: DataFrame) -> DataFrame:
    """Return encounters with their period in UTC, its state, and its duration if closed."""
    start, end = col("start"), col("end")
    is_unparseable = (isnotnull("period_start") & start.isNull()) | (
        isnotnull("period_end") & end.isNull()
    )
    period_state = (
        when(is_unparseable, "unreadable")
        .when(start.isNull(), "no_start")
        .when(end.isNull(), "open")
        .when(end < start, "reversed")
        .otherwise("closed")
    )
    return with_period(encounters).select(
        col("resource_id").alias("encounter_id"),
        "status",
        "class_code",
        "patient_ref",
        start.alias("period_start"),
        end.alias("period_end"),
        period_state.alias("period_state"),
        when(start <= end, seconds_between(start, end)).alias("duration_seconds"),
    )


def with_period(encounters: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` timestamps parsed from each encounter's period."""
    return encounters.withColumns(
        {"start": instant("period_start"), "end": instant("period_end")}
    )


def to_typed_observations(observations: DataFrame) -> DataFrame:
    """Parse observation values and timestamps, listing failed checks in ``problems``.

    ``problems`` is empty for valid rows. Invalid rows keep both raw strings in ``RAW_TEXT_COLUMNS``.
    """
    failure_conditions = {
        "no_patient": is_blank("patient_ref"),
        "no_code": is_blank("code_text"),
        "bad_value": isnotnull("value_quantity") & isnull("value"),
        "bad_time": isnotnull("effective_datetime") & isnull("effective_at"),
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    typed = observations.withColumns(
        {
            "value": number("value_quantity"),
            "effective_at": instant("effective_datetime"),
        }
    )
    is_valid = col("problems") == ""
    return typed.withColumn("problems", failed_checks).select(
        col("resource_id").alias("observation_id"),
        "status",
        "code_text",
        "patient_ref",
        "encounter_ref",
        col("value").alias("value_quantity"),
        "value_unit",
        "effective_at",
        "problems",
        is_valid.alias("accepted"),
        *(
            when(~is_valid, col(source_col)).alias(name)
            for name, source_col in RAW_TEXT_COLUMNS.items()
        ),
    )


def to_typed_conditions(conditions: DataFrame) -> DataFrame:
    """Return conditions with parsed dates, their precision, and days from onset to recording."""
    typed = conditions.select(
        col("resource_id").alias("condition_id"),
        "patient_ref",
        trim_to_null("code_text").alias("code_text"),
        normalize_text("clinical_status").alias("clinical_status"),
        instant("onset_datetime").alias("onset_at"),
        time_precision("onset_datetime").alias("onset_precision"),
        instant("recorded_date").alias("recorded_at"),
        time_precision("recorded_date").alias("recorded_precision"),
    )
    full_date_precisions = ("day", "time")
    has_full_dates = col("onset_precision").isin(*full_date_precisions) & col(
        "recorded_precision"
    ).isin(*full_date_precisions)
    days_to_record = datediff(utc_day("recorded_at"), utc_day("onset_at"))
    return typed.withColumn("days_to_record", when(has_full_dates, days_to_record))


def explode_panel_components(history: DataFrame) -> DataFrame:
    """Explode current observations to one row per component, e.g. systolic and diastolic pressure."""
    panels = with_parsed_json(
        filter_by_type(history, "Observation"), "resource_json", "panel", _PANEL_FIELDS
    )
    components = get_current_rows(panels).select(
        "*", posexplode("panel.component").alias("component_index", "component")
    )
    return components.select(
        col("resource_id").alias("observation_id"),
        "component_index",
        "panel.patient_ref",
        col("panel.text").alias("panel_text"),
        instant("panel.effective").alias("effective_at"),
        col("component.text").alias("component_text"),
        number("component.value").alias("value_quantity"),
        col("component.unit").alias("value_unit"),
    )
