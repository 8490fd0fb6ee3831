"""Clinical reports over the flattened record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    desc,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from carestrata.config import DateWindow
from carestrata.functions.references import build_reference
from carestrata.functions.text import normalize_text, number
from carestrata.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    instant,
    micros_between,
    utc_day,
    utc_month,
    utc_year,
    seconds_between,
)
from carestrata.operators.calendar import daily_totals
from carestrata.operators.gold import key_by_patient_ref, patient_id
from carestrata.operators.keyed import lookup, top_n_per_key, where_computed
from carestrata.operators.ordered import order_within_keys, position, previous_non_null
from carestrata.operators.temporal import as_of_join, interval_join
from carestrata.operators.typed import with_period
from carestrata.sources.scratch import materialize

# FHIR Condition clinical statuses, grouped by whether the condition is currently active.
ACTIVE_STATUSES = ("active", "recurrence", "relapse")
INACTIVE_STATUSES = ("inactive", "remission", "resolved")

INPATIENT = "IMP"
READMISSION_DAYS = 30

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_PATIENT_KEY = ["patient_ref"]


def _has_status(statuses: tuple[str, ...]) -> Column:
    return normalize_text("clinical_status").isin(*statuses)


def condition_status_counts(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return condition counts by status, active problems and first onset per patient reference."""
    is_active = _has_status(ACTIVE_STATUSES)
    is_inactive = _has_status(INACTIVE_STATUSES)
    active_problem = when(is_active, col("code_text"))
    counts = (
        conditions.where(isnotnull("patient_ref"))
        .groupBy("patient_ref")
        .agg(
            count_if(is_active).alias("active_count"),
            count_if(is_inactive).alias("inactive_count"),
            (count("*") - count_if(is_active) - count_if(is_inactive)).alias(
                "other_count"
            ),
            sort_array(collect_set(active_problem)).alias("active_problems"),
            F.min(instant("onset_datetime")).alias("first_onset"),
        )
    )
    is_known_patient = isnotnull("patient_id").alias("known_patient")
    joined = counts.join(
        key_by_patient_ref(patients, patient_id()), "patient_ref", "left"
    )
    return joined.select("patient_ref", is_known_patient, *counts.columns[1:])


def condition_prevalence(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the prevalence of each active condition by gender and birth decade."""
    birth_year = utc_year(instant("birth_date"))
    # A struct join key is null-safe, so strata with an unknown gender or decade still match.
    stratum = struct("gender", (birth_year - birth_year % 10).alias("birth_decade"))
    patient_strata = key_by_patient_ref(patients, stratum.alias("stratum"))
    active_conditions = (
        conditions.where(_has_status(ACTIVE_STATUSES))
        .select("patient_ref", normalize_text("code_text").alias("condition_name"))
        .dropna()
        .distinct()
    )
    case_counts = (
        lookup(active_conditions, patient_strata, _PATIENT_KEY, "inner")
        .groupBy("condition_name", "stratum")
        .agg(count("*").alias("affected"))
    )
    populations = patient_strata.groupBy("stratum").agg(count("*").alias("population"))
    return lookup(case_counts, populations, ["stratum"], "inner").select(
        "condition_name",
        "stratum.*",
        "affected",
        "population",
        (col("affected") / col("population")).alias("prevalence"),
    )


def observations_per_encounter(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate observations for every encounter, including a count of patient mismatches."""
    encounter_keys = encounters.select(
        build_reference("Encounter").alias("encounter_ref"),
        col("resource_id").alias("encounter_id"),
        "patient_ref",
    )
    linked_observations = observations.where(isnotnull("encounter_ref")).select(
        "encounter_ref",
        "code_text",
        col("patient_ref").alias("filed_under"),
        instant("effective_datetime").alias("observed_at"),
    )
    return (
        lookup(linked_observations, encounter_keys, ["encounter_ref"], "inner")
        .unionByName(encounter_keys.drop("encounter_ref"), allowMissingColumns=True)
        .groupBy("encounter_id", "patient_ref")
        .agg(
            count("encounter_ref").alias("observation_count"),
            count_distinct("code_text").alias("code_count"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            count_if(col("filed_under") != col("patient_ref")).alias(
                "other_patient_count"
            ),
        )
    )


def latest_readings(observations: DataFrame) -> DataFrame:
    """Return the latest and previous values for each patient, measurement and unit."""
    series_key = ["patient_ref", "code_text", "value_unit"]
    readings = (
        observations.where(~col("status").eqNullSafe("entered-in-error"))
        .where(isnotnull("patient_ref") & isnotnull("code_text"))
        .select(
            *series_key,
            col("resource_id").alias("observation_id"),
            number("value_quantity").alias("latest_value"),
            instant("effective_datetime").alias("latest_at"),
        )
    )
    valid = where_computed(readings, isnotnull("latest_value") & isnotnull("latest_at"))
    # The two latest readings and the counts are both reduced map-side, before the shuffle.
    latest = top_n_per_key(
        valid, series_key, [desc("latest_at"), desc("observation_id")], 2
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("position") == rank, col(column)))

    return (
        latest.unionByName(valid.groupBy(*series_key).count(), allowMissingColumns=True)
        .groupBy(*series_key)
        .agg(
            *(
                value_at_rank(1, name).alias(name)
                for name in readings.columns[len(series_key) :]
            ),
            value_at_rank(2, "latest_value").alias("previous_value"),
            value_at_rank(2, "latest_at").alias("previous_at"),
            F.sum("count").alias("reading_count"),
        )
    )


def patient_timeline(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Return all dated events for each known patient, numbered chronologically.

    The patient row is unioned with the events and sorts first, so its id can be forward-filled.
    This avoids a join and its shuffle.
    """
    onset = coalesce(instant("onset_datetime"), instant("recorded_date"))
    sources = [
        ("Encounter", encounters, instant("period_start"), "class_code"),
        ("Observation", observations, instant("effective_datetime"), "code_text"),
        ("Condition", conditions, onset, "code_text"),
    ]
    events = reduce(
        DataFrame.union,
        (
            df.where(isnotnull("patient_ref")).select(
                "patient_ref",
                lit(rank).alias("type_rank"),
                lit(resource_type).alias("resource_type"),
                "resource_id",
                event_time.alias("event_at"),
                col(label_col).alias("label"),
            )
            for rank, (resource_type, df, event_time, label_col) in enumerate(sources)
        ),
    )
    unioned = events.unionByName(
        key_by_patient_ref(patients, patient_id()), allowMissingColumns=True
    )
    timeline = (
        order_within_keys(
            unioned, _PATIENT_KEY, ["event_at", "type_rank", "resource_id"]
        )
        .transform(where_computed, isnotnull("event_at") | isnotnull("patient_id"))
        .scan(
            patient_id=previous_non_null("patient_id"),
            row=position(),
            before=previous_non_null("event_at"),
        )
        .where(isnotnull("patient_id"))
    )
    return timeline.rows().select(
        "patient_id",
        (col("row") - 1).alias("position"),
        "resource_type",
        "resource_id",
        "event_at",
        "label",
        seconds_between("before", "event_at").alias("seconds_since_previous"),
    )


def match_observations(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match observations that lack a valid encounter reference by patient and encounter period."""
    encounter_refs = encounters.select(
        build_reference("Encounter").alias("encounter_ref")
    )
    unlinked = lookup(
        observations, encounter_refs, ["encounter_ref"], "left_anti"
    ).select(
        col("resource_id").alias("observation_id"),
        "patient_ref",
        instant("effective_datetime").alias("effective_at"),
    )
    periods = with_period(encounters).select(
        "patient_ref", "start", "end", "resource_id"
    )
    return interval_join(
        unlinked, periods, "patient_ref", "effective_at", "start", "end"
    ).select(
        *unlinked.columns,
        col("match.resource_id").alias("encounter_id"),
        col("match.start").alias("encounter_start"),
    )


def monthly_cube(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Build an encounter cube by month, class and gender; ``level`` is the grouping id."""
    elapsed_micros = micros_between("start", "end")
    duration = when(elapsed_micros >= 0, elapsed_micros).cast("decimal(19)")
    # Pre-aggregate per patient, month and class before the join and the cube's 8x row expansion.
    per_patient = (
        with_period(encounters)
        .groupBy("patient_ref", utc_month("start").alias("month"), "class_code")
        .agg(
            count("*").alias("encounters"),
            count(duration).alias("timed"),
            F.sum(duration).alias("micros"),
        )
    )
    dimensions = ["month", "class_code", "gender"]
    mean_micros = try_divide(F.sum("micros").cast("double"), F.sum("timed"))
    return (
        lookup(
            per_patient,
            key_by_patient_ref(patients, patient_id(), "gender"),
            _PATIENT_KEY,
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("encounters").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
            (mean_micros / _MICROS_PER_HOUR).alias("mean_hours"),
        )
        .select("level", *dimensions, "encounter_count", "patient_count", "mean_hours")
    )


def daily_census(encounters: DataFrame, window: DateWindow) -> DataFrame:
    """Count active encounters and distinct patients per day and encounter class.

    Each encounter emits +1 on its first day and -1 on the day after its last, regardless of its
    length. A patient is counted while their running total of encounters is positive.
    """
    is_ongoing = col("status") == "in-progress"
    last_day = coalesce(
        utc_day("end"), when(is_ongoing, lit(window.end)), utc_day("start")
    )
    eligible = with_period(
        encounters.where(col("status").isin("finished", "in-progress"))
    )
    intervals = (
        where_computed(eligible, col("start") <= coalesce("end", "start"))
        .select(
            "class_code",
            "patient_ref",
            greatest(utc_day("start"), lit(window.start)).alias("first"),
            date_add(least(last_day, lit(window.end)), 1).alias("beyond"),
            (utc_day("start") >= window.start).alias("starts_inside"),
        )
        .where(col("first") < col("beyond"))
    )
    boundary_events = explode(create_map(lit(1), "first", lit(-1), "beyond"))
    # Pre-aggregate to at most one row per class, patient and day before the running total.
    daily_deltas = (
        intervals.select("*", boundary_events.alias("step", "day"))
        .groupBy("class_code", "patient_ref", "day")
        .agg(
            F.sum("step").alias("step"),
            count_if(col("starts_inside") & (col("step") == 1)).alias("started"),
        )
    )
    running_total = F.sum("step").over(
        Window.partitionBy("class_code", "patient_ref").orderBy("day")
    )
    patient_delta = (running_total > 0).cast("int") - (
        running_total - col("step") > 0
    ).cast("int")
    census = daily_totals(
        daily_deltas.withColumn(
            "entered", when(isnotnull("patient_ref"), patient_delta).otherwise(0)
        ),
        "class_code",
        window,
        flows={"started_count": F.sum("started")},
        stocks={"encounter_count": F.sum("step"), "patient_count": F.sum("entered")},
    )
    return census.where(col("encounter_count") > 0).select(
        "day", "class_code", "encounter_count", "started_count", "patient_count"
    )


def stays_with_next_admission(encounters: DataFrame) -> DataFrame:
    """Return completed inpatient stays, each with the patient's next admission as ``match``."""
    admissions = with_period(encounters.where(col("class_code") == INPATIENT)).select(
        col("resource_id").alias("encounter_id"), "patient_ref", "start", "end"
    )
    # Materialize the stays: they are a small subset of encounters and feed both sides of the join.
    stays = materialize(where_computed(admissions, col("start") <= col("end")))
    order_by = ["start", "encounter_id"]
    matched = as_of_join(
        stays, stays.drop("end"), _PATIENT_KEY, "end", order_by, forward=True
    )
    max_gap_micros = READMISSION_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
    is_readmitted = micros_between("end", "match.start") <= max_gap_micros
    return matched.withColumn("readmitted", coalesce(is_readmitted, lit(False)))


def readmissions(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the inpatient stays of known patients with a 30-day readmission flag."""
    patient_keys = key_by_patient_ref(patients, patient_id())
    return lookup(
        stays_with_next_admission(encounters), patient_keys, _PATIENT_KEY, "inner"
    ).select(
        "encounter_id",
        "patient_id",
        col("end").alias("discharged_at"),
        col("match.encounter_id").alias("next_encounter_id"),
        seconds_between("end", "match.start").alias("gap_seconds"),
        "readmitted",
    )
