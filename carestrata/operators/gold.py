"""Gold layer: reporting tables that join silver records on the exact ``Patient/<id>`` reference."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from carestrata.functions.references import build_reference
from carestrata.functions.text import trim_to_null
from carestrata.functions.times import instant, utc_day
from carestrata.operators.keyed import lookup
from carestrata.schemas import TableChange
from carestrata.sources.scratch import materialize

# Maps each resource type that references patients to its count column in the patient summary.
COUNT_COLUMNS = {
    "Encounter": "encounter_count",
    "Observation": "observation_count",
    "Condition": "condition_count",
}
_DEMOGRAPHIC_COLUMNS = ["family_name", "given_name", "gender", "birth_date", "active"]


def key_by_patient_ref(patients: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given patient columns along with the ``patient_ref`` join key."""
    return patients.select(build_reference("Patient").alias("patient_ref"), *columns)


def patient_id() -> Column:
    """Return ``resource_id`` aliased as ``patient_id`` for use in reports."""
    return col("resource_id").alias("patient_id")


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Build one row per patient with demographics and encounter, observation and condition counts.

    The three tables are counted in a single aggregation, so even a hot patient key shuffles only
    one row per task, and the only join is one-to-one.
    """
    records = _union_tables(
        Encounter=encounters, Observation=observations, Condition=conditions
    )
    counts = records.groupBy("patient_ref").agg(
        *(_count_by_kind(kind).alias(name) for kind, name in COUNT_COLUMNS.items())
    )
    demographics = key_by_patient_ref(patients, patient_id(), *_DEMOGRAPHIC_COLUMNS)
    return (
        demographics.join(counts, "patient_ref", "left").drop("patient_ref").fillna(0)
    )


def summary_updates(
    summary: DataFrame, patients: TableChange, *record_changes: TableChange
) -> DataFrame:
    """Return the ``patient_summary`` rows added or changed by upserts to its four source tables.

    Counts are updated incrementally: an upserted record decrements its previous patient's count and
    increments its current patient's. New patients also count existing records that reference them.
    Reads two columns of each record table once and never scans the stored patient table.
    """
    patient_cols = ["patient_id", *_DEMOGRAPHIC_COLUMNS]
    keyed_summary = summary.withColumn(
        "patient_ref", build_reference("Patient", "patient_id")
    )
    upserted_patients = key_by_patient_ref(
        patients.upserted, patient_id(), *_DEMOGRAPHIC_COLUMNS
    )
    existing = summary.join(upserted_patients, "patient_id", "left_semi")
    new_patients = upserted_patients.join(
        existing, "patient_id", "left_anti"
    ).selectExpr("patient_ref", "1 AS joins")
    new_patients = materialize(new_patients)

    def compute_deltas(change: TableChange, count_col: str) -> DataFrame:
        upserted_ids = change.upserted.selectExpr("resource_id", "1 AS leaves")
        old_records = lookup(
            change.before.join(upserted_ids, "resource_id", "left"),
            new_patients,
            ["patient_ref"],
        )
        delta = zeroifnull("joins") - zeroifnull("leaves")
        adjustments = old_records.where(delta != 0).select(
            "patient_ref", delta.alias(count_col)
        )
        return adjustments.union(change.upserted.select("patient_ref", lit(1)))

    def aggregate_by_patient(dfs: list[DataFrame], *struct_cols: str) -> DataFrame:
        unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return unioned.groupBy("patient_ref").agg(
            *(F.max(name).alias(name) for name in struct_cols),
            *(zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS.values()),
        )

    demographics = upserted_patients.select(
        "patient_ref", struct(*patient_cols).alias("now")
    )
    deltas = materialize(
        aggregate_by_patient(
            [
                demographics,
                *map(compute_deltas, record_changes, COUNT_COLUMNS.values()),
            ],
            "now",
        )
    )
    affected = keyed_summary.join(deltas, "patient_ref", "left_semi").withColumn(
        "was", struct(*patient_cols)
    )
    updated = aggregate_by_patient([deltas, affected], "now", "was").withColumn(
        "now", coalesce("now", "was")
    )
    return updated.where(isnotnull("now")).select("now.*", *COUNT_COLUMNS.values())


def affected_records(
    records: TableChange, patients: TableChange
) -> tuple[DataFrame, DataFrame]:
    """Return the records affected by record or patient upserts, and the patients they reference."""

    def apply_upserts(change: TableChange, existing: DataFrame) -> DataFrame:
        return existing.join(change.upserted, "resource_id", "left_anti").unionByName(
            change.upserted
        )

    dependent_records = lookup(
        records.before,
        key_by_patient_ref(patients.upserted),
        ["patient_ref"],
        "left_semi",
    )
    affected = materialize(apply_upserts(records, dependent_records))
    patient_refs = affected.select("patient_ref").distinct()
    referenced_patients = key_by_patient_ref(patients.before, "*").join(
        patient_refs, "patient_ref", "left_semi"
    )
    return affected, apply_upserts(patients, referenced_patients.drop("patient_ref"))


def extended_patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Build one row per patient with full name, totals and the latest observation date in UTC."""
    observation_times = observations.select(
        "patient_ref", instant("effective_datetime").alias("taken_at")
    )
    activity = (
        _union_tables(Encounter=encounters, Condition=conditions)
        .unionByName(observation_times, allowMissingColumns=True)
        .groupBy("patient_ref")
        .agg(
            _count_by_kind("Encounter").alias("total_encounters"),
            _count_by_kind("Condition").alias("total_conditions"),
            utc_day(F.max("taken_at")).alias("last_observation_date"),
        )
    )
    full_name = trim_to_null(
        concat_ws(" ", trim_to_null("given_name"), trim_to_null("family_name"))
    )
    demographic_cols = [full_name.alias("patient_name"), "gender", "birth_date"]
    demographics = key_by_patient_ref(patients, patient_id(), *demographic_cols)
    return (
        demographics.join(activity, "patient_ref", "left").drop("patient_ref").fillna(0)
    )


def _union_tables(**tables: DataFrame) -> DataFrame:
    dfs = (
        df.select("patient_ref", lit(kind).alias("kind")) for kind, df in tables.items()
    )
    return reduce(DataFrame.union, dfs)


def _count_by_kind(kind: str) -> Column:
    return count_if(col("kind") == kind)


def encounter_detail(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrich encounters with the patient's name and gender, keeping unmatched encounters."""
    demographic_cols = ["family_name", "given_name", "gender"]
    return lookup(
        encounters, key_by_patient_ref(patients, *demographic_cols), ["patient_ref"]
    ).select(
        col("resource_id").alias("encounter_id"),
        "status",
        "class_code",
        "period_start",
        "period_end",
        "patient_ref",
        *demographic_cols,
    )


def condition_by_patient(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrich conditions with the patient's name, keeping unmatched conditions."""
    name_cols = ["family_name", "given_name"]
    return lookup(
        conditions, key_by_patient_ref(patients, *name_cols), ["patient_ref"]
    ).select(
        col("resource_id").alias("condition_id"),
        "patient_ref",
        *name_cols,
        "code_text",
        "clinical_status",
        "onset_datetime",
        "recorded_date",
    )


def diff_summary_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new counts for rows in ``after`` that are new or whose counts changed."""
    count_cols = list(COUNT_COLUMNS.values())
    old_counts = before.select("patient_id", struct(*count_cols).alias("old"))
    return (
        after.join(old_counts, "patient_id", "left")
        .where(~col("old").eqNullSafe(struct(*count_cols)))
        .select(
            "patient_id",
            when(isnull("old"), "inserted").otherwise("updated").alias("action"),
            *count_cols,
            *(col("old")[name].alias(f"old_{name}") for name in count_cols),
        )
    )
