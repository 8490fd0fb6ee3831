"""Gold table jobs and clinical reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import STANDARD_FIELDS, DateWindow
from carestrata.operators import care
from carestrata.operators.gold import diff_summary_counts, extended_patient_summary
from carestrata.operators.versions import get_delivered_versions
from carestrata.plans import gold, silver
from carestrata.queries import TODAY
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import RECORD_TABLES, load, load_records


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    catalog = Catalog.temporary(spark)
    gold.rebuild(
        catalog,
        [name],
        lambda resource_type: load(spark, data_dir, RECORD_TABLES[resource_type]),
    )
    return catalog.gold(name).read()


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per patient, with counts of encounters, observations and conditions."""
    return _build_gold_table(spark, data_dir, "patient_summary")


def gold_encounter_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per encounter, with the patient's name and gender."""
    return _build_gold_table(spark, data_dir, "encounter_detail")


def gold_condition_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per condition, with the patient's name."""
    return _build_gold_table(spark, data_dir, "condition_by_patient")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the patient summary from deliveries, and return the changed counts."""
    catalog = Catalog.temporary(spark)
    silver.rebuild(catalog, STANDARD_FIELDS, load(spark, data_dir, "resource_history"))
    gold.rebuild(catalog, ["patient_summary"])
    previous_summary = catalog.gold("patient_summary").read()
    summary_table = gold.refresh_summary(
        catalog, get_delivered_versions(load(spark, data_dir, "staged_resources"))
    )
    return diff_summary_counts(previous_summary, summary_table.last_written())


def patient_summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's full name, record counts and last observation date."""
    return extended_patient_summary(**load_records(spark, data_dir))


def condition_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's conditions by clinical status, and list their active problems."""
    return care.condition_status_counts(
        **load_records(spark, data_dir, "conditions", "patients")
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each active condition by gender and birth decade."""
    return care.condition_prevalence(
        **load_records(spark, data_dir, "conditions", "patients")
    )


def encounter_observation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations per encounter, including a count of mismatched patient references."""
    tables = load_records(spark, data_dir, "encounters", "observations")
    return care.observations_per_encounter(**tables)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous value of each measurement per patient."""
    return care.latest_readings(load(spark, data_dir, "observations"))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine encounters, observations and conditions into an ordered timeline per patient."""
    return care.patient_timeline(**load_records(spark, data_dir))


def observation_encounter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match observations with no valid encounter reference to an encounter by patient and time."""
    return care.match_observations(
        **load_records(spark, data_dir, "observations", "encounters")
    )


def encounter_monthly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters by month, class and gender, with all subtotals."""
    return care.monthly_cube(**load_records(spark, data_dir, "encounters", "patients"))


def encounter_daily_census(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DateWindow(date(2024, 1, 1), TODAY),
) -> DataFrame:
    """Count active encounters and their patients by day and encounter class."""
    return care.daily_census(load(spark, data_dir, "encounters"), window)


def encounter_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient stays with a 30-day readmission flag."""
    return care.readmissions(**load_records(spark, data_dir, "encounters", "patients"))
