"""Approximate aggregation and machine learning jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import utc_midnight
from carestrata.operators import models, sketches
from carestrata.operators.gold import patient_summary
from carestrata.queries import TODAY
from carestrata.sources.extracts import load, load_records


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each measurement, per month and overall."""
    return sketches.estimate_distinct_patients(load(spark, data_dir, "observations"))


def approx_observation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles for each measurement and unit."""
    return sketches.estimate_observation_ranges(load(spark, data_dir, "observations"))


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from source update to history load, per resource type and load date."""
    return sketches.estimate_ingestion_lag(load(spark, data_dir, "resource_history"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the silver columns for completeness, cardinality and most frequent values."""
    return sketches.profile_columns(load_records(spark, data_dir))


def readmission_risk(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = utc_midnight(2025, 7, 1),
    score_from: datetime = utc_midnight(2025, 8, 1),
    score_before: datetime = utc_midnight(2026, 2, 1),
) -> DataFrame:
    """Train a 30-day readmission risk model on earlier stays, and score later ones."""
    tables = load_records(spark, data_dir, "encounters", "patients", "conditions")
    stay_features = models.build_stay_features(**tables)
    return models.score_readmissions(
        stay_features, train_before, score_from, score_before
    )


def patient_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6
) -> DataFrame:
    """Cluster patients by age and healthcare utilization."""
    summary = patient_summary(**load_records(spark, data_dir))
    return models.segment_patients(summary, TODAY.year, num_segments)
