"""Patient identity resolution and record linkage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import identity, linkage
from carestrata.sources.extracts import load


def patient_link_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient merge chains to the surviving record and detect cycles."""
    return identity.resolve_surviving_patients(
        load(spark, data_dir, "resource_history")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records into connected components linked by shared identifiers."""
    return identity.cluster_by_identifiers(load(spark, data_dir, "resource_history"))


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate pairs with the same birth date and a fuzzy name match."""
    return identity.find_duplicate_candidates(load(spark, data_dir, "patients"))


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records using learned match weights, tolerating name changes and partial birth dates."""
    return linkage.link_patients(load(spark, data_dir, "patients"))
