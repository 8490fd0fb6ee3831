"""Jobs that build, cast and validate the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.config import STANDARD_FIELDS
from carestrata.operators import quality, typed
from carestrata.operators.silver import (
    unpivot_field_values,
    read_field_map,
    with_upsert_action,
)
from carestrata.operators.versions import get_delivered_versions
from carestrata.plans import silver
from carestrata.sources.catalog import Catalog
from carestrata.sources.extracts import load, load_documents, load_records


def _create_silver_catalog(
    spark: SparkSession, data_dir: str, resource_type: str
) -> Catalog:
    catalog = Catalog.temporary(spark)
    field_map = {resource_type: STANDARD_FIELDS[resource_type]}
    silver.rebuild(
        catalog, field_map, load_documents(spark, data_dir, "resource_history")
    )
    return catalog


def _build_standard_table(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    return (
        _create_silver_catalog(spark, data_dir, resource_type)
        .silver(resource_type)
        .read()
    )


def silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver patient table from the resource history."""
    return _build_standard_table(spark, data_dir, "Patient")


def silver_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver encounter table from the resource history."""
    return _build_standard_table(spark, data_dir, "Encounter")


def silver_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver observation table from the resource history."""
    return _build_standard_table(spark, data_dir, "Observation")


def silver_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver condition table from the resource history."""
    return _build_standard_table(spark, data_dir, "Condition")


def silver_from_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table per resource type in the field map and return the unpivoted values."""
    catalog = Catalog.temporary(spark)
    field_map = read_field_map(load(spark, data_dir, "field_map"))
    silver.rebuild(
        catalog, field_map, load_documents(spark, data_dir, "resource_history")
    )
    return unpivot_field_values(
        spark,
        field_map,
        {
            resource_type: catalog.silver(resource_type).read()
            for resource_type in field_map
        },
    )


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, resource_type: str = "Observation"
) -> DataFrame:
    """Upsert staged resources into a silver table and return each row with its upsert action."""
    catalog = _create_silver_catalog(spark, data_dir, resource_type)
    before_df = catalog.silver(resource_type).read()
    silver.upsert_deliveries(
        catalog,
        get_delivered_versions(load(spark, data_dir, "staged_resources")),
        resource_type,
    )
    after_df = with_upsert_action(catalog.silver(resource_type).read(), before_df)
    return after_df.select(
        "resource_id", *STANDARD_FIELDS[resource_type], "record_hash", "action"
    )


def typed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed patients, recording the precision of partial birth dates."""
    typed_df = typed.to_typed_patients(load(spark, data_dir, "patients"))
    return silver.publish_typed(Catalog.temporary(spark), "Patient", typed_df).read()


def typed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed encounters with UTC period bounds, duration and period state."""
    typed_df = typed.to_typed_encounters(load(spark, data_dir, "encounters"))
    return silver.publish_typed(Catalog.temporary(spark), "Encounter", typed_df).read()


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split observations into accepted and quarantine tables and return their typed union."""
    observations_df = load(spark, data_dir, "observations")
    accepted_table, quarantine_table = silver.split_observations(
        Catalog.temporary(spark), observations_df
    )
    return accepted_table.read().unionByName(
        quarantine_table.read().drop(*typed.RAW_TEXT_COLUMNS)
    )


def typed_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed conditions with date precision and the days from onset to recorded date."""
    typed_df = typed.to_typed_conditions(load(spark, data_dir, "conditions"))
    return silver.publish_typed(Catalog.temporary(spark), "Condition", typed_df).read()


def observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested components of panel observations into one row per measurement."""
    return typed.explode_panel_components(
        load_documents(spark, data_dir, "resource_history")
    )


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, unparseable values and unmatched references per column."""
    return quality.build_violation_report(load_records(spark, data_dir))


def reference_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve relative, versioned and absolute references and flag unresolved ones."""
    return quality.resolve_references(load_records(spark, data_dir))
