"""Deterministic, rule-based patient identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from carestrata.functions.documents import ArrayField, TextField, with_parsed_json
from carestrata.functions.references import build_reference
from carestrata.functions.text import trim_to_null
from carestrata.functions.times import parse_date
from carestrata.operators.graph import connected_components, resolve_chains
from carestrata.operators.keyed import lookup
from carestrata.operators.similarity import find_similar_texts
from carestrata.operators.versions import get_current_rows, filter_by_type
from carestrata.session import get_task_count
from carestrata.sources.scratch import materialize

_LINKS = ArrayField(
    "$.link", {"type": TextField("$.type"), "reference": TextField("$.other.reference")}
)
_IDENTIFIERS = ArrayField(
    "$.identifier", {"system": TextField("$.system"), "value": TextField("$.value")}
)

# Target size of each salt bucket (tile) when pairing records with the same name and birth date.
TILE_RECORDS = 200


def _parse_current_patients(
    history: DataFrame, field_name: str, field_spec: ArrayField
) -> DataFrame:
    """Return each current patient's ID and one JSON field, materialized to avoid reparsing."""
    rows = filter_by_type(history, "Patient")
    rows = with_parsed_json(rows, "resource_json", "patient", {field_name: field_spec})
    patient_id = col("resource_id").alias("patient_id")
    return materialize(
        get_current_rows(rows).select(patient_id, f"patient.{field_name}")
    )


def resolve_surviving_patients(history: DataFrame) -> DataFrame:
    """Follow each patient's ``replaced-by`` links to the record that survived the merges."""
    patients = _parse_current_patients(history, "link", _LINKS)
    links = (
        patients.select("patient_id", posexplode("link").alias("index", "link"))
        .where(col("link.type") == "replaced-by")
        .select(col("patient_id").alias("node"), "index", "link.reference")
    )
    target_ref = build_reference("Patient", "patient_id").alias("reference")
    successors = (
        lookup(links, patients.select(target_ref, "patient_id"), ["reference"], "inner")
        .groupBy("node")
        .agg(min_by("patient_id", "index").alias("successor"))
    )
    chains = resolve_chains(successors)
    is_replaced = isnotnull("node")
    return patients.join(chains, col("patient_id") == col("node"), "left").select(
        "patient_id",
        when(is_replaced, col("end")).otherwise(col("patient_id")).alias("survivor_id"),
        when(is_replaced, col("hops")).otherwise(0).cast("int").alias("hops"),
        (is_replaced & isnull("end")).alias("cyclic"),
    )


def cluster_by_identifiers(history: DataFrame) -> DataFrame:
    """Cluster patients that share identifiers, directly or transitively.

    Patients sharing an identifier are linked to the smallest patient ID rather than pairwise, so
    a common placeholder adds only one edge per patient. A high ``most_shared`` indicates such
    a placeholder.
    """
    patients = _parse_current_patients(history, "identifier", _IDENTIFIERS)
    identifier_key = ["system", "value"]
    identifiers = patients.select(
        "patient_id", inline(array_distinct("identifier"))
    ).where((col("system") != "") & (col("value") != ""))
    identifier_stats = identifiers.groupBy(*identifier_key).agg(
        F.min("patient_id").alias("first_holder"), count("*").alias("holders")
    )
    identifiers = materialize(
        lookup(identifiers, identifier_stats, identifier_key, "inner").drop(
            *identifier_key
        )
    )
    components = connected_components(
        identifiers.select("patient_id", "first_holder").toDF("a", "b")
    )

    members = (
        patients.selectExpr("patient_id", "patient_id AS component", "0 AS holders")
        .unionByName(
            components.withColumnRenamed("node", "patient_id"), allowMissingColumns=True
        )
        .unionByName(identifiers.drop("first_holder"), allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(F.min("component").alias("cluster_id"), F.max("holders").alias("holders"))
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.max("holders").alias("most_shared")
    )
    enriched = lookup(members, clusters, ["cluster_id"], "inner")
    return enriched.select("patient_id", "cluster_id", "cluster_size", "most_shared")


def find_duplicate_candidates(patients: DataFrame) -> DataFrame:
    """Return all patient pairs with the same birth date and names within edit distance 2.

    Distinct names are matched first, then joined back to their records.
    """
    full_name = lower(
        concat(trim_to_null("given_name"), lit(" "), trim_to_null("family_name"))
    )
    records = patients.select(
        "resource_id", parse_date("birth_date").alias("block"), full_name.alias("text")
    ).dropna()
    name_counts = materialize(
        records.groupBy("block", "text").agg(count("*").alias("records"))
    )
    exact_matches = name_counts.where(col("records") > 1).select(
        "block", "text", col("text").alias("other"), lit(0).alias("distance")
    )
    matches = find_similar_texts(name_counts.drop("records")).unionByName(exact_matches)

    # The output can be quadratic in the number of records per name, so salt the join: each
    # right-side record is hashed to one bucket, and each left-side record is replicated to all.
    num_buckets = ceil(col("records") / TILE_RECORDS).alias("tiles")
    bucket_counts = name_counts.select("block", "text", num_buckets)
    records = lookup(records, bucket_counts, ["block", "text"], "inner")
    right = records.select(
        "block",
        col("text").alias("other"),
        col("resource_id").alias("other_id"),
        pmod(xxhash64("resource_id"), "tiles").alias("tile"),
    )
    matches = lookup(
        matches, bucket_counts.withColumnRenamed("text", "other"), ["block", "other"]
    )
    # The join puts all records for a name in one partition, so repartition before exploding.
    num_partitions = get_task_count(patients.sparkSession)
    left = (
        matches.join(records.drop("tiles"), ["block", "text"])
        .repartition(num_partitions, "resource_id")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    )
    salted_key = ["block", "other", "tile"]
    pairs = left.repartition(num_partitions, *salted_key).join(right, salted_key)
    return pairs.where(
        (col("distance") > 0) | (col("resource_id") < col("other_id"))
    ).select(
        least("resource_id", "other_id").alias("patient_id"),
        greatest("resource_id", "other_id").alias("other_id"),
        col("block").alias("birth_date"),
        "distance",
    )
