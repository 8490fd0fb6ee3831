"""Fellegi-Sunter probabilistic record linkage, trained with expectation-maximization (EM).

Each field of a pair is assigned a comparison level. The level's weight is the log ratio of its
probability among matches (m, learned) to its probability by chance (u). For exact matches, u is
the value's term frequency, so a rare name gets a high weight and a placeholder birth date a low one.

Conflicting birth dates rule out a match regardless of weight, and a changed name is accepted only
with the same birth date. Every other agreement pattern has its own blocks (``linkage_keys``).

Blocks are not expanded into all pairs. Equally complete records in a block get the same weight
from its shared values, so each record is compared with one representative per completeness
pattern, in linear time. Records that agree on more than that also share a narrower block.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    max_by,
    min_by,
    nullif,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.functions.text import normalize_text
from carestrata.functions.times import instant
from carestrata.operators.graph import connected_components
from carestrata.operators.keyed import first_per_key, lookup
from carestrata.operators.linkage_keys import (
    NAME_FIELDS,
    blocks,
    birth_date_periods,
    slips,
    spellings,
)
from carestrata.session import ensure_min_partitions, run_concurrently
from carestrata.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

COMPARISON_FIELDS = ("given", "family", "gender", "birth")
COMPARISON_LEVELS = ("equal", "near", "different")

# Initial values for EM, also used as pseudo-counts so unseen levels keep a nonzero probability.
_INITIAL_M_PROBABILITIES = np.array([0.8, 0.1, 0.1])
_EM_ITERATIONS = 100

LevelProbabilities = dict[str, dict[str, float]]


@dataclass(frozen=True)
class MatchModel:
    """Prior match odds, plus each level's m (match) and u (non-match) probability."""

    prior_odds: float
    match_rates: LevelProbabilities
    chance_rates: LevelProbabilities

    def weight(self) -> Column:
        """Return the match weight (log2 likelihood ratio) of a compared pair."""
        return _log_likelihood(
            self.match_rates, COMPARISON_LEVELS
        ) - _non_match_log_likelihood(self.chance_rates)

    def probability(self, weight: Column) -> Column:
        """Convert a match weight to a match probability."""
        return 1 / (1 + F.pow(2.0, -weight) / self.prior_odds)


def link_patients(patients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per patient with its assigned ``person_id`` and highest-weight link.

    ``person_id`` is the smallest ID among the records connected by links with a match probability
    of at least ``threshold``. The last three columns are null for a record without such a link.
    """
    spark = patients.sparkSession
    records = patients.select(
        col("resource_id").alias("patient_id"), _build_profile().alias("profile")
    )
    id_bounds = F.min("patient_id").alias("id"), F.max("patient_id").alias("last_id")
    profiles, profile_count = materialize_with_count(
        records.groupBy("profile").agg(*id_bounds)
    )
    enriched = materialize(
        _with_term_frequencies(
            profiles.select("id", "last_id", "profile.*"), profile_count
        )
    )
    candidates = _generate_candidate_pairs(
        ensure_min_partitions(enriched, spark.sparkContext.defaultParallelism)
    )
    pairs, u_probs = run_concurrently(
        spark,
        lambda: materialize(_compare_pairs(candidates)).where(_is_plausible_match()),
        lambda: _estimate_u_probabilities(enriched, profile_count),
    )
    model = _fit_match_model(pairs, u_probs, profile_count)
    log.info("learned %s", model)

    scored = pairs.select("a", "b", "vaguer", model.weight().alias("match_weight"))
    scored = scored.withColumn(
        "match_probability", model.probability(col("match_weight"))
    )
    links = scored.where(col("match_probability") >= threshold)
    # An incomplete birth date may match several people; keep only its best link to avoid merging them.
    order_by = [desc("match_weight"), "a", "b"]
    best_links = first_per_key(links.where(isnotnull("vaguer")), ["vaguer"], order_by)
    return _assign_person_ids(
        records, profiles, links.where(isnull("vaguer")).union(best_links)
    )


def _build_profile() -> Column:
    """Build a struct of normalized comparison fields, with uninformative values set to null."""
    gender = normalize_text("gender")
    return struct(
        normalize_text("given_name").alias("given"),
        normalize_text("family_name").alias("family"),
        when(gender.isin("male", "female", "other"), gender).alias("gender"),
        when(instant("birth_date").isNotNull(), substring("birth_date", 1, 10)).alias(
            "birth"
        ),
    )


def _with_term_frequencies(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Add each value's relative frequency across profiles, excluding the two being compared."""
    enriched = profiles
    birth_period = explode(birth_date_periods(col("birth")))
    for field in COMPARISON_FIELDS:
        value = birth_period if field == "birth" else col(field)
        frequency = (greatest(count("*") - 2, lit(0)) + 0.5) / max(profile_count, 1)
        grouped = profiles.select(value.alias(field)).groupBy(field)
        enriched = lookup(
            enriched, grouped.agg(frequency.alias(f"{field}_share")), [field]
        )
    return enriched


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return distinct candidate profile pairs as the structs ``a`` and ``b``."""
    profile = struct(*profiles.drop("last_id").columns)
    pattern = struct(*map(isnull, NAME_FIELDS), "gender", length("birth")).alias("kind")
    blocked = materialize(blocks(profiles))
    representatives = (
        blocked.where("leads").groupBy("block", pattern).agg(F.min(profile).alias("b"))
    )
    block_pairs = (
        blocked.select("block", profile.alias("a"))
        .join(representatives, "block")
        .where("a.id != b.id")
    )
    # Records with identical profiles must still meet the match threshold.
    self_pairs = profiles.where("id != last_id").select(
        profile.alias("a"), profile.alias("b")
    )
    return self_pairs.union(
        block_pairs.select(least("a", "b"), greatest("a", "b")).distinct()
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each field's comparison level and the summed log2 frequency of the equal values.

    A level is null if either side is missing the field. ``vaguer`` is the ID of the side with
    the less precise birth date, if any.
    """
    levels, log_frequencies = [], []
    for field in COMPARISON_FIELDS:
        a, b = col("a")[field], col("b")[field]
        is_equal = a.startswith(b) | b.startswith(a) if field == "birth" else a == b
        key_func = {"birth": slips, "gender": array}.get(field, spellings)
        fuzzy_level = when(arrays_overlap(key_func(a), key_func(b)), "near").otherwise(
            "different"
        )
        levels.append(when(is_equal, "equal").when(~is_equal, fuzzy_level).alias(field))
        frequency = greatest(f"a.{field}_share", f"b.{field}_share")
        log_frequencies.append(when(is_equal, log2(frequency)).otherwise(0))
    a_precision, b_precision = (zeroifnull(length(f"{side}.birth")) for side in "ab")
    less_precise_id = when(a_precision < b_precision, col("a.id")).when(
        a_precision > b_precision, col("b.id")
    )
    ids = (
        less_precise_id.alias("vaguer"),
        col("a.id").alias("a"),
        col("b.id").alias("b"),
    )
    return pairs.select(*levels, sum(log_frequencies).alias("share_bits"), *ids)


def _is_plausible_match() -> Column:
    """Check whether a pair meets the minimum name and birth date agreement for a match."""
    name_matches = [col(name).isin("equal", "near") for name in NAME_FIELDS]
    return (
        when(col("birth") == "equal", name_matches[0] | name_matches[1])
        .when(col("birth") == "near", name_matches[0] & name_matches[1])
        .when(isnull("birth"), (col("given") == "equal") & (col("family") == "equal"))
    )


def _log_likelihood(probs: LevelProbabilities, levels: tuple[str, ...]) -> Column:
    """Sum a pair's log2 level probabilities over the fields whose level is in ``levels``."""
    terms = (
        when(col(field) == level, math.log2(probs[field][level])).otherwise(0)
        for field in COMPARISON_FIELDS
        for level in levels
    )
    return sum(terms)


def _non_match_log_likelihood(u_probs: LevelProbabilities) -> Column:
    return col("share_bits") + _log_likelihood(u_probs, COMPARISON_LEVELS[1:])


def _estimate_u_probabilities(
    profiles: DataFrame, profile_count: int
) -> LevelProbabilities:
    """Estimate each level's probability among non-matches from pairs sampled by hash bucket."""
    profile = struct(*profiles.columns)
    random_pairs = (
        profiles.groupBy(pmod(xxhash64("id"), profile_count // 2 + 1))
        .agg(min_by(profile, "id").alias("a"), max_by(profile, "id").alias("b"))
        .where(col("a.id") != col("b.id"))
    )
    patterns = (
        _compare_pairs(random_pairs).groupBy(*COMPARISON_FIELDS).count().collect()
    )
    counts = np.array([row["count"] for row in patterns], dtype=float)
    return _probabilities_to_dict(
        _estimate_level_probabilities(
            _one_hot_encode_levels(patterns), counts, _INITIAL_M_PROBABILITIES[::-1]
        )
    )


def _fit_match_model(
    pairs: DataFrame, u_probs: LevelProbabilities, profile_count: int
) -> MatchModel:
    """Fit the m probabilities and prior odds, treating non-candidate pairs as non-matches.

    EM runs on a histogram of 256 comparison patterns by a few hundred non-match likelihood bins.
    """
    likelihood_bin = F.round(_non_match_log_likelihood(u_probs) * 4) / 4
    histogram = (
        pairs.groupBy(*COMPARISON_FIELDS, likelihood_bin.alias("chance_bits"))
        .count()
        .collect()
    )
    one_hot_levels = _one_hot_encode_levels(histogram)
    counts = np.array([row["count"] for row in histogram], dtype=float)
    log_u = np.array([row["chance_bits"] for row in histogram], dtype=float)

    total_pairs = max(profile_count * (profile_count - 1) / 2, 1)
    m_probs = np.tile(_INITIAL_M_PROBABILITIES, (len(COMPARISON_FIELDS), 1))
    prior_odds = 1 / max(profile_count, 1)
    for _ in range(_EM_ITERATIONS):
        odds = prior_odds * np.exp2(
            np.tensordot(one_hot_levels, np.log2(m_probs)) - log_u
        )
        expected_matches = counts * odds / (1 + odds)
        m_probs = _estimate_level_probabilities(
            one_hot_levels, expected_matches, _INITIAL_M_PROBABILITIES
        )
        prior_odds = (expected_matches.sum() + 1) / total_pairs
    return MatchModel(float(prior_odds), _probabilities_to_dict(m_probs), u_probs)


def _one_hot_encode_levels(patterns: list) -> np.ndarray:
    """One-hot encode comparison levels as an array of shape (patterns, fields, levels)."""
    flags = [
        row[field] == level
        for row in patterns
        for field in COMPARISON_FIELDS
        for level in COMPARISON_LEVELS
    ]
    return np.array(flags, dtype=float).reshape(
        len(patterns), len(COMPARISON_FIELDS), len(COMPARISON_LEVELS)
    )


def _estimate_level_probabilities(
    one_hot_levels: np.ndarray, pair_counts: np.ndarray, pseudo_counts: np.ndarray
) -> np.ndarray:
    counts = np.tensordot(pair_counts, one_hot_levels, axes=1) + pseudo_counts
    return counts / counts.sum(axis=1, keepdims=True)


def _probabilities_to_dict(probs: np.ndarray) -> LevelProbabilities:
    return {
        field: dict(zip(COMPARISON_LEVELS, row.tolist()))
        for field, row in zip(COMPARISON_FIELDS, probs)
    }


def _assign_person_ids(
    records: DataFrame, profiles: DataFrame, links: DataFrame
) -> DataFrame:
    """Cluster the linked profiles and join the results back to their records."""
    endpoints = explode(array(array("a", "b"), array("b", "a"))).alias("ends")
    link = struct("match_weight", "match_probability", col("ends")[1].alias("partner"))
    bidirectional_links = links.select("*", endpoints).withColumn("id", col("ends")[0])
    best_links = bidirectional_links.groupBy("id").agg(F.max(link).alias("best"))
    components = connected_components(links).withColumnRenamed("node", "id")
    linked = profiles.join(best_links, "id").join(components, "id", "left")
    matched_id = coalesce(nullif("best.partner", "patient_id"), "last_id")
    return lookup(records, linked, ["profile"]).select(
        "patient_id",
        coalesce("component", "id", "patient_id").alias("person_id"),
        matched_id.alias("matched_id"),
        "best.match_weight",
        "best.match_probability",
    )
