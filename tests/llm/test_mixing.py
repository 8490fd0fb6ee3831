"""Tests for Pfair scheduling and the source mixing built on it."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from carestrata.llm import mixing
from carestrata.llm.mixing import mix_sources, pfair_slots, tempered_sample_sizes
from tests.helpers import rows
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string"
SOURCE_SIZES = {"web": 900, "books": 90, None: 40, "rare": 5}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return with_conflicting_columns(
        spark.createDataFrame(enumerate(sources), DOCUMENT_SCHEMA)
    )


def assert_within_one_block(schedule: list, weights: dict) -> None:
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(block_counts[name] - Fraction(num_slots * weight, total_weight)) < 1
            )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_every_schedule_prefix_is_within_one_block_of_target(quotas):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(pfair_slots(quotas))
        for slot in slots
    }
    schedule = [source_by_slot[slot] for slot in range(sum(quotas))]
    assert_within_one_block(schedule * 2, dict(enumerate(quotas)))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=9),
    st.integers(1, 30),
)
def test_concatenated_range_schedules_match_full_schedule(quotas, step):
    period = sum(quotas)
    merged_slots = [[] for _ in quotas]
    stops = [*range(step, period, step), period]
    backlogs = [
        mixing._min_backlogs(quotas, *bounds) for bounds in zip([0, *stops], stops)
    ]
    for batch in mixing._propagate_block_counts(
        quotas, [pa.record_batch({"stop": stops, "backlogs": backlogs})]
    ):
        for source_slots, range_slots in zip(
            merged_slots, pfair_slots(quotas, **batch.to_pylist()[0])
        ):
            source_slots += range_slots
    assert merged_slots == pfair_slots(quotas)


def test_long_period_preserves_exact_weights_and_all_documents(spark):
    sizes = {"books": 20_011, "rare": 3, "web": 130_003}
    source = (
        when(col("id") < 3, "rare").when(col("id") < 20_014, "books").otherwise("web")
    )
    total = sum(sizes.values())
    docs = spark.range(total).select(col("id").alias("doc_id"), source.alias("source"))
    mixed = (
        mix_sources(docs, sizes, total, block_size=1)
        .toArrow()
        .sort_by("position")
        .to_pydict()
    )
    assert Counter(mixed["source"]) == sizes
    assert mixed["position"] == sorted(mixed["doc_id"]) == list(range(total))
    assert_within_one_block(mixed["source"], sizes)
    for (name, size), slots in zip(sizes.items(), pfair_slots(list(sizes.values()))):
        for block_index, slot in enumerate(slots):
            actual = [
                mixed[column][slot] for column in ("source", "release", "deadline")
            ]
            assert actual == [
                name,
                block_index * total // size,
                -(-(block_index + 1) * total // size),
            ]


@pytest.mark.parametrize("total, count", [(101, 101), (10**18, 1_030)])
def test_high_precision_weights_are_not_rounded(docs, total, count):
    weights = {"web": 2**0.5, "books": 1 / 7, None: 0.01 / 3}
    actual = rows(mix_sources(docs, weights, total, block_size=1), "position", "source")
    assert len(actual) == count
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    assert_within_one_block([source for _, source in actual[:900]], exact_weights)


def test_mixture_preserves_weights_and_repeats_only_after_full_epoch(docs):
    weights = {"web": 5, "books": 3, None: 2, "rare": 1}
    mixed_df = mix_sources(docs, weights, total=601, block_size=3, epochs=20)
    actual = rows(
        mixed_df, "position", "source", "doc_id", "epoch", "release", "slot", "deadline"
    )
    assert [row[0] for row in actual] == list(range(601))
    assert all(release <= slot < deadline for *_, release, slot, deadline in actual)
    assert all(row[1] == actual[row[0] // 3 * 3][1] for row in actual)
    assert_within_one_block([row[1] for row in actual[::3]], weights)
    for source, size in SOURCE_SIZES.items():
        source_rows = [
            (doc_id, epoch) for _, name, doc_id, epoch, *_ in actual if name == source
        ]
        assert [epoch for _, epoch in source_rows] == [
            index // size for index in range(len(source_rows))
        ]
        assert len(set(source_rows)) == len(source_rows)
    rerun_df = mix_sources(
        docs.repartition(5), weights, total=601, block_size=3, epochs=20
    )
    assert rows(rerun_df, "position", "source", "doc_id") == [row[:3] for row in actual]
    assert set(rows(rerun_df, "rank", "size")) == {("theirs", "theirs")}


def test_exhausted_sources_leave_gaps_and_unweighted_sources_are_excluded(docs):
    weights = {"web": 0.5, "rare": 0.25, "absent": 0.25, "books": 0}
    mixed_df = mix_sources(docs, weights, total=400, block_size=1)
    source_counts = rows(mixed_df.groupBy("source", "target_share").count())
    assert source_counts == [("rare", 0.25, 5), ("web", 0.5, 200)]


def test_duplicate_rows_and_null_ids_get_unique_positions(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")] * 3, DOCUMENT_SCHEMA)
    assert rows(mix_sources(docs, {"a": 1}, 100), "position") == [
        (n,) for n in range(9)
    ]


def test_tempering_downsamples_only_sources_above_median(docs, monkeypatch):
    assert tempered_sample_sizes(docs) == {"web": 190, "books": 60, None: 40, "rare": 5}
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="sources"):
        tempered_sample_sizes(docs)


def test_handles_empty_input_and_rejects_invalid_weights(docs):
    assert (
        rows(mix_sources(docs.limit(0), tempered_sample_sizes(docs.limit(0)), 0)) == []
    )
    for weight in (-1, float("nan")):
        with pytest.raises(ValueError, match="weights"):
            mix_sources(docs, {"web": weight}, 10)
