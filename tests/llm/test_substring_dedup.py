"""Test suffix arrays and substring deduplication against naive reference implementations."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from carestrata.llm import shared_keys, substring_dedup
from carestrata.llm.arrays import lengths_to_offsets
from carestrata.llm.substring_dedup import remove_repeated_substrings
from carestrata.llm.suffix_array import build_suffix_arrays
from carestrata.sources import scratch
from tests.helpers import sort_nulls_first
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text

_BYTES_STRATEGY = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(
    bytes
) | st.binary(max_size=20)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(bytes.__mul__, _BYTES_STRATEGY, st.integers(1, 4)),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(strings):
    offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
    expected = [
        offset + start
        for string, offset in zip(strings, offsets)
        for start in sorted(range(len(string)), key=lambda start: string[start:])
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), offsets
        ).tolist()
        == expected
    )


def expected_dedup_rows(records, length: int) -> list[tuple]:
    """Return the expected ID, byte count, removed ranges and remaining bytes for each record."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    min_id_by_substring = {}
    result = []
    for doc_id, data in sorted(record for record in encoded if record[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_substring.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_id_by_substring[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (doc_id, len(data), [(span[0], span[-1] + 1) for span in spans], remaining)
        )
    return sort_nulls_first(result)


@pytest.mark.parametrize("length, shard_bytes", [(50, 1 << 15), (50, 300), (5, 300)])
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", shard_bytes)
    rng = Random(0)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 5_000)
    texts = [
        f"{random_text(rng, rng.randrange(90))} {passage} {random_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, texts[0], 3) for _ in range(20)] + [
        long_text,
        apply_random_edits(rng, long_text, 60),
    ]
    threshold_text = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts += [
        threshold_text,
        f"<{threshold_text}>",
        threshold_text[:49],
        threshold_text[:25],
        threshold_text[25:],
        threshold_text + "!" + threshold_text,
    ]
    texts += [
        "ab" * 900,
        "ba" * 700,
        random_text(rng, 20) * 3,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    records = list(zip(rng.sample(range(-40, 400), len(texts)), texts))
    records += [records[0], (None, passage), (500, "y" * 80), (500, "y" * 70 + passage)]

    result_rows = remove_repeated_substrings(
        documents(spark, records), length
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result_rows
    ]
    assert sort_nulls_first(actual) == expected_dedup_rows(records, length)


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, "short")], [(1, "abc" * 400)]])
def test_preserves_text_without_cross_document_duplicates(spark, pairs):
    result_rows = remove_repeated_substrings(documents(spark, pairs)).collect()
    assert sorted(map(tuple, result_rows)) == expected_dedup_rows(pairs, 50)


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written so far by all tasks in the session."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_bytes_per_step_stay_below_input_size_with_heavy_duplication(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_WAVE_BYTES", 1, raising=False)
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 6_000)
    rng = Random(1)
    sentences = [random_text(rng, 20) for _ in range(1_200)]
    footer = random_text(rng, 12)
    records = [
        (doc_id, " ".join([*rng.choices(sentences, k=12), footer]))
        for doc_id in range(300)
    ]
    shuffle_bytes_per_step = []
    original_write = DataFrameWriter.parquet

    def write_spy(*args, **kwargs) -> None:
        bytes_before = get_shuffle_write_bytes(spark)
        original_write(*args, **kwargs)
        shuffle_bytes_per_step.append(get_shuffle_write_bytes(spark) - bytes_before)

    docs_df = scratch.materialize(documents(spark, records))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result_rows = remove_repeated_substrings(docs_df).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result_rows
    ]
    assert sort_nulls_first(actual) == expected_dedup_rows(records, 50)
    assert 0 < max(shuffle_bytes_per_step) < sum(row.n_bytes for row in result_rows)


def test_backlog_deletes_each_batch_after_processing(spark):
    with scratch.Backlog(spark, "id long", 3) as backlog:
        for df in spark.range(3), spark.range(3, 5):
            backlog.add(df, df.id % 2)
        snapshots = [
            (
                sorted(row_id for (row_id,) in df.collect()),
                [backlog.has(f"wave={n}") for n in (0, 1)],
            )
            for df in backlog.drain()
        ]
    assert snapshots == [
        ([0, 2, 4], [True, True]),
        ([1, 3], [False, True]),
        ([], [False, False]),
    ]
    assert backlog.names() == []


def test_duplicate_documents_are_not_joined_per_anchor(spark, monkeypatch):
    join_row_counts = []
    original_lookup = shared_keys.lookup

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(shared_keys, "lookup", lookup_spy)
    rng = Random(2)
    text = random_text(rng, 100)
    records = list(
        enumerate(
            [text] * 1_000 + [apply_random_edits(rng, text, 2) for _ in range(100)]
        )
    )
    result_rows = remove_repeated_substrings(documents(spark, records)).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result_rows
    ]
    assert sort_nulls_first(actual) == expected_dedup_rows(records, 50)
    assert 0 < sum(join_row_counts) < len(records)
