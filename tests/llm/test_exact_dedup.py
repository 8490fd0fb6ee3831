"""Tests for exact deduplication against a brute-force grouping reference."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from carestrata.llm import exact_dedup
from carestrata.llm.exact_dedup import find_exact_duplicates
from tests.helpers import executed_plan, sort_nulls_first, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def expected_dedup_rows(pairs, choose) -> list[tuple]:
    result = []
    for doc_id, text in pairs:
        group_ids = [
            other_id
            for other_id, other_text in pairs
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        result.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return sort_nulls_first(result)


@pytest.mark.parametrize(
    "keep, choose, fan_in, merges", [("largest", max, 2, 3), ("smallest", min, 16, 1)]
)
def test_groups_match_reference_at_any_merge_tree_depth(
    spark, keep, choose, fan_in, merges
):
    rng = Random(0)
    pairs = [
        (n, "hot" if n % 3 == 0 else f"text {rng.randrange(200)}")
        for n in range(-50, 400)
    ]
    pairs += [
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        (7, "hot"),
        (7, "hot"),
        (None, "hot"),
        (None, "Hot"),
    ]
    pairs += [(2000 + n, "long " * 400_000 + suffix) for n, suffix in enumerate("aab")]
    pairs += [(-(2**63), "least"), (2**63 - 1, "most"), (None, "least"), (None, "most")]
    result_df = find_exact_duplicates(
        documents(spark, pairs, partitions=7), keep, fan_in
    )
    assert rows(result_df) == expected_dedup_rows(pairs, choose)
    assert executed_plan(result_df).count("FlatMapGroupsInArrow") == merges


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(bytes(32)))
    docs = documents(spark, [(1, "ab"), (2, "ba"), (3, "ab"), (4, "abc")])
    assert rows(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
