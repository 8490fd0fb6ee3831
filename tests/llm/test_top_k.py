"""Test ball-tree top-k search against brute-force scoring of all pairs."""

from random import Random

import numpy as np
import pytest

from carestrata.llm.ball_tree import NO_SCORE, BallTree, TopKResult
from carestrata.llm.top_k import top_inner_products
from tests.helpers import rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(result)


@pytest.mark.parametrize("k, shard_size", [(7, 140), (2_000, 400)])
def test_rankings_match_brute_force_across_batches_and_blocks(spark, k, shard_size):
    rng = Random(0)
    valid_records = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(600)]
    valid_records += [(n, [3, 3, 3, 3]) for n in range(600, 900)]
    valid_records += [
        (900, []),
        (910, [1]),
        (920, [1, 1, 1, 1, 9]),
        (930, [2**30 + 1, 3]),
    ]
    valid_records += [(940, [2**30 + 3, -1]), (0, [2, 2, 2, 2])]
    queries = [record for record in valid_records if record[0] % 10 == 0]
    duplicates = [(1, [3, 3, 3, 4])] * 9
    invalid_records = [(None, [9]), (950, None), (960, [9, None]), (970, [2**31])]
    result_df = top_inner_products(
        make_vectors_df(spark, queries * 2 + invalid_records),
        make_vectors_df(spark, valid_records + duplicates + invalid_records),
        k,
        shard_size,
        block_size=40,
    )
    assert rows(result_df) == brute_force_top_k(queries, valid_records + duplicates, k)


def test_bounds_and_shared_score_threshold_prune_most_leaves(monkeypatch):
    rng = np.random.default_rng(0)
    offer_calls = []
    original_offer = TopKResult.offer
    monkeypatch.setattr(
        TopKResult, "offer", lambda *args: offer_calls.append(original_offer(*args))
    )
    vectors = rng.integers(-1000, 1000, (16_384, 3))
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(len(vectors)), vectors).to_bytes()
    )
    query_ids = np.array([-1])
    query = np.array([[5, -7, 2]])

    top_k = tree.search(query_ids, query, np.array([NO_SCORE]), 5)
    assert top_k.scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:5]
    assert len(offer_calls) < 16
    offer_calls.clear()
    assert (
        tree.search(query_ids, query, 2 * top_k.scores[:, 0], 5).scores == NO_SCORE
    ).all()
    assert not offer_calls


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert rows(top_inner_products(queries_df, candidates_df, 3)) == []
