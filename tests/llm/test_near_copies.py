"""Test MinHash, union-find, the Jaccard join and line deduplication against brute force."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import near_copies, union_find
from carestrata.llm.jaccard_join import drop_near_duplicates, jaccard_join
from carestrata.llm.line_dedup import dedup_lines
from carestrata.llm.minhash import LshBanding
from carestrata.llm.shared_keys import find_shared_keys
from carestrata.llm.shingles import (
    CharacterShingles,
    ShingleSets,
    WordShingles,
    lowercase_texts,
)
from carestrata.llm.union_find import find_local_roots, find_roots
from tests.helpers import make_dataframe, sort_nulls_first, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_component_labels,
    node_degrees,
    documents,
    apply_random_edits,
    ngram_set,
    random_text,
    find_similar_pairs,
)


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(near_copies, "_BLOCK_TEXTS", 7)


def generate_near_duplicate_corpus(rng: Random, num_words: int) -> list[str]:
    """Generate unrelated texts, skewed near-duplicate clusters, an edit chain and duplicates."""
    texts = [random_text(rng, rng.randint(1, num_words)) for _ in range(60)]
    hot_text = random_text(rng, num_words)
    texts += [apply_random_edits(rng, hot_text, rng.randint(0, 3)) for _ in range(90)]
    for _ in range(8):
        base = random_text(rng, num_words)
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(6)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [*rng.choices(texts, k=20), hot_text.upper()]
    rng.shuffle(texts)
    return texts


def test_selects_most_selective_banding_for_target_recall():
    assert LshBanding.for_recall(0.8, 0.9999, 256) == LshBanding(bands=31, rows=6)
    assert LshBanding.for_recall(1.0, 0.99, 8) == LshBanding(bands=1, rows=8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 4)


def test_measured_recall_at_threshold_meets_target():
    rng = Random(0)
    banding = LshBanding.for_recall(0.8, 0.99, 140)
    texts = [random_text(rng, 54).split() for _ in range(3_000)]
    full_keys, truncated_keys = (
        banding.keys(
            pa.array([" ".join(words[:size]) for words in texts]), WordShingles()
        )
        for size in (54, 44)
    )
    assert (full_keys == truncated_keys).mean() == pytest.approx(
        0.8**banding.rows, abs=0.01
    )
    assert (full_keys == truncated_keys).any(axis=0).mean() > 0.985
    assert len(np.unique(full_keys)) == full_keys.size


@pytest.mark.parametrize(
    "shingles", [CharacterShingles(), WordShingles(), WordShingles(1)]
)
def test_signature_is_independent_of_batching(shingles):
    texts = [*EDGE_CASE_TEXTS[1:], random_text(Random(0), 30), ""]
    banding = LshBanding(4, 2)
    unbatched_keys = [banding.keys(pa.array([text]), shingles) for text in texts]
    assert np.array_equal(
        banding.keys(pa.array(texts), shingles), np.hstack(unbatched_keys)
    )


@pytest.mark.parametrize(
    "shingles, units", [(CharacterShingles(9), list), (WordShingles(9), str.split)]
)
def test_shingle_sets_are_exact(shingles, units):
    rng = Random(0)
    base = " ".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(6_000))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "",
        base,
        apply_random_edits(rng, base, 90),
        apply_random_edits(rng, base, 300),
    ]
    shingle_sets = ShingleSets(
        pa.array(texts * 2), np.array([len(texts)] * 2), shingles
    )
    expected = [ngram_set(units(text), 9) for text in texts]
    second_group = slice(len(texts), 2 * len(texts))
    assert shingle_sets.sizes.tolist() == [len(ngrams) for ngrams in expected] * 2
    for (a, b), intersection_size in np.ndenumerate(
        shingle_sets.intersections(1, second_group, second_group)
    ):
        assert a == b or intersection_size == len(expected[a] & expected[b])


def test_replaces_invalid_utf8_bytes():
    deliberately_corrupted = pa.array([b"A\xff", b"B"]).view(pa.string())
    assert lowercase_texts(deliberately_corrupted).to_pylist() == ["a\ufffd", "b"]


def test_shared_keys_have_one_leader_under_skew(spark):
    entries = (
        [(-1, n) for n in range(300)]
        + [(n // 2 << 50, n) for n in range(41)]
        + [(7, 7)] * 9
    )

    def extract_entries(batches):
        return (
            (batch["key"].to_numpy(), batch["owner"].to_numpy()) for batch in batches
        )

    input_df = make_dataframe(spark, "key long, owner long", *entries).repartition(3)
    result_df = find_shared_keys(input_df, extract_entries, len(entries))
    expected = [(-1, n, 0) for n in range(300)] + [
        (n // 2 << 50, n, n - n % 2) for n in range(40)
    ]
    assert rows(result_df.distinct()) == expected


def test_union_find_handles_long_path_star_and_self_loop(spark, monkeypatch):
    monkeypatch.setattr(union_find, "_TASK_EDGES", 10)
    path = Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (80, 80),
        (99, 50),
    ]
    expected = connected_component_labels(100, edges)
    assert find_local_roots(100, *np.array(edges).T).tolist() == expected
    roots_df = find_roots(
        make_dataframe(spark, "a long, b long", *edges).repartition(6)
    )
    assert rows(roots_df) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_jaccard_join_finds_each_similar_pair_once(spark, tiny_blocks):
    rng = Random(1)
    long_text = random_text(rng, 30_000)
    threshold_words = random_text(rng, 54).split()
    threshold_texts = [" ".join(threshold_words[:size]) for size in (54, 44, 35)]
    texts = [
        *generate_near_duplicate_corpus(rng, 120),
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        long_text,
        apply_random_edits(rng, long_text, 40),
    ]
    records = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, "alone"),
    ]
    edges = find_similar_pairs(
        [ngram_set((text or "").lower().split()) for _, text in records]
    )
    labels = connected_component_labels(len(records), edges)
    degrees = node_degrees(edges)
    text_counts = Counter(text or "" for _, text in records)
    ids_by_cluster = defaultdict(list)
    for (doc_id, _), label in zip(records, labels):
        ids_by_cluster[label].append(doc_id)
    min_ids = {
        label: min(set(ids) - {None}, default=None)
        for label, ids in ids_by_cluster.items()
    }
    expected = [
        (
            doc_id,
            min_ids[label],
            len(ids_by_cluster[label]),
            degrees[row],
            text_counts[text or ""] - 1,
        )
        for row, ((doc_id, text), label) in enumerate(zip(records, labels))
    ]
    docs_df = documents(spark, records)
    assert rows(jaccard_join(docs_df)) == sort_nulls_first(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id in min_ids.values()
    )


def test_finds_near_duplicates_sharing_a_passage_with_unrelated_documents(spark):
    rng, texts = Random(2), []
    passage = random_text(rng, 100)
    for group in range(150):
        base = f"{passage} {random_text(rng, 100)}"
        # Similarity is just over 0.9, so a variant may lack the band its base shares with unrelated texts.
        texts += [
            base,
            *(f"{base} {random_text(rng, 20)}" for _ in range(1 + group % 2)),
        ]
    edges = find_similar_pairs([ngram_set(text.split()) for text in texts])
    labels = connected_component_labels(len(texts), edges)
    degrees = node_degrees(edges)
    expected = [
        (n, label, labels.count(label), degrees[n], 0) for n, label in enumerate(labels)
    ]
    assert rows(
        jaccard_join(documents(spark, [*enumerate(texts)]))
    ) == sort_nulls_first(expected)


def test_highly_similar_documents_are_compared_only_with_pivot(spark, monkeypatch):
    row_counts = []
    original_meetings = near_copies._meetings

    def meetings_spy(*tables):
        row_counts.append((result_df := original_meetings(*tables)).count())
        return result_df

    monkeypatch.setattr(near_copies, "_meetings", meetings_spy)
    rng = Random(0)
    base = random_text(rng, 400)
    docs_df = documents(spark, [(n, f"{base} {n}") for n in range(600)])
    assert set(rows(jaccard_join(docs_df), "class_id", "n_links")) == {(0, 599)}
    assert row_counts == [0]


def test_dedup_lines_keeps_first_line_per_cluster(spark, tiny_blocks):
    rng = Random(2)
    line_pool = [
        *generate_near_duplicate_corpus(rng, 30),
        "",
        " \r",
        "ab",
        "AB",
        "x" * 100_000,
    ]
    records = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7)))) for n in range(80)
    ]
    records += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, "same\n" * 5_000),
        (None, f"{line_pool[0]}\nown line"),
    ]
    unique_lines = list(
        dict.fromkeys(line for _, text in records for line in (text or "").split("\n"))
    )
    edges = find_similar_pairs([ngram_set(line.lower()) for line in unique_lines])
    cluster_by_line = dict(
        zip(unique_lines, connected_component_labels(len(unique_lines), edges))
    )
    seen = set()
    expected = []
    for doc_id, text in records:
        retained_lines = []
        doc_lines = (text or "").split("\n")
        for line in doc_lines:
            if not line.strip() or cluster_by_line[line] not in seen:
                retained_lines.append(line)
            seen.add(cluster_by_line[line])
        num_removed = len(doc_lines) - len(retained_lines)
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                num_removed,
                "theirs",
            )
        )

    result_df = dedup_lines(documents(spark, [*records, records[0]]))
    actual = rows(result_df, "doc_id", "text", "n_lines", "n_removed", "kept")
    assert actual == sort_nulls_first([*expected, expected[0]])


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates, dedup_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert rows(operator(documents(spark, []))) == []
