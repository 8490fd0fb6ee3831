"""Small synthetic corpora and brute-force reference implementations for operator tests."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "a",
    "😀" * 30,
    "one two",
    "x" * 3_000,
]
# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row id variant owner key root lines kept size rank position count score".split()
)


def word(rng: Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(word(rng) for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def documents(spark, pairs, partitions: int = 3):
    """Build a ``doc_id`` and ``text`` DataFrame with extra columns to expose name collisions."""
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def ngram_set(tokens, n: int = 5) -> set:
    return {
        tuple(tokens[start : start + n]) for start in range(max(len(tokens) - n + 1, 1))
    }


def find_similar_pairs(
    sets: list[set], threshold: Fraction = Fraction(4, 5)
) -> list[tuple[int, int]]:
    """Return the index pairs of sets whose Jaccard similarity is at least ``threshold``."""
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * len(sets[a] | sets[b])
    ]


def connected_component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def node_degrees(edges) -> Counter:
    return Counter(node for edge in edges for node in edge)
