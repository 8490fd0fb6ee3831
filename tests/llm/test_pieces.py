"""Test encoding against the sentencepiece package and brute force, and verify round trips."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from carestrata.llm import pieces
from carestrata.llm.queries import sentencepiece_model_path
from carestrata.llm.viterbi import Segmenter
from tests.helpers import executed_plan, sort_nulls_first, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

_TEXT_STRATEGY = st.text(max_size=30) | st.text("the aing \n\t=-01▁é😀語", max_size=60)


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(model_file=str(sentencepiece_model_path()))


@pytest.fixture(scope="module")
def codec():
    return pieces.SentencePieceCodec(sentencepiece_model_path().read_bytes())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_ids_and_decoded_texts_match_sentencepiece(package, codec, texts):
    ((_, ids),) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encodes_full_vocabulary_and_repeated_characters(package, codec):
    texts = [package.decode([token_id, token_id]) for token_id in range(len(package))]
    texts += [char * size + "x" for char in " =a" for size in range(70)]
    actual = [
        ids for _, batch in codec.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == package.encode(texts, num_threads=1)


def test_unigram_segmentation_maximizes_score():
    rng = Random(0)
    vocabulary = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60))
    scores = {piece: -9 * rng.random() for piece in vocabulary}

    def score_segmentation(segmentation: list[str]) -> float:
        return sum(
            scores.get(piece, -1e9 if len(piece) > 1 else -19) for piece in segmentation
        )

    words = ["".join(rng.choices("aabbcc?", k=rng.randint(1, 8))) for _ in range(300)]
    for input_words in (sorted(words), words):
        for word, segmentation in zip(
            input_words, Segmenter(scores, by_merging=False).segment(input_words)
        ):
            positions = range(1, len(word))
            boundary_sets = (
                ends
                for size in range(len(word))
                for ends in combinations(positions, size)
            )
            candidates = (
                [word[a:b] for a, b in pairwise([0, *ends, len(word)])]
                for ends in boundary_sets
            )
            assert "".join(segmentation) == word and score_segmentation(
                segmentation
            ) == pytest.approx(max(map(score_segmentation, candidates)))


def test_dataframe_round_trip_adds_no_shuffle(spark, package, monkeypatch):
    monkeypatch.setattr(pieces, "_ENCODED_BYTES", 5_000)
    monkeypatch.setattr(pieces, "_WORDS_AT_ONCE", 100)
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "a▁b", "語" * 50_000, random_text(rng, 20_000)]
    texts += [random_text(rng, num_words) for num_words in range(60)]
    records = [*enumerate(texts), (0, "again"), (0, "again"), (None, "no id")]
    encoded_df = pieces.encode(documents(spark, records, 1), sentencepiece_model_path())
    decoded_col = pieces.decode_tokens(col("token_ids"), sentencepiece_model_path())
    expected = []
    for doc_id, text in records:
        ids = package.encode(text or "")
        normalized_text = (text or "").replace("▁", " ")
        expected.append(
            (
                doc_id,
                ids,
                len(ids),
                normalized_text == (text or ""),
                normalized_text,
                "theirs",
            )
        )
    actual = rows(
        encoded_df, "doc_id", "token_ids", "n_tokens", "lossless", decoded_col, "row"
    )
    assert actual == sort_nulls_first(expected)
    plan = executed_plan(encoded_df)
    assert plan.count("Exchange ") == plan.count("ArrowEvalPython") == 1
    assert rows(pieces.encode(documents(spark, []), sentencepiece_model_path())) == []


def test_decodes_null_special_and_invalid_token_ids(spark, package):
    (word_id,), invalid_byte_id = package.encode("word"), package.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [invalid_byte_id],
        [0],
        [None],
        [10**6],
        [-1],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    actual = rows(df, "n", pieces.decode_tokens(col("ids"), sentencepiece_model_path()))
    assert [text for _, text in actual] == [
        None,
        "",
        "word word",
        "\ufffd",
        *[" ⁇ "] * 4,
    ]
