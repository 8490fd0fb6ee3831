"""Test PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import re
import time
from itertools import pairwise, product
from math import exp
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carestrata.llm import pii
from carestrata.llm.pii_examples import generate_synthetic_examples
from carestrata.llm.pii_patterns import find_pattern_spans
from carestrata.llm.segments import CandidateSegments
from carestrata.llm.semi_crf import Entity, SemiCrf, forward_backward
from tests.helpers import sort_nulls_first, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def is_valid_card_number(digits: str) -> bool:
    weighted = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(map(int, "".join(weighted))) % 10 == 0


def expected_pii_matches(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


_PII_FRAGMENTS = [
    *"a@._+- (é٣\n0",
    "a@b.c",
    "1.2.",
    "255.",
    "256",
    "0001.",
    "+49",
    "555 ",
]
_PII_FRAGMENTS += ["4111111111111111"]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_PII_FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == expected_pii_matches(text)


def test_patterns_take_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        "a@" * 10**5,
        " @a.b" * 10**5,
        "+1" + " " * 10**6,
    ):
        assert find_pattern_spans(text) == []
    assert time.process_time() - start_time < 10


def all_segmentations(num_tokens: int, num_labels: int, start: int = 0):
    if start >= num_tokens:
        yield []
        return
    yield from all_segmentations(num_tokens, num_labels, start + 1)
    for stop, label in product(
        range(start + 1, min(start + 3, num_tokens) + 1), range(num_labels)
    ):
        for rest in all_segmentations(num_tokens, num_labels, stop):
            yield [Entity(start, stop, label), *rest]


@pytest.mark.parametrize("seed", range(8))
def test_semi_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, length)
        for start in range(5)
        for length in (1, 2, 3)
        if start + length <= 5
    ]
    model = SemiCrf(rng.normal(7.5, 1.5, (len(spans), 2)), rng.normal(0, 1.5, (2, 2)))
    segments = CandidateSegments(*np.array(spans).T, np.arange(len(spans))[:, None])
    segment_totals = np.zeros_like(model.weights)
    transition_totals = np.zeros((2, 2))
    path_weights = {}
    segment_scores = model.scores(segments.features)
    for path in all_segmentations(5, 2):
        segment_indices = [
            (spans.index((start, stop - start)), label)
            for start, stop, label, _ in path
        ]
        transition_indices = [
            (a.kind, b.kind) for a, b in pairwise(path) if a.stop == b.first
        ]
        scores = [segment_scores[idx] for idx in segment_indices] + [
            model.transitions[idx] for idx in transition_indices
        ]
        weight = exp(sum(scores))
        path_weights[tuple(entity[:3] for entity in path)] = weight
        for totals, indices in (
            (segment_totals, segment_indices),
            (transition_totals, transition_indices),
        ):
            for index in indices:
                totals[index] += weight

    best_path = model.best_segmentation(model.promising(segments))
    assert tuple(entity[:3] for entity in best_path) == max(
        path_weights, key=path_weights.get
    )
    marginals = forward_backward(model, segments, np.zeros(len(spans), int))
    for actual, expected_totals in zip(marginals, (segment_totals, transition_totals)):
        assert actual == pytest.approx(expected_totals / sum(path_weights.values()))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    sentences = (
        ". ".join(random_text(rng, 6).capitalize() for _ in range(9))
        for _ in range(100)
    )
    return pii.train_default_tagger(
        documents(spark, [*enumerate([*sentences, *EDGE_CASE_TEXTS])])
    )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    examples = generate_synthetic_examples(
        [random_text(Random(1), 3_000)], 1_000, seed=1
    )
    detections = pii.detect_pii_spans(pa.array([text for text, _ in examples]), tagger)
    unmatched_rows = [
        row for row, (pattern_spans, _) in enumerate(detections) if not pattern_spans
    ]
    expected = {(row, span) for row in unmatched_rows for span in examples[row][1]}
    predicted = {(row, span) for row in unmatched_rows for span in detections[row][1]}
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.93


def test_masks_pii_and_preserves_clean_text(spark, tagger):
    filler = random_text(Random(2), 100_000)
    cases = {
        "é😀 write to ana@mail.example.org or 10.0.0.256": "é😀 write to <EMAIL> or 10.0.0.256",
        "über Dr. Lena Berg lives at 12 Birch Street now": "über Dr. <NAME> lives at <ADDRESS> now",
        'set token = "9f86d081884c7d659a2feaa0c55ad015" here': 'set token = "<SECRET>" here',
        "call (555) 010-2345 or +1 (555) 010-2345 today": "call <TELEPHONE> or <PHONE> today",
        "pay 4111-1111-1111-1111\nfrom 192.0.2.1": "pay <CARD>\nfrom <IP>",
        "4111111111111111@bank.example": "<EMAIL>",
        f"{filler} SSN 078-05-1120": f"{filler} SSN <SSN>",
    }
    clean_texts = [
        "Licensed under CC BY-NC 4.0.",
        "the key to version 3 of 2019",
        "1 " * 30_000,
    ]
    cases |= {text: text for text in [*clean_texts, *EDGE_CASE_TEXTS]}
    detected_df = pii.detect_pii(
        documents(spark, [(None, text) for text in cases] * 2), tagger
    )
    masked_col = pii.mask_pii(col("text"), col("personal_data"))
    assert rows(detected_df, "text", masked_col) == sort_nulls_first(
        [*cases.items()] * 2
    )


def test_tagger_learns_spans_without_cues_or_digits(spark):
    rng, examples = Random(3), []
    for _ in range(400):
        prefix = random_text(rng, 3)
        name = random_text(rng, 2).title()
        handle = random_text(rng, 1)
        for pii_type, value, verb in (
            ("name", name, "wrote"),
            ("handle", handle, "posted"),
        ):
            span = (pii_type, len(prefix) + 1, len(prefix) + 1 + len(value))
            examples.append((f"{prefix} {value} {verb} {random_text(rng, 3)}", [span]))
    cases = {
        "and then John Smith wrote to us": "and then <NAME> wrote to us",
        "and later jsmith posted a reply": "and later <HANDLE> posted a reply",
    }
    cases |= {text: text for text in ["nothing of note here", *EDGE_CASE_TEXTS]}
    docs_df = documents(spark, [*enumerate(cases)])
    detected_df = pii.detect_pii(docs_df, pii.train_tagger(examples))
    masked_col = pii.mask_pii(col("text"), col("personal_data"))
    assert rows(detected_df, "text", masked_col) == sort_nulls_first(cases.items())


def test_warns_with_count_of_spans_matching_no_segment():
    span_end_by_text = {
        "Dr. Berg": 8,
        "Dr. Bergman": 8,
        "Dr. Lena\nBerg": 13,
        "Dr." + " Berg" * 20: 103,
    }
    with pytest.warns(UserWarning, match="3 of 4 labelled spans"):
        trained_tagger = pii.train_tagger(
            [(text, [("name", 4, end)]) for text, end in span_end_by_text.items()]
        )
    assert trained_tagger.anchored


def test_default_tagger_trains_on_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        pii.detect_pii(docs_df, pii.train_default_tagger(docs_df, examples=100)).count()
        == 0
    )
    with pytest.raises(ValueError, match="no span"):
        pii.train_tagger([("nothing 1", [])])
