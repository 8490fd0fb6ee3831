"""Detect and mask PII, using regexes for fixed formats and a semi-Markov CRF for the rest."""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, left, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from carestrata.llm.arrays import lengths_to_offsets, split_arrays
from carestrata.llm.pii_examples import Example, generate_synthetic_examples
from carestrata.llm.pii_patterns import PREFILTER_PATTERN, Span, find_pattern_spans
from carestrata.llm.rows import training_sample, valid_utf8_text
from carestrata.llm.segments import MAX_TOKENS, CandidateSegments, Tokens
from carestrata.llm.semi_crf import Entity, SemiCrf, fit

_TAGGING_BATCH_BYTES = 1 << 19
_PROSE_CHARACTERS = 400
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_TYPE = pa.struct({"matched": _SPANS_TYPE, "tagged": _SPANS_TYPE})


class Tagger(NamedTuple):
    """A trained CRF and its entity type names. If ``anchored``, it only scores segments that
    contain or follow a cue word or digit."""

    crf: SemiCrf
    kinds: tuple[str, ...]
    anchored: bool = True


def train_tagger(examples: Sequence[Example]) -> Tagger:
    """Fit the CRF locally on short, in-memory texts with labelled spans.

    If any span has no cue word or digit in or just before it, the tagger trains on and scores
    all segments of a text. Spans that split a token, cross a line break or exceed
    ``segments.MAX_TOKENS`` tokens are skipped, and a warning reports their count.
    """
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    entities = list(_labelled_entities(tokens, examples, kinds))
    if not entities:
        raise ValueError("the examples hold no span to learn from")
    n_labelled = sum(len(spans) for _, spans in examples)
    if n_skipped := n_labelled - len(entities):
        warnings.warn(
            f"{n_skipped} of {n_labelled} labelled spans fit no segment", stacklevel=2
        )

    labels = np.full((len(tokens.starts), MAX_TOKENS + 1), -1)
    for entity in entities:
        labels[entity.first, entity.stop - entity.first] = entity.kind
    for anchored in (True, False):
        batches = list(tokens.candidates(anchored))
        n_covered = sum(
            (labels[batch.first, batch.length] >= 0).sum() for batch in batches
        )
        if n_covered == (labels >= 0).sum():
            break
    segments = CandidateSegments(*map(np.concatenate, zip(*batches)))
    bounds = np.searchsorted(segments.first, tokens.firsts)
    starts = segments.first - np.repeat(tokens.firsts[:-1], np.diff(bounds))
    gold = labels[segments.first, segments.length]
    return Tagger(
        fit(segments._replace(first=starts), bounds, gold, len(kinds)), kinds, anchored
    )


def _labelled_entities(
    tokens: Tokens, examples: Sequence[Example], kinds: tuple[str, ...]
) -> Iterator[Entity]:
    for text_idx, (text, spans) in enumerate(examples):
        (starts, ends), token_offset = (
            tokens.code_points(text_idx),
            tokens.firsts[text_idx],
        )
        for kind, start, end in spans:
            first, stop = np.searchsorted(starts, [start, end])
            is_valid = start in starts and end in ends and "\n" not in text[start:end]
            if is_valid and 0 < stop - first <= MAX_TOKENS:
                yield Entity(
                    token_offset + first, token_offset + stop, kinds.index(kind)
                )


def train_default_tagger(
    docs: DataFrame, examples: int = 3200, sample_size: int = 400
) -> Tagger:
    """Train on ``examples`` synthetic texts, with context from up to ``sample_size`` documents."""
    prefixes = docs.select(
        "doc_id", left(valid_utf8_text(), lit(_PROSE_CHARACTERS)).alias("text")
    )
    sample = training_sample(prefixes, sample_size, "doc_id", "text").collect()
    return train_tagger(
        generate_synthetic_examples([row.text for row in sample], examples)
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or overwrite a ``personal_data`` column with the PII spans found in each row.

    The column holds two arrays of (``kind``, ``start``, exclusive ``end``), with code point offsets,
    sorted by kind and start. ``matched`` holds the regex matches from ``pii_patterns``. ``tagged``
    holds the CRF's predictions for the remaining text, so the two never overlap. Both are empty
    for null or empty text. Rows are processed independently, without a shuffle.
    """
    crf_bc = docs.sparkSession.sparkContext.broadcast(
        (tagger.crf.weights, tagger.crf.transitions)
    )
    kinds, anchored = tagger.kinds, tagger.anchored

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tagger = Tagger(SemiCrf(*crf_bc.value), kinds, anchored)
        for texts in split_arrays(batches, _TAGGING_BATCH_BYTES):
            yield pa.array(detect_pii_spans(texts, local_tagger), _FINDINGS_TYPE)

    return docs.withColumn("personal_data", detect_spans(valid_utf8_text()))


def detect_pii_spans(
    texts: pa.Array, tagger: Tagger
) -> list[tuple[list[Span], list[Span]]]:
    """Return the regex-matched and CRF-tagged spans for each text in a batch."""
    findings = [([], []) for _ in range(len(texts))]
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        findings[text_idx][0].extend(find_pattern_spans(texts[text_idx].as_py()))

    tokens = Tokens(texts)
    entities_by_text = defaultdict(list)
    for candidates in tokens.candidates(tagger.anchored):
        for entity in tagger.crf.promising(candidates):
            entities_by_text[tokens.text_of(entity.first)].append(entity)
    for text_idx, entities in entities_by_text.items():
        matched, tagged = findings[text_idx]
        tagged.extend(_tag_spans(tokens, text_idx, entities, matched, tagger))
    return findings


def _tag_spans(
    tokens: Tokens,
    text_idx: int,
    entities: list[Entity],
    pattern_spans: list[Span],
    tagger: Tagger,
) -> list[Span]:
    (starts, ends), token_offset = tokens.code_points(text_idx), tokens.firsts[text_idx]

    def to_span(entity: Entity) -> Span:
        start = starts[entity.first - token_offset]
        end = ends[entity.stop - 1 - token_offset]
        return tagger.kinds[entity.kind], int(start), int(end)

    is_matched = np.zeros(ends[-1], bool)
    for _, start, end in pattern_spans:
        is_matched[start:end] = True
    matched_prefix_sum = lengths_to_offsets(is_matched)
    non_overlapping = [
        entity
        for entity, (_, start, end) in zip(entities, map(to_span, entities))
        if matched_prefix_sum[start] == matched_prefix_sum[end]
    ]
    return sorted(map(to_span, tagger.crf.best_segmentation(non_overlapping)))


def mask_pii(text: Column, personal_data: Column) -> Column:
    """Replace each PII span with ``<KIND>``, merging overlapping spans. Null text stays null."""
    spans = concat(personal_data["matched"], personal_data["tagged"])
    return arrow_udf(_mask_spans, "string")(make_valid_utf8(text), spans)


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str | None, text_spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in sorted(
            text_spans or [], key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    return pa.array(map(mask_text, texts.to_pylist(), spans.to_pylist()), pa.string())
