"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so it is built in shards, with
equal substrings always assigned to the same shard:

1. The *anchor* (minimizer) of a substring is the minimum hash over its n-grams of half its length.
   Equal substrings have equal anchors, so one whose anchor occurs in a single document is kept.
2. The remaining substrings are routed to the shard of their anchor's first chunk. Adjacent
   substrings usually map to the same shard and are shuffled together as one passage.
3. Equal substrings are adjacent in a shard's suffix array. Only the occurrences in the earliest
   document are kept.
4. A shard too large for one suffix array is split into parts. The survivors, about one copy of
   each distinct substring per part, are then deduplicated across parts by an aggregation.

Hashes are used only to partition substrings and to skip unique ones. Duplicates are always
confirmed by comparing bytes.

Duplication grows with corpus size, so the passages can be larger than the input. Each step
therefore runs in enough *waves* (sequential passes) to keep the shuffle files of one wave smaller
than the input texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carestrata.llm.arrays import (
    Batches,
    to_binary_array,
    byte_lengths,
    doubling_steps,
    sliding_uint64,
    flatten_bytes,
    ngram_hashes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    runs,
    mix_bits,
    split_batches,
    split_batches_by_group,
)
from carestrata.llm.rows import DOCUMENT_KEY, document_key, text_or_empty
from carestrata.llm.shared_keys import (
    LEADER_PAIR,
    LEADERS,
    Entries,
    find_shared_key_leaders,
)
from carestrata.llm.suffix_array import build_suffix_arrays
from carestrata.operators.keyed import lookup
from carestrata.session import get_task_count
from carestrata.sources.scratch import (
    Backlog,
    materialized,
    materialized_in_waves,
    scratch_scope,
)

MAX_LENGTH = 4096

_CHUNK_STRINGS = 512
_CHUNK_BITS = 12
_GROUP_BYTES = 1 << 21
_HASHED_BYTES = 1 << 15
_SHARD_BYTES = 1 << 15
_SEARCHED_BYTES = 1 << 21
_SORTED_BYTES = 1 << 20
# Uncompressed shuffle budget per wave: the larger of this fraction of the input and this many bytes.
_WAVE_SHARE = 2 / 3
_WAVE_BYTES = 1 << 28
# Estimated shuffle bytes per anchor, and per row excluding its text.
_ANCHOR_BYTES = 16
_ROW_BYTES = 64
_PASSAGES = pa.schema(
    dict.fromkeys(["shard", *DOCUMENT_KEY, "start"], pa.int64()) | {"data": pa.binary()}
)
_SPANS = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, and substrings never span documents. Duplicates are detected
    on the original input, so removal order does not matter. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (``end`` exclusive), and the
    ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are left unchanged and do not affect other rows.
    """
    if not 2 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be 2 to {MAX_LENGTH}")
    texts = docs.select(
        "doc_id", *document_key(), text_or_empty().cast("binary").alias("data")
    )
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, length), DOCUMENT_KEY, "left"
    )
    remove_spans_udf = arrow_udf(_remove_spans, f"removed {_SPANS}, kept binary")
    has_spans = isnotnull("spans")
    return texts_with_spans.withColumn(
        "cut", remove_spans_udf(when(has_spans, col("data")), "spans")
    ).select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "cut.removed",
        when(has_spans, col("cut.kept")).otherwise(col("data")).alias("kept"),
    )


@materialized
def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    texts = texts.where(isnotnull("doc_id") & (F.length("data") >= length))
    size = _sum_column(texts, F.length("data"))
    shard_spans = _search_shards(texts, length, size)
    cross_part_spans = _find_cross_part_duplicates(
        shard_spans.where(isnotnull("survivors")), length, size
    )
    return (
        shard_spans.where(isnull("survivors"))
        .drop("survivors")
        .unionByName(cross_part_spans)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _sum_column(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def _waves(shuffle_bytes: int, size: int) -> int:
    """Return the number of waves needed to shuffle ``shuffle_bytes`` for ``size`` input bytes."""
    return 1 + shuffle_bytes // max(int(size * _WAVE_SHARE), _WAVE_BYTES)


@materialized_in_waves
def _search_shards(texts: DataFrame, length: int, size: int) -> Iterator[DataFrame]:
    """Yield each shard's duplicate spans, plus the spans and bytes of split shards' ``survivors``."""
    spark = texts.sparkSession
    candidates = _find_candidate_passages(texts, length, size)
    waves = _waves(2 * _sum_column(candidates, col("bytes") + _ROW_BYTES), size)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_task_count(spark) // waves
    )
    num_parts = ceil(col("size") / _SHARD_BYTES)
    part_key = xxhash64("shard", pmod(xxhash64(*DOCUMENT_KEY, "start"), num_parts))
    for wave in range(waves):
        passages = candidates.where(pmod(xxhash64("shard"), lit(waves)) == wave)
        shard_stats = passages.groupBy("shard").agg(
            F.sum("bytes").alias("size"), (F.min("id") < F.max("id")).alias("contested")
        )
        yield (
            lookup(passages, shard_stats.where("contested"), ["shard"], "inner")
            .select(*DOCUMENT_KEY, "start", "data", "size", part_key.alias("part"))
            .repartition(num_partitions, "part")
            # Batch similar-sized parts together, as their suffix sorts take similar numbers of steps.
            .sortWithinPartitions("size", "part")
            .withColumn("split", num_parts > 1)
            .mapInArrow(
                partial(_search_parts, length),
                "id long, variant long, start long, end long, survivors binary",
            )
        )


@materialized_in_waves
def _find_cross_part_duplicates(
    survivors: DataFrame, length: int, size: int
) -> Iterator[DataFrame]:
    """Yield the spans of surviving substrings that occur in an earlier document in another part."""
    max_offset = col("end") - col("start") - length
    waves = _waves(
        2 * _sum_column(survivors, max_offset + 1) * (length + _ROW_BYTES), size
    )
    substrings = survivors.withColumn(
        "skip", explode(sequence(lit(0), max_offset))
    ).select(
        *DOCUMENT_KEY,
        (col("start") + col("skip")).alias("start"),
        substring("survivors", col("skip").cast("int") + 1, length).alias("string"),
    )
    id_bounds = F.min("id").alias("first"), F.max("id").alias("last")
    with Backlog(substrings.sparkSession, substrings.schema.toDDL(), waves) as backlog:
        backlog.add(substrings, pmod(xxhash64("string"), lit(waves)))
        for wave_substrings in backlog.drain():
            shared = (
                wave_substrings.groupBy("string").agg(*id_bounds).where("first < last")
            )
            duplicates = lookup(wave_substrings, shared, ["string"], "inner").where(
                "id > first"
            )
            yield duplicates.select(
                *DOCUMENT_KEY, "start", (col("start") + length).alias("end")
            )


@materialized_in_waves
def _find_candidate_passages(
    texts: DataFrame, length: int, size: int
) -> Iterator[DataFrame]:
    """Yield all candidate duplicates as passages: ``shard``, document key, ``start``, ``data``.

    Passage sizes are also stored in ``bytes``, so they can be summed without reading ``data``.
    """

    def split_into_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_data = substring(data, start + 1, _CHUNK_STRINGS + length - 1)
            return struct(start.cast("bigint").alias("start"), chunk_data.alias("data"))

        starts = sequence(lit(0), F.length(data) - length, lit(_CHUNK_STRINGS))
        return transform(starts, build_chunk)

    # Bind the text to a lambda variable so it is copied out of its row once, not once per chunk.
    chunks = texts.select(
        *DOCUMENT_KEY, inline(transform(array("data"), split_into_chunks)[0])
    )
    # A document's chunks sort together, so one document is the leader for a whole repeated passage.
    chunk_index = floor(col("start") / _CHUNK_STRINGS) % 2**_CHUNK_BITS
    doc_prefix = shiftleft(xxhash64(*DOCUMENT_KEY), _CHUNK_BITS)
    chunks = chunks.withColumn("owner", doc_prefix + chunk_index)

    spark = texts.sparkSession
    expected_anchors = 4 * size // length
    anchor_waves = _waves(_ANCHOR_BYTES * expected_anchors, size)
    waves = _waves(
        _ANCHOR_BYTES * expected_anchors + size + size * length // _CHUNK_STRINGS, size
    )
    num_groups = max(2 * get_task_count(spark) * waves, size // _GROUP_BYTES)
    grouped_chunks = chunks.withColumn("group", pmod("owner", lit(num_groups))).drop(
        "owner"
    )
    owner_chunks = chunks.select("owner", "data")
    group_wave = col("group") % waves

    def extract_group_passages(
        group_chunks: pa.Table, group_routes: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            _extract_passages(group_chunks, group_routes, length), _PASSAGES
        )

    with Backlog(spark, LEADERS, waves) as backlog:
        for wave in range(anchor_waves):
            extract_anchors = partial(_anchor_entries, length, wave, anchor_waves)
            with scratch_scope():
                leaders = find_shared_key_leaders(
                    owner_chunks,
                    extract_anchors,
                    expected_anchors // anchor_waves,
                    num_groups,
                    _CHUNK_BITS,
                )
                backlog.add(leaders, group_wave)
        for wave, routes in enumerate(backlog.drain()):
            wave_chunks = (
                grouped_chunks.where(group_wave == wave).repartition("group").distinct()
            )
            cogrouped = wave_chunks.groupBy("group").cogroup(routes.groupBy("group"))
            passages = cogrouped.applyInArrow(
                extract_group_passages, from_arrow_schema(_PASSAGES)
            )
            yield passages.withColumn("bytes", F.length("data"))


class _AnchorRuns(NamedTuple):
    """Runs of substrings sharing an anchor, starting at positions ``[first, stop)`` in chunk ``row``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchorRuns:
    min_hashes = ngram_hashes(data.astype(np.uint64), length // 2)
    for step in doubling_steps(length - length // 2 + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    stops = offsets[1:] - length + 1
    is_boundary = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < stops[row]
    first = bounds[:-1][in_chunk]
    return _AnchorRuns(
        row[in_chunk],
        first,
        bounds[1:][in_chunk],
        mix_bits(min_hashes[first]).view(np.int64),
    )


def _anchor_entries(
    length: int, wave: int, waves: int, batches: Batches
) -> Iterator[Entries]:
    for batch in split_batches(batches, "data", _HASHED_BYTES):
        anchor_runs = _find_anchor_runs(*flatten_bytes(batch["data"]), length)
        in_wave = anchor_runs.anchor % waves == wave
        yield anchor_runs.anchor[in_wave], batch["owner"].to_numpy()[
            anchor_runs.row[in_wave]
        ]


def _extract_passages(chunks: pa.Table, routes: pa.Table, length: int) -> Batches:
    if not len(routes):
        return
    pairs = flatten_bytes(routes["leaders"].combine_chunks())[0].view(LEADER_PAIR)
    order = np.argsort(keys := pairs["key"].astype(np.int64))
    keys = keys[order]
    leaders = pairs["leader"].astype(np.int64)[order]
    for batch in split_batches(chunks.to_batches(), "data", 2 * _HASHED_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        row, first, stop, anchor = _find_anchor_runs(data, offsets, length)
        key_index = np.searchsorted(keys, anchor).clip(max=len(keys) - 1)
        is_shared = keys[key_index] == anchor
        shard = leaders[key_index]
        starts, counts = runs(row, is_shared, shard)
        starts, lasts = (
            starts[is_shared[starts]],
            (starts + counts - 1)[is_shared[starts]],
        )
        row, first, sizes = (
            row[starts],
            first[starts],
            stop[lasts] - first[starts] + length - 1,
        )
        yield pa.record_batch(
            {
                "shard": shard[starts],
                **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                "start": batch["start"].to_numpy()[row] + first - offsets[row],
                "data": to_binary_array(
                    data[concat_ranges(first, sizes)], lengths_to_offsets(sizes)
                ),
            }
        )


def _search_parts(length: int, batches: Batches) -> Batches:
    """Yield the duplicate spans within each part, and the surviving spans of split shards."""
    for batch in split_batches_by_group(batches, ["part"], "data", _SEARCHED_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        counts = np.diff(offsets) - length + 1
        hashes = ngram_hashes(data.astype(np.uint64), length)[
            concat_ranges(offsets[:-1], counts)
        ]
        is_candidate = _duplicate_hash_mask(hashes)
        is_duplicate = np.zeros(len(hashes), bool)
        if is_candidate.any():
            # Trimming the unique ends makes copies of a passage identical, so it is sorted only once.
            trimmed = _extract_subpassages(batch, is_candidate, length)
            ids = (
                trimmed["id"]
                .to_numpy()
                .repeat(byte_lengths(trimmed["data"]) - length + 1)
            )
            is_duplicate[is_candidate] = ids > _min_doc_ids(trimmed, length)
        is_split = batch["split"].to_numpy(zero_copy_only=False).repeat(counts)
        yield _passages_to_spans(
            _extract_subpassages(batch, is_duplicate, length), surviving=False
        )
        yield _passages_to_spans(
            _extract_subpassages(batch, is_split & ~is_duplicate, length),
            surviving=True,
        )


def _duplicate_hash_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes whose high bits match another's. The low bits are reused to store positions."""
    position_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(
        hashes >> position_bits << position_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    prefixes = sorted_keys >> position_bits
    positions = (sorted_keys - (prefixes << position_bits)).view(np.int64)
    matches_next = prefixes[1:] == prefixes[:-1]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[positions[1:][matches_next]] = is_duplicate[
        positions[:-1][matches_next]
    ] = True
    return is_duplicate


def _extract_subpassages(
    batch: pa.RecordBatch, mask: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge each passage's consecutive substrings selected by ``mask`` into subpassages."""
    data, offsets = flatten_bytes(batch["data"])
    substring_offsets = lengths_to_offsets(np.diff(offsets) - length + 1)
    bounds = np.union1d(runs(mask)[0], substring_offsets)
    is_selected = mask[bounds[:-1]]
    starts = bounds[:-1][is_selected]
    sizes = np.diff(bounds)[is_selected] + length - 1
    row = np.searchsorted(substring_offsets, starts, "right") - 1
    relative_starts = starts - substring_offsets[row]
    return pa.record_batch(
        {
            **{name: batch[name].take(row) for name in ["part", *DOCUMENT_KEY]},
            "start": batch["start"].to_numpy()[row] + relative_starts,
            "data": to_binary_array(
                data[concat_ranges(offsets[row] + relative_starts, sizes)],
                lengths_to_offsets(sizes),
            ),
        }
    )


def _min_doc_ids(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """For each substring of each passage, return the smallest id containing it in the same part.

    Identical passages within a part are deduplicated before its suffix array is built.
    """
    part_starts, part_row_counts = runs(batch["part"].to_numpy())
    passage_keys = (
        part_starts.repeat(part_row_counts) * len(batch)
        + batch["data"].dictionary_encode().indices
    )
    _, unique_rows, inverse = np.unique(
        passage_keys, return_index=True, return_inverse=True
    )
    ids = np.full(len(unique_rows), np.iinfo(np.int64).max)
    np.minimum.at(ids, inverse, batch["id"].to_numpy())

    data, offsets = flatten_bytes(batch["data"].take(unique_rows))
    part_bounds = np.append(np.minimum.reduceat(inverse, part_starts), len(unique_rows))
    suffix_array = _batched_suffix_arrays(data, offsets[part_bounds])
    sizes = np.diff(offsets)
    is_full_length = np.zeros(len(data), bool)
    is_full_length[concat_ranges(offsets[:-1], sizes - length + 1)] = True
    suffix_array = suffix_array[is_full_length[suffix_array]]

    min_ids, (starts, counts) = ids.repeat(sizes), _equal_prefix_runs(
        data, suffix_array, length
    )
    min_ids[suffix_array] = np.minimum.reduceat(min_ids[suffix_array], starts).repeat(
        counts
    )
    return min_ids[concat_ranges(offsets[inverse], sizes[inverse] - length + 1)]


def _batched_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run ``build_suffix_arrays`` on a bounded number of bytes at a time."""
    suffix_arrays = []
    for batch_slice in chunk_slices(np.diff(offsets), _SORTED_BYTES):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        suffix_arrays.append(
            bounds[0]
            + build_suffix_arrays(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        )
    return np.concatenate(suffix_arrays)


def _equal_prefix_runs(
    data: np.ndarray, suffix_array: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of sorted suffixes that share their first ``length`` bytes."""
    words, width = (sliding_uint64(data).copy(), 8) if length >= 8 else (data, 1)
    is_boundary = np.zeros(len(suffix_array), bool)
    for offset in [*range(0, length - width, width), length - width]:
        values = words[offset:].take(suffix_array)
        is_boundary[1:] |= values[1:] != values[:-1]
    return runs(np.cumsum(is_boundary))


def _passages_to_spans(passages: pa.RecordBatch, surviving: bool) -> pa.RecordBatch:
    """Convert passages to byte ranges in their documents, including the bytes if ``surviving``."""
    data = passages["data"]
    start = passages["start"].to_numpy()
    return pa.record_batch(
        {
            **{name: passages[name] for name in DOCUMENT_KEY},
            "start": start,
            "end": start + byte_lengths(data),
            "survivors": data if surviving else pa.nulls(len(data), pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's spans into maximal ranges and return them with the remaining bytes."""
    # Offset the texts with a one-byte gap between them, so ranges never merge across texts.
    text_offsets = lengths_to_offsets(byte_lengths(texts) + 1)
    row = spans.value_parent_indices().to_numpy()
    starts, ends = (
        np.sort(field.to_numpy() + text_offsets[row])
        for field in spans.flatten().flatten()
    )
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])[
        : len(starts) + 1
    ]
    row = row[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]] - text_offsets[row]
    ends = ends[is_boundary[1:]] - text_offsets[row]

    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    kept_bytes = [None] * len(texts)
    for i in np.unique(row):
        text, span_slice = texts[i].as_py(), slice(bounds[i], bounds[i + 1])
        kept_ranges = zip(
            [0, *ends[span_slice].tolist()], [*starts[span_slice].tolist(), len(text)]
        )
        kept_bytes[i] = b"".join(text[start:end] for start, end in kept_ranges)
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = pa.ListArray.from_arrays(bounds.astype(np.int32), merged_spans)
    return pa.StructArray.from_arrays(
        [removed, pa.array(kept_bytes, pa.binary())], ["removed", "kept"]
    )
