"""Find exact duplicate texts by merging sorted runs of digests along a binomial tree.

Each input partition starts as a tree node with its own sorted runs. Each shuffle combines
``fan_in`` adjacent nodes into a merge group (``team``) and splits its digests into range partitions
(``lane``), one per input partition. Each range partition merges the runs it receives and keeps one
entry per text. As a result, a task handles about one partition of data at every level, a heavily
duplicated text reaches a task at most once per run, and the texts themselves are never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from carestrata.llm.arrays import Batches, to_binary_array, flatten_bytes, runs
from carestrata.llm.rows import text_or_empty
from carestrata.operators.keyed import lookup
from carestrata.sources.scratch import materialize_with_metric

_WITNESSES = ["length", "checksum"]
_IDENTITY = ["digest", *_WITNESSES]
_NUMBERS = [*_WITNESSES, "rank", "rows", "ranked_rows"]
_ENTRY = np.dtype([("digest", "S32"), *((name, "<i8") for name in _NUMBERS)])
_RUN_SCHEMA = "team long, lane long, run binary"


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """Map each input row to the id retained for its group of identical texts.

    ``keep`` selects the ``"smallest"`` or ``"largest"`` id. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. To guard against collisions, entries with the same
    SHA-256 digest are merged only if their length and an independent 64-bit checksum also match.

    Null text is treated as empty. Duplicate rows each count towards ``group_size``, and all rows
    with the retained id are marked ``kept``. A null id is retained only if its group has no other.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def apply_keep_order(column: Column) -> Column:
        """Map ids to ranks so the retained id has the lowest. The mapping is its own inverse."""
        return column if keep == "smallest" else bitwise_not(column)

    digests, max_partition_id = materialize_with_metric(
        docs.select(
            "doc_id",
            _digest(text_or_empty()).alias("digest"),
            octet_length(text_or_empty()).cast("bigint").alias("length"),
            xxhash64(text_or_empty()).alias("checksum"),
            spark_partition_id().alias("node"),
        ),
        F.max("node"),
    )
    entries = digests.withColumn("rank", apply_keep_order(col("doc_id").cast("bigint")))
    groups = _tree_merge(entries.drop("doc_id"), (max_partition_id or 0) + 1, fan_in)
    keep_id = when(col("ranked_rows") > 0, apply_keep_order(col("rank")))
    return lookup(digests, groups, _IDENTITY).select(
        "doc_id",
        keep_id.alias("keep_id"),
        col("rows").alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _tree_merge(entries: DataFrame, num_partitions: int, fan_in: int) -> DataFrame:
    """Reduce to one entry per text, shuffling once per level until one merge group remains."""
    runs_df = entries.mapInArrow(partial(_build_initial_runs, fan_in), _RUN_SCHEMA)
    num_ranges = fan_in
    while num_ranges < num_partitions:
        num_ranges *= fan_in
        runs_df = runs_df.groupBy("team", "lane").applyInArrow(
            _make_merge_stage(fan_in, num_ranges), _RUN_SCHEMA
        )
    schema = ", ".join(["digest binary", *(f"{name} long" for name in _NUMBERS)])
    return runs_df.groupBy("team", "lane").applyInArrow(_merge_final_runs, schema)


def _build_initial_runs(fan_in: int, batches: Batches) -> Batches:
    for batch in batches:
        entries = np.empty(len(batch), _ENTRY)
        entries["digest"] = flatten_bytes(batch["digest"])[0].view("S32")
        for name in _WITNESSES:
            entries[name] = batch[name]
        entries["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
        entries["rows"], entries["ranked_rows"] = 1, batch["rank"].is_valid()
        partition_ids = batch["node"].to_numpy()
        for start, length in zip(*runs(partition_ids)):
            run = _merge_runs(entries[start : start + length])
            yield _range_partition_run(run, int(partition_ids[start]) // fan_in, fan_in)


def _make_merge_stage(fan_in: int, num_ranges: int):
    def merge_and_partition(received: pa.Table) -> pa.Table:
        team = received["team"][0].as_py() // fan_in
        return pa.Table.from_batches(
            [
                _range_partition_run(
                    _merge_runs(_unpack_entries(received)), team, num_ranges
                )
            ]
        )

    return merge_and_partition


def _merge_final_runs(received: pa.Table) -> pa.Table:
    run = _merge_runs(_unpack_entries(received))
    digests = to_binary_array(
        run["digest"].copy().view(np.uint8), 32 * np.arange(len(run) + 1)
    )
    return pa.table({"digest": digests} | {name: run[name].copy() for name in _NUMBERS})


def _unpack_entries(received: pa.Table) -> np.ndarray:
    return flatten_bytes(received["run"].combine_chunks())[0].view(_ENTRY)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run with each text's minimum rank and row counts."""
    # NumPy's stable sort detects presorted runs and merges them instead of sorting from scratch.
    entries = np.sort(entries.view(f"S{_ENTRY.itemsize}"), kind="stable").view(_ENTRY)
    starts, _ = runs(*(entries[name] for name in _IDENTITY))
    merged = entries[starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    for name in ("rows", "ranked_rows"):
        merged[name] = np.add.reduceat(entries[name], starts)
    return merged


def _range_partition_run(run: np.ndarray, team: int, num_ranges: int) -> pa.RecordBatch:
    """Split a sorted run at the boundaries of ``num_ranges`` equal-width digest ranges."""
    range_ids = (
        run["digest"].astype("S4").view(">u4").astype(np.int64) * num_ranges >> 32
    )
    starts, _ = runs(range_ids)
    segments = to_binary_array(
        run.view(np.uint8), _ENTRY.itemsize * np.append(starts, len(run))
    )
    return pa.record_batch(
        {"team": [team] * len(starts), "lane": range_ids[starts], "run": segments}
    )
