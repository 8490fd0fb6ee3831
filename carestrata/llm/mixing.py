"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Training reads one block of documents per slot. Block ``j`` of a source with share ``w`` is
released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Scheduling released
blocks earliest-deadline-first meets every deadline, so after any number of slots each source is
less than one block away from its target share.

The schedule is periodic. At most one period is computed from the exact weights, split into slot
ranges that tasks schedule in parallel. Each document is then joined to its slot by its rank
within its source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial
from heapq import heappop, heappush
from itertools import accumulate
from statistics import median_low

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    udf,
    xxhash64,
)

from carestrata.llm.arrays import Batches
from carestrata.llm.rows import pack_row, unpack_rows
from carestrata.operators.keyed import lookup
from carestrata.session import get_task_count
from carestrata.sources.scratch import materialize

MAX_SOURCES = 10_000
# Number of slots per scheduling range. Does not affect the resulting order.
_RANGE_SLOTS = 1 << 16
_TIMETABLE = ["number", "turn", "slot", "release", "deadline"]

Source = str | None


def tempered_sample_sizes(docs: DataFrame, exponent: float = 0.5) -> dict[Source, int]:
    """Compute per-source sample sizes that keep large sources from dominating the mixture.

    Sources up to the median size are included in full. Above the median, the sample size scales
    with the source size raised to ``exponent``. Null is treated as a regular source.
    """
    source_sizes = dict(docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect())
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    median_size = median_low(source_sizes.values()) if source_sizes else 1
    return {
        source: min(size, round(median_size * (size / median_size) ** exponent))
        for source, size in source_sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total: int,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the documents in the first ``total`` positions of the mixture.

    Each source is read at most ``epochs`` times, in a random order determined by ``seed`` and
    ``doc_id``. An exhausted source leaves its positions empty, so the others keep their
    proportions. Sources without a positive weight are excluded.

    Returns the input columns plus ``position`` (zero-based; sort by it for training), ``epoch``
    (zero-based), ``target_share``, and the ``slot``, ``release`` and ``deadline`` of the document's
    block. These overwrite input columns with the same names. Null is treated as a regular source,
    text is not inspected, and duplicate rows and rows with a null id each get their own position.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    quotas = _weights_to_quotas(weights)
    period = sum(quotas.values())
    spark = docs.sparkSession
    horizon = max(min(period, _ceil_div(total, block_size)), 1)
    if horizon > _RANGE_SLOTS:
        horizon = min(horizon, _last_deadline(docs, quotas, block_size, epochs))
    sources = spark.createDataFrame(
        [
            (name, source_index, min(quota, horizon), quota / period)
            for source_index, (name, quota) in enumerate(quotas.items())
        ],
        "name string, number long, turns long, share double",
    )
    ranked = _rank_within_source(docs, seed)
    ranked = ranked.join(broadcast(sources), col("row.source").eqNullSafe(col("name")))
    with_epochs = ranked.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))

    doc_index = col("epoch") * col("size") + col("rank")
    blocks_per_cycle = col("turns")
    block_index = _int_div(doc_index, block_size)
    schedule = _build_schedule(spark, list(quotas.values()), min(horizon, period))
    scheduled_docs = lookup(
        with_epochs.withColumn("turn", block_index % blocks_per_cycle),
        schedule,
        ["number", "turn"],
        "inner",
    )
    # If the horizon is shorter than a period, blocks after the first cycle fall beyond ``total``.
    cycle_offset = _int_div(block_index, blocks_per_cycle) * horizon
    position = (cycle_offset + col("slot")) * block_size + doc_index % block_size
    return unpack_rows(
        scheduled_docs.where(position < total),
        position=position,
        epoch=col("epoch"),
        target_share=col("share"),
        slot=cycle_offset + col("slot"),
        release=cycle_offset + col("release"),
        deadline=cycle_offset + col("deadline"),
    )


def pfair_slots(
    quotas: list[int], taken: list[int] | None = None, stop: int | None = None
) -> list[list[int]]:
    """Return the slots assigned to each source in one period, given its quota of blocks.

    To schedule part of a period, pass the number of blocks already scheduled per source as
    ``taken`` and the exclusive end slot as ``stop``. Deadline ties go to the lower source index.
    """
    period = sum(quotas)
    block_counts = list(taken or [0] * len(quotas))
    slots: list[list[int]] = [[] for _ in quotas]
    release_queue = sorted(
        (count * period // quotas[i], i) for i, count in enumerate(block_counts)
    )
    ready_queue = []
    for slot in range(sum(block_counts), period if stop is None else stop):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heappop(release_queue)
            heappush(
                ready_queue,
                (
                    _ceil_div((block_counts[source] + 1) * period, quotas[source]),
                    source,
                ),
            )
        _, source = heappop(ready_queue)
        slots[source].append(slot)
        block_counts[source] += 1
        heappush(
            release_queue, (block_counts[source] * period // quotas[source], source)
        )
    return slots


def _build_schedule(spark: SparkSession, quotas: list[int], horizon: int) -> DataFrame:
    """Map each ``slot`` up to the horizon to a source index (``number``) and block (``turn``).

    Only propagating block counts between ranges is sequential, and it reads one row per range.
    """
    num_tasks = min(get_task_count(spark), horizon // _RANGE_SLOTS + 1)
    stop = least(col("id") + _RANGE_SLOTS, lit(horizon))
    backlogs = udf(partial(_min_backlogs, quotas), "array<int>", useArrow=False)(
        "id", stop
    )
    return materialize(
        spark.range(0, horizon, _RANGE_SLOTS, num_tasks)
        .select(stop.alias("stop"), backlogs.alias("backlogs"))
        .repartition(1)
        .sortWithinPartitions("stop")
        .mapInArrow(
            partial(_propagate_block_counts, quotas), "taken array<long>, stop long"
        )
        .repartition(num_tasks)
        .mapInArrow(
            partial(_schedule_ranges, quotas),
            ", ".join(f"{name} long" for name in _TIMETABLE),
        )
    )


def _min_backlogs(quotas: list[int], start: int, stop: int) -> list[int]:
    """For each of the ``_open_blocks`` at ``stop``, return the range's minimum backlog since its
    release. The backlog is the total number of released blocks still pending after a slot.
    """
    period = sum(quotas)
    deltas = [-1] * (stop - start)
    deltas[0] += sum(_ceil_div(start * quota, period) for quota in quotas) - start
    for quota in quotas:
        for block_index in range(
            _ceil_div(start * quota, period), _ceil_div(stop * quota, period)
        ):
            deltas[block_index * period // quota - start] += 1
    suffix_minima = list(accumulate(reversed(list(accumulate(deltas))), min))[::-1]
    return [
        suffix_minima[max(release - start, 0)]
        for release, _, _ in _open_blocks(quotas, stop)
    ]


def _open_blocks(quotas: list[int], slot: int) -> list[tuple[int, int, int]]:
    """Return (release, deadline, source) for blocks released before ``slot`` but not yet due."""
    period = sum(quotas)
    return sorted(
        (*_block_window(slot * quota // period, quota, period), source)
        for source, quota in enumerate(quotas)
        if slot * quota % period
    )


def _propagate_block_counts(quotas: list[int], batches: Batches) -> Batches:
    """Yield the per-source counts of blocks scheduled before each range (``taken``), in order.

    Blocks still open at the end of a range have later deadlines than all others. The one with the
    earliest deadline is therefore scheduled only when the backlog is too small to hold them all.
    """
    period = sum(quotas)
    block_counts = [0] * len(quotas)
    for batch in batches:
        for stop, backlogs in zip(batch["stop"].to_pylist(), batch["backlogs"]):
            yield pa.record_batch({"taken": [block_counts], "stop": [stop]})
            due_counts = [stop * quota // period for quota in quotas]
            ready_queue = []
            block_counts = list(map(max, block_counts, due_counts))
            for (_, deadline, source), backlog in zip(
                _open_blocks(quotas, stop), backlogs.as_py()
            ):
                if block_counts[source] == due_counts[source]:
                    heappush(ready_queue, (deadline, source))
                while len(ready_queue) > backlog:
                    block_counts[heappop(ready_queue)[1]] += 1


def _schedule_ranges(quotas: list[int], batches: Batches) -> Batches:
    period = sum(quotas)
    for batch in batches:
        for initial_counts, stop in zip(batch["taken"], batch["stop"].to_pylist()):
            block_counts = initial_counts.as_py()
            blocks = [
                (
                    source,
                    block_index,
                    slot,
                    *_block_window(block_index, quotas[source], period),
                )
                for source, slots in enumerate(pfair_slots(quotas, block_counts, stop))
                for block_index, slot in enumerate(slots, block_counts[source])
            ]
            yield pa.record_batch(list(map(pa.array, zip(*blocks))), _TIMETABLE)


def _block_window(block_index: int, quota: int, period: int) -> tuple[int, int]:
    """Return the release slot and deadline of a source's block."""
    return block_index * period // quota, _ceil_div((block_index + 1) * period, quota)


def _last_deadline(
    docs: DataFrame, quotas: dict[Source, int], block_size: int, epochs: int
) -> int:
    """Return the slot by which every source is exhausted."""
    has_quota = col("source").isin(list(quotas)) | isnull("source") & lit(
        None in quotas
    )
    source_sizes = docs.where(has_quota).groupBy("source").count().collect()
    period = sum(quotas.values())
    blocks = (
        (_ceil_div(size * epochs, block_size), quotas[source])
        for source, size in source_sizes
    )
    return max((_ceil_div(count * period, quota) for count, quota in blocks), default=1)


def _weights_to_quotas(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert weights to exactly proportional block counts per period, sorted by source name."""
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"at most {MAX_SOURCES} finite weights are needed, none negative"
        )
    names = sorted(filter(weights.get, weights), key=lambda name: (name is None, name))
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total_weight = sum(exact_weights)
    period = math.lcm(
        *((weight / total_weight).denominator for weight in exact_weights)
    )
    return {
        name: int(weight / total_weight * period)
        for name, weight in zip(names, exact_weights)
    }


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _rank_within_source(docs: DataFrame, seed: int) -> DataFrame:
    """Return each packed row with its zero-based ``rank`` in its source and the source's ``size``.

    A source of n rows is hashed into about sqrt(n) buckets (``lane``), which are ranked separately
    and combined using cumulative offsets. This avoids skew: no window partition holds much more
    than sqrt(n) rows, however large the source is.
    """
    packed_rows = docs.select(
        pack_row(),
        xxhash64("source", isnull("source")).alias("stream"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    source_sizes = materialize(
        packed_rows.groupBy("stream").agg(F.count("*").alias("size"))
    )
    bucketed_rows = packed_rows.join(source_sizes, "stream").withColumn(
        "lane", pmod("draw", ceil(sqrt("size")))
    )
    buckets = bucketed_rows.groupBy("stream", "lane").count()
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("lane"))
    buckets = materialize(
        buckets.select("stream", "lane", (running_total - col("count")).alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stream", "lane").orderBy("draw")
    )
    ranked = bucketed_rows.withColumn("within", rank_in_bucket).join(
        buckets, ["stream", "lane"]
    )
    return ranked.select(
        "row", "size", (col("before") + col("within") - 1).alias("rank")
    )
