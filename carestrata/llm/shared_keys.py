"""Find hash keys shared by multiple owners when the vast majority of keys have only one owner.

Band hashes and minimizers outnumber their source rows by 10-100x, so they are shuffled as packed
arrays (16 bytes per entry) and only the shared ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import isnotnull, isnull

from carestrata.llm.arrays import (
    Batches,
    to_binary_array,
    buffer_arrays,
    flatten_bytes,
    concat_ranges,
    runs,
    split_batches,
)
from carestrata.operators.keyed import lookup
from carestrata.session import get_task_count
from carestrata.sources.scratch import materialize_with_count

# Parallel arrays of uniformly distributed 64-bit keys and their owner IDs.
Entries = tuple[np.ndarray, np.ndarray]

# Output schema of ``find_shared_key_leaders``, and the dtype of the pairs packed into ``leaders``.
LEADERS = "group long, leaders binary"
LEADER_PAIR = np.dtype([("key", ">i8"), ("leader", ">u4")])

_BUFFERED_ENTRIES = 1 << 19
_SHARD_ENTRIES = 1 << 18
_OWNERS_PER_BUFFER = 16
_OWNERS_PER_ROW = 1 << 12
_FOUND = "key long, owner long, leader long, crowded boolean"
_PACKED = f"{LEADERS}, key long, leader long, owners binary"


def find_shared_keys(
    rows: DataFrame,
    entries_of: Callable[[Batches], Iterator[Entries]],
    estimated_entries: int,
) -> DataFrame:
    """Return a row per shared ``key`` and ``owner``, with the key's minimum owner as ``leader``.

    ``estimated_entries`` is only used to size the shards. To avoid skew from hot keys, a key's
    shard receives only a few owners from each buffer. The surplus owners are salted across all
    shards and get their leader through a join. Their rows may be duplicated in the output.
    """
    return _with_leaders(
        _group_by_shard(rows, entries_of, estimated_entries).applyInArrow(
            _find_shared, _FOUND
        )
    )


def find_shared_key_leaders(
    rows: DataFrame,
    entries_of: Callable[[Batches], Iterator[Entries]],
    estimated_entries: int,
    num_groups: int,
    owner_suffix_bits: int,
) -> DataFrame:
    """Like ``find_shared_keys``, but pack results that are too numerous for individual rows.

    Owners are grouped by ID modulo ``num_groups``. Each ``group`` gets rows of packed ``leaders``:
    its shared keys, each with a 32-bit hash of its leader. A key does not count as shared if it has
    only a few owners and their IDs differ only in the lowest ``owner_suffix_bits`` bits.

    The owners of a hot key also stay packed while they are joined to its leader.
    """

    def find_and_pack(parcels: pa.Table) -> pa.Table:
        shared = _find_shared_in_shard(parcels, owner_suffix_bits)
        resolved = shared.drop_null()
        unresolved = shared.filter(shared["leader"].is_null())
        key, owner, leader, is_hot_key = (column.to_numpy() for column in resolved)
        is_hot_key_leader = is_hot_key & (owner == leader)
        tables = [
            _pack_by_group(key, owner % num_groups, leader),
            pa.table(
                {"key": key[is_hot_key_leader], "leader": leader[is_hot_key_leader]}
            ),
            _pack_by_key(unresolved["key"].to_numpy(), unresolved["owner"].to_numpy()),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def repack_by_group(batches: Batches) -> Batches:
        for batch in split_batches(batches, "owners", 8 * _BUFFERED_ENTRIES):
            data, offsets = flatten_bytes(batch["owners"])
            counts = np.diff(offsets) // 8
            key, leader = (
                batch[name].to_numpy().repeat(counts) for name in ("key", "leader")
            )
            yield from _pack_by_group(
                key, data.view(np.int64) % num_groups, leader
            ).to_batches()

    shards = _group_by_shard(rows, entries_of, estimated_entries, _OWNERS_PER_ROW)
    is_unresolved = isnotnull("owners")
    shared_df, unresolved_count = materialize_with_count(
        shards.applyInArrow(find_and_pack, _PACKED), is_unresolved
    )
    resolved_df = shared_df.where(isnotnull("leaders")).select("group", "leaders")
    if not unresolved_count:
        return resolved_df
    leaders_df = shared_df.where(isnotnull("leader")).select("key", "leader")
    joined_df = lookup(
        shared_df.where(is_unresolved).select("key", "owners"),
        leaders_df,
        ["key"],
        "inner",
    )
    return resolved_df.unionByName(joined_df.mapInArrow(repack_by_group, LEADERS))


def _pack_by_group(
    keys: np.ndarray, group_ids: np.ndarray, leaders: np.ndarray
) -> pa.Table:
    order = np.argsort(group_ids)
    starts, _ = runs(group_ids[order])
    pairs = np.empty(len(order), LEADER_PAIR)
    pairs["key"], pairs["leader"] = keys[order], (leaders ^ leaders >> 32)[order]
    packed = to_binary_array(
        pairs.view(np.uint8), pairs.itemsize * np.append(starts, len(order))
    )
    return pa.table({"group": group_ids[order[starts]], "leaders": packed})


def _pack_by_key(keys: np.ndarray, owners: np.ndarray) -> pa.Table:
    order = np.argsort(keys)
    starts, _ = runs(keys[order])
    packed = to_binary_array(owners[order], 8 * np.append(starts, len(order)))
    return pa.table({"key": keys[order[starts]], "owners": packed})


def _group_by_shard(
    rows: DataFrame,
    entries_of: Callable[[Batches], Iterator[Entries]],
    estimated_entries: int,
    together: int = 1,
) -> GroupedData:
    """Group packed entries by shard, salting a key's surplus owners in chunks of ``together``."""
    num_shards = max(
        2 * get_task_count(rows.sparkSession), estimated_entries // _SHARD_ENTRIES
    )
    pack = partial(_pack_entries, entries_of, num_shards, together)
    return rows.mapInArrow(pack, "shard long, surplus boolean, entries binary").groupBy(
        "shard"
    )


def _with_leaders(shared_df: DataFrame) -> DataFrame:
    shared_df, unresolved_count = materialize_with_count(shared_df, isnull("leader"))
    resolved_df = shared_df.where(isnotnull("leader")).drop("crowded")
    if not unresolved_count:
        return resolved_df
    leaders_df = shared_df.where("crowded AND owner = leader").select("key", "leader")
    unresolved_df = shared_df.where(isnull("leader")).drop("leader", "crowded")
    return resolved_df.unionByName(lookup(unresolved_df, leaders_df, ["key"], "inner"))


def _pack_entries(
    entries_of: Callable[[Batches], Iterator[Entries]],
    shards: int,
    together: int,
    batches: Batches,
) -> Batches:
    for keys, owners in buffer_arrays(entries_of(batches), _BUFFERED_ENTRIES):
        keys, owners = _sorted_distinct(keys.view(np.uint64), owners)
        surplus_rank = concat_ranges(-_OWNERS_PER_BUFFER, runs(keys)[1])
        is_surplus = surplus_rank >= 0
        entries = np.column_stack([keys.view(np.int64), owners])
        yield _pack_by_shard(keys[~is_surplus], entries[~is_surplus], shards, False)
        salts = owners[np.flatnonzero(is_surplus) - surplus_rank[is_surplus] % together]
        salted_keys = keys[is_surplus] * (salts.view(np.uint64) | np.uint64(1))
        order = np.argsort(salted_keys)
        yield _pack_by_shard(
            salted_keys[order], entries[is_surplus][order], shards, True
        )


def _sorted_distinct(keys: np.ndarray, owners: np.ndarray) -> Entries:
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    _, lengths = runs(keys)
    tied_idx = np.flatnonzero(np.repeat(lengths > 1, lengths))
    owners[tied_idx] = owners[tied_idx[np.lexsort((owners[tied_idx], keys[tied_idx]))]]
    distinct_idx, _ = runs(keys, owners)
    return keys[distinct_idx], owners[distinct_idx]


def _pack_by_shard(
    shard_keys: np.ndarray, entries: np.ndarray, shards: int, surplus: bool
) -> pa.RecordBatch:
    """Pack entries into one row per shard. They must already be sorted by ``shard_keys``."""
    shard_ids = (shard_keys // np.uint64(2**64 // shards + 1)).view(np.int64)
    starts, _ = runs(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "surplus": np.full(len(starts), surplus),
            "entries": to_binary_array(
                entries.ravel(), 16 * np.append(starts, len(shard_ids))
            ),
        }
    )


def _find_shared(parcels: pa.Table) -> pa.Table:
    return _find_shared_in_shard(parcels, 0)


def _find_shared_in_shard(parcels: pa.Table, owner_suffix_bits: int) -> pa.Table:
    data, offsets = flatten_bytes(parcels["entries"].combine_chunks())
    entries = data.view(np.int64).reshape(-1, 2)
    is_surplus = np.repeat(parcels["surplus"].to_numpy(), np.diff(offsets) // 16)
    keys, owners = _sorted_distinct(
        entries[:, 0][~is_surplus], entries[:, 1][~is_surplus]
    )
    starts, lengths = runs(keys)
    prefixes_differ = (
        owners[starts] ^ owners[starts + lengths - 1]
    ) >> owner_suffix_bits != 0
    is_shared = prefixes_differ | (lengths >= _OWNERS_PER_BUFFER)
    starts = starts[is_shared]
    lengths = lengths[is_shared]
    shared_idx = concat_ranges(starts, lengths)
    resolved = {
        "key": keys[shared_idx],
        "owner": owners[shared_idx],
        "leader": np.repeat(owners[starts], lengths),
        "crowded": np.repeat(lengths >= _OWNERS_PER_BUFFER, lengths),
    }
    unresolved = {"key": entries[:, 0][is_surplus], "owner": entries[:, 1][is_surplus]}
    return pa.concat_tables(
        [pa.table(resolved), pa.table(unresolved)], promote_options="default"
    )
