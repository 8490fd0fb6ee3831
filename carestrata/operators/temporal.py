"""As-of and interval joins. Both union and sort their inputs to avoid a pairwise range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from carestrata.operators.keyed import lookup, where_computed
from carestrata.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_max,
    scan,
)
from carestrata.sources.scratch import materialize, materialize_with_count

# Added to epoch microseconds so that all years from 1 to 9999 are positive numbers.
_TICK_OFFSET = 2**58
# On equal timestamps, events sort before the probe (left-side) rows.
_TIMELINE_ORDER = ["_time", "_asks", "_tie", "_spread"]


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct with the latest event for each row's key at or before ``time_col``.

    ``order_by`` lists the event time column followed by any tie-breakers. With ``forward``, the
    match is the first event strictly after ``time_col``. All rows of ``df`` are preserved, and null
    keys and timestamps never match. Both inputs are read more than once.
    """
    nearest_event = next_non_null("match") if forward else previous_non_null("match")
    return (
        scan(
            _build_timeline(df, events, keys, time_col, order_by),
            keys,
            _TIMELINE_ORDER,
            match=nearest_event,
        )
        .where("_asks")
        .select(*df.columns, when(isnotnull(time_col), col("match")).alias("match"))
    )


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add a ``match`` struct with the latest-starting interval that contains ``time_col``.

    Expects distinct rows. Both bounds are inclusive, and ties on the start are broken by the
    greatest values in the remaining columns.

    One sorted pass resolves most rows: either the most recently started interval is still active,
    or none is. An interval tree search is only needed when that interval has already ended and a
    longer, enclosing one is still active.
    """
    order_by = [
        start_col,
        *(name for name in intervals.columns if name not in (key, start_col, end_col)),
    ]
    intervals = where_computed(
        intervals.select(key, *order_by, end_col), col(start_col) <= col(end_col)
    )
    timeline = materialize(_build_timeline(df, intervals, [key], time_col, order_by))
    row_time = col(time_col)
    match_end = col("match")[end_col]
    scanned = scan(
        timeline,
        [key],
        _TIMELINE_ORDER,
        match=previous_non_null("match"),
        _reach=running_max(match_end),
    )
    needs_search = coalesce(
        (match_end < row_time) & (row_time <= col("_reach")), lit(False)
    )
    first_pass, unresolved_count = materialize_with_count(
        scanned.where("_asks").select(
            *df.columns,
            when(row_time <= match_end, col("match")).alias("match"),
            needs_search.alias("_hidden"),
        ),
        col("_hidden"),
    )
    resolved = first_pass.where("NOT _hidden").drop("_hidden")
    if not unresolved_count:
        return resolved
    unresolved = first_pass.where("_hidden").select(*df.columns)
    interval_rows = timeline.where("NOT _asks").select(key, "match")
    return resolved.unionByName(
        _interval_tree_join(
            unresolved, interval_rows, key, time_col, start_col, end_col
        )
    )


def _build_timeline(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Union the probe rows with the events, packing each event into a ``match`` struct."""
    event_struct = struct(*(name for name in events.columns if name not in keys))
    event_rows = events.dropna(subset=list(keys)).select(
        *keys,
        col(order_by[0]).alias("_time"),
        lit(False).alias("_asks"),
        struct(*order_by).alias("_tie"),
        when(isnotnull(order_by[0]), event_struct).alias("match"),
    )
    # Salt with a row hash so that rows sharing a key and timestamp can be split across partitions.
    probe_rows = df.withColumns(
        {"_time": col(time_col), "_asks": lit(True), "_spread": xxhash64(*df.columns)}
    )
    return probe_rows.unionByName(event_rows, allowMissingColumns=True)


def _interval_tree_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Find the greatest ``match`` among the intervals containing each row, using an interval tree.

    The time axis is bisected recursively, and each interval is assigned to the first level where it
    crosses a split point. It touches that point from both sides, so within either adjacent cell a
    single bound determines whether it contains a timestamp, and a running maximum from the cell's
    outer edge towards the split point finds the best interval. Each row probes only the levels at
    which its key has intervals, at most 60 regardless of interval length or overlap.
    """
    start_tick = _to_ticks(f"match.{start_col}")
    exclusive_end_tick = _to_ticks(f"match.{end_col}") + 1
    indexed_intervals = lookup(
        intervals, df.select(key).distinct(), [key], "left_semi"
    ).select(
        key,
        (length(F.bin(start_tick.bitwiseXOR(exclusive_end_tick))) - 1).alias("_level"),
        array(start_tick, exclusive_end_tick).alias("_bounds"),
        "match",
    )
    levels = indexed_intervals.groupBy(key).agg(collect_set("_level").alias("_levels"))
    bounds = indexed_intervals.select(
        key, "_level", explode("_bounds").alias("_tick"), "match"
    )
    probe_rows = lookup(df, levels, [key]).select(
        *df.columns,
        explode("_levels").alias("_level"),
        _to_ticks(time_col).alias("_tick"),
        xxhash64(*df.columns).alias("_visitor"),
    )

    # Cells after the split point are scanned in reverse, and the end bound is exclusive.
    cell = expr("shiftright(_tick, _level)")
    tick = col("_tick")
    scan_position = when(cell % 2 == 0, tick).otherwise(
        isnull("_visitor").cast("int") - tick
    )
    combined = probe_rows.unionByName(bounds, allowMissingColumns=True)
    combined = materialize(
        combined.withColumns({"_cell": cell, "_depth": scan_position}).drop("_tick")
    )
    return (
        scan(
            combined,
            ["_cell", "_level", key],
            ["_depth", "_visitor"],
            match=running_max("match"),
        )
        .dropna(subset=["_visitor", "match"])
        .groupBy(*df.columns)
        .agg(F.max("match").alias("match"))
    )


def _to_ticks(time_col: str) -> Column:
    return unix_micros(time_col) + _TICK_OFFSET
