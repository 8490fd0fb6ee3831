"""Window functions for skewed keys that are too large for a single task.

A standard window sorts all rows of a key in one task. This module samples the input to detect
skewed keys and choose cut points that range-partition them into slices. Each slice is windowed
separately, then corrected using one-row aggregates of the other slices. Results are always exact;
the sample only affects load balancing. All other keys use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from carestrata.functions.text import ColumnOrName, as_column
from carestrata.sources.scratch import materialize, get_scratch_root

MIN_SLICE_ROWS = 20_000
# Caps the broadcast data (cut points and slice summaries) regardless of input size.
# Slice size scales with the input so the expected number of cuts is at most half this limit.
MAX_CUTS = 16_384
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed in slices.

    ``within`` applies the window to one slice, and ``summary`` aggregates the slice to a single
    value, given each row's sort key. ``across`` applies a window to a key's slice summaries, and
    ``combine`` merges the results of ``within`` and ``across``.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        as_column(value),
        within=lambda name, window: F.sum(name).over(_cumulative_frame(window)),
        summary=lambda name, sort_key: F.sum(name),
        across=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        combine=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def position() -> WindowMeasure:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative maximum, including the current row."""
    return WindowMeasure(
        as_column(value),
        within=lambda name, window: F.max(name).over(_cumulative_frame(window)),
        summary=lambda name, sort_key: F.max(name),
        across=lambda name, window: F.max(name).over(_preceding_frame(window)),
        combine=greatest,
    )


def key_row_count() -> WindowMeasure:
    """Count the rows that share the current row's key."""

    def sum_over_partition(name: str, window: WindowSpec) -> Column:
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(unbounded_frame)

    return WindowMeasure(
        lit(1),
        within=sum_over_partition,
        summary=lambda name, sort_key: F.sum(name),
        across=sum_over_partition,
        combine=lambda slice_total, key_total: coalesce(key_total, slice_total),
    )


def previous_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the previous non-null value. Pass a struct to always get the immediately preceding row."""

    def lag_ignore_nulls(name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(_preceding_frame(window))

    def last_value(name: str, sort_key: Column) -> Column:
        return max_by(name, when(isnotnull(name), sort_key))

    return WindowMeasure(
        as_column(value), lag_ignore_nulls, last_value, lag_ignore_nulls, coalesce
    )


def next_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the next non-null value. Pass a struct to always get the immediately following row."""

    def lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
        # first() over an unbounded following frame would take quadratic time.
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def first_value(name: str, sort_key: Column) -> Column:
        return min_by(name, when(isnotnull(name), sort_key))

    return WindowMeasure(
        as_column(value), lead_ignore_nulls, first_value, lead_ignore_nulls, coalesce
    )


@dataclass(frozen=True)
class OrderedFrame:
    """Rows ordered within each key, with skewed keys held separately. See ``order_within_keys``.

    Immutable, like a DataFrame. Chained scans, including any filters between them, share a single
    shuffle and sort.
    """

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    cuts: DataFrame | None = None
    cut_count: int = 0

    def transform(self, func: Callable[..., DataFrame], *args: object) -> OrderedFrame:
        """Apply ``func``, which must preserve key and order columns and not combine different keys."""
        oversized = None if self.oversized is None else func(self.oversized, *args)
        return replace(self, ordinary=func(self.ordinary, *args), oversized=oversized)

    def where(self, condition: Column) -> OrderedFrame:
        """Filter rows by a condition."""
        return self.transform(DataFrame.where, condition)

    def scan(self, **measures: WindowMeasure) -> OrderedFrame:
        """Add one column per measure."""
        values = {name: measure.value for name, measure in measures.items()}
        ordinary = self._windowed(
            self.ordinary.withColumns(values), self.keys, measures
        )
        if self.oversized is None:
            return replace(self, ordinary=ordinary)

        sliced = self._sliced().withColumns(values)
        corrected_columns = {
            name: measure.combine(col(name), col("_carried")[name])
            for name, measure in measures.items()
        }
        oversized = (
            self._windowed(sliced, ["_slice", *self.keys], measures)
            .withColumn("_key", struct(*self.keys))
            .join(
                broadcast(self._corrections(sliced, measures)),
                ["_slice", "_key"],
                "left",
            )
            .withColumns(corrected_columns)
            .select(*sliced.columns)
        )
        return replace(self, ordinary=ordinary, oversized=oversized)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop("_slice"))

    def _windowed(
        self,
        rows: DataFrame,
        partition_by: list[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        return rows.withColumns(
            {name: m.within(name, window) for name, m in measures.items()}
        )

    def _sliced(self) -> DataFrame:
        """Return the skewed rows with ``_slice``, the number of cut points at or before each row.

        The binary search is unrolled into one projection per step, since a loop in a lambda would
        not use codegen. The result is materialized because both windows and summaries read it.
        """
        if "_slice" in self.oversized.columns:
            return self.oversized
        cuts = self.cuts.agg(sort_array(collect_list("_point"))).scalar()
        point = _point(self.keys, self.order)
        slice_index = col("_slice")
        rows = self.oversized.withColumns({"_point": point, "_slice": lit(0)})
        for power in reversed(range(self.cut_count.bit_length())):
            at_or_after_cut = get(cuts, slice_index + (2**power - 1)) <= col("_point")
            rows = rows.withColumn(
                "_slice", slice_index + when(at_or_after_cut, 2**power).otherwise(0)
            )
        return materialize(rows.drop("_point"))

    def _corrections(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute cross-slice corrections per key and slice, at most two rows per cut point."""
        sort_key = struct(*self.order)
        summaries = sliced.groupBy("_slice", *self.keys).agg(
            *(
                measure.summary(name, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        corrections = struct(
            *(m.across(name, window).alias(name) for name, m in measures.items())
        )
        key = struct(*self.keys)
        return summaries.select(
            "_slice", key.alias("_key"), corrections.alias("_carried")
        )


def order_within_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedFrame:
    """Order rows within each key by the ``order_by`` columns, ascending with nulls first.

    This counts and samples ``rows``, so pass a DataFrame that is cheap to read and defer expensive
    steps to ``OrderedFrame.transform``. The sort columns should distinguish rows, since ties cannot
    be split across slices.
    """
    # Only skewed keys need scratch space, but fail fast if it is missing, even without skew.
    get_scratch_root(rows.sparkSession)
    ordered = OrderedFrame(list(keys), list(order_by), rows)
    row_count = rows.count()
    rows_per_slice = max(MIN_SLICE_ROWS, 2 * row_count // MAX_CUTS)
    if row_count < 2 * rows_per_slice:
        return ordered

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = rows.sample(stride / rows_per_slice, seed=0).select(
        _point(keys, order_by).alias("_point")
    )
    rank = row_number().over(Window.partitionBy("_point.key").orderBy("_point.place"))
    candidate_cuts = (
        sample.withColumn("rank", rank).where(col("rank") % stride == 0).drop("rank")
    )
    cut_points = candidate_cuts.limit(MAX_CUTS).toArrow()
    if not cut_points.num_rows:
        return ordered

    cuts = rows.sparkSession.createDataFrame(
        cut_points, candidate_cuts.schema
    ).coalesce(1)
    is_skewed_key = struct(*keys) == col("_point.key")
    return replace(
        ordered,
        ordinary=rows.join(broadcast(cuts), is_skewed_key, "left_anti"),
        oversized=rows.join(broadcast(cuts), is_skewed_key, "left_semi"),
        cuts=cuts,
        cut_count=cut_points.num_rows,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures to ``rows``, which should be cheap to read more than once."""
    return order_within_keys(rows, keys, order_by).scan(**measures).rows()


def _point(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(struct(*keys).alias("key"), struct(*order_by).alias("place"))
