"""Daily aggregates over dated events, without exploding each interval into one row per day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from carestrata.config import DateWindow


def daily_totals(
    events: DataFrame,
    key: str,
    window: DateWindow,
    flows: dict[str, Column],
    stocks: dict[str, Column],
) -> DataFrame:
    """Aggregate events to one row per key and ``day`` in the window, including days without events.

    ``flows`` are per-day aggregates. ``stocks`` aggregate each day's events to a delta and are
    reported as running totals, which include deltas from before the window.
    """
    day_before = window.start - timedelta(1)
    day_after = window.end + timedelta(1)
    # Clamp dates outside the window to the day before or after it, to bound the rows per key.
    day = least(greatest("day", lit(day_before)), lit(day_after))
    daily_aggregates = (
        events.where(isnotnull("day"))
        .groupBy(key, day.alias("busy_day"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in (flows | stocks).items()))
    )

    window_spec = Window.partitionBy(key).orderBy("busy_day")
    is_first = lag("busy_day").over(window_spec).isNull()
    fill_end = coalesce(date_sub(lead("busy_day").over(window_spec), 1), lit(day_after))
    fill_ranges = daily_aggregates.withColumns(
        {name: F.sum(name).over(window_spec) for name in stocks}
        | {
            "days": sequence(
                when(is_first, lit(day_before)).otherwise(col("busy_day")), fill_end
            )
        }
    )

    day, event_day = col("day"), col("busy_day")
    return (
        fill_ranges.withColumn("day", explode("days"))
        .where(day.between(window.start, window.end))
        .select(
            key,
            "day",
            *(
                when(day == event_day, col(name)).otherwise(0).alias(name)
                for name in flows
            ),
            *(
                when(day >= event_day, col(name)).otherwise(0).alias(name)
                for name in stocks
            ),
        )
    )
