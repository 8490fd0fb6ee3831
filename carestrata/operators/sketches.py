"""Approximate aggregations using mergeable sketches: one pass, fixed-size shuffle state per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carestrata.config import LOOKBACK_DAYS
from carestrata.functions.text import number
from carestrata.functions.times import (
    SECONDS_PER_DAY,
    instant,
    utc_day,
    utc_month,
    seconds_between,
)
from carestrata.operators.keyed import where_computed
from carestrata.operators.quality import get_content_columns
from carestrata.operators.versions import get_stored_versions

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Limits the quantile rank error to 1/1,000 of a group's rows.
QUANTILE_ACCURACY = 1_000
# Minimum fraction of rows for a value to count as frequent; the sketch's error is below 0.2%.
FREQUENT_VALUE_THRESHOLD = 0.045
_MAX_TRACKED_VALUES = 2_000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LOG_REGISTERS)


def _approx_percentiles(
    column: str, percentiles: Sequence[int], suffix: str = ""
) -> list[Column]:
    estimates = percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{p:02d}{suffix}")
        for index, p in enumerate(percentiles)
    ]


def estimate_distinct_patients(observations: DataFrame) -> DataFrame:
    """Estimate distinct patients per code and month. Period ``all`` merges the monthly sketches."""
    valid_observations = observations.where(
        isnotnull("code_text") & isnotnull("patient_ref")
    )
    monthly_sketches = (
        where_computed(
            valid_observations.withColumn("at", instant("effective_datetime")),
            isnotnull("at"),
        )
        .groupBy("code_text", utc_month("at").alias("month"))
        .agg(count("*").alias("rows"), _distinct_sketch("patient_ref").alias("sketch"))
    )
    period_sketches = monthly_sketches.withColumn(
        "period", explode(array("month", lit("all")))
    )
    return period_sketches.groupBy("code_text", "period").agg(
        F.sum("rows").alias("observation_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    )


def estimate_observation_ranges(observations: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of values per code and unit."""
    values = observations.select(
        "code_text", "value_unit", number("value_quantity").alias("value")
    )
    return (
        where_computed(values.where(isnotnull("code_text")), isnotnull("value"))
        .groupBy("code_text", "value_unit")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *_approx_percentiles("value", [5, 25, 50, 75, 95]),
        )
    )


def estimate_ingestion_lag(history: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from source update to load, per resource type and load date.

    A version counts as late if its lag exceeds the lookback window.
    """
    lags = get_stored_versions(history).withColumn(
        "lag", seconds_between("updated_at", "valid_from")
    )
    return (
        where_computed(lags, isnotnull("lag"))
        .groupBy("resource_type", utc_day("valid_from").alias("load_date"))
        .agg(
            count("*").alias("version_count"),
            count_if(col("lag") > LOOKBACK_DAYS * SECONDS_PER_DAY).alias("late_count"),
            F.max("lag").alias("max_lag"),
            *_approx_percentiles("lag", [50, 90, 99], "_lag"),
        )
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile nulls, cardinality and frequent values for each table's id and content columns."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    top_k = int(1 / FREQUENT_VALUE_THRESHOLD) + 1
    profile_exprs = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
            expr(f"approx_top_k(`{name}`, {top_k}, {_MAX_TRACKED_VALUES})").alias(
                "top"
            ),
        )
        for name in ("resource_id", *get_content_columns(df))
    )
    profiles = df.agg(array(*profile_exprs).alias("columns")).select(inline("columns"))
    frequent_items = F.filter(
        "top", lambda item: item["count"] >= FREQUENT_VALUE_THRESHOLD * col("row_count")
    )
    frequent_values = sort_array(array_compact(frequent_items["item"]))
    return profiles.withColumn("frequent_values", frequent_values).drop("top")
