"""Data quality checks for the flattened record tables, passed as a dict keyed by table name."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from carestrata.functions.references import reference_form, build_reference, target_id
from carestrata.functions.text import is_blank, number
from carestrata.functions.times import instant
from carestrata.operators.keyed import lookup
from carestrata.schemas import LINEAGE_COLUMNS

Tables = dict[str, DataFrame]

TIME_COLUMNS = (
    "birth_date",
    "period_start",
    "period_end",
    "effective_datetime",
    "onset_datetime",
    "recorded_date",
)
NUMBER_COLUMNS = ("value_quantity",)
# Maps each reference column to its target resource type and table.
REFERENCE_COLUMNS = {
    "patient_ref": ("Patient", "patients"),
    "encounter_ref": ("Encounter", "encounters"),
}

_RULE_KEY = ["table_name", "column_name", "rule"]


def get_content_columns(table: DataFrame) -> list[str]:
    """Return the resource's data columns, excluding its id and lineage columns."""
    return [
        name for name in table.columns if name not in ("resource_id", *LINEAGE_COLUMNS)
    ]


def build_violation_report(tables: Tables) -> DataFrame:
    """Report the violation count and smallest violating id per table, column and rule."""
    table_results = [_check_row_rules(name, table) for name, table in tables.items()]
    counts = reduce(DataFrame.union, table_results).unionByName(
        _check_referential_integrity(tables), True
    )
    return counts.groupBy(*_RULE_KEY).agg(
        F.max("row_count").alias("row_count"),
        F.sum("violations").alias("violations"),
        F.min("first_id").alias("first_id"),
    )


def _get_column_rules(column: str) -> dict[str, Column]:
    has_value = ~is_blank(column)
    rules = {"missing": ~has_value}
    if column in TIME_COLUMNS:
        rules["bad_time"] = has_value & instant(column).isNull()
    if column in NUMBER_COLUMNS:
        rules["bad_number"] = has_value & number(column).isNull()
    if column == "period_end":
        rules["before_start"] = instant("period_end") < instant("period_start")
    if column in REFERENCE_COLUMNS:
        # Placeholder that never fails, so the rule is reported even when all references resolve.
        rules["unmatched"] = lit(False)
    return rules


def _check_row_rules(table_name: str, table: DataFrame) -> DataFrame:
    """Evaluate all row-level rules in a single pass over the table."""
    rules = [
        (name, *rule)
        for name in get_content_columns(table)
        for rule in _get_column_rules(name).items()
    ]
    flags = {f"{rule} {name}": is_violation for name, rule, is_violation in rules}
    results = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            count("*").alias("row_count"),
            count_if(flag).alias("violations"),
            F.min(when(col(flag), col("resource_id"))).alias("first_id"),
        )
        for (name, rule, _), flag in zip(rules, flags)
    )
    return (
        table.withColumns(flags)
        .agg(array(*results).alias("rules"))
        .select(inline("rules"))
    )


def _check_referential_integrity(tables: Tables) -> DataFrame:
    """Find references with no matching target, looking up each distinct reference only once."""
    reference_counts = (
        _extract_references(tables)
        .where(~is_blank("reference"))
        .groupBy("table_name", "column_name", "reference")
        .agg(count("*").alias("violations"), F.min("resource_id").alias("first_id"))
    )
    unmatched = reference_counts.join(
        _extract_reference_targets(tables), ["column_name", "reference"], "left_anti"
    )
    return unmatched.drop("reference").withColumn("rule", lit("unmatched"))


def resolve_references(tables: Tables) -> DataFrame:
    """Return each reference with its form, its target id and whether the target exists.

    Gold joins only match relative references, so they miss absolute and versioned ones.
    """

    def parse_by_target_type(parser: Callable[[str, str], Column]) -> Column:
        return coalesce(
            *(
                when(col("column_name") == column, parser("reference", resource_type))
                for column, (resource_type, _) in REFERENCE_COLUMNS.items()
            )
        )

    references = _extract_references(tables).select(
        "table_name",
        "resource_id",
        "column_name",
        parse_by_target_type(reference_form).alias("form"),
        parse_by_target_type(target_id).alias("target_id"),
    )
    joined = lookup(
        references, _extract_reference_targets(tables), ["column_name", "target_id"]
    )
    return joined.select(*references.columns, isnotnull("reference").alias("resolved"))


def _extract_references(tables: Tables) -> DataFrame:
    reference_dfs = (
        table.where(isnotnull(column)).select(
            lit(table_name).alias("table_name"),
            "resource_id",
            lit(column).alias("column_name"),
            col(column).alias("reference"),
        )
        for table_name, table in tables.items()
        for column in REFERENCE_COLUMNS
        if column in table.columns
    )
    return reduce(DataFrame.union, reference_dfs)


def _extract_reference_targets(tables: Tables) -> DataFrame:
    target_dfs = (
        tables[table_name].select(
            lit(column).alias("column_name"),
            col("resource_id").alias("target_id"),
            build_reference(resource_type).alias("reference"),
        )
        for column, (resource_type, table_name) in REFERENCE_COLUMNS.items()
    )
    return reduce(DataFrame.union, target_dfs)
