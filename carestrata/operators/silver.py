"""Silver layer: one row per current resource, with mapped fields extracted as string columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from carestrata.config import STANDARD_FIELDS, FieldMap
from carestrata.functions.documents import with_json_fields
from carestrata.operators.versions import (
    get_current_rows,
    get_latest_versions,
    filter_by_type,
)
from carestrata.schemas import (
    LINEAGE_COLUMNS,
    RESOURCE_KEY,
    WRITE_COLUMN,
    empty_dataframe,
)

# Each mapped field becomes a table column, so a larger map indicates a configuration error.
MAX_MAPPED_FIELDS = 10_000


def read_field_map(rows: DataFrame) -> FieldMap:
    """Convert a config table of ``resource_type, column_name, json_path`` to a field map."""
    columns = ["resource_type", "column_name", "json_path"]
    entries = rows.select(*columns).take(MAX_MAPPED_FIELDS + 1)
    if len(entries) > MAX_MAPPED_FIELDS:
        raise ValueError(f"the field map has more than {MAX_MAPPED_FIELDS} rows")
    field_map: FieldMap = {}
    for resource_type, column_name, json_path in sorted(entries):
        field_map.setdefault(resource_type, {})[column_name] = json_path
    return field_map


def with_standard_fields(rows: DataFrame, resource_type: str) -> DataFrame:
    """Add the standard silver columns for a resource type."""
    return with_json_fields(rows, STANDARD_FIELDS[resource_type])


def with_mapped_values(rows: DataFrame, field_map: FieldMap) -> DataFrame:
    """Add ``values``, the mapped fields for each row's type, in ``mapped_column_names`` order."""
    paths = dict.fromkeys(
        path for fields in field_map.values() for path in fields.values()
    )
    temp_columns = {path: f"_field_{index}" for index, path in enumerate(paths)}
    values = _fields_array_by_type(
        field_map, lambda name, path: col(temp_columns[path])
    )
    parsed = with_json_fields(
        rows, {temp_column: path for path, temp_column in temp_columns.items()}
    )
    return parsed.withColumn("values", values).drop(*temp_columns.values())


def mapped_column_names(field_map: FieldMap) -> Column:
    """Return an array of the mapped column names for each row's resource type."""
    return _fields_array_by_type(field_map, lambda name, path: lit(name))


def _fields_array_by_type(
    field_map: FieldMap, build_element: Callable[[str, str], Column]
) -> Column:
    case_expr = when(lit(False), lit(None).cast("array<string>"))
    for resource_type, fields in field_map.items():
        elements = array(*map(build_element, fields, fields.values()))
        case_expr = case_expr.when(col("resource_type") == resource_type, elements)
    return case_expr


def build_silver_rows(
    history: DataFrame, resource_type: str, fields: dict[str, str]
) -> DataFrame:
    """Build a resource type's silver table, extracting fields first to avoid shuffling JSON."""
    paths = {f"_field_{index}": path for index, path in enumerate(fields.values())}
    current_rows = get_current_rows(
        with_json_fields(filter_by_type(history, resource_type), paths)
    )
    mapped_columns = (
        col(temp_column).alias(name)
        for temp_column, name in zip(paths, column_names(fields))
    )
    return current_rows.select("resource_id", *mapped_columns, *LINEAGE_COLUMNS)


def column_names(fields: dict[str, str]) -> list[str]:
    """Sanitize field names into valid, unique silver column names.

    Non-word characters become underscores. Case-insensitive collisions are resolved by appending
    underscores.
    """
    used_names = {"", WRITE_COLUMN, "resource_id", *LINEAGE_COLUMNS}
    names = []
    for field_name in fields:
        name = re.sub(r"\W", "_", field_name)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def build_silver_updates(
    incoming: DataFrame,
    resource_type: str,
    version_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest incoming version of each resource of a type, in its standard silver schema.

    Most versions arrive several times, so deduplicating before parsing is cheaper. ``version_filter``
    runs between these steps, where a join on ``resource_id`` reuses the deduplication shuffle.
    """
    latest = get_latest_versions(
        filter_by_type(incoming, resource_type), ["resource_id"]
    )
    rows = with_standard_fields(
        version_filter(latest) if version_filter else latest, resource_type
    )
    rows = rows.withColumnRenamed("run_at", "valid_from")
    return rows.select("resource_id", *STANDARD_FIELDS[resource_type], *LINEAGE_COLUMNS)


def with_upsert_action(
    rows: DataFrame,
    stored: DataFrame,
    compare_columns: Sequence[str] = ("record_hash",),
    untouched: bool = False,
) -> DataFrame:
    """Classify each row as ``inserted``, ``updated`` or ``kept`` by comparing it with ``stored``.

    With ``untouched``, unmatched stored rows are also included as ``kept``. This produces the full
    table after the upsert while reading each side only once.
    """
    source = rows.withColumn("_given", lit(True)).alias("new")
    target = stored.alias("old")
    join_condition = col("new.resource_id") == col("old.resource_id")
    new_values, old_values = (
        struct(*(f"{side}.{name}" for name in compare_columns))
        for side in ("new", "old")
    )
    action = (
        when(isnull("_given"), "kept")
        .when(isnull("old.resource_id"), "inserted")
        .when(new_values == old_values, "kept")
        .otherwise("updated")
    )

    def merge_column(name: str) -> Column:
        source_value = col(f"new.{name}")
        if not untouched:
            return source_value
        return (
            when(col("_given"), source_value).otherwise(col(f"old.{name}")).alias(name)
        )

    joined = source.join(target, join_condition, "full" if untouched else "left")
    return joined.select(*map(merge_column, rows.columns), action.alias("action"))


def get_changed_rows(
    rows: DataFrame,
    stored: DataFrame,
    compare_columns: Sequence[str] = ("record_hash",),
) -> DataFrame:
    """Return the rows that are missing from ``stored`` or differ in ``compare_columns``."""
    return (
        with_upsert_action(rows, stored, compare_columns)
        .where(col("action") != "kept")
        .drop("action")
    )


def unpivot_field_values(
    spark: SparkSession, field_map: FieldMap, tables: dict[str, DataFrame]
) -> DataFrame:
    """Unpivot a field map's silver tables into one row per resource and mapped column."""

    def unpivot_table(resource_type: str) -> DataFrame:
        fields = field_map[resource_type]
        values = map_from_arrays(lit(list(fields)), array(*column_names(fields)))
        return tables[resource_type].select(
            lit(resource_type), "resource_id", explode(values)
        )

    schema = dict.fromkeys([*RESOURCE_KEY, "column_name", "field_value"], "string")
    return reduce(
        DataFrame.union, map(unpivot_table, field_map), empty_dataframe(spark, schema)
    )
