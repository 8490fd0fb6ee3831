"""Joins, top-N selection and filters optimized for skewed keys and expensive expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when, xxhash64

from carestrata.functions.text import ColumnOrName


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` many-to-one to a lookup ``table``, splitting skewed keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the
    join itself, which is not the case for a table just aggregated on the join key. Adding the key's
    hash to the join forces that shuffle. It also provides a selective sort prefix, which strings
    that all start with ``Patient/`` lack. Spark still broadcasts a table it measures as small.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = table.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``position``.

    Spark also applies this limit pattern before the shuffle (``WindowGroupLimit``), so each
    input task emits at most ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", row_number).where(col("position") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1).drop("position")


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed or hashed columns without computing them twice.

    Catalyst would inline their expressions into a plain filter for predicate pushdown. It does
    not push down generators, so this filters with an explode that yields zero or one row.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return rows.withColumn("_passes", filter_generator).drop("_passes")
