"""Blocking keys for fuzzy matching of names and birth dates.

Two values are a near match when they share a key, so joining on these keys finds every near match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    sequence,
    startswith,
    substr,
    substring,
    transform,
    unix_date,
    when,
    xxhash64,
)

from carestrata.operators.keyed import lookup

NAME_FIELDS = ("given", "family")


def spellings(name: Column) -> Column:
    """Return hashes of a name and all of its single-character deletion variants.

    Two names share a hash if one character was deleted, inserted, substituted or moved.
    """

    def hash_deletion_variant(index: Column) -> Column:
        return xxhash64(concat(left(name, index), substr(name, index + 2)))

    return array_distinct(
        transform(sequence(lit(0), F.length(name)), hash_deletion_variant)
    )


def slips(birth: Column) -> Column:
    """Return typo-tolerant match keys for a full date, or an empty array for any other date.

    Two dates share a key if they are a day apart, have day and month transposed, or differ only
    in the day, only in the month, or only in the year's last digit.
    """
    year, month, day = (
        substring(birth, start, length) for start, length in ((1, 4), (6, 2), (9, 2))
    )
    epoch_day = unix_date(birth.try_cast("date"))
    key_specs = [
        ("eve", epoch_day),
        ("eve", epoch_day + 1),
        ("turn", year, least(month, day), greatest(month, day)),
        ("day", year, month),
        ("month", year, day),
        ("year", substring(birth, 1, 3), month, day),
    ]
    keys = array(*(concat_ws(" ", lit(prefix), *parts) for prefix, *parts in key_specs))
    return when(F.length(birth) == 10, keys).otherwise(array())


def birth_date_periods(birth: Column) -> Column:
    """Return the birth date truncated to year, month and day precision, where available."""
    prefixes = array(*(substring(birth, 1, length) for length in (4, 7, 10)))
    return array_distinct(array_compact(prefixes))


def blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and ``block``; ``leads`` flags eligible block representatives.

    There is a blocking rule for every way a plausible pair can agree:

    - same birth period, with at least one name an exact or near match;
    - near-matching birth dates, with both names an exact or near match;
    - both names equal, if the representative has no birth date.

    Only profiles whose birth date is exactly the period can represent it, so all members agree
    with them.
    """
    birth, date_key = col("birth"), col("when")
    with_date_keys = profiles.withColumn(
        "when", explode(concat(birth_date_periods(birth), slips(birth)))
    )
    with_variants = lookup(
        with_date_keys, _find_shared_name_variants(with_date_keys), ["id", "when"]
    )
    is_period = startswith(birth, date_key)

    def explode_name_keys(name: str) -> Column:
        exact_key = array(when(isnotnull(name), xxhash64(lit("equal"), name)))
        name_keys = array_compact(
            concat(exact_key, coalesce(f"{name}_spellings", array()))
        )
        return explode(when(is_period, array_append(name_keys, 0)).otherwise(name_keys))

    keyed = with_variants.withColumn("a", explode_name_keys("given")).withColumn(
        "b", explode_name_keys("family")
    )
    birth_blocks = keyed.where("a != 0 OR b != 0").select(
        *profiles.columns,
        xxhash64("when", "a", "b").alias("block"),
        (~is_period | (date_key == birth)).alias("leads"),
    )
    name_blocks = profiles.dropna(subset=NAME_FIELDS).select(
        "*", xxhash64(*NAME_FIELDS), birth.isNull()
    )
    return birth_blocks.union(name_blocks)


def _find_shared_name_variants(profiles: DataFrame) -> DataFrame:
    """Per ``id`` and date key (``when``), collect variants shared with another name under that key."""
    names_by_field = create_map(
        *(part for name in NAME_FIELDS for part in (lit(name), name))
    )
    variants = (
        profiles.select("id", "when", explode(names_by_field).alias("field", "name"))
        .withColumn("spelling", explode(spellings(col("name"))))
        .withColumn("key", xxhash64("when", "field", "spelling"))
    )
    has_multiple_names = F.min(xxhash64("name")) != F.max(xxhash64("name"))
    shared_keys = (
        variants.groupBy("key")
        .agg(has_multiple_names.alias("several"))
        .where("several")
        .select("key")
    )

    def collect_variants(name: str) -> Column:
        return collect_list(when(col("field") == name, col("spelling")))

    # Spark's size estimate ignores exploded rows, so force a sort-merge join to prevent a broadcast.
    shared_variants = lookup(variants, shared_keys.hint("merge"), ["key"], "left_semi")
    return shared_variants.groupBy("id", "when").agg(
        *(collect_variants(n).alias(f"{n}_spellings") for n in NAME_FIELDS)
    )
