"""Helpers for reading, keying and passing through rows, regardless of a table's other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced, for tasks that decode it."""
    return make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return the non-null ``id`` and ``variant`` columns that form a document's composite key.

    Rows with the same ``doc_id`` and text are the same document. Different texts with the same ID,
    or with a null ID, are different documents. Null IDs sort last.
    """
    max_id = lit(2**63 - 1)
    return [
        coalesce(col("doc_id").cast("bigint"), max_id).alias("id"),
        xxhash64(text_or_empty(), isnull("doc_id")).alias("variant"),
    ]


DOCUMENT_KEY = ["id", "variant"]


def training_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows whose ``keys`` have the lowest hashes.

    A map-side filter keeps only about ``2 * size`` candidates. Without it, every partition would
    send its own top ``size`` rows to be merged in one place.
    """
    hash_fraction = xxhash64(*keys) / 2.0**64 + 0.5
    candidates = df.where(hash_fraction <= 2 * size / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, *keys).limit(size)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``pack_row`` struct and append ``results``, overwriting same-named columns."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
