"""Column expressions for cleaning, casting and hashing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, sha2, trim, when

ColumnOrName = Column | str

_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def as_column(value: ColumnOrName) -> Column:
    """Accept a column name wherever a column is expected, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return lower(trim_to_null(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double; ``<0.5``, ``1,5`` and ``NaN`` return null."""
    text = as_column(text)
    value = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def sha256(text: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of a string's UTF-8 bytes."""
    return sha2(text, 256)
