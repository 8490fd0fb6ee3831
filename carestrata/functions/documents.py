"""Strict extraction of declared fields from JSON documents.

``from_json`` and ``get_json_object`` accept malformed documents and convert numbers to doubles,
which turns 0.00025 into 2.5E-4. Documents are therefore parsed to VARIANT, which keeps decimals
exact and sorts keys, but has size, depth and precision limits. The few documents it rejects or
might alter fall back to ``exact_json``, so each field type implements both extraction paths.
"""

from __future__ import annotations

import re
import sys
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    concat,
    exists,
    is_variant_null,
    isnull,
    lit,
    make_valid_utf8,
    map_filter,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from carestrata.functions.exact_json import (
    RawNumber,
    compact,
    parse,
    replace_lone_surrogates,
)
from carestrata.functions.text import ColumnOrName

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinels are random to avoid collisions with document content.
_END_MARK = uuid4().hex
_SHIELD = f"~{uuid4().hex[:16]}~"
_PATH_STEP = r"\.([^.\[\]*]+)|\[([0-9]{1,9})\]"
_PATH = rf"\$({_PATH_STEP})*"

# Numbers that VARIANT would reformat: 1.50, 1e3, -0, or anything over 38 digits.
_VALUE_END = r"(?=\s*+[,\]}])"
_BEFORE_NUMBER = rf"[:,\[]\s*+(?=[-\d][-+.\deE]*+{_VALUE_END})"
_REFORMATTED_NUMBER = rf"{_BEFORE_NUMBER}(-0|[-\d]+\.\d*0\b|[-.\d]+[eE]|[-.\d]{{38}})"
# The subset of those that it would convert to a double.
_ROUNDED_NUMBER = r"[:,\[]\s*+[-\d](?:[.\d]{37}|[.\d]*+[eE][-+\d])"
# VARIANT sorts keys by UTF-16 code unit, so supplementary characters precede high BMP characters.
_HIGH_BMP_CHARACTER = r"[\\\x{E000}-\x{FFFF}](?:(?<!\\)|u[eEfF])"
_SUPPLEMENTARY_CHARACTER = r"[\x{10000}-\x{10FFFF}]|\\u[dD]"
# Capture the text up to the next number outside a string literal, then the number itself.
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER}){_VALUE_END}'


@dataclass(frozen=True)
class JsonField(ABC):
    """A field at a JSON ``path``: ``$`` followed by ``.member`` and ``[index]`` segments.

    Evaluates to null for a missing value, JSON null, a type mismatch or unsupported path syntax.
    """

    path: str

    def arrow_type(self) -> pa.DataType:
        """Return the Arrow type of the extracted value."""
        return pa.string()

    @abstractmethod
    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        """Extract the field in the JVM. ``numbers_quoted`` flags rows with sentinel-wrapped numbers."""

    @abstractmethod
    def from_python(self, value: object) -> object:
        """Convert the non-null Python value found at the field's path."""

    def in_doubt(self, extracted: Column) -> Column:
        """Return whether a value extracted in the JVM without quoting numbers may be inexact."""
        return lit(False)

    def _get(self, parent: Column, data_type: str) -> Column:
        if not re.fullmatch(_PATH, self.path):
            return lit(None).cast(data_type)
        return try_variant_get(parent, self.path, data_type)

    def _is_object(self, parent: Column) -> Column:
        return self._get(parent, "struct<>").isNotNull()


JsonFields = dict[str, JsonField]


class TextField(JsonField):
    """A value as text: strings unquoted, numbers and booleans verbatim, others as compact JSON."""

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        text = self._get(parent, "string")
        if numbers_quoted is None:
            is_string = schema_of_variant(self._get(parent, "variant")).isin(
                "STRING", "VOID"
            )
            return when(~is_string, _SHIELD).otherwise(text)
        unquoted = regexp_replace(text, f'"?{_SHIELD}({_NUMBER}){_SHIELD}"?', "$1")
        return when(numbers_quoted, unquoted).otherwise(text)

    def from_python(self, value: object) -> str:
        return (
            replace_lone_surrogates(value)
            if isinstance(value, str)
            else compact(value, str)
        )

    def in_doubt(self, extracted: Column) -> Column:
        return extracted == _SHIELD


@dataclass(frozen=True)
class CanonicalField(JsonField):
    """Compact JSON with sorted keys and plain decimals. ``without`` drops a key from an object."""

    without: str | None = None

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        if self.without is not None:
            members = self._get(parent, "map<string, variant>")
            filtered_members = map_filter(members, lambda name, _: name != self.without)
            return to_json(filtered_members)
        value = self._get(parent, "variant")
        # Extracting an object as a string gives the same JSON without copying it from its parent.
        object_json = when(self._is_object(parent), self._get(parent, "string"))
        return object_json.when(~is_variant_null(value), to_json(value))

    def from_python(self, value: object) -> str | None:
        if self.without is None:
            return compact(value)
        if not isinstance(value, dict):
            return None
        return compact(
            {name: item for name, item in value.items() if name != self.without}
        )


class IntegerField(JsonField):
    """An integer literal that fits in 64 bits; ``"5"`` and ``5.5`` evaluate to null."""

    def arrow_type(self) -> pa.DataType:
        return pa.int64()

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        is_integer = schema_of_variant(self._get(parent, "variant")) == "BIGINT"
        return when(is_integer, self._get(parent, "bigint"))

    def from_python(self, value: object) -> int | None:
        is_integer = isinstance(value, RawNumber) and re.fullmatch(
            "-?[0-9]{1,19}", value
        )
        return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


class IsObject(JsonField):
    """True if the value is an object, otherwise null. No members are extracted."""

    def arrow_type(self) -> pa.DataType:
        return pa.bool_()

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        return when(self._is_object(parent), True)

    def from_python(self, value: object) -> bool | None:
        return True if isinstance(value, dict) else None


class ArrayLength(JsonField):
    """The number of elements in an array."""

    def arrow_type(self) -> pa.DataType:
        return pa.int32()

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        return array_size(self._get(parent, "array<struct<>>"))

    def from_python(self, value: object) -> int | None:
        return len(value) if isinstance(value, list) else None


@dataclass(frozen=True)
class ArrayField(JsonField):
    """An array of structs, built by extracting the fields in ``parts`` from each element."""

    parts: JsonFields

    def arrow_type(self) -> pa.DataType:
        return pa.list_(_struct_type(self.parts))

    def from_variant(self, parent: Column, numbers_quoted: Column | None) -> Column:
        elements = self._get(parent, "array<variant>")
        return transform(
            elements, lambda element: _from_variant(self.parts, element, numbers_quoted)
        )

    def from_python(self, value: object) -> list | None:
        if not isinstance(value, list):
            return None
        return [_from_python(self.parts, element) for element in value]

    def in_doubt(self, extracted: Column) -> Column:
        return exists(
            extracted, lambda element: _needs_exact_parse(self.parts, element)
        )


def with_parsed_json(
    df: DataFrame, text: ColumnOrName, output_col: str, fields: JsonFields
) -> DataFrame:
    """Add a struct of ``fields`` from ``text``; null unless it is exactly one valid JSON object."""
    return _with_json_struct(df, text, output_col, fields, objects_only=True)


def with_json_fields(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Add a ``TextField`` column from ``resource_json`` per ``name: path``; null for invalid JSON."""
    if not paths:
        return df
    fields = {name: TextField(path) for name, path in paths.items()}
    parsed_df = _with_json_struct(
        df, "resource_json", "_fields", fields, objects_only=False
    )
    return parsed_df.withColumns({name: col("_fields")[name] for name in paths}).drop(
        "_fields"
    )


def _with_json_struct(
    df: DataFrame,
    text: ColumnOrName,
    output_col: str,
    fields: JsonFields,
    objects_only: bool,
) -> DataFrame:
    text = col(text) if isinstance(text, str) else text
    jvm_result = col("_quick")
    field_types = _collect_field_types(fields)
    source = text
    numbers_quoted = None
    needs_fallback = _needs_exact_parse(fields, jvm_result)
    if field_types == {TextField}:
        # In documents that VARIANT would reformat, quote numbers as sentinel-wrapped strings.
        df = df.withColumn("_shielded", text.rlike(_REFORMATTED_NUMBER))
        numbers_quoted = col("_shielded")
        needs_fallback = lit(False)
        quoted_text = regexp_replace(text, _NEXT_NUMBER, f'$1"{_SHIELD}$2{_SHIELD}"')
        source = when(numbers_quoted, quoted_text).otherwise(text)
    if CanonicalField in field_types:
        needs_fallback |= text.rlike(_ROUNDED_NUMBER) | text.rlike(
            _HIGH_BMP_CHARACTER
        ) & text.rlike(_SUPPLEMENTARY_CHARACTER)

    # The parser ignores anything after the first value. Wrap the document in an array ending in a
    # sentinel, so that trailing text either causes a syntax error or shifts the sentinel.
    wrapped = try_parse_json(concat(lit("["), source, lit(f',"{_END_MARK}"]')))
    is_valid = try_variant_get("_enclosed", "$[1]", "string") == _END_MARK
    if objects_only:
        is_valid &= try_variant_get("_enclosed", "$[0]", "struct<>").isNotNull()
    wrapped_fields = {name: _enclosed(field) for name, field in fields.items()}
    parsed_df = (
        df.withColumn("_enclosed", wrapped)
        .withColumn(
            "_quick",
            when(
                is_valid,
                _from_variant(wrapped_fields, col("_enclosed"), numbers_quoted),
            ),
        )
        .withColumn(
            "_retry", when(jvm_result.isNull() | needs_fallback, make_valid_utf8(text))
        )
    )
    exact_result = _make_exact_parser(fields, objects_only)(col("_retry"))
    parsed_df = parsed_df.withColumn(
        output_col, when(isnull("_retry"), jvm_result).otherwise(exact_result)
    )
    return parsed_df.drop("_shielded", "_enclosed", "_quick", "_retry")


def _make_exact_parser(fields: JsonFields, objects_only: bool):
    struct_type = _struct_type(fields)

    def parse_document(text: str) -> dict | None:
        try:
            document = parse(text)
        except ValueError:
            return None
        return (
            _from_python(fields, document)
            if type(document) is dict or not objects_only
            else None
        )

    @arrow_udf(from_arrow_type(struct_type))
    def parse_exact_json(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), struct_type)
        return pa.array(
            [parse_document(text) if text else None for text in texts.to_pylist()],
            struct_type,
        )

    return parse_exact_json


def _enclosed(field: JsonField) -> JsonField:
    return replace(field, path=re.sub(r"^\$", "$[0]", field.path))


def _collect_field_types(fields: JsonFields) -> set[type]:
    type_sets = (
        (
            _collect_field_types(field.parts)
            if type(field) is ArrayField
            else {type(field)}
        )
        for field in fields.values()
    )
    return set().union(*type_sets)


def _struct_type(fields: JsonFields) -> pa.DataType:
    return pa.struct({name: field.arrow_type() for name, field in fields.items()})


def _from_variant(
    fields: JsonFields, parent: Column, numbers_quoted: Column | None
) -> Column:
    return struct(
        *(
            fields[name].from_variant(parent, numbers_quoted).alias(name)
            for name in fields
        )
    )


def _needs_exact_parse(fields: JsonFields, extracted: Column) -> Column:
    return reduce(
        or_, (field.in_doubt(extracted[name]) for name, field in fields.items())
    )


def _from_python(fields: JsonFields, parent: object) -> dict:
    values = {name: _get_at_path(parent, field.path) for name, field in fields.items()}
    return {
        name: fields[name].from_python(value)
        for name, value in values.items()
        if value is not None
    }


def _get_at_path(value: object, path: str) -> object:
    if not re.fullmatch(_PATH, path):
        return None
    for member, index in re.findall(_PATH_STEP, path):
        if member:
            value = value.get(member) if isinstance(value, dict) else None
        else:
            value = (
                value[int(index)]
                if type(value) is list and int(index) < len(value)
                else None
            )
    return value
