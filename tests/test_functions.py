"""Tests for parsing timestamps, numbers, references and JSON. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, concat_ws, lit

from carestrata.functions import documents, exact_json, references, text, times
from tests.helpers import at, make_dataframe, rows


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(rows(make_dataframe(spark, "text string", *cases), "text", expression))
        == cases
    )


def extract_field_values(spark, json_path: str, *json_strings: str) -> dict:
    df = make_dataframe(spark, "resource_json string", *json_strings)
    return dict(rows(documents.with_json_fields(df, {"value": json_path})))


def canonicalize_texts(spark, *json_strings: str) -> dict:
    """Map each JSON string to its canonical form, asserting that both parsers agree."""
    fields = {"json": documents.CanonicalField("$.v")}
    results = []
    for sibling_value in ("0", "9" * 1_001):
        document = concat(lit(f'{{"w": {sibling_value}, "v": '), "text", lit("}"))
        parsed_df = documents.with_parsed_json(
            make_dataframe(spark, "text string", *json_strings), document, "d", fields
        )
        results.append(dict(rows(parsed_df, "text", "d.json")))
    assert results[0] == results[1]
    return results[0]


def test_timestamp_parsing(spark):
    valid = {
        "2026": "2026-01-01",
        "2026-03": "2026-03-01",
        "2024-02-29": "2024-02-29",
        "1582-10-10": "1582-10-10",
        "2025-09-28T02:50:00": "2025-09-28T02:50:00",
        "2026-03-13T10:00:00.25": "2026-03-13T10:00:00.250",
        "2026-03-13T10:00:00.000001Z": "2026-03-13T10:00:00.000001",
        "2026-03-13T01:00:00+05:30": "2026-03-12T19:30:00",
        "2026-03-13T23:00:00-01:00": "2026-03-14",
    }
    invalid = [
        *(
            "2026-02-29",
            "2026-13",
            "2026-3-1",
            "26",
            "20260313",
            "２０２６",
            "today",
            "",
            None,
        ),
        *(
            " 2026",
            "2026 ",
            "2026\n",
            "2026-03-13Z",
            "2026-03-13 10:00:00",
            "2026-03-13T10:00",
        ),
        *(
            "2026-03-13T24:00:00Z",
            "2026-03-13T10:00:60Z",
            "2026-03-13T10:00:00.1234567Z",
        ),
        *(
            "2026-03-13T10:00:00+0530",
            "2026-03-13T10:00:00+25:00",
            "2026-03-13T10:00:00z",
        ),
    ]
    cases = {raw: at(expected) for raw, expected in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, times.instant("text"), cases)


def test_time_precision_and_date_parsing(spark):
    precisions = {
        "2026": "year",
        "2026-03": "month",
        "2026-03-13": "day",
        "2026-02-30": None,
    }
    assert_expression_results(
        spark,
        times.time_precision("text"),
        precisions | {"2026-03-13T00:00:00": "time"},
    )
    date_cases = dict.fromkeys(precisions) | {
        "2026-03-13": date(2026, 3, 13),
        "2026-3-13": None,
    }
    assert_expression_results(spark, times.parse_date("text"), date_cases)


def test_dates_and_iso_strings_use_utc_regardless_of_session_timezone(spark):
    timestamp = times.instant("text")
    date_cases = {
        "2026-03-13T23:59:59Z": date(2026, 3, 13),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_expression_results(spark, times.utc_day(timestamp), date_cases)
    assert_expression_results(
        spark, times.format_iso_timestamp(timestamp), {raw: raw for raw in date_cases}
    )


def test_seconds_between_rounds_down(spark):
    seconds = times.seconds_between(lit(at("2026-01-01")), times.instant("text"))
    assert_expression_results(
        spark, seconds, {"2026-01-01T00:00:01.9Z": 1, "2025-12-31T23:59:59.9Z": -1}
    )


def test_number_parsing(spark):
    cases = {"5": 5.0, "+1.50": 1.5, "-2e-3": -0.002, "007": 7.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "<0.5",
        " 5",
        "5\n",
        "5.",
        ".5",
        "5d",
        "",
        None,
    ]
    assert_expression_results(
        spark, text.number("text"), cases | dict.fromkeys(invalid)
    )


def test_reference_parsing(spark):
    cases = {
        "Patient/a-1.b": "relative a-1.b",
        "Patient/7/_history/2": "versioned 7",
        "https://fhir.example/r4/Patient/7": "absolute 7",
        "http://fhir.example/Patient/7/_history/2": "absolute 7",
    }
    invalid = [
        "patient/7",
        "Patient/",
        "Patient/7 ",
        "Patient/7\n",
        "Patient/" + "7" * 65,
        "7",
    ]
    form = references.reference_form("text", "Patient")
    form_and_id = concat_ws(" ", form, references.target_id("text", "Patient"))
    assert_expression_results(
        spark, form_and_id, cases | dict.fromkeys(invalid, "other")
    )


def test_field_extraction_preserves_number_formatting(spark):
    numbers = [
        "5",
        "5.0",
        "1.50",
        "0.00025",
        "1e3",
        "1E-7",
        "-0",
        "-0.0",
        "100",
        "1" * 50,
    ]
    cases = {
        f'{{"note": "a: 1.50, \\" 2", "v": {number} }}': number for number in numbers
    }
    assert extract_field_values(spark, "$.v", *cases) == cases


def test_field_extraction_handles_json_types_and_invalid_input(spark):
    cases = {
        '{"v": ["\\u00e9\\n"]}': "é\n",
        '{"v": [""]}': "",
        '{"v": [true]}': "true",
        '{"v": [{"a": [1.50, null, "x"]}]}': '{"a":[1.50,null,"x"]}',
        '{"v": [1], "w": 1, "w": 2}': "1",
    }
    missing = [
        '{"v": [null]}',
        '{"v": []}',
        '{"V": [1]}',
        '{"v": {"0": 1}}',
        "[]",
        None,
    ]
    invalid = [
        '{"v": [1]',
        '{"v": [1]} x',
        '{"v": [1]}, {}',
        "{'v': [1]}",
        '{"v": [01.0]}',
        "",
    ]
    expected = cases | dict.fromkeys(missing + invalid)
    assert extract_field_values(spark, "$.v[0]", *expected) == expected


def test_wildcard_json_paths_return_null(spark):
    assert extract_field_values(spark, "$.v[*]", '{"v": [1]}') == {'{"v": [1]}': None}


def test_field_extraction_handles_documents_exceeding_variant_limits(spark):
    oversized_values = [
        "[" * 200_000 + "]" * 200_000,
        "9" * 5_000,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    valid = {
        f'{{"v": [1.50, {{"b": 1, "a": true}}], "w": {value}}}'
        for value in oversized_values
    }
    expected = dict.fromkeys(valid, '[1.50,{"a":true,"b":1}]') | {
        text[:-1]: None for text in valid
    }
    assert extract_field_values(spark, "$.v", *expected) == expected


def test_canonical_json_normalizes_numbers_key_order_and_escapes(spark):
    cases = {
        "[5.0, 1.50, 100.0, -0, -0.0]": "[5,1.5,100,0,0]",
        "[1e3, 25E-8]": "[1000,0.00000025]",
        "null": None,
        '{"😀": 1, "Ａ": 2, "z": 3}': '{"z":3,"Ａ":2,"😀":1}',
        '{"\\ud83d\\ude00": 1, "\\uFF21": 2}': '{"Ａ":2,"😀":1}',
        '"\\u001f\\b\\/\\u007f\\ud800"': '"\\u001F\\b/\x7f?"',
    }
    exact_numbers = ["0.00000025", "12345678901234567890.123456789", "1234567890" * 4]
    exact_numbers += [f"0.{'1' * 39}{last_digit}" for last_digit in "12"] + [
        f"-{'7' * length}" for length in range(17, 42)
    ]
    cases |= {number: number for number in exact_numbers}
    assert canonicalize_texts(spark, *cases) == cases


_STRING_STRATEGY = st.text('ab Z"\\/\n\té李', max_size=4)
_DOCUMENT_STRATEGY = st.recursive(
    st.booleans() | st.integers(-(10**20), 10**20) | _STRING_STRATEGY,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_STRING_STRATEGY, children, max_size=4),
    max_leaves=10,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(values=st.lists(_DOCUMENT_STRATEGY, min_size=5, max_size=20))
def test_canonical_json_ignores_formatting(spark, values):
    cases = {
        json.dumps(value, indent=1): json.dumps(
            value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        for value in values
    }
    assert canonicalize_texts(spark, *cases) == cases


_JSON_FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from([*"[]{},: 1", '"a"', '"a":', "null", "NaN"]), max_size=7
)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(text=_JSON_FRAGMENTS_STRATEGY.map("".join) | _DOCUMENT_STRATEGY.map(json.dumps))
def test_iterative_parser_matches_stdlib_decoder(text):
    decoder = json.JSONDecoder(parse_constant=int)
    try:
        expected = decoder.decode(text)
    except ValueError:
        with pytest.raises(ValueError):
            exact_json._parse_iteratively(decoder, text)
    else:
        assert exact_json._parse_iteratively(decoder, text) == expected
