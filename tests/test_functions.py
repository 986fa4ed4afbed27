"""Tests for casts, JSON parsing, timestamps and formatting. All malformed inputs are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import casts, json_values, times, wording


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, values, data_type="string"):
        inputs = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        )
        return dict(inputs.select("value", column_fn(F.col("value"))).collect())

    return apply


def test_read_number_accepts_only_finite_decimal_strings(evaluate):
    valid = {
        "1": 1.0,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0.5d",
        "2F",
        "0x1p3",
        "1,250",
        "1_0",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate(casts.read_number, expected) == expected


def test_read_integer_rounds_half_away_from_zero_with_64_bit_precision(evaluate):
    expected = {
        " 7 ": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        "1.1e1": 11,
        "1e-999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.4": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775807.5", "1e300", "1e999999999", "7d", "true", "SN7", ""]
        ),
    }
    assert evaluate(casts.read_integer, expected) == expected


def test_read_time_preserves_wall_clock_time_in_non_utc_session(
    evaluate, new_york_session
):
    expected = {
        "2026-03-08": dt.datetime(2026, 3, 8),
        "2026-03-08 02:30:00": dt.datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00Z": dt.datetime(2026, 3, 8, 2, 30),
        "2026-03-08T23:00:00.1234567-08:00": dt.datetime(2026, 3, 8, 23, 0, 0, 123456),
        **dict.fromkeys(
            ["2026", "2026-03", "2026-02-30", "2026-03-08T02:30", "1777000000", ""]
        ),
    }
    assert evaluate(casts.read_time, expected) == expected


def test_read_flag_ignores_case_but_not_whitespace(evaluate):
    expected = {
        "TRUE": True,
        "y": True,
        "1": True,
        "No": False,
        "0": False,
        " t": None,
        "2": None,
    }
    assert evaluate(casts.read_flag, expected) == expected


def test_time_helpers_ignore_session_time_zone(evaluate, new_york_session):
    timestamp = dt.datetime(2026, 3, 8, 2, 30, 7, 500000)
    micros = (timestamp - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    def apply_time_helpers(value):
        return F.struct(
            times.hour_start(value),
            times.epoch_micros(value),
            times.from_epoch_micros(F.lit(micros)),
            times.iso_utc(value),
            times.compact_timestamp(value),
        )

    assert evaluate(apply_time_helpers, [timestamp], "timestamp_ntz")[timestamp] == (
        dt.datetime(2026, 3, 8, 2),
        micros,
        timestamp,
        "2026-03-08T02:30:07.5+00:00",
        "20260308T023007",
    )


@pytest.mark.parametrize(
    "parse", [json_values.parse_json, json_values.parse_fitting_json]
)
def test_parsers_require_exactly_one_valid_json_value(evaluate, parse):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        '{"a": 1},null]} junk',
        '{"a": 1}],"values":[{"a": 1}',
        '{"a": 1, "b": [1,,2]}',
    ]
    expected = {' {\n"b": [], "a": 1}\n': "1"} | dict.fromkeys([*malformed, ""])
    assert (
        evaluate(lambda text: parse(text, "struct<a: string>")["a"], expected)
        == expected
    )


def test_variant_type_returns_json_type_name(evaluate):
    expected = {
        "{}": "object",
        "[1]": "array",
        '"{}"': "string",
        "1e2": "number",
        "null": "null",
    }
    expected |= {"false": "boolean", "-1": "number", "0.5": "number"}
    assert (
        evaluate(lambda text: json_values.variant_type(F.parse_json(text)), expected)
        == expected
    )


def test_canonical_json_matches_iff_values_are_equal(evaluate):
    equivalence_groups = [
        [
            '[{"a": 1000, "b": 0.5}]',
            '[{"b": 5e-1, "a": 1e3}]',
            '[ {"a":1000.00,"b":0.50} ]',
        ],
        ['[{"a": "1000", "b": 0.5}]'],
        ["[0]", "[-0.0]", "[-0e0]"],
        ['[1e0, ":1.0E3,"]', '[1, ":1.0E3\\u002c"]'],
        ['[1, ":1000,"]'],
        ["[1e400]", "[10.0E+399]"],
        ["[2e400]"],
        ['["Infinity"]'],
        ["[9007199254740993e0]", "[9007199254740993]"],
        ["[9007199254740992]"],
        ["[-1.25e1, 25e-4]", "[-12.5, 0.0025]"],
        ["[1e37]", f"[{10**37}]", f"[{10**37}.0]"],
        ["[1e41]", f"[{10**41}]"],
        [f"[{10**41 + 1}]"],
    ]
    documents = [text for group in equivalence_groups for text in group]

    def canonicalize(text):
        return json_values.canonical_json(
            F.parse_json(json_values.escape_numbers(text))
        )

    canonical = evaluate(canonicalize, documents)
    assert all(
        len({canonical[text] for text in group}) == 1 for group in equivalence_groups
    )
    assert len(set(canonical.values())) == len(equivalence_groups)


def test_extract_raw_member_preserves_source_text(evaluate):
    deeply_nested = "[" * 50 + "1e400" + "]" * 50
    expected = {
        '{"a": {"data": 0}, "data" : [ 1.50, "]\\"" ] , "b": "}"}': '[ 1.50, "]\\"" ]',
        '{"data": 1, "d\\u0061ta": true}': "true",
        '{"a": [{"data": 0}]}': None,
        f'{{"data": {deeply_nested}}}': deeply_nested,
    }
    assert (
        evaluate(lambda text: json_values.extract_raw_member(text, "data"), expected)
        == expected
    )


def test_number_formatting_matches_python(evaluate):
    numbers = [
        0.0,
        0.25,
        0.35,
        2.25,
        2.75,
        -2.45,
        -0.04,
        -0.3,
        0.5,
        1.5,
        -1234567.5,
        1e15,
        -15.25,
    ]
    formatted_tenths = evaluate(wording.signed_tenths, numbers, "double")
    formatted_integers = evaluate(wording.grouped_whole, numbers, "double")
    assert formatted_tenths == {number: f"{number:+.1f}" for number in numbers}
    assert formatted_integers == {number: f"{number:,.0f}" for number in numbers}
