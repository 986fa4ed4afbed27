"""Strict JSON parsing and inspection."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sharing import evaluate_once

# Casting to this type is non-null only for JSON objects, and copies no data.
ANY_OBJECT = "struct<>"

# Random per-process sentinel, so it cannot collide with input data. It never appears in results.
_NUMBER_MARKER = f"mark{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# JSON type names, keyed by the prefix of the SQL type that Spark reports for a variant.
_JSON_TYPES = {"ARR": "array", "STR": "string", "BOO": "boolean", "VOI": "null"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# A variant stores numbers of up to this many characters, with no exponent, as exact decimals.
_DECIMAL_WIDTH = 38
_UP_TO_INEXACT = (
    rf'(?:{_STRING}|[^"\d-]++|-?+[\d.]{{1,{_DECIMAL_WIDTH}}}+(?![\d.eE]))*+'
)
_MAX_MATCH_DEPTH = 32


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON object keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column, schema: str = "variant") -> Column:
    """Parse ``text`` into ``schema``, returning null unless it is exactly one JSON value.

    Uses a single variant, which Spark limits to 128 MiB, so it suits pages but not whole files.
    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with a trailing sentinel, which must be parsed as the second element.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_NUMBER_MARKER}"]'))
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "string") == _NUMBER_MARKER
        return F.when(is_valid, F.try_variant_get(parsed, "$[0]", schema))

    return evaluate_once(wrapped, unwrap)


def parse_fitting_json(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object of any size into a struct; null on any schema mismatch."""
    element_schema = f"{schema.removesuffix('>')}, {_NUMBER_MARKER}: boolean>"
    wrapped = F.from_json(
        F.concat(
            F.lit(f'{{"{_NUMBER_MARKER}":['),
            text,
            F.lit(f',{{"{_NUMBER_MARKER}":true}}]}}'),
        ),
        f"struct<{_NUMBER_MARKER}: array<{element_schema}>, misfit: string>",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["misfit"].isNull() & F.get(parsed[_NUMBER_MARKER], 1)[_NUMBER_MARKER]
        )
        return F.when(
            is_valid, F.get(parsed[_NUMBER_MARKER], 0).dropFields(_NUMBER_MARKER)
        )

    return evaluate_once(wrapped, unwrap)


def extract_raw_member(valid_object: Column, name: str) -> Column:
    """Extract the raw value of a top-level JSON object member. ``name`` must be plain letters.

    The value is returned verbatim unless its nesting is too deep (see ``_MAX_MATCH_DEPTH``).
    """
    nested = rf'(?:{_STRING}|[^"\[\]{{}}]++)*+'
    for _ in range(_MAX_MATCH_DEPTH):
        nested = rf'(?:{_STRING}|[^"\[\]{{}}]++|[\[{{]{nested}[\]}}])*+'
    value = rf'(?:{_STRING}|[\[{{]{nested}[\]}}]|[^"\[{{}},\s]++)'
    key = "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name)
    member = rf'\s*+(?:"{key}"\s*+:\s*+({value})|{_STRING}\s*+:\s*+{value})\s*+,?+'
    raw_value = F.regexp_extract(valid_object, rf"\A\s*+\{{(?:{member})*+\}}", 1)
    parsed = F.try_variant_get(
        parse_json(escape_numbers(valid_object)), f"$.{name}", "variant"
    )
    return evaluate_once(
        raw_value,
        lambda text: F.when(text != "", text).otherwise(to_lossless_json(parsed)),
    )


def escape_numbers(text: Column) -> Column:
    """Escape numbers a variant would round as sentinel-wrapped strings; validity is unchanged."""
    pattern = rf"\G({_UP_TO_INEXACT})({_NUMBER})(?=\s*[,\]}}])"
    may_lose_precision = text.rlike(
        rf"\d(?:[eE][-+]?\d++\s*+[,\]}}]|[\d.]{{{_DECIMAL_WIDTH}}})"
    )
    escaped = F.regexp_replace(text, pattern, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')
    return F.when(may_lose_precision, escaped).otherwise(text)


def to_lossless_json(escaped: Column) -> Column:
    """Serialize a variant parsed from :func:`escape_numbers` output without losing precision."""
    return unescape_numbers(F.to_json(escaped))


def unescape_numbers(text: Column) -> Column:
    """Reverse :func:`escape_numbers` in the string form of a parsed value."""
    return F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*){_NUMBER_MARKER}"?', "$1")


def canonical_json(escaped: Column) -> Column:
    """Like :func:`to_lossless_json`, but outputs match if and only if the JSON values are equal.

    Spark already sorts keys, drops whitespace and strips trailing zeros from decimals. Escaped
    numbers are normalized to the same form with string operations, so that 1e3 equals 1000.
    """

    def normalize_part(part: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, _canonical_number(part)).otherwise(part)

    parts = F.split(F.to_json(escaped), f'"{_NUMBER_MARKER}|{_NUMBER_MARKER}"')
    return F.array_join(F.transform(parts, normalize_part), "")


def variant_type(value: Column) -> Column:
    """Return a variant's JSON type as a string: object, array, string, number, boolean or null."""
    type_map = F.create_map(
        *[F.lit(item) for pair in _JSON_TYPES.items() for item in pair]
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    # Check for objects first, because inferring their schema is expensive.
    return F.when(is_object(value), "object").when(
        value.isNotNull(), F.coalesce(type_name, F.lit("number"))
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", ANY_OBJECT).isNotNull()


def json_integer(value: Column) -> Column:
    """Cast a JSON integer variant to bigint; null for fractional or quoted numbers."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a JSON number variant to double; null for quoted numbers."""
    return F.to_json(value).try_cast("double")


def array_length(value: Column, path: str) -> Column:
    """Return the length of the array at ``path`` in a variant; null if there is no array."""
    return F.array_size(F.try_variant_get(value, path, f"array<{ANY_OBJECT}>"))


def json_string(value: Column) -> Column:
    """Cast a JSON string variant to string; null for any other JSON type."""
    return F.when(F.to_json(value).startswith('"'), value.cast("string"))


def _canonical_number(literal: Column) -> Column:
    """Format a number as a plain decimal, or in scientific notation for extreme exponents."""
    sign, integer_part, fraction, exponent_text = (
        F.regexp_extract(literal, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    significand = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    exponent = F.when(exponent_text == "", 0).otherwise(
        exponent_text.try_cast("decimal(30,0)")
    )
    # The value is 0.<digits> * 10^<point>.
    parts = F.struct(
        F.rtrim(significand, F.lit("0")).alias("digits"),
        (exponent + F.length(significand) - F.length(fraction)).alias("point"),
    )

    def format_canonical(number: Column) -> Column:
        digits = number["digits"]
        point = number["point"].try_cast("int")
        needs_exponent = F.abs(number["point"]) > _DECIMAL_WIDTH
        unsigned = (
            F.when(
                needs_exponent,
                F.format_string("0.%se%s", digits, number["point"].cast("string")),
            )
            .when(
                point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
            )
            .when(point >= F.length(digits), F.rpad(digits, point, "0"))
            .otherwise(F.overlay(digits, F.lit("."), point + 1, 0))
        )
        return F.when(digits == "", "0").otherwise(
            F.coalesce(F.concat(sign, unsigned), literal)
        )

    return evaluate_once(parts, format_canonical)
