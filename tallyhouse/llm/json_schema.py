"""JSON Schema validation using built-in Spark functions."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    length,
    lit,
    ltrim,
    map_contains_key,
    map_keys,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    when,
)

Schema = Mapping[str, Any]

# Patterns matching the start of each JSON type's canonical representation.
_TYPE_PREFIX_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": r"-?\d",
    "boolean": "true|false",
    "null": "null",
}
_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
}
_KEYWORDS |= {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'"{_STRING_BODY_PATTERN}|-?\d[\d.eE+-]*+|[^"\d-]++'
_NUMBER_PATTERN = r"^(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)$"
# Spark parses a number losslessly unless it has an exponent or too many digits.
_PRECISION_LOSS_PATTERN = r"\d[eE]|\d{19}"
# Use scientific notation only when it saves more than this many zeros.
_MAX_ZEROS = 20


def canonical_json(text: Column) -> Column:
    """Return ``text`` as compact JSON with sorted keys, or null if malformed or a key is repeated.

    Numbers keep full precision at any magnitude, and equal numbers are serialised identically.
    """

    def tag_token(token: Column) -> Column:
        """Quote numbers for lossless parsing; an ``n`` or ``s`` prefix marks the original type."""
        number = concat(lit('"n'), _canonical_number(token), lit('"'))
        string = overlay(token, lit('"s'), 1, 1)
        tagged = when(token.startswith('"'), string).when(
            token.rlike(_NUMBER_PATTERN), number
        )
        return tagged.otherwise(token)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    sorted_json = to_json(try_parse_json(array_join(transform(tokens, tag_token), "")))
    lossless = regexp_replace(
        sorted_json, f'"n([^"]*+)"|(")s({_STRING_BODY_PATTERN})', "$1$2$3"
    )
    parsed = try_parse_json(text)
    may_lose_precision = text.rlike(_PRECISION_LOSS_PATTERN) & parsed.isNotNull()
    return when(may_lose_precision, lossless).otherwise(to_json(parsed))


def _canonical_number(token: Column) -> Column:
    """Strip redundant zeros from a number, leaving it unchanged if its exponent exceeds 32 bits."""
    sign, whole, fraction, exponent = (
        regexp_extract(token, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    zero, dot = lit("0"), lit(".")
    unscaled = ltrim(concat(whole, fraction), zero)
    digits = rtrim(unscaled, zero)
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    # The value is 0.<digits> * 10**power.
    power = shift + length(unscaled) - length(fraction)
    zeros = power - length(digits)
    mantissa = rtrim(overlay(digits, dot, 2, 0), dot)
    magnitude = (
        when(greatest(zeros, -power) > _MAX_ZEROS, concat_ws("e", mantissa, power - 1))
        .when(zeros >= 0, concat(digits, repeat(zero, zeros.cast("int"))))
        .when(power > 0, overlay(digits, dot, power.cast("int") + 1, 0))
        .otherwise(concat(zero, dot, repeat(zero, -power.cast("int")), digits))
    )
    return when(digits == "", zero).otherwise(coalesce(concat(sign, magnitude), token))


def schema_violations(
    value: Column, schema: Schema, exempt: str | None = None, path: str = "$"
) -> Column:
    """Validate the variant ``value`` against ``schema``, returning ``<path>: <keyword>`` errors.

    Supports the JSON Schema keywords for types, enums, bounds, patterns, items and properties.
    Unsupported keywords raise ``ValueError``. Validation is skipped for missing values and for
    values whose canonical text matches the ``exempt`` regex.
    """
    if unknown := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unknown)}")
    text = to_json(value)
    fields = value.try_cast("map<string,variant>")
    checks = {
        f"{path}: {keyword}": cond
        for keyword, cond in _keyword_checks(value, schema).items()
    }
    for name in schema.get("required", ()):
        checks[f"{path}.{name}: required"] = ~map_contains_key(fields, name)
    properties = schema.get("properties", {})
    if schema.get("additionalProperties") is False:
        has_extra_fields = exists(
            map_keys(fields), lambda name: ~name.isin(*properties)
        )
        checks[f"{path}: additionalProperties"] = has_extra_fields

    direct_violations = array(*(when(cond, label) for label, cond in checks.items()))
    errors = [direct_violations.cast("array<string>")]
    for name, subschema in properties.items():
        errors.append(
            schema_violations(fields[name], subschema, exempt, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = transform(
            value.try_cast("array<variant>"),
            lambda item: schema_violations(item, schema["items"], exempt, f"{path}[]"),
        )
        errors.append(coalesce(flatten(item_violations), array()))
    should_check = (
        value.isNotNull() & ~text.rlike(exempt) if exempt else value.isNotNull()
    )
    return when(should_check, array_distinct(array_compact(concat(*errors)))).otherwise(
        array()
    )


def _keyword_checks(value: Column, schema: Schema) -> dict[str, Column]:
    """Map each value-level keyword in ``schema`` to a condition that is true on violation."""
    text = to_json(value)

    def is_type(kind: str) -> Column:
        if kind == "integer":
            return coalesce(number % 1 == 0, lit(False))
        # A number that overflows a double would be serialised as the string "Infinity".
        is_double = schema_of_variant(value) == "DOUBLE"
        return when(is_double, kind == "number").otherwise(
            text.rlike(f"^(?:{_TYPE_PREFIX_PATTERNS[kind]})")
        )

    number = when(is_type("number"), value.try_cast("double"))
    string = when(is_type("string"), value.try_cast("string"))
    checks = {
        "type": lambda kinds: ~reduce(
            or_, map(is_type, [kinds] if isinstance(kinds, str) else kinds)
        ),
        "enum": lambda values: ~canonical_json(text).isin(
            [canonical_json(lit(json.dumps(allowed))) for allowed in values]
        ),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda min_length: length(string) < min_length,
        "maxLength": lambda max_length: length(string) > max_length,
        "pattern": lambda pattern: ~string.rlike(pattern),
    }
    return {
        keyword: check(schema[keyword])
        for keyword, check in checks.items()
        if keyword in schema
    }
