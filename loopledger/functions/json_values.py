"""Strict, schemaless JSON handling built on Spark's variant type.

Spark's built-in casts are lenient: they coerce both ``"3"`` and 3.7 to 3. Stored documents mix these
types freely, so each accessor returns null unless the value has the requested JSON type.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopledger.functions.common import evaluate_once

OBJECT_TYPE = "map<string,variant>"
ARRAY_TYPE = "array<variant>"
# Casting to this type checks that a value is an object without copying its contents.
PLACEHOLDER_STRUCT_TYPE = "struct<unused:int>"

# Markers inserted into the input during parsing. They are randomly generated per process and never
# persisted, so they cannot collide with document content.
_MARKER = f"mark-{uuid.uuid4().hex}"
_END_MARK = f"{_MARKER}-end"
_NUMBER_MARK = f"{_MARKER}-number:"
_ESCAPE_MARK = f"{_MARKER}-u"

# Approximate limits at which the parser starts rejecting valid JSON.
MAX_BYTES = 16 * 2**20
MAX_DEPTH = 999
MAX_NUMBER_LENGTH = 1000
MAX_NAME_LENGTH = 50_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Non-numeric JSON text. Digits inside strings do not count as numbers.
_NON_NUMBER_PATTERN = rf'{_STRING_PATTERN}|[^-"0-9]++'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_CANONICAL_NUMBER_PATTERN = (
    r"-?(?![.0-9]{17})(?:0|[1-9][0-9]*+)\.[0-9]++(?<!0)|-?[1-9][0-9]{0,14}+|0"
)
# A string without escapes, a number with no exponent and at most 38 digits, or null.
PLAIN_SCALAR_PATTERN = rf"(?:{_UNESCAPED_STRING_PATTERN}|null|-?(?![.0-9]{{39}})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+)"
# A plain scalar that ``serialize`` leaves unchanged: no redundant zeros.
SERIALIZED_SCALAR_PATTERN = rf"(?:{_UNESCAPED_STRING_PATTERN}|null|-?(?![.0-9]{{39}})(?:[1-9][0-9]*+|0(?=\.))(?:\.[0-9]++(?<!0))?+|0)"
# A plain scalar already in the canonical form used by ``digest``: no redundant zeros and at most 15 digits.
CANONICAL_SCALAR_PATTERN = (
    f"(?:{_UNESCAPED_STRING_PATTERN}|null|{_CANONICAL_NUMBER_PATTERN})"
)
# A variant stores plain decimals of up to 38 digits exactly, and rounds any other number to a double.
_EXACT_NUMBER_PATTERN = "-?[.0-9]{1,38}+(?![.0-9eE])"
# Escaped UTF-16 surrogates. A variant preserves pairs, but replaces a lone surrogate with a question mark.
_HALF = "u[dD][89a-fA-F]\\p{XDigit}{2}"
_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"


def parse(
    text: Column,
    schema: str = "variant",
    name: Column | None = None,
    exact: bool = False,
) -> Column:
    """Parse exactly one JSON value. Return null for malformed input and for values that do not fit ``schema``.

    Possibly valid input that exceeds the parser's limits fails the job. The error reports ``name``, or else the
    start of the input. With ``exact``, values that a variant would alter are preserved as marker strings, and any
    JSON serialized from the result must be passed through ``restore``.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the
    input is parsed as the first element of an array, followed by an end marker.
    """
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["),
            _escape_lossy_values(text) if exact else text,
            F.lit(f',"{_END_MARK}"]'),
        )
    )
    name = text.substr(1, 80) if name is None else name
    error_message = F.concat_ws(
        " ", F.lit("beyond the limits of the JSON parser:"), name
    )
    return evaluate_once(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == _END_MARK,
            F.try_variant_get(parsed, "$[0]", schema),
        ).when(
            parsed.isNull() & _may_exceed_parser_limits(text),
            F.raise_error(error_message),
        ),
    )


def serialize(value: Column) -> Column:
    """Serialize a struct, map, array or variant to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def restore(text: Column) -> Column:
    """Replace the markers from an ``exact`` parse with their original values in serialized JSON."""
    numbers_restored = F.regexp_replace(
        text, f'"{_NUMBER_MARK}({_NUMBER_PATTERN})"', "$1"
    )
    return F.regexp_replace(numbers_restored, _ESCAPE_MARK, r"\\u")


def add_members(object_text: Column, members_text: Column) -> Column:
    """Append serialized ``"name":value`` members to a compact JSON object without parsing either."""
    return evaluate_once(
        object_text,
        lambda text: F.concat(
            F.left(text, F.length(text) - 1),
            F.when(text == "{}", "").otherwise(","),
            members_text,
            F.lit("}"),
        ),
    )


def at(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.crs.type``, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def kind(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(value.try_cast(PLACEHOLDER_STRUCT_TYPE).isNotNull(), "object")
        .when(value.try_cast(f"array<{PLACEHOLDER_STRUCT_TYPE}>").isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(
            (scalar_type == "STRING") & ~value.cast("string").startswith(_NUMBER_MARK),
            "string",
        )
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def is_present(value: Column) -> Column:
    """Check that a member is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return evaluate_once(
        value.try_cast("double"),
        lambda number: F.when(
            number.isNotNull() & ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
            number,
        ),
    )


def as_integer(value: Column, integer_type: str) -> Column:
    """Cast a JSON number to ``integer_type`` if it is integral and in range. Return null otherwise."""
    integer = value.try_cast(integer_type)
    return F.when(
        (as_number(value) == integer) & (value.try_cast("decimal(38,18)") == integer),
        integer,
    )


def as_strings(value: Column) -> Column:
    """Return a JSON array as ``array<string>`` if all its elements are strings, or null otherwise."""
    return evaluate_once(
        F.transform(value.try_cast(ARRAY_TYPE), as_string),
        lambda strings: F.when(
            F.forall(strings, lambda text: text.isNotNull()), strings
        ),
    )


def digest(
    value: Column, respell: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Hash a JSON value so that equal values match, comparing numbers as doubles. Return null for a missing value.

    The hash is computed over compact JSON with sorted keys, after any extra normalization by ``respell``.
    """
    return F.when(
        value.isNotNull(),
        F.xxhash64(respell(evaluate_once(F.to_json(value), _with_canonical_numbers))),
    )


def digest_in_any_order(
    value: Column, respell: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Hash a JSON value like ``digest``, but ignore the element order of a top-level array."""
    return evaluate_once(
        value.try_cast(ARRAY_TYPE),
        lambda elements: F.when(elements.isNull(), digest(value, respell)).otherwise(
            F.xxhash64(
                F.sort_array(
                    F.transform(elements, lambda element: digest(element, respell))
                )
            )
        ),
    )


def canonicalize_numbers(text: Column) -> Column:
    """Rewrite the numbers in a valid JSON string to the canonical form used by ``digest``."""

    def canonicalize_token(token: Column) -> Column:
        is_number = F.lit("-0123456789").contains(F.substring(token, 1, 1))
        return F.when(
            is_number, evaluate_once(token.cast("double"), _format_canonical_number)
        ).otherwise(token)

    canonical_pattern = (
        rf"(?:{_NON_NUMBER_PATTERN}|(?:{_CANONICAL_NUMBER_PATTERN})(?![.0-9eE]))++"
    )
    return F.array_join(
        F.transform(
            F.regexp_extract_all(
                text, F.lit(f"{canonical_pattern}|{_NUMBER_PATTERN}"), 0
            ),
            canonicalize_token,
        ),
        "",
    )


def _escape_lossy_values(text: Column) -> Column:
    """Use markers to protect numbers that a variant would round and lone surrogates that it would lose."""
    lossy_number_pattern = rf"\G((?:{_NON_NUMBER_PATTERN}|{_EXACT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])"
    lone_surrogate_pattern = rf"\G((?:[^\\]++|{_PAIR}|\\(?!{_HALF}).)*+)\\u"
    numbers_escaped = F.regexp_replace(
        text, lossy_number_pattern, f'$1"{_NUMBER_MARK}$2"'
    )
    escaped = F.regexp_replace(
        numbers_escaped, lone_surrogate_pattern, f"$1{_ESCAPE_MARK}"
    )
    # Distinguishing strings from numbers is slow and few inputs contain candidates, so run a cheap check first.
    may_round = text.rlike(r"[0-9](?:[eE][-+]?[0-9]++\s*+[,\]}]|[.0-9]{38})")
    return F.when(
        may_round | text.contains(r"\ud") | text.contains(r"\uD"), escaped
    ).otherwise(text)


def _may_exceed_parser_limits(text: Column) -> Column:
    """Check whether input size, nesting depth, number length or key length could explain a parse failure."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        return F.when(
            depth < MAX_DEPTH, depth + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        )

    # Strip strings, including an unterminated final one. An oversized key leaves its opening quote as a flag.
    long_key_pattern = (
        rf'(?={_STRING_PATTERN}\s*+:)(")(?=(?:[^"\\]|\\.){{{MAX_NAME_LENGTH}}}+)'
    )
    stripped = F.regexp_replace(
        text, rf'(?:{long_key_pattern}|")(?:[^"\\]++|\\.)*+"?', "$1"
    )
    too_deep = F.aggregate(
        F.regexp_extract_all(stripped, F.lit(r"[\[\]{}]"), 0), F.lit(0), update_depth
    ).isNull()
    too_long = stripped.rlike(f'"|[-+.0-9eE]{{{MAX_NUMBER_LENGTH}}}')
    return text.isNotNull() & ((F.octet_length(text) > MAX_BYTES) | too_long | too_deep)


def _with_canonical_numbers(text: Column) -> Column:
    """Normalize serialized JSON so that numbers that are equal as doubles have the same representation.

    Serialization already sorts keys, normalizes escapes and whitespace, and strips trailing zeros. A plain decimal
    of up to 15 digits is then the only such representation of its double, so only other numbers are rewritten.
    """
    needs_rewrite = text.rlike(r"\.(?:0(?![0-9])|[0-9]++E)") | text.rlike(
        "[.-9]{16}(?:[0-9]|(?<=[0-9]{16}))"
    )
    return F.when(needs_rewrite, canonicalize_numbers(text)).otherwise(text)


def _format_canonical_number(number: Column) -> Column:
    """Format a double as a plain decimal of up to 15 digits if it round-trips, otherwise cast it to a string."""
    decimal_value = F.format_string("%.14e", number).try_cast("decimal(38,18)")
    rounded = F.when(
        decimal_value.cast("string").cast("double") == number,
        F.to_json(decimal_value.cast("variant")),
    )
    # Formatting is slow, so skip it if the cast is already canonical or arithmetic shows 15 digits are not enough.
    scale = F.pow(10, 15 - F.length(F.floor(F.abs(number)).cast("string")))
    exceeds_precision = F.when(
        F.abs(number).between(1, 1e14), F.rint(number * scale) / scale != number
    )
    return evaluate_once(
        number.cast("string"),
        lambda number_str: F.when(
            exceeds_precision
            | number_str.rlike(rf"\A(?:{_CANONICAL_NUMBER_PATTERN})\z"),
            number_str,
        ).otherwise(F.coalesce(rounded, number_str)),
    )
