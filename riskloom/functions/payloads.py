"""Strict, type-preserving parsing of JSON request bodies inside the JVM.

Spark's JSON parser reads ``12`` and ``"12"`` as the same string and ignores anything after the first value. To work
around this, a regex first rewrites values of ambiguous type as marked strings, and the body is parsed together with an
end marker. Each parsed value is called a token, and its first character identifies its type:

    A11         a string that starts with a letter
    "/12        any other string, here "12"
    12.5        a plain number
    /1e999      any other number, verbatim, or NaN, Infinity, -Infinity, true or false
    [ or {      an array or an object

JSON null maps to null. Field names are marked like strings, so a body cannot spoof the end marker.

The parser cannot return very deeply nested values or read very long field names. In a large body, each long name is
therefore rewritten as a ``_name`` field followed by a ``_value`` field, and fields are read from a copy with its nested
arrays and objects emptied. The syntax of the full body is still validated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NON_FINITE = "NaN|-?Infinity"
# An ASCII letter, either literal or JSON-escaped.
_LETTER = r"(?:[A-Za-z]|\\u00(?:[46][1-9A-Fa-f]|[57][0-9Aa]))"
_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_PLAIN_NUMBER = r"-?[1-9][0-9]{0,14}+(?:\.[0-9]{1,15}+)?(?![\w.+-])"

# Anchored at the end of the previous match: text that needs no marker, then one string or unquoted value that does.
_NEXT_VALUE_TO_MARK = rf"""(?sx) \G
    ( (?: "{_LETTER}{_REST_OF_STRING}" | [^"\w.+-]++ | {_PLAIN_NUMBER} | null )*+ )
    (?: (") ({_REST_OF_STRING}) "? | ({_NUMBER}|{_NON_FINITE}|true|false) (?=\s*+[,\]}}]) )"""
# Replacement: the unmarked text, then the value as a string prefixed with \"/ if it was quoted or \/ if it was not.
_MARKED = r'$1"\\$2/$3$4"'
_STRING_MARKER = '"/'
_BEFORE_BODY = '{"_values":['
_AFTER_BODY = ',{"_end":""}]'
_GENERIC_OBJECT_SCHEMA = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
    **dict.fromkeys(("maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# Bodies below this size cannot exceed any parser limit.
_LARGE_BODY_BYTES = 1_900
_STRING = rf'"{_REST_OF_STRING}"'
_NEXT_LONG_NAME = rf"""(?sx) \G
    ( (?: [^"]++ | " (?: [^"\\] | \\. ){{0,1000}}+ " | {_STRING} (?!\s*+:) )*+ ) ({_STRING}) (?=\s*+:)"""
_BRACKET_OR_CONTENT = rf'(?s)(?:{_STRING}|[^"\[\]{{}}]++)++|.'


def mark_json_values(payload: Column) -> Column:
    """Add type markers and the end marker to a body for ``extract_named_tokens`` and ``extract_all_tokens``."""

    def with_validation_copy(body: Column) -> Column:
        return F.concat(
            _strip_nested_values(body), F.lit(f'{_AFTER_BODY},"_checked":'), body
        )

    def wrap_body(body: Column) -> Column:
        large_content = _evaluate_once(
            F.regexp_replace(body, _NEXT_LONG_NAME, '$1"_name":$2,"_value"'),
            with_validation_copy,
        )
        content = F.when(
            F.octet_length(body) < _LARGE_BODY_BYTES, F.concat(body, F.lit(_AFTER_BODY))
        ).otherwise(large_content)
        return F.concat(F.lit(_BEFORE_BODY), content, F.lit("}"))

    return _evaluate_once(
        F.regexp_replace(payload, _NEXT_VALUE_TO_MARK, _MARKED), wrap_body
    )


def extract_named_tokens(marked_json: Column, names: Sequence[str]) -> Column:
    """Return a struct of tokens for the top-level fields ``names``; null unless the body is exactly one JSON object.

    The names must be simple identifiers. For duplicate keys, the last value is used.
    """
    fields = ", ".join(f"{name}: string" for name in (*names, "_end"))
    return _parse_object(marked_json, f"struct<{fields}>")


def extract_field_names(marked_json: Column) -> Column:
    """Return the top-level field names; null unless the body is exactly one JSON object."""
    return F.transform(
        _fields(marked_json), lambda field: parse_string_token(field["key"])
    )


def extract_all_tokens(marked_json: Column) -> Column:
    """Return the top-level fields as an array of ``key``/``value`` token structs, keeping the last value per key."""

    def deduplicate_keys(fields: Column) -> Column:
        reversed_fields = F.reverse(fields)
        return F.when(
            F.array_size(F.array_distinct(fields["key"])) == F.array_size(fields),
            fields,
        ).otherwise(
            F.filter(
                reversed_fields,
                lambda field, index: F.array_position(
                    reversed_fields["key"], field["key"]
                )
                == index + 1,
            )
        )

    return _evaluate_once(_fields(marked_json), deduplicate_keys)


def parse_string_token(token: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    starts_with_letter = _first_char_between(token, "A", "Z") | _first_char_between(
        token, "a", "z"
    )
    return F.when(starts_with_letter, token).when(
        token.startswith(_STRING_MARKER),
        F.substr(token, F.lit(len(_STRING_MARKER) + 1)),
    )


def parse_number_token(token: Column) -> Column:
    """Parse a quoted or unquoted JSON number as a double, returning null for any other value."""
    is_number = _first_char_between(token, "1", "9") | token.rlike(
        rf'\A"?/?{_NUMBER}\z'
    )
    return F.when(is_number, F.substring_index(token, "/", -1).try_cast("double"))


def extract_token_digits(token: Column) -> Column:
    """Return an unquoted integer as a string, or null for any other value."""
    return F.when(token.rlike(r"\A/?-?[0-9]+\z"), F.substring_index(token, "/", -1))


def is_non_finite_token(token: Column) -> Column:
    """Check whether the value is NaN, Infinity or -Infinity, quoted or unquoted."""
    return token.rlike(rf'\A"?/?(?:{_NON_FINITE})\z')


def _first_char_between(token: Column, low: str, high: str) -> Column:
    return (token >= low) & (token < chr(ord(high) + 1))


def _strip_nested_values(body: Column) -> Column:
    """Remove the contents of nested arrays and objects, keeping their outer brackets."""

    def append_segment(state: Column, segment: Column) -> Column:
        depth = state["depth"] + F.when(segment.isin("[", "{"), 1).when(
            segment.isin("]", "}"), -1
        ).otherwise(0)
        output = F.when(
            F.least(depth, state["depth"]) <= 1, F.concat(state["kept"], segment)
        ).otherwise(state["kept"])
        return F.struct(depth.alias("depth"), output.alias("kept"))

    segments = F.regexp_extract_all(body, F.lit(_BRACKET_OR_CONTENT), 0)
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")),
        append_segment,
    )["kept"]


def _fields(marked_json: Column) -> Column:
    """Return all top-level fields in order, merging each ``_name``/``_value`` pair back into a single field."""

    def restore_long_names(fields: Column) -> Column:
        def restore_key(field: Column, index: Column) -> Column:
            key = F.when(
                field["key"] == "_value", F.get(fields, index - 1)["value"]
            ).otherwise(field["key"])
            return field.withField("key", key)

        return F.filter(
            F.transform(fields, restore_key), lambda field: field["key"] != "_name"
        )

    return _evaluate_once(
        F.map_entries(_parse_object(marked_json, _GENERIC_OBJECT_SCHEMA)),
        restore_long_names,
    )


def _parse_object(marked_json: Column, object_type: str) -> Column:
    def extract_valid_body(parsed: Column) -> Column:
        # The parser continues after an error inside a value and reports it only in the corrupt-record column.
        body = F.get(parsed["_values"], 0)
        end_marker = F.get(parsed["_values"], 1)
        return F.when(parsed["_broken"].isNull() & end_marker["_end"].isNotNull(), body)

    return _evaluate_once(
        F.from_json(
            marked_json,
            f"_values array<{object_type}>, _broken string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_valid_body,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
