"""Strict JSON parsing on top of Spark's built-in parser.

This module guards against two lenient ``from_json`` behaviours that would corrupt a feed.

* It ignores trailing content after the first value, so two interleaved lines would parse as one. The
  text is therefore parsed as the first element of an array that must end in a checksum sentinel.
* When read as strings, ``"12"`` and the number ``12`` are indistinguishable, as are ``"NaN"`` and a
  bare ``NaN``. Where that matters, every string is tagged with an ``s`` prefix before parsing.

It also reformats numbers, and rejects very long keys and values nested a thousand levels deep. For the
few affected inputs, the parser only validates the text, which is then split by tracking bracket depth.

The private helpers build SQL strings, which reach the JVM in one call instead of thousands.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    call_function,
    expr,
    lit,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

_NO_LIMIT = 2**31 - 1
_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true',
    'maxNestingDepth', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxStringLen', '{_NO_LIMIT}')"""
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Shorter inputs cannot hit any parser limit.
_MAY_EXCEED_PARSER_LIMITS = "octet_length(text) > 1900"
_SENTINEL = "seal"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only ASCII whitespace."""
    return ~text.rlike(r"\S")


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    fallback_check = (
        f"{_MAY_EXCEED_PARSER_LIMITS} AND isnotnull({_split_json_container(r'[\[{]')})"
    )
    return _bind_text(
        text,
        f"isnotnull({_parse_single_value('text', 'string')}) OR ({fallback_check})",
    )


def object_fields(
    text: Column, keys: Sequence[str], verbatim: Sequence[str] = ()
) -> Column:
    """Extract ``keys`` into a struct of strings; null unless the text is exactly one JSON object.

    Keys must be simple identifiers and are case-sensitive. Duplicate keys resolve to the last value.
    Strings are unquoted, and null and bare NaN become null. Finite numbers may be reformatted unless
    their key is listed in ``verbatim``.
    """
    field_names = (*keys, _SENTINEL)
    parsed = _parse_single_value(
        "text", f"struct<{', '.join(f'{name}: string' for name in field_names)}>"
    )
    fallback_conditions = [
        f"isnull(fields) AND {_MAY_EXCEED_PARSER_LIMITS}",
        # A leading quote is ambiguous: the parser quotes non-finite numbers, but strings can have one too.
        *(f"""startswith(fields.{key}, '"')""" for key in keys),
        *(rf"fields.{key} RLIKE r'\A(?:[-\d.E]+\z|[\[{{])'" for key in verbatim),
    ]
    last_values = ", ".join(
        f"get(pairs.value, int(array_position(pairs.key, '{name}')) - 1) AS {name}"
        for name in field_names
    )
    exact_fields = _let(
        "pairs",
        f"reverse({_parse_exact_entries(nan_is_null=True)})",
        f"if(isnull(pairs), NULL, struct({last_values}))",
    )
    return _bind_text(
        text,
        _let(
            "fields",
            f"{parsed}.value",
            f"if({' OR '.join(fallback_conditions)}, {exact_fields}, fields)",
        ),
    )


def object_entries(text: Column) -> Column:
    """Return the top-level ``(key, value)`` pairs in order; null unless the text is one JSON object."""
    parsed = f"map_entries({_parse_single_value('text', 'map<string, string>')}.value)"
    return _bind_text(
        text, _with_parser_fallback(parsed, _parse_exact_entries(nan_is_null=False))
    )


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys; null unless the text is exactly one JSON object."""
    return array_distinct(object_entries(text)["key"])


def key_count(text: Column) -> Column:
    """Count the distinct top-level keys; null unless the text is exactly one JSON object."""
    return array_size(object_keys(text))


def key_types(text: Column) -> Column:
    """Return ``(json_key, json_type)`` for each top-level entry of a JSON object, in order."""
    return transform(
        object_entries(_bind_text(text, _tag_strings("text"))),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("json_key"),
            _type_name(entry["value"]).alias("json_type"),
        ),
    )


def array_length(text: Column) -> Column:
    """Count the array elements; null unless the text is exactly one JSON array."""
    return array_size(
        _bind_text(
            text,
            _with_parser_fallback(
                _parse_array_elements("text"), _split_json_container(r"\[")
            ),
        )
    )


def array_elements(text: Column) -> Column:
    """Return each element as equivalent single-line JSON; null unless the text is one JSON array."""
    untagged = f"""CASE
        WHEN isnull(element) THEN 'null'
        WHEN startswith(element, 's') THEN btrim(to_json(array(substr(element, 2))), '[]')
        ELSE regexp_replace(element, r'(")s({_STRING_BODY_PATTERN})|"(NaN|-?Infinity)"', '$1$2$3') END"""
    parsed_with_tags = _let(
        "tagged",
        _tag_strings("text"),
        f"transform({_parse_array_elements('tagged')}, element -> {untagged})",
    )
    parsed = _let(
        "plain",
        _parse_array_elements("text"),
        f"if(isnull(plain) OR {_is_lossless('plain')}, plain, {parsed_with_tags})",
    )
    return _bind_text(text, _with_parser_fallback(parsed, _split_json_container(r"\[")))


def _bind_text(text: Column, body: str) -> Column:
    """Evaluate the SQL expression ``body`` with the column bound to the variable ``text``."""
    return call_function("transform", array(text), expr(f"text -> {body}"))[0]


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and exposes it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_value(text: str, value_type: str) -> str:
    """Build SQL that parses a variable into ``struct<value>``; null unless it is exactly one ``value_type``."""
    checksum = f"string(xxhash64({text}))"
    opening, closing = (
        ("[", "]") if value_type.startswith("array") else (f'{{"{_SENTINEL}":', "}")
    )
    with_sentinel = f"concat('[', {text}, ',{opening}', {checksum}, '{closing}]')"
    # Reject +INF, -INF and +Infinity, which the parser would accept.
    has_invalid_infinity = rf"""(contains({text}, 'INF') OR contains({text}, '+I'))
        AND regexp_replace({text}, r'"{_STRING_BODY_PATTERN}', '') RLIKE r'INF|\+I'"""
    is_valid = f"array_size(parsed) = 2 AND contains(string(get(parsed, 1)), {checksum}) AND NOT ({has_invalid_infinity})"
    result = f"if({is_valid}, struct(get(parsed, 0) AS value), NULL)"
    return _let(
        "parsed",
        f"from_json({with_sentinel}, 'array<{value_type}>', {_JSON_OPTIONS})",
        result,
    )


def _parse_array_elements(text: str) -> str:
    return f"{_parse_single_value(text, 'array<string>')}.value"


def _is_lossless(elements: str) -> str:
    """Build SQL that checks whether the much cheaper untagged parse is guaranteed to be lossless.

    This holds if all elements are objects, no string could be mistaken for an object, and the parser
    has not quoted any number.
    """

    def quoted_non_finite_bytes(json_expr: str) -> str:
        return f"""octet_length({json_expr}) - octet_length(replace(replace({json_expr}, 'NaN"'), 'Infinity"'))"""

    bytes_after_parse = _let(
        "joined", f"array_join({elements}, '')", quoted_non_finite_bytes("joined")
    )
    return rf"""(forall({elements}, element -> startswith(element, '{{'))
        AND NOT (contains(text, '"{{') OR contains(text, r'"\u007'))
        AND {bytes_after_parse} = {quoted_non_finite_bytes("text")})"""


def _tag_strings(text: str) -> str:
    return f"""regexp_replace({text}, r'"({_STRING_BODY_PATTERN})', '"s$1')"""


def _type_name(tagged_value: Column) -> Column:
    first_char = substring(tagged_value, 1, 1)
    return (
        when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _with_parser_fallback(parsed: str, fallback: str) -> str:
    return f"coalesce({parsed}, if({_MAY_EXCEED_PARSER_LIMITS}, {fallback}, NULL))"


def _split_json_container(opening_pattern: str) -> str:
    """Build SQL that splits an array into raw JSON elements, or an object into alternating keys and values.

    The result is null unless ``text`` is exactly one value and starts with ``opening_pattern``.
    """
    # Avoid parser limits: emptying valid strings removes long keys, and skipped values have no depth limit.
    validation_json = rf"""concat('{{"":', regexp_replace(text, r'\G([^"]*+){_VALID_STRING_PATTERN}', '$1""'), '}}')"""
    is_valid = _let(
        "skipped",
        validation_json,
        f"isnotnull({_parse_single_value('skipped', f'struct<{_SENTINEL}: string>')})",
    )
    minified = (
        rf"""binary(regexp_replace(text, r'("{_STRING_BODY_PATTERN})|\s++', '$1'))"""
    )

    # Each token ends with a bracket, comma or colon. Split at depth 1; a token at depth 0 means invalid input.
    depth = "seen.depth + int(endswith(token, '[') OR endswith(token, '{'))"
    bytes_read = "seen.bytes + octet_length(token)"
    split_expr = rf"""aggregate(
        regexp_extract_all(string(compact), r'\G(?:"{_STRING_BODY_PATTERN}|[^"\[\]{{}},:])*+[\[\]{{}},:]', 0),
        CAST(struct(0, 0, array()) AS struct<depth: int, bytes: int, cuts: array<int>>),
        (seen, token) -> struct(
            {depth} - int(endswith(token, ']') OR endswith(token, '}}')) AS depth,
            {bytes_read} AS bytes,
            CASE {depth} WHEN 0 THEN NULL WHEN 1 THEN seen.cuts || array({bytes_read}) ELSE seen.cuts END AS cuts),
        seen -> zip_with(
            slice(seen.cuts, 1, size(seen.cuts) - 1),
            slice(seen.cuts, 2, size(seen.cuts)),
            (low, high) -> string(substring(compact, low + 1, high - low - 1))))"""
    parts = _let("compact", minified, f"array_remove({split_expr}, '')")
    return rf"if(text RLIKE r'\A\s*+{opening_pattern}' AND {is_valid}, {parts}, NULL)"


def _parse_exact_entries(nan_is_null: bool) -> str:
    decoded_part = f"""CASE
        WHEN startswith(part, '"') THEN get(from_json(concat('[', part, ']'), 'array<string>', {_JSON_OPTIONS}), 0)
        WHEN part != 'null' AND NOT (part = 'NaN' AND {nan_is_null}) THEN part END"""
    pairs = "transform(contents, (name, place) -> struct(name AS key, get(contents, place + 1) AS value))"
    decoded_parts = f"transform({_split_json_container(r'\{')}, part -> {decoded_part})"
    return _let(
        "contents", decoded_parts, f"filter({pairs}, (pair, place) -> place % 2 = 0)"
    )
