"""Strict JSON validation and parsing.

``from_json`` is fast but lenient: it accepts duplicate keys, single quotes and trailing content. The variant
parser rejects the first two, so it validates the input and ``from_json`` extracts the fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_LIMIT = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
# Input shorter than this cannot hit any of the variant parser's limits.
_MAX_SAFE_LENGTH = 1_000
# Key length is the only parser limit that is not configurable, so longer keys are truncated.
MAX_KEY_LENGTH = 24_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
# Matches a brace or a key (group 1), and the first character of the key's value (group 2).
_NEXT_TOKEN_PATTERN = rf'\G(?:[^"{{}}]++|{_STRING_PATTERN}(?!\s*+:))*+([{{}}]|{_STRING_PATTERN}(?=\s*+:\s*+(.)))'
# Minimal JSON value of each type, keyed by its first character. Any other character starts a number.
_PLACEHOLDER_VALUES = {
    "{": "{}",
    "[": "[]",
    '"': '""',
    "t": "true",
    "f": "false",
    "n": "null",
}
# A Unicode noncharacter, reserved for internal use. It prefixes numbers that are temporarily encoded as strings.
_DECIMAL_SENTINEL = "\ufdd0"


def is_json_object(text: Column | str) -> Column:
    """Check that the text is exactly one well-formed JSON object, of any size, with no duplicate keys at any depth.

    The variant parser stops after the first value. To detect trailing content, the text is wrapped in an array
    followed by its own hash, which must parse as the second element. The parser also rejects very long strings,
    keys and numbers and very deep nesting, so large inputs fall back to a slower check.
    """
    checksum = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_valid_variant = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(checksum)

    wrapped = F.concat(
        F.lit("["),
        _truncate_long_keys(text),
        F.lit(',{"seal":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    is_well_formed = (
        F.get(
            F.from_json(wrapped, "array<struct<seal: bigint>>", _PARSER_OPTIONS), 1
        ).seal
        == checksum
    )
    is_large = F.octet_length(text) > _MAX_SAFE_LENGTH
    is_valid_large_json = (
        is_large & is_well_formed.eqNullSafe(True) & _has_unique_keys(text)
    )
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (
        is_valid_variant | is_valid_large_json
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a strict JSON object into a struct with the given schema. Return null for any other input.

    Unknown fields are ignored. A non-string value in a field declared as a string is returned as JSON text.
    """
    return F.when(is_json_object(text), parse_validated_json_object(text, schema))


def parse_validated_json_object(text: Column | str, schema: str) -> Column:
    """Parse like :func:`parse_json_object`, assuming the text already passes :func:`is_json_object`."""
    return F.from_json(_truncate_long_keys(text), schema, _PARSER_OPTIONS)


def escape_decimals(text: Column | str) -> Column:
    """Encode numbers with a fraction or exponent as sentinel-prefixed strings to avoid rounding them to doubles."""
    next_decimal_pattern = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
    return F.regexp_replace(text, next_decimal_pattern, f'$1"{_DECIMAL_SENTINEL}$2"')


def unescape_decimals(value: Column) -> Column:
    """Reverse :func:`escape_decimals` in a value that was parsed as a string."""
    return F.regexp_replace(
        value,
        rf'\A{_DECIMAL_SENTINEL}([0-9.eE+-]+)\z|"{_DECIMAL_SENTINEL}([0-9.eE+-]+)"',
        "$1$2",
    )


def _truncate_long_keys(text: Column | str) -> Column:
    next_string_pattern = rf'\G([^"]*+)(?:("{_CHARACTER_PATTERN}{{{MAX_KEY_LENGTH}}}+){_CHARACTER_PATTERN}++("\s*+:)|({_STRING_PATTERN}))'
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.octet_length(text) > MAX_KEY_LENGTH,
        F.regexp_replace(text, next_string_pattern, "$1$2$3$4"),
    ).otherwise(text)


def _has_unique_keys(well_formed_json: Column | str) -> Column:
    """Check key uniqueness using a stack of each open object's keys. The stack becomes null at the first duplicate."""
    empty_keys = F.array().cast("array<bigint>")

    def process_token(stack: Column, token: Column) -> Column:
        current_keys = F.get(stack, 0)
        parent_stack = F.slice(stack, 2, F.size(stack))
        key_hash = F.xxhash64(_decode_json_string(token))
        return (
            F.when(token == "{", F.array_prepend(stack, empty_keys))
            .when(token == "}", parent_stack)
            .when(
                ~F.array_contains(current_keys, key_hash),
                F.array_prepend(parent_stack, F.array_append(current_keys, key_hash)),
            )
        )

    return F.isnotnull(
        F.aggregate(
            F.regexp_extract_all(well_formed_json, F.lit(_NEXT_TOKEN_PATTERN)),
            F.array(empty_keys),
            process_token,
        )
    )


def _decode_json_string(literal: Column) -> Column:
    return F.get(
        F.from_json(
            F.concat(F.lit("["), literal, F.lit("]")), "array<string>", _PARSER_OPTIONS
        ),
        0,
    )


def canonical_json(text: Column, key: str) -> Column:
    """Return the value at ``key`` as canonical JSON for equality comparison, or null if the key is missing.

    Keys are sorted, whitespace and escapes are normalised, and very long strings are replaced by their hashes.
    """
    shortened = _hash_long_strings(text)
    value = F.try_variant_get(F.try_parse_json(shortened), f"$.{key}", "variant")
    # Fall back to parsing only this field when the object's other fields exceed the variant parser's limits.
    fallback_value = F.try_parse_json(
        F.from_json(shortened, f"{key} string", _PARSER_OPTIONS)[key]
    )
    return F.to_json(F.coalesce(value, fallback_value))


def _hash_long_strings(text: Column) -> Column:
    def hash_if_long(token: Column) -> Column:
        is_long = (
            token.startswith('"')
            & (F.length(token) > MAX_KEY_LENGTH)
            & (F.length(_decode_json_string(token)) > MAX_KEY_LENGTH)
        )
        return F.when(
            is_long, F.format_string('"%s"', F.sha2(_decode_json_string(token), 256))
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(rf'{_STRING_PATTERN}|[^"]++'), 0)
    return F.when(
        F.octet_length(text) > MAX_KEY_LENGTH,
        F.array_join(F.transform(tokens, hash_if_long), ""),
    ).otherwise(text)


def extract_member_types(text: Column | str, parent_key: str | None = None) -> Column:
    """Map each key of a strict JSON object of any size to a placeholder variant with the same type as its value.

    If ``parent_key`` is set, use the object nested under that key. The map is empty if that value is not an object.
    """

    def process_token(state: Column, token: Column) -> Column:
        key = _decode_json_string(token.text)
        is_target_member = (
            (state.depth == 1)
            if parent_key is None
            else (state.depth == 2) & state.is_inside
        )
        placeholder = F.coalesce(
            *(
                F.when(token.opens == char, value)
                for char, value in _PLACEHOLDER_VALUES.items()
            )
        )
        member = F.struct(
            key.alias("key"),
            F.parse_json(F.coalesce(placeholder, F.lit("0"))).alias("value"),
        )
        return (
            F.when(token.text == "{", state.withField("depth", state.depth + 1))
            .when(token.text == "}", state.withField("depth", state.depth - 1))
            .when(
                is_target_member,
                state.withField("members", F.array_append(state.members, member)),
            )
            .when(
                state.depth == 1,
                state.withField(
                    "is_inside", (key == parent_key) & (token.opens == "{")
                ),
            )
            .otherwise(state)
        )

    token_texts, first_chars = (
        F.regexp_extract_all(text, F.lit(_NEXT_TOKEN_PATTERN), group)
        for group in (1, 2)
    )
    tokens = F.arrays_zip(token_texts, first_chars).cast(
        "array<struct<text: string, opens: string>>"
    )
    empty_members = F.array().cast("array<struct<key: string, value: variant>>")
    initial_state = F.struct(
        F.lit(0).alias("depth"),
        F.lit(False).alias("is_inside"),
        empty_members.alias("members"),
    )
    return F.map_from_entries(F.aggregate(tokens, initial_state, process_token).members)


def json_type_name(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        F.when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )
