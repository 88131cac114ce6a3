"""Strict JSON parsing with built-in expressions. Invalid or mistyped values become null."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.times import from_epoch_ms

# Key for the JSON wrapper around each line. Randomized so that input data cannot spoof it.
_WRAPPER_KEY = f"_{secrets.token_hex(8)}"
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]++'
# Matches values whose numbers Spark may have reformatted when parsing them as strings.
_REFORMATTED_VALUE_PATTERN = r'\A(?:"?-?(?:[0-9]+\.[0-9E-]+|Infinity)"?\z|0\z|[\[{])'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_ISO_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
)
_ISO_OFFSET_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"

# Inclusive timestamp bounds for years 1 to 9999, in epoch milliseconds.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    This also excludes ``func`` from whole-stage code generation. That matters when converting
    a full record, where the generated method would be too large for the JVM to compile.
    """
    return F.transform(F.array(value), func)[0]


def expand_struct(record: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst inlines a column's expression into every filter on that column, which would reparse
    the line for each filtered field. Generator output is not inlined this way.
    """
    return F.inline(F.array(record))


def parse_json_object(
    text: Column, fields: Mapping[str, str], *, raw_controls: bool = False
) -> Column:
    """Parse ``fields`` (name to type) into a struct, or null unless ``text`` is a single object.

    ``from_json`` ignores content after the first value, e.g. when two writers write to the same
    line. To detect this, the text is wrapped in an array with a trailing sentinel that must parse
    as the second element. ``raw_controls`` allows unescaped tabs and other control characters
    inside strings.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_WRAPPER_KEY}":['), text, F.lit(f',{{"{_WRAPPER_KEY}":""}}]}}')
        ),
        f"{_WRAPPER_KEY} array<{build_struct_ddl({**fields, _WRAPPER_KEY: 'string'})}>, fault string",
        {
            "columnNameOfCorruptRecord": "fault",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "allowUnquotedControlChars": str(raw_controls).lower(),
        },
    )

    def extract_single_object(parsed: Column) -> Column:
        items = parsed[_WRAPPER_KEY]
        has_valid_sentinel = (F.size(items) == 2) & F.get(items, 1)[
            _WRAPPER_KEY
        ].isNotNull()
        return F.when(parsed["fault"].isNull() & has_valid_sentinel, F.get(items, 0))

    return evaluate_once(envelope, extract_single_object)


def restore_number_literal(value: Column, text: Column, field_name: str) -> Column:
    """Restore the original number formatting of ``value``, parsed from ``field_name`` in ``text``.

    Spark reformats unquoted numbers when parsing them as strings, which would make 1.10 and 1.1
    indistinguishable.
    """
    raw_value = F.when(
        value.rlike(_REFORMATTED_VALUE_PATTERN), _extract_raw_member(text, field_name)
    )
    return F.coalesce(raw_value, value)


def _extract_raw_member(text: Column, field_name: str) -> Column:
    """Return the raw tokens of the last top-level ``field_name`` value, or null for a string."""

    def build_state(depth: Column, key: Column, value: Column) -> Column:
        return F.struct(depth.alias("depth"), key.alias("key"), value.alias("value"))

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        key = state["key"]
        value = state["value"]
        depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
            "int"
        )
        in_member = (depth > 1) | ((depth == 1) & ~token.isin(",", "}"))
        next_value = F.when((depth == 1) & (token == ":"), "").otherwise(
            F.concat(value, token)
        )
        return build_state(
            depth + depth_delta,
            F.when(in_member, F.coalesce(key, F.get_json_object(token, "$"), token)),
            F.when(in_member & (key == field_name), next_value).otherwise(value),
        )

    null_string = F.lit(None).cast("string")
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0),
        build_state(F.lit(0), null_string, null_string),
        consume_token,
        lambda state: F.when(~state["value"].startswith('"'), state["value"]),
    )


def build_struct_ddl(fields: Mapping[str, str]) -> str:
    """Build a struct DDL string, quoting field names since they may contain spaces."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def cast_json_text(text: Column, data_type: str) -> Column:
    """Cast the text of a quoted or unquoted JSON value to ``data_type``."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    if data_type == "timestamp":
        return _parse_timestamp(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def _parse_timestamp(text: Column) -> Column:
    """Parse epoch milliseconds or an ISO 8601 timestamp. Return null outside years 1 to 9999."""
    parsed = (
        F.when(text.rlike(_INTEGER_PATTERN), from_epoch_ms(text.try_cast("bigint")))
        .when(
            text.rlike(rf"\A{_ISO_TIME_PATTERN}(?:{_ISO_OFFSET_PATTERN})\z"),
            _parse_offset_timestamp(text),
        )
        .when(
            text.rlike(rf"\A{_ISO_TIME_PATTERN}\z"),
            _parse_offset_timestamp(F.concat(text, F.lit("Z"))),
        )
    )
    return evaluate_once(
        parsed, lambda ts: F.when(F.unix_millis(ts).between(_FIRST_MS, _LAST_MS), ts)
    )


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset.

    The text is normalized first because Spark requires seconds and a dot as the decimal separator.
    """
    seconds_pos = len("2024-01-01T00:00") + 1
    seconds_padding = F.when(F.substring(text, seconds_pos, 1) == ":", "").otherwise(
        ":00"
    )
    normalized = F.replace(
        F.overlay(text, seconds_padding, seconds_pos, 0), F.lit(","), F.lit(".")
    )
    return normalized.try_cast("timestamp")


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, or return null if its JSON type does not match."""
    json_types = {
        "string": ["STRING"],
        "int": ["BIGINT"],
        "bigint": ["BIGINT"],
        "array<int>": ["ARRAY<BIGINT>", "ARRAY<VOID>"],
    }[data_type]
    return F.when(
        F.schema_of_variant(value).isin(json_types), value.try_cast(data_type)
    )
