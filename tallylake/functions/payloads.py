"""Helpers for parsing JSON payloads and topic names."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tallylake.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_GENERIC_OBJECT_SCHEMA = MapType(StringType(), StringType())
_END_SENTINEL = "end of the payload"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING = f'"({_STRING_BODY})"'
_JSON_FLOAT = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
# Matches an object or array up to 32 levels deep. Floats that follow a deeper one fall back to Spark's formatting.
_JSON_NESTED = reduce(
    lambda inner, _: rf'[{{\[](?:[^"{{}}\[\]]++|"{_STRING_BODY}"|{inner})*+[}}\]]',
    range(32),
    "(?!)",
)
_NEXT_JSON_FLOAT = rf'\G((?:^\s*\{{)?(?:"{_STRING_BODY}"|{_JSON_NESTED}|[^"{{\[:]++|:(?!\s*{_JSON_FLOAT}))*+:\s*)({_JSON_FLOAT})'


def topic_name(tenant: str, source: str, object_name: str) -> str:
    return f"{tenant}.{source}.{object_name.lower()}"


def topic_part(topic: Column | str, part: str) -> Column:
    """Extract the ``tenant``, ``source`` or ``object`` segment of a topic name, or null if it is missing."""
    return F.get(F.split(topic, r"\.", 3), ("tenant", "source", "object").index(part))


def decode_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse the payload's string and integer fields. Return null unless it is exactly one UTF-8 JSON object.

    A type mismatch nulls only the affected field, and numbers in string fields keep their original digits.
    ``from_json`` ignores trailing content, so the payload is wrapped in an array with a trailing sentinel that the
    parser must reach. The sentinel contains the payload's hash, so the payload cannot forge it.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema, StructField(_END_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    payload_hash = F.xxhash64(payload).cast("string")
    text = evaluate_once(
        F.try_validate_utf8(payload.cast("string")), _quote_top_level_floats
    )
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), payload_hash, F.lit('"}]')
    )

    def unwrap_payload(parsed: Column) -> Column:
        is_fully_parsed = (F.size(parsed) == 2) & (
            F.get(parsed, 1)[_END_SENTINEL] == payload_hash
        )
        return F.when(
            is_fully_parsed,
            evaluate_once(parsed[0], drop_sentinel_field) if is_struct else parsed[0],
        )

    def drop_sentinel_field(record: Column) -> Column:
        # Drop by position, because JSON keys may differ only by case.
        indexed = record.cast(
            StructType(
                [
                    StructField(str(index), field.dataType)
                    for index, field in enumerate(element_schema)
                ]
            )
        )
        return evaluate_once(
            indexed, lambda fields: fields.dropFields(f"`{len(schema)}`").cast(schema)
        )

    return evaluate_once(
        F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS),
        unwrap_payload,
    )


def _quote_top_level_floats(text: Column) -> Column:
    """Quote top-level floats so that Spark does not reformat them, e.g. ``12345678.5`` as ``1.23456785E7``."""
    return F.when(
        text.rlike(r'"\s*:\s*-?\d+[.eE]'),
        F.regexp_replace(text, _NEXT_JSON_FLOAT, '$1"$2"'),
    ).otherwise(text)


def is_json_object(payload: Column) -> Column:
    return decode_object(payload, _GENERIC_OBJECT_SCHEMA).isNotNull()


def field_texts(payload: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of strings, or null if the payload is not a JSON object.

    Struct fields are named by position (``0``, ``1``, ...), because JSON keys may differ only by case.
    """
    named_schema = StructType([StructField(name, StringType()) for name in names])
    positional_schema = StructType(
        [StructField(str(index), StringType()) for index in range(len(names))]
    )
    return decode_object(payload, named_schema).cast(positional_schema)


def _prefix_strings_with_quote(payload: Column) -> Column:
    """Prefix every JSON string, including keys, with a quote so that ``"1"`` and ``1`` stay distinct after parsing."""
    return F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")), _JSON_STRING, r'"\\"$1"'
    )


def quoted_field_texts(payload: Column, names: Sequence[str]) -> Column:
    """Like :func:`field_texts`, but strings keep their opening quote for :func:`json_kind`."""
    return field_texts(
        _prefix_strings_with_quote(payload), [f'"{name}' for name in names]
    )


def parse_quoted_fields(payload: Column) -> Column:
    """Parse top-level fields into ``key``/``value`` entries with quote-prefixed strings, or null for a non-object.

    Duplicate keys are deduplicated, keeping the last value.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys, num_fields = fields["key"], F.size(fields)
        deduplicated = F.filter(
            fields,
            lambda field, index: ~F.array_contains(
                F.slice(keys, index + 2, num_fields), field["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == num_fields, fields).otherwise(
            deduplicated
        )

    return evaluate_once(
        F.map_entries(
            decode_object(_prefix_strings_with_quote(payload), _GENERIC_OBJECT_SCHEMA)
        ),
        deduplicate_keys,
    )


def json_kind(quoted_text: Column) -> Column:
    """Return a value's JSON type: ``null``, ``string``, ``boolean``, ``nested`` or ``number``."""
    first_char = F.substring(quoted_text, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("{", "["), "nested")
        .otherwise("number")
    )


def plain_text_sql(quoted_text: str) -> str:
    """Build a SQL expression that strips the quote prefixes from a :func:`quoted_field_texts` value."""
    nested_sql = rf"""regexp_replace({quoted_text}, r'"\\"({_STRING_BODY})"', '"$1"')"""
    return (
        f"""CASE WHEN startswith({quoted_text}, '"') THEN substring({quoted_text}, 2) """
        f"WHEN left({quoted_text}, 1) IN ('{{', '[') THEN {nested_sql} ELSE {quoted_text} END"
    )


def nested_text_sql(quoted_text: str, names: Sequence[str]) -> str:
    """Build SQL that looks up the key path ``names`` in a :func:`quoted_field_texts` value, keeping quote prefixes."""
    for name in names:
        key_hex = ('"' + name).encode().hex()
        quoted_text = f"from_json({quoted_text}, 'map<string,string>')[CAST(X'{key_hex}' AS string)]"
    return quoted_text
