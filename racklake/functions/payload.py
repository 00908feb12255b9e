"""JSON payloads: lenient parsing for streams, strict parsing for request bodies, and encoding."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from racklake.schemas import PAYLOAD_SCHEMA, Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_unparsed"
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark parses the string "5" and the number 5 to the same text. To distinguish them, strict parsing
# first inserts a tag after the opening quote of every string, including keys.
_STRING_TAG = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_NON_FINITE = r"(?<=[\s:,\[])(?:NaN|-?Infinity)(?=[\s,\]}])"
_UP_TO_NON_FINITE = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_NON_FINITE})[^"])*+){_NON_FINITE}'
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_with_corrupt_record(text: Column, schema: Schema) -> Column:
    return F.from_json(
        text,
        to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}),
        _CORRUPT_RECORD_OPTIONS,
    )


def parse_lenient(text: Column, schema: Schema) -> Column:
    """Parse JSON into a struct of the schema's fields, with null for missing or mistyped values.

    Single quotes, trailing text and extra keys are allowed, and duplicate keys take the last value.
    If that value has the wrong type, Spark's parser keeps an earlier, correctly typed one, so the
    few payloads with a type mismatch are parsed again to validate each field.
    """
    non_string_schema = {
        name: dtype for name, dtype in schema.items() if dtype != "string"
    }
    last_values_json = F.to_json(
        F.from_json(text, to_ddl(dict.fromkeys(non_string_schema, "variant")))
    )

    def is_valid_field(name: str, parsed: Column, last_values: Column) -> Column:
        if non_string_schema[name] != "bigint":
            return last_values[name] == parsed[name]
        # A variant serialises 5.0 as 5, so check the raw token for a fraction or an exponent.
        token = F.from_json(text, to_ddl({name: "string"}))[name]
        return (last_values[name] == parsed[name]) & token.rlike(r"\A-?[0-9]+\z")

    def nullify_invalid_fields(parsed: Column, last_values: Column) -> Column:
        validated = {
            name: F.when(is_valid_field(name, parsed, last_values), parsed[name])
            for name in non_string_schema
        }
        return F.struct(
            *(
                validated.get(name, parsed[name]).alias(name)
                for name in [*schema, _CORRUPT_RECORD_COLUMN]
            )
        )

    def reparse_if_corrupt(parsed: Column) -> Column:
        has_parsed_field = reduce(
            or_, (parsed[name].isNotNull() for name in non_string_schema)
        )
        reparsed = _bind_once(
            F.from_json(last_values_json, to_ddl(non_string_schema)),
            lambda x: nullify_invalid_fields(parsed, x),
        )
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNotNull() & has_parsed_field, reparsed
        ).otherwise(parsed)

    return _bind_once(_parse_with_corrupt_record(text, schema), reparse_if_corrupt)


def is_lenient_object(text: Column) -> Column:
    """Return whether :func:`parse_lenient` finds a JSON object, regardless of its fields."""
    return _bind_once(
        _parse_with_corrupt_record(text, {"sensor": "string"}),
        lambda parsed: parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
    )


def _parse_strict(text: Column, object_type: str) -> Column:
    """Parse exactly one standard JSON object, tagging its strings; return null for other input.

    Spark's parser stops after the first value. To detect trailing text, the object is wrapped in an
    array and followed by a sentinel. The sentinel is a hash of the input, so it cannot be spoofed.
    """
    sentinel = F.xxhash64(text).cast("string")
    tagged_json = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1')
    wrapped_json = F.concat(
        F.lit("["), tagged_json, F.lit(',{"seal":'), sentinel, F.lit("}]")
    )
    return _bind_once(
        F.from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS),
        lambda items: F.when(F.get(items, 1)["seal"] == sentinel, F.get(items, 0)),
    )


def replace_non_finite_literals(text: Column) -> Column:
    """Replace unquoted NaN, Infinity and -Infinity with ``1e999``, which overflows a double."""
    replaced = F.regexp_replace(text, _UP_TO_NON_FINITE, "$1 1e999")
    return F.when(text.contains("NaN") | text.contains("Infinity"), replaced).otherwise(
        text
    )


def parse_strict_tokens(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a strict JSON object into a struct of tokens; null if invalid.

    A token encodes a value and its JSON type; read it with :func:`token_type` and
    :func:`token_string`. Non-string tokens hold their JSON text. Missing keys and JSON nulls both
    yield null; use ``json_object_keys`` to distinguish them.
    """
    tagged_ddl = to_ddl(
        dict.fromkeys([*(_STRING_TAG + name for name in field_names), "seal"], "string")
    )
    output_ddl = to_ddl(dict.fromkeys([*field_names, "_seal"], "string"))
    return _parse_strict(text, f"struct<{tagged_ddl}>").cast(f"struct<{output_ddl}>")


def parse_strict_entries(text: Column) -> Column:
    """Parse a strict JSON object into key/value tokens, keeping duplicate keys; null if invalid."""
    return F.map_entries(_parse_strict(text, "map<string,string>"))


def keep_last_per_key(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(keys), entry["key"]) == F.size(entries) - index
        )

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(entries)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def token_string(token: Column) -> Column:
    """Return the value of a string token, or null for other token types."""
    return F.when(token.startswith(_STRING_TAG), F.substr(token, F.lit(2)))


def token_type(token: Column) -> Column:
    """Return the JSON type of a token: string, number, boolean, null, object or array."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_TAG), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def encode_payload() -> Column:
    """Serialise the ``PAYLOAD_SCHEMA`` columns as compact JSON, including null fields."""
    return F.to_json(F.struct(*PAYLOAD_SCHEMA), {"ignoreNullFields": "false"})
