"""Strict JSON message parsing. Invalid input yields null instead of raising an error."""

import secrets
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    expr,
    from_json,
    inline,
    inline_outer,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    to_json,
    try_validate_utf8,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickmood.functions.numbers import format_fixed_point, is_finite

_END_OF_YEAR_9999 = 253_402_300_800

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NO_KEYS = StructType()
# Key of the envelope that wraps each payload. It is random so that a producer cannot close the envelope or inject another.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
# Matches a string literal, a bracket or comma, or a run of other characters.
_JSON_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++"""
# Matches Unicode-escaped letters, which could make a plain text search miss a key.
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"
_DECIMAL_PATTERN = r"^\s*+[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d{1,4})?\s*+\z"


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a JSON field: read it as ``declared``, apply ``converted`` once, then validate with ``checked``.

    StringType yields the text of any value. VariantType also preserves the JSON type and full decimal precision.
    """

    declared: DataType
    converted: Callable[[Column], Column]
    checked: Callable[[Column], Column] | None = None


def _parse_double(text: Column) -> Column:
    # The cast alone would also accept Java float literals, such as "1f" and "0x1p3".
    return when(~text.rlike("[dDfFxX]"), text.try_cast("double"))


def _make_epoch_converter(units_per_second: int) -> Callable[[Column], Column]:
    def from_epoch(epoch_time: Column) -> Column:
        in_years_1970_to_9999 = (epoch_time >= 0) & (
            epoch_time < _END_OF_YEAR_9999 * units_per_second
        )
        return when(
            in_years_1970_to_9999,
            timestamp_micros((epoch_time * (10**6 // units_per_second)).cast("long")),
        )

    return from_epoch


# Values that must have a specific JSON type.
STRING = FieldType(
    VariantType(),
    lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
)
BARE_LONG = FieldType(LongType(), lambda number: number)

# Values that may be quoted or unquoted. Epoch seconds are never cast to double, which would lose microsecond precision.
LONG = FieldType(StringType(), lambda text: text.try_cast("long"))
INT = FieldType(StringType(), lambda text: text.try_cast("int"))
BOOLEAN = FieldType(
    StringType(), lambda text: when(text.isin("true", "false"), text == "true")
)
FINITE_NUMBER = FieldType(
    StringType(), _parse_double, lambda number: when(is_finite(number), number)
)
EPOCH_MILLIS = FieldType(StringType(), LONG.converted, _make_epoch_converter(1000))
EPOCH_SECONDS = FieldType(
    VariantType(),
    lambda value: regexp_extract(value.cast("string"), _DECIMAL_PATTERN, 0).try_cast(
        "decimal(30,18)"
    ),
    _make_epoch_converter(1),
)

# Values read as text. SCALAR accepts strings, numbers and booleans; ANY accepts every JSON type.
SCALAR = FieldType(
    VariantType(),
    lambda value: when(~schema_of_variant(value).contains("<"), value.cast("string")),
)
ANY = FieldType(StringType(), lambda text: text)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, using a generator so the optimizer cannot inline them into downstream filters."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def parse_object(
    df: DataFrame, payload_col: str, fields: Mapping[str, tuple[str, FieldType]]
) -> DataFrame:
    """Parse the UTF-8 JSON in ``payload_col`` once, adding ``well_formed`` and one column per entry in ``fields``.

    ``fields`` maps each output column name to its top-level JSON key and field type. Key matching is case-sensitive
    regardless of the session configuration.
    """
    payload_schema = StructType(
        [StructField(key, field_type.declared) for key, field_type in fields.values()]
    )
    # The parser stops after the first value, so wrap the payload in an envelope to make trailing content an error.
    text = try_validate_utf8(F.col(payload_col).cast("string"))
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    is_single_object = expr(
        f"size(_items) <=> 2 AND get(_items, 0) IS NOT NULL AND get(_items, 1).{_SENTINEL_KEY} <=> true"
    )
    # Type mismatches also set _error. Reparse with an empty schema to distinguish them from syntax errors.
    has_syntax_error = (
        isnotnull("_error")
        & _parse_envelope(F.col("_error"), _NO_KEYS)["_error"].isNotNull()
    )
    parsed_df = (
        df.select(
            "*",
            inline_outer(array(_parse_envelope(envelope, payload_schema))).alias(
                "_items", "_error"
            ),
        )
        .withColumn("well_formed", is_single_object & ~has_syntax_error)
        .select(
            "*",
            inline_outer(expr("if(well_formed, slice(_items, 1, 1), NULL)")).alias(
                *fields, _SENTINEL_KEY
            ),
        )
        .drop("_items", "_error", _SENTINEL_KEY)
    )
    field_cols = {
        name: (F.col(name), field_type) for name, (_, field_type) in fields.items()
    }
    converted_df = with_columns_evaluated_once(
        parsed_df,
        {
            name: field_type.converted(col)
            for name, (col, field_type) in field_cols.items()
        },
    )
    return converted_df.withColumns(
        {
            name: field_type.checked(col)
            for name, (col, field_type) in field_cols.items()
            if field_type.checked
        }
    )


def _parse_envelope(text: Column, payload_schema: StructType) -> Column:
    """Parse the envelope's items, capturing the raw text in ``_error`` on any parse failure."""
    item_schema = StructType(
        [*payload_schema, StructField(_SENTINEL_KEY, BooleanType())]
    )
    schema = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(item_schema)),
            StructField("_error", StringType()),
        ]
    )
    return from_json(
        text, schema, {**_STRICT_SYNTAX, "columnNameOfCorruptRecord": "_error"}
    )


def as_json_text(text: Column, document: Column, key: str) -> Column:
    """Convert the ``text`` that ``ANY`` read from ``key`` back to JSON by re-quoting string values.

    Reading every value as a variant would also keep the quotes, but would reformat nested numbers (79.0 becomes 79).
    """
    value = from_json(document, StructType([StructField(key, VariantType())]))[key]
    may_be_string = text.isNotNull() & (
        document.rlike(f'"{key}"\\s*:\\s*"') | document.rlike(_ESCAPED_LETTER_PATTERN)
    )
    return when(
        may_be_string & (schema_of_variant(value) == "STRING"), to_json(value)
    ).otherwise(text)


def epoch_seconds_text(timestamp: Column | str) -> Column:
    """Format a timestamp as a JSON number of epoch seconds with six decimal places."""
    return format_fixed_point(unix_micros(timestamp), 6)


def append_member(document: Column, key: str, json_text: Column) -> Column:
    """Append ``key`` to a non-empty JSON object that does not already contain it."""
    body = left(
        document, length(document) - length(substring_index(document, "}", -1)) - 1
    )
    return concat(body, lit(f',"{key}":'), json_text, lit("}"))


def set_number(
    document: Column, key: str, number_text: Column, has_value: Column
) -> Column:
    """Set the top-level ``key`` to a number in a well-formed JSON object that has at least one other key.

    ``has_value`` indicates whether the key is already set. The text is edited directly, so the other members are
    preserved byte for byte.
    """
    quoted_key = f'"{key}"'
    member_pattern = quoted_key + r'\s*:\s*(?:"[^"\\]*+"|[-+.\w]++)'
    key_count = when(
        ~document.rlike(_ESCAPED_LETTER_PATTERN),
        regexp_count(document, lit(quoted_key)),
    )
    replaced = regexp_replace(
        document, lit(member_pattern), concat(lit(f"{quoted_key}:"), number_text)
    )
    return (
        when(has_value & (key_count == 1) & document.rlike(member_pattern), replaced)
        .when(key_count == 0, append_member(document, key, number_text))
        .otherwise(
            concat(
                lit("{"),
                _members_without_key(document, key),
                lit(f",{quoted_key}:"),
                number_text,
                lit("}"),
            )
        )
    )


def _members_without_key(document: Column, key: str) -> Column:
    """Return the text of an object's top-level members, excluding ``key`` and its Unicode-escaped forms."""

    def make_state(depth: Column, offset: Column, delimiter_offsets: Column) -> Column:
        return struct(
            depth.alias("depth"),
            offset.alias("length"),
            delimiter_offsets.alias("cuts"),
        )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        offset = state["length"] + octet_length(token)
        is_member_delimiter = (depth + state["depth"] == 1) | (
            (depth == 1) & (token == ",")
        )
        delimiter_offsets = when(
            is_member_delimiter, array_append(state["cuts"], offset)
        ).otherwise(state["cuts"])
        return make_state(depth, offset, delimiter_offsets)

    def split_members(state: Column) -> Column:
        def extract_member(start: Column, end: Column) -> Column:
            return substring(document.cast("binary"), start + 1, end - start - 1).cast(
                "string"
            )

        return zip_with(
            state["cuts"],
            F.slice(state["cuts"], 2, size(state["cuts"])),
            extract_member,
        )

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    all_members = aggregate(
        regexp_extract_all(document, lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
        split_members,
    )
    key_pattern = "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)
    return array_join(
        F.filter(all_members, lambda text: ~text.rlike(rf'^\s*"{key_pattern}"')), ","
    )
