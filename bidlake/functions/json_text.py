"""Strict JSON parsing and lossless JSON serialisation."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    struct,
    substring,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

# Spark's default format only has millisecond precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Matches the rest of a JSON string after its opening quote.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE_END_PATTERN = r"(?=\s*+[,}\]])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def row_json(*columns: str) -> Column:
    """Serialise the columns as a compact JSON object, omitting null fields."""
    options = {"ignoreNullFields": "true", "timestampNTZFormat": TIMESTAMP_FORMAT}
    return to_json(struct(*columns), options)


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse JSON into ``output_col``, which is null unless the text is exactly one value matching ``schema``.

    ``from_json`` stops after the first value, so it accepts trailing garbage. To detect this, the
    text is wrapped in an envelope object and followed by a random sentinel key. The parsed value
    must be the only entry before the sentinel.
    """
    sentinel = f"m{uuid.uuid4().hex}"
    envelope_schema = StructType(
        [
            StructField(sentinel, MapType(StringType(), schema)),
            StructField("corrupt", StringType()),
        ]
    )
    wrapped_json = concat(
        lit(f'{{"{sentinel}":{{"value":'), text, lit(f',"{sentinel}":null}}}}')
    )
    entries = col(output_col)[sentinel]
    is_single_value = col(output_col)["corrupt"].isNull() & (
        map_keys(entries) == lit(["value", sentinel])
    )
    # The explode blocks predicate pushdown, which would make downstream filters parse the JSON again.
    return df.withColumn(
        output_col, from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(output_col, explode(array(when(is_single_value, entries["value"]))))


def with_json_map(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse JSON into a string map in ``output_col``, which is null unless the text is exactly one object.

    Strings are decoded, and arrays and objects become compact JSON. Spark would reformat numbers (``1.50`` as ``1.5``,
    ``1e3`` as ``1000.0``), so they are parsed as marker-prefixed strings to preserve their original formatting.
    """
    marker = uuid.uuid4().hex
    marked_json = regexp_replace(
        text,
        rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN}){_VALUE_END_PATTERN}',
        f'$1"n{marker}$2"',
    )
    # Also mark strings that could be mistaken for an array or an object.
    marked_json = regexp_replace(marked_json, r'(:\s*+")(?=[{\[\\])', f"$1s{marker}")

    def restore_value(_key: Column, value: Column) -> Column:
        unmarked = regexp_replace(value, rf'"n{marker}([^"]*+)"|[ns]{marker}', "$1")
        needs_unescaping = value.contains("\\uD") & substring(value, 1, 1).isin(
            "{", "["
        )
        return (
            when(needs_unescaping, _unescape_surrogate_pairs(unmarked))
            .when(value.contains(marker), unmarked)
            .otherwise(value)
        )

    parsed_df = with_parsed_json(
        df, output_col, marked_json, MapType(StringType(), StringType())
    )
    return parsed_df.withColumn(output_col, transform_values(output_col, restore_value))


def mark_string_values(text: Column) -> Column:
    """Prefix every JSON string value with ``s``, without affecting whether the JSON is valid.

    When a value is later read as a string, its first character identifies its type; see :func:`json_type`.
    """
    return regexp_replace(
        text,
        rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+)"({_STRING_TAIL_PATTERN})',
        '$1"s$2',
    )


def quote_negative_zeros(text: Column) -> Column:
    """Quote JSON field values that are the integer ``-0``, which Spark would otherwise read as ``0``."""
    negative_zero_pattern = r":\s*+-0\s*+[,}]"
    quoted = regexp_replace(
        text,
        rf'\G((?:[^":]++|"{_STRING_TAIL_PATTERN}|(?!{negative_zero_pattern}):)*+:\s*+)-0',
        '$1"-0"',
    )
    return when(text.rlike(negative_zero_pattern), quoted).otherwise(text)


def json_type(value: Column) -> Column:
    """Return a value's JSON type after :func:`mark_string_values`: string, number, boolean, object, array or null."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes in JSON for characters such as emoji.

    Everything except those pairs is escaped a second time, and the result is then decoded once.
    """
    reescaped = regexp_replace(to_json(array(text)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    return from_json(reescaped, "array<string>")[0]
