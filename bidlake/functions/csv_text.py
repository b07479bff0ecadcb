"""Field-level parsing of individual RFC 4180 CSV records.

``from_csv`` requires one schema for all rows and does not report the field count, so it cannot
validate records against headers that vary from file to file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first malformed field."""
    matched_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), matched_fields).otherwise(split(record, ",", -1))


def is_complete_record(record: Column, raw_fields: Column) -> Column:
    """Check whether the fields cover the entire record. An unclosed quote fails this check."""
    return concat_ws(",", raw_fields) == record


def parse_field(raw_field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty."""
    return when(raw_field != '""', unquote_field(raw_field))


def unquote_field(raw_field: Column) -> Column:
    """Unquote a raw field. An empty field becomes an empty string if quoted and null otherwise."""
    unescaped = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return when(raw_field.startswith('"'), unescaped).when(raw_field != "", raw_field)
