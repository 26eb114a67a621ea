"""Column expressions. Every function returns a ``Column`` that stays inside whole-stage codegen."""

from tallyflow.functions.text import (
    composite_key,
    decode_body,
    default_if_null,
    field_at,
    format_label,
    split_tokens,
    strict_int,
    to_int,
)
from tallyflow.functions.time import bucket_start, utc_date, utc_hour
from tallyflow.functions.json import (
    json_columns,
    json_field,
    json_is_object,
    parse_json_column,
    parsed_json,
    schema_fields,
)
from tallyflow.functions.hive import hive_fields, hive_int, hive_text

__all__ = [
    "bucket_start",
    "composite_key",
    "decode_body",
    "default_if_null",
    "field_at",
    "format_label",
    "hive_fields",
    "hive_int",
    "hive_text",
    "json_columns",
    "json_field",
    "json_is_object",
    "parse_json_column",
    "parsed_json",
    "schema_fields",
    "split_tokens",
    "strict_int",
    "to_int",
    "utc_date",
    "utc_hour",
]
