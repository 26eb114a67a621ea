"""Typed fields of JSON text, with JSON's own types respected.

``from_json`` turns a JSON number into text when the field is declared as a string, and cannot tell
``"85"`` from ``85``. Parsing to a variant keeps the JSON type of every value, so a field is taken
only when it has the declared JSON type and is null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names (as reported by schema_of_variant) accepted for each declared field type.
_ACCEPTED = {
    "string": ("STRING",),
    "bigint": ("BIGINT",),
    "int": ("BIGINT",),
}


# Stands behind a text to show that the text before it was parsed to its end.
_END = "end of text"


def _path(field: str) -> str:
    escaped = field.replace("'", "\\'")
    return f"$['{escaped}']"


def accept_repeated_fields(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` parse objects that repeat a field name: the last value counts. Without the
    setting, Spark refuses such objects, though they are complete."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parsed_json(text: Column | str) -> Column:
    """The text parsed to a variant, or null when it is not one complete JSON value.

    The parser stops after the first value and ignores what follows. The text therefore is parsed as
    the first element of an array whose second element must be found behind it.
    """
    text = F.col(text) if isinstance(text, str) else text
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(elements, "$[1]", "string") == _END, F.try_variant_get(elements, "$[0]", "variant"))


def json_is_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object (false for arrays, scalars and invalid text)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def json_field(variant: Column, field: str, type_name: str) -> Column:
    """Field ``field`` of a parsed JSON object as ``type_name`` (``string``, ``bigint`` or ``int``).

    Null when the field is missing, JSON null, of another JSON type (a quoted number, a fraction, a
    boolean, an object) or out of range for the declared type.
    """
    if type_name not in _ACCEPTED:
        raise ValueError(f"unsupported JSON field type {type_name!r}")
    path = _path(field)
    json_type = F.schema_of_variant(F.variant_get(variant, path, "variant"))
    value = F.try_variant_get(variant, path, type_name)
    return F.when(json_type.isin(*_ACCEPTED[type_name]), value)


def schema_fields(schema: str | dict[str, str]) -> dict[str, str]:
    """Field names and types of a declared schema, given as a DDL string (``"name STRING, age INT"``)
    or as a mapping."""
    if isinstance(schema, dict):
        return {k: v.lower() for k, v in schema.items()}
    fields = {}
    for part in schema.split(","):
        name, type_name = part.strip().rsplit(None, 1)
        fields[name.strip("`")] = type_name.lower()
    return fields


def json_columns(text: Column | str, schema: str | dict[str, str]) -> list[Column]:
    """One typed column per field of a declared schema, read from a column of JSON strings.

    Each field follows ``json_field``'s rules; all are null when the text is not a JSON object.
    """
    doc = parsed_json(text)
    return [F.when(json_is_object(doc), json_field(doc, name, type_name)).alias(name)
            for name, type_name in schema_fields(schema).items()]


def parse_json_column(text: Column | str, schema: str | dict[str, str]) -> Column:
    """A struct of the declared schema's fields from a column of JSON strings; null when the text is
    not a JSON object."""
    doc = parsed_json(text)
    fields = schema_fields(schema)
    return F.when(json_is_object(doc),
                  F.struct(*[json_field(doc, name, type_name).alias(name) for name, type_name in fields.items()]))
