"""Fields of Hive's default text format: ``\\x01`` between fields and ``\\N`` for null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import strict_int

FIELD_SEPARATOR = "\x01"
NULL_MARKER = "\\N"


def hive_fields(line: Column | str) -> Column:
    """Split a line at every field separator, keeping all fields, empty ones included."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, FIELD_SEPARATOR, -1)


def hive_text(fields: Column, index: int) -> Column:
    """Text field ``index``; null when missing or written as ``\\N``."""
    v = F.get(fields, index)
    return F.when(v != NULL_MARKER, v)


def hive_int(fields: Column, index: int) -> Column:
    """Integer field ``index``; null when missing, ``\\N``, or not a 32-bit decimal integer."""
    return strict_int(hive_text(fields, index))
