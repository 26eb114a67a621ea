"""Text column functions: tokenising, positional fields, strict integers, labels and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An optionally signed run of ASCII decimal digits: the only text accepted as an integer.
# \z is the absolute end: Java's $ would also match before a trailing line break ("19\r").
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: ColumnOrName, drop_empty: bool = False) -> Column:
    """Split text at every single space, with the rules of Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept and trailing empty tokens are dropped; an empty string
    gives one empty token and a string of spaces gives none. Only U+0020 separates tokens: tabs and
    other whitespace stay inside them. Spark's own ``split`` keeps trailing empties, so the trailing
    spaces are cut first. ``drop_empty`` removes the empty tokens as well. A null line gives null.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # rtrim removes U+0020 only
    tokens = (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def field_at(tokens: ColumnOrName, index: int) -> Column:
    """Token at a zero-based position, or null when the array is shorter."""
    return F.get(_col(tokens), index)


def strict_int(text: ColumnOrName, strip: str | None = None) -> Column:
    """Parse an optionally signed decimal integer in the 32-bit range, else null.

    Unlike a plain cast, surrounding spaces, fractions (``88.5``) and words are rejected rather than
    trimmed or truncated, and the result does not depend on the ANSI setting. ``strip`` lists
    characters removed from both ends first (for example a tab before a score).
    """
    c = _col(text)
    if strip:
        c = F.trim(c, F.lit(strip))
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("int"))


def to_int(text: ColumnOrName, on_malformed: str = "null", strip: str | None = None) -> Column:
    """Strict integer parsing with a policy for bad input: ``"null"`` or ``"fail"``.

    ``"fail"`` raises at run time on the first value that is present but not an integer, the way
    ``Integer.parseInt`` does; a null input stays null.
    """
    parsed = strict_int(text, strip)
    if on_malformed == "null":
        return parsed
    if on_malformed == "fail":
        c = _col(text)
        return F.when(c.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit("not a 32-bit integer: "), c)).cast("int")
                      ).otherwise(parsed)
    raise ValueError(f"on_malformed must be 'null' or 'fail', not {on_malformed!r}")


def format_label(prefix: str, value: ColumnOrName, null_text: str = "null") -> Column:
    """``prefix`` followed by the value as text; a null value is written as ``null_text``."""
    return F.concat(F.lit(prefix), F.coalesce(_col(value).cast("string"), F.lit(null_text)))


def composite_key(*parts: ColumnOrName) -> Column:
    """A key made of several columns. A struct keeps the parts apart, so underscores inside
    values cannot be confused with the separator of a packed ``a_b`` string."""
    return F.struct(*[_col(p) for p in parts])


def decode_body(body: ColumnOrName) -> Column:
    """Decode binary event bodies as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(body).cast("string"))


def default_if_null(value: ColumnOrName, default) -> Column:
    """The value, or ``default`` where it is null (a missing flag as false, a missing count as 0)."""
    return F.coalesce(_col(value), F.lit(default))
