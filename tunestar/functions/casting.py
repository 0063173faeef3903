"""Strict text-to-number conversions for loosely typed inputs.

Exports and logs write numbers as text, with blanks for missing values and
occasional junk such as ``n/a`` or ``NaN``.  These helpers accept only plain
decimal notation and give null for anything else, so callers can both type
the good rows and tell which field made a row invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes null; everything else is kept as is."""
    c = _col(c)
    return F.when(c != "", c)


def parse_int(c: str | Column, digits_only: bool = False, kind: str = "int") -> Column:
    """Text written as a decimal integer to ``kind``; null when not one or out of range."""
    c = _col(c)
    pattern = DIGITS_TEXT if digits_only else INTEGER_TEXT
    return F.when(c.rlike(pattern), c.try_cast(kind))


def parse_decimal(c: str | Column, kind: str = "double") -> Column:
    """Text written as a finite decimal number to ``kind``; null otherwise."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(kind))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_finite_float(c: str | Column) -> Column:
    """Text in decimal notation to a 32-bit float, null when blank, junk, NaN or infinite."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("float"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast("float")), value)


def user_id_int(c: str | Column) -> Column:
    """A text user id to int; blank (a logged-out visitor) or junk gives null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def one_json_value(c: str | Column) -> Column:
    """True for text that is exactly one JSON value.

    JSON readers stop after the first value and ignore what follows.  Text
    that also parses as the only item of an array and as a field's value holds
    nothing else.  Objects that repeat a key are ambiguous and do not count.
    """
    c = _col(c)
    item = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    return item.isNotNull() & field.isNotNull()


def registration_text(c: str | Column) -> Column:
    """A sign-up time in epoch milliseconds (a double) written as text with '.0'.

    Whole numbers print as digits followed by ``.0`` (``1761792380139.0``), the
    way the log writes them; Spark's own double-to-text cast would use
    scientific notation for such large values.
    """
    c = _col(c)
    whole = c.cast("decimal(38,0)").cast("string")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c.cast("string"))
        .when(c == F.floor(c), F.concat(whole, F.lit(".0")))
        .otherwise(F.regexp_replace(c.cast("decimal(38,6)").cast("string"), "0+$", ""))
    )
