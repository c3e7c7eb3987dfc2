"""Strict text-field parsing as column expressions.

Numbers are accepted only as an optional minus sign followed by ASCII decimal
digits, and only when they fit the target type; anything else is null. Trimming
removes the space character U+0020 only, so a zero-width space stays part of the
field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as an optional minus and decimal digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.trim(c)


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty fields (also trailing ones)."""
    return F.split(text, sep, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split array, trimmed; null when the field is absent."""
    return trim_spaces(F.get(fields, position - 1))


def int_text(c: Column) -> Column:
    """True when the text is an optional minus followed by decimal digits."""
    return c.rlike(INTEGER_PATTERN)


def strict_long(c: Column) -> Column:
    """bigint of a strictly written integer, null otherwise (also on overflow)."""
    return F.when(int_text(c), c.try_cast("bigint"))


def strict_int(c: Column) -> Column:
    """int of a strictly written integer, null otherwise (also on overflow)."""
    return F.when(int_text(c), c.try_cast("int"))


def empty_to_null(c: Column) -> Column:
    """An empty text becomes null."""
    return F.when(c != "", c)
