"""Splitting of comma-separated lines and strict integer parsing.

Socket and topic lines follow the JVM's ``String.split(",")`` convention:
trailing empty fields are dropped, a line made only of commas has no fields,
and an empty line has exactly one empty field. Spark's ``split`` keeps
trailing empty fields, so they are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer exactly as written: optional sign, ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The same, allowing white space around it.
PADDED_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"


def split_fields(line: Column | str) -> Column:
    """Split ``line`` on commas, dropping trailing empty fields.

    ``'a,,b,,'`` gives ``[a, '', b]``, ``','`` gives ``[]`` and ``''`` gives ``['']``.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.rlike(r"\A,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    )


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Parse a decimal integer written with no spaces; null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def lenient_int32(text: Column) -> Column:
    """Parse a decimal integer after trimming white space; null unless it fits in 32 bits."""
    digits = F.regexp_extract(text, PADDED_INTEGER_PATTERN, 1)
    return F.when(text.rlike(PADDED_INTEGER_PATTERN), digits.try_cast("int"))
