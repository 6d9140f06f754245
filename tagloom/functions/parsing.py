"""Strict text-to-number parsing.

Spark runs with ANSI casts on, so a plain ``cast`` of dirty text fails the
job.  These helpers return NULL for text that is not of the expected form and
never raise.  Patterns end in ``\\z``: a ``$`` would let a final line feed through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_blanks(col: Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^[\r \t]+|[\r \t]+$", "")


def strict_int(col: Column, signed: bool = False) -> Column:
    """Text made only of ASCII digits (optionally signed) that fits an int, else NULL."""
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(col.rlike(pattern), col.try_cast("int"))


def strict_double(col: Column) -> Column:
    """Text that reads as a decimal number (optional exponent), else NULL."""
    return F.when(col.rlike(NUMBER), col.try_cast("double"))


def money_or_null(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """A plain decimal amount, rounded half up to ``scale`` places.

    Surrounding spaces are ignored.  Text that is not a plain decimal number
    (``N/A``, ``12,999.00``) or does not fit ``decimal(precision, scale)`` is NULL.
    """
    text = F.trim(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))
