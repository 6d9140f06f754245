"""Column expressions shared across jobs; all are Spark built-ins, no Python UDFs."""

from tagloom.functions.dates import days_between, epoch_to_text, epoch_to_utc_date
from tagloom.functions.hashing import unit_random
from tagloom.functions.parsing import (
    money_or_null,
    strict_int,
    strip_blanks,
)

__all__ = [
    "days_between",
    "epoch_to_text",
    "epoch_to_utc_date",
    "money_or_null",
    "strict_int",
    "strip_blanks",
    "unit_random",
]
