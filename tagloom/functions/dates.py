"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_utc_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds (floor division, so negatives work)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def epoch_to_text(seconds: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Epoch seconds formatted in the session time zone (set it to UTC for UTC dates)."""
    return F.from_unixtime(seconds, pattern)


def days_between(start: Column, as_of: str | dt.date) -> Column:
    """Calendar days from ``start`` (a date) to the fixed date ``as_of``."""
    return F.datediff(F.lit(str(as_of)).cast("date"), start)


def today_utc() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def hour_index(time: Column) -> Column:
    """Hours since 1970 of the hour that ``time`` (yyyyMMddHH...) begins with; null unless it is a real one."""
    text = F.substring(time, 1, 10)
    day, hour = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd"), F.substring(text, 9, 2).try_cast("int")
    return F.when(text.rlike(r"^[0-9]{10}\z") & (hour < 24), F.unix_date(day).cast("long") * 24 + hour)


def hour_as_number(index: Column) -> Column:
    """The hour of :func:`hour_index` as a number such as 2026030210."""
    day = F.date_from_unix_date(F.floor(index / 24).cast("int"))
    return ((F.year(day).cast("long") * 100 + F.month(day)) * 100 + F.day(day)) * 100 + F.pmod(index, F.lit(24))
