"""Sampling-date parsing.

Publishers write sampling days as text. Three readings are used:

* ``iso_day``: the source jobs accept only an exact ``year-month-day`` of
  digits (month and day may drop their zero padding) naming a real day.
* ``lenient_day`` / ``is_valid_date``: the harmonisation's date check. The
  text is split on ``-``; it is valid when there are at least three parts
  and the first three, trimmed of white space, are digit strings forming a
  real calendar day in years 1 to 9999. Later parts are ignored, so
  ``2001-02-03-x`` is valid while ``2001-02-03 10:00:00`` is not.
* ``timestamp_day``: sample timestamps in one of a list of explicit formats.

All three build the date from its parts with ``try_make_timestamp_ntz`` so
that impossible days become null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.numbers import strip_space

# Timestamp layouts accepted for GLORICH-style samples, in Spark datetime
# pattern syntax; the first that matches the whole text wins.
GLORICH_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "dd.MM.yyyy HH:mm",
)

_ISO_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_DIGITS = r"^[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _make_day(year: Column, month: Column, day: Column) -> Column:
    """Date of the given parts, or null when they do not name a real day in years 1-9999."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    in_range = year.between(1, 9999)
    return F.when(in_range, F.to_date(ts))


def iso_day(text: Column | str) -> Column:
    """Day named by an exact ``yyyy-M-d`` digit text, else null."""
    t = _as_col(text)
    # One pattern match per text; a matching text splits on its two dashes.
    parts = F.when(t.rlike(_ISO_DAY), F.split(t, "-"))
    y, m, d = (F.get(parts, i).try_cast("int") for i in range(3))
    return _make_day(y, m, d)


def lenient_day(text: Column | str) -> Column:
    """Day named by the first three ``-``-separated parts of the text, else null."""
    t = _as_col(text)
    parts = F.split(t, "-")
    first = [strip_space(F.get(parts, i)) for i in range(3)]
    digits = (F.size(parts) >= 3) & first[0].rlike(_DIGITS) & first[1].rlike(_DIGITS) & first[2].rlike(_DIGITS)
    y, m, d = (F.when(digits, p).try_cast("int") for p in first)
    return F.when(digits, _make_day(y, m, d))


def is_valid_date(text: Column | str) -> Column:
    """True when ``lenient_day`` finds a real day; false for anything else, null included."""
    return F.coalesce(lenient_day(text).isNotNull(), F.lit(False))


def timestamp_day(text: Column | str, formats: Sequence[str] = GLORICH_TIMESTAMP_FORMATS) -> Column:
    """Calendar day of a timestamp text that matches one of ``formats`` exactly, else null."""
    t = _as_col(text)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats]
    return F.to_date(F.coalesce(*parsed))


def month_of_year(date: Column | str) -> Column:
    """Month number 1-12; years are deliberately not part of it."""
    return F.month(_as_col(date))


def calendar_year(date: Column | str) -> Column:
    return F.year(_as_col(date))
