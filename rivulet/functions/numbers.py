"""Number parsing and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number (optional minus, digits, optional fraction after a
# dot or a comma), with white space around it.
_PADDED_DECIMAL = r"^\s*-?[0-9]+([.,][0-9]+)?\s*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(_as_col(c), r"^\s+|\s+$", "")


def parse_decimal_comma(text: Column | str) -> Column:
    """Read a decimal-comma text such as ``' 12,5 '`` as a double.

    The text is trimmed and ``,`` becomes ``.``; only a plain number is read.
    Anything else (``NaN``, ``n.a.``, ``-``, ``1.234,5``, empty) becomes null,
    so junk never fails the job and is visible in the quality counts.
    """
    t = _as_col(text)
    # One pattern match on the raw text; only texts that match are stripped and read.
    number = F.replace(strip_space(t), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(t.rlike(_PADDED_DECIMAL), number)


def is_missing(value: Column | str) -> Column:
    """Null or NaN: both stand for a missing reading."""
    v = _as_col(value)
    return v.isNull() | F.isnan(v)


def convert_units(value: Column | str, divisor: Column | str, multiplier: Column | str) -> Column:
    """``value / divisor * multiplier`` in that order; a zero divisor gives null."""
    return F.try_divide(_as_col(value), _as_col(divisor)) * _as_col(multiplier)


def fill_unit(unit: Column | str) -> Column:
    """A null unit becomes the empty string, so unit-less pH keeps its groups."""
    return F.coalesce(_as_col(unit), F.lit(""))
