"""Column expressions: date checks, number parsing, unit conversion and statistics.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python UDF.
"""

from rivulet.functions.dates import (
    GLORICH_TIMESTAMP_FORMATS,
    calendar_year,
    iso_day,
    is_valid_date,
    lenient_day,
    month_of_year,
    timestamp_day,
)
from rivulet.functions.numbers import (
    convert_units,
    fill_unit,
    is_missing,
    parse_decimal_comma,
    strip_space,
)
from rivulet.functions.stats import adjusted_skewness, normal_quantile, round_half_even

__all__ = [
    "GLORICH_TIMESTAMP_FORMATS",
    "adjusted_skewness",
    "calendar_year",
    "convert_units",
    "fill_unit",
    "is_missing",
    "is_valid_date",
    "iso_day",
    "lenient_day",
    "month_of_year",
    "normal_quantile",
    "parse_decimal_comma",
    "round_half_even",
    "strip_space",
    "timestamp_day",
]
