"""Declared schemas of the tables the jobs produce."""

from pyspark.sql import types as T

# The nine columns every source job emits, in order.
CANONICAL_COLUMNS = ["lat", "lon", "date", "station_id", "param_code", "param_desc", "value", "unit", "origin"]

CANONICAL = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("param_code", T.StringType()),
    T.StructField("param_desc", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("origin", T.StringType()),
])

# Grouping keys of the monthly climatology (plus the month itself).
MONTHLY_KEYS = ["lat", "lon", "station_id", "param_code", "param_desc", "unit", "origin"]

MONTHLY = T.StructType(
    [f for f in CANONICAL.fields if f.name in MONTHLY_KEYS]
    + [
        T.StructField("month", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("cv", T.DoubleType()),
    ]
)

# Conversion rules from each publisher's codes to the common vocabulary.
RULES = T.StructType([
    T.StructField("param_code", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("divisor", T.DoubleType()),
    T.StructField("multiplier", T.DoubleType()),
    T.StructField("new_unit", T.StringType()),
    T.StructField("new_code", T.StringType()),
    T.StructField("new_desc", T.StringType()),
])

# Origin tags written into the canonical tables.
ORIGIN_GEMSTAT = "GEMStat"
ORIGIN_WATERBASE = "Waterbase"
ORIGIN_GLORICH = "GLORICH"
