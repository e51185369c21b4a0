"""Wide-to-long reshaping of sample tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import parse_decimal_comma


def remark_pairs(columns: Sequence[str], suffix: str = "_vrc") -> list[tuple[str, str]]:
    """(value column, remark column) pairs: every ``X + suffix`` column whose ``X`` exists.

    Value columns without a remark partner are not paired and so left out.
    """
    present = set(columns)
    pairs = []
    for name in columns:
        if name.endswith(suffix) and len(name) > len(suffix):
            value = name[: -len(suffix)]
            if value in present:
                pairs.append((value, name))
    return pairs


def unpivot_with_remarks(df: DataFrame, ids: Sequence[str], suffix: str = "_vrc") -> DataFrame:
    """One row per input row and (value, remark) column pair, nulls kept.

    Output: ``ids``, ``obs_param`` (the value column's name), ``obs_text`` (its
    text as stored), ``obs_value`` (the text read as a decimal-comma number)
    and ``remark``. A single generator expression, so it stays a narrow,
    pipelined step with no join and no row ids.
    """
    pairs = remark_pairs(df.columns, suffix)
    if not pairs:
        raise ValueError(f"no column ends with {suffix!r} next to a value column")
    entries = F.array(*[
        F.struct(F.lit(value).alias("obs_param"),
                 F.col(value).cast("string").alias("obs_text"),
                 F.col(remark).cast("string").alias("remark"))
        for value, remark in pairs
    ])
    long = df.select(*ids, F.inline(entries))
    return long.select(*ids, "obs_param", "obs_text",
                       parse_decimal_comma("obs_text").alias("obs_value"), "remark")


def unpivot_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                   name: str = "obs_param", value: str = "obs_value") -> DataFrame:
    """Plain unpivot of value columns into (name, value) rows, nulls kept."""
    return df.unpivot(list(ids), list(columns), name, value)
