"""Row filters, de-duplication, canonical projection and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import is_missing
from rivulet.schemas import CANONICAL

# Gets the rows that reach a filter and returns the same rows, counted on their way.
Watch = Callable[[DataFrame], DataFrame]


def unwatched(rows: DataFrame) -> DataFrame:
    return rows


def dedupe_rows(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Remove rows equal in every column (nulls and NaNs compare equal).

    Columns in ``ignore`` are dropped first, so rows that differ only there
    count once. Must run on raw rows, before any projection.
    """
    ignore = list(ignore)
    return (df.drop(*ignore) if ignore else df).distinct()


def spread_rows(df: DataFrame) -> DataFrame:
    """The same rows in tasks of a bounded size, whatever the size of the stored files' parts.

    For steps that hold a task's rows in memory. Adaptive execution sizes the tasks, and also splits groups of copies.
    """
    return df.withColumn("_share", F.xxhash64(*df.columns)).hint("rebalance", "_share").drop("_share")


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case and spaces matter)."""
    return df.filter(F.col(column) == F.lit(value))


def keep_containing(df: DataFrame, column: str, fragment: str) -> DataFrame:
    """Rows whose text contains the fragment, case-sensitive; null never matches."""
    return df.filter(F.col(column).contains(fragment))


def drop_unlocated(df: DataFrame, lat: str = "lat", lon: str = "lon", how: str = "all") -> DataFrame:
    """``how='all'`` drops rows with both coordinates null; ``'any'`` keeps only fully located rows."""
    if how == "all":
        return df.filter(F.col(lat).isNotNull() | F.col(lon).isNotNull())
    if how == "any":
        return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    raise ValueError(f"how must be 'all' or 'any', not {how!r}")


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    return df.filter(~is_missing(column))


def positive(value: Column | str) -> Column:
    """Strictly above zero; null and NaN never pass."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((v > 0) & ~F.isnan(v), F.lit(False))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    return df.filter(positive(column))


def to_canonical(df: DataFrame, columns: Mapping[str, Column | str], origin: str,
                 extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Project to the nine canonical columns, typed, with a constant origin.

    ``columns`` maps each canonical name but ``origin`` to a source column
    name or expression. ``extra`` names further columns to put after them.
    """
    out = []
    for field in CANONICAL.fields:
        if field.name == "origin":
            out.append(F.lit(origin).alias("origin"))
            continue
        src = columns[field.name]
        expr = F.col(src) if isinstance(src, str) else src
        out.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*out, *[column.alias(name) for name, column in (extra or {}).items()])


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    frames = list(frames)
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name across files, then one whole-row de-duplication."""
    return union_sources(frames).distinct()
