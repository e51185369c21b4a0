"""Joins against dimension and rule tables.

Dimension tables (stations, parameters, rules, limits) are usually small, so
they are broadcast to every task and the large observation tables are never
shuffled for a lookup. A broadcast is only issued after a bounded count has
proven the table small; past that bound the join stays a shuffle join, which
adaptive execution may still turn into a broadcast at run time and whose skewed
partitions it splits.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_dir

# Largest dimension broadcast to every task, in rows. Dimension rows here are
# a few short strings and doubles (well under 200 bytes), so this keeps a
# broadcast below a few hundred megabytes.
DIMENSION_MAX_ROWS = 1_000_000


# Row counts of bound tables already checked, per DataFrame object: a job that
# looks up several dimensions derived from one raw table counts it once.
_BOUND_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()
# Tables whose counts are gathered together: the first size check against any
# of them counts the whole set in one Spark job.
_BOUND_SETS: "weakref.WeakKeyDictionary[DataFrame, list[weakref.ref]]" = weakref.WeakKeyDictionary()


def table_rows(frames: Sequence[DataFrame]) -> list[int]:
    """Row counts of several tables from one Spark job.

    Each table contributes only a constant column, so parquet scans read row
    counts without decoding values; every task sends one partial count per
    table to a single small shuffle.
    """
    tagged = [df.select(F.lit(i).alias("_table")) for i, df in enumerate(frames)]
    union = tagged[0]
    for other in tagged[1:]:
        union = union.unionAll(other)
    counts = {r["_table"]: r["count"] for r in union.groupBy("_table").count().collect()}
    return [counts.get(i, 0) for i in range(len(frames))]


def count_together(frames: Sequence[DataFrame]) -> None:
    """Let the first size check bound by any of ``frames`` count all of them in the same job."""
    group = [weakref.ref(df) for df in frames]
    for df in frames:
        _BOUND_SETS[df] = group


def _bound_rows(bound: DataFrame) -> int:
    if bound not in _BOUND_ROWS:
        group = [ref() for ref in _BOUND_SETS.get(bound, [])]
        group = [df for df in group if df is not None and df not in _BOUND_ROWS]
        if bound not in group:
            group.append(bound)
        for df, rows in zip(group, table_rows(group)):
            _BOUND_ROWS[df] = rows
    return _BOUND_ROWS[bound]


def checked_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``bound`` is an optional table with at least as many rows as ``df``, such
    as the raw table a dimension was filtered and de-duplicated from; counting
    a raw parquet table reads only row counts, which is cheaper than
    evaluating ``df``, and is done once per table object. Without a bound,
    ``df`` itself is counted, reading at most ``max_rows + 1`` rows per task.
    """
    if bound is None:
        rows = df.limit(max_rows + 1).count()
    else:
        rows = _bound_rows(bound)
    return F.broadcast(df) if rows <= max_rows else df


def small_table(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Materialise a per-group result once, then broadcast it when small.

    Per-group summaries (quantiles, whiskers, bin layouts) are joined back to
    the rows several times; checkpointing them to the cluster's checkpoint
    folder computes them once, cuts their lineage, and makes the size check
    a read of a few small files.
    """
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return checked_broadcast(saved, max_rows)


def lookup(facts: DataFrame, dimension: DataFrame, on, how: str = "inner",
           max_rows: int = DIMENSION_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Join facts to a dimension table, broadcasting it when its size allows.

    ``on`` is a column name, a list of names, or a join condition; ``bound``
    is as in ``checked_broadcast``.
    """
    return facts.join(checked_broadcast(dimension, max_rows, bound), on=on, how=how)


def lookup_renamed(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner", max_rows: int = DIMENSION_MAX_ROWS,
                   bound: DataFrame | None = None) -> DataFrame:
    """Join where the key has different names on the two sides; the dimension's key is dropped."""
    cond: Column = facts[fact_key] == dimension[dim_key]
    return facts.join(checked_broadcast(dimension, max_rows, bound), cond, how).drop(dimension[dim_key])
