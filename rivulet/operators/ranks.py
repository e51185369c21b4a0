"""Exact order statistics without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY value)`` sends each
key to a single task; with a few parameters and one of them holding a third
of all readings, that task would hold a third of the data. Instead equal
values are counted first, with partial counts in every task, so a value that
most readings share becomes one row. The distinct values are then
range-partitioned on (key, value), and a small table of per-partition counts
turns running counts into exact ranks within each key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.lookups import small_table
from rivulet.session import checkpoint_dir

# Most rows that one counted value is expanded to at a time.
_CHUNK = 10_000


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def sorted_values(df: DataFrame, keys: Sequence[str], value: str, marked: str | None = None) -> DataFrame:
    """Distinct ``keys`` and ``value`` (nulls dropped) in global order, with ``copies`` and a partition id.

    The sorted rows are checkpointed to the cluster's checkpoint folder before
    their partition ids are used, so a lost executor cannot recompute them in
    other partitions. ``marked`` names a boolean column of which the true ones
    are counted as well.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("exact ranks need at least one key column")
    checkpoint_dir(df.sparkSession)
    base = df.select(*keys, F.col(value).alias("value"), *([marked] if marked else [])).filter(F.col("value").isNotNull())
    counts = [F.count(F.lit(1)).alias("copies"), *([F.count_if(marked).alias(marked)] if marked else [])]
    counted = base.groupBy(*keys, "value").agg(*counts)
    return counted.orderBy(*keys, "value").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def rank_spans(ordered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (partition, key): values of the key before this partition, and the key's n.

    At most one row per partition and key, so small enough to broadcast.
    """
    keys = list(keys)
    spans = ordered.groupBy("_part", *keys).agg(F.sum("copies").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    return small_table(spans)


def attach_ranks(ordered: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct value with the ranks of its first and last copy, its key's ``n`` and its other columns."""
    rest = [c for c in ordered.columns if c not in {*keys, "value", "copies"}]
    piece = Window.partitionBy("_part", *keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ordered.withColumn("_running", F.sum("copies").over(piece))
    cond = (running["_part"] == spans["_s_part"]) & _match(running, spans, keys, "_s_")
    last = F.col("_offset") + F.col("_running")
    return running.join(spans, cond).select(
        *keys, "value", (last - F.col("copies") + 1).alias("first_rank"), last.alias("last_rank"), "n", *rest)


def ranked(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows of ``keys`` and ``value`` (nulls dropped) with ``rank`` 1..n ascending and ``n`` per key.

    Equal values take consecutive ranks. A value with many copies is cut into
    chunks that spread over the tasks before its rows are made.
    """
    ordered = sorted_values(df, keys, value)
    ranks = attach_ranks(ordered, rank_spans(ordered, keys), keys)
    chunks = ranks.withColumn("_start", F.explode(F.sequence("first_rank", "last_rank", F.lit(_CHUNK).cast("long"))))
    # A given number of partitions keeps adaptive execution from merging chunks, which are small only before they expand.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = F.least(F.col("_start") + (_CHUNK - 1), F.col("last_rank"))
    return chunks.repartition(tasks, *keys, "_start").select(
        *keys, "value", F.explode(F.sequence("_start", end)).alias("rank"), "n")


def quantiles_of_sorted(ordered: DataFrame, keys: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """``n`` and linearly interpolated quantiles per key, at 0-based position ``p * (n - 1)``.

    Only the two neighbouring order statistics of each probability are picked
    out of the ranked values, through a join with a table of at most
    ``2 * len(probs)`` target ranks per key.
    """
    keys = list(keys)
    spans = rank_spans(ordered, keys)
    counts = spans.select(*[F.col(f"_s_{k}").alias(k) for k in keys], "n").distinct()
    targets = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(pos)
        targets.append(F.struct(F.lit(name).alias("q"), (lo + 1).cast("long").alias("lo_rank"),
                                F.least(lo + 2, F.col("n")).cast("long").alias("hi_rank"),
                                (pos - lo).alias("frac")))
    wanted = counts.select(*keys, F.inline(F.array(*targets)))
    picks = wanted.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "q", "frac", F.inline(F.array(
        F.struct(F.lit("lo").alias("role"), F.col("lo_rank").alias("_t_rank")),
        F.struct(F.lit("hi").alias("role"), F.col("hi_rank").alias("_t_rank")))))
    picks = small_table(picks)
    ranks = attach_ranks(ordered, spans, keys)
    cond = picks["_t_rank"].between(ranks["first_rank"], ranks["last_rank"]) & _match(ranks, picks, keys, "_t_")
    hits = ranks.join(picks, cond).select(*keys, "q", "frac", "role", "value")
    per_q = hits.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("role") == "lo", F.col("value"))).alias("lo_v"),
        F.max(F.when(F.col("role") == "hi", F.col("value"))).alias("hi_v"),
        F.first("frac").alias("frac"))
    per_q = per_q.withColumn("qv", F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * F.col("frac"))
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == name, F.col("qv"))).alias(name)
                                      for name in probs])
    wide = wide.select(*[F.col(k).alias(f"_w_{k}") for k in keys], *probs)
    out = counts.join(wide, _match(counts, wide, keys, "_w_"), "left")
    return out.select(*keys, "n", *probs)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """``n`` and the named exact quantiles of ``value`` per key (nulls ignored)."""
    return quantiles_of_sorted(sorted_values(df, keys, value), keys, probs)
