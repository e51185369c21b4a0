"""Mixes document sources to target weights by repeating and sampling documents.

The target of a source is its weight's share of all words, but at most ``max_repeats`` times its own words. What is
above that is dealt out again to the other sources by weight, until no source is above. A source whose target is 2.3
times its size is taken whole twice. The remaining 0.3 is a seeded sample: documents are ordered by a hash of their
id and taken whole until the target is reached; only the one document in which it falls is taken in part.

A null source is a source of its own. Null and empty texts have no words; nothing of them is taken. Rows that share an
id are taken alike. The same input and seed give the same mix, however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.shared import saved, words_of

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 7
#: Places by hash into which the documents of a source are put. A source's sample ends within one of them.
PLACES = 4096


def water_fill(sizes: Sequence[float], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """The target of each source: its weight's share of all sizes, none above ``max_repeats`` times its size."""
    targets, rest, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        over = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        for i in over or open_:
            targets[i] = float(max_repeats * sizes[i]) if over else unit * weights[i]
        rest -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over] if over else []
    return targets


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, ``target`` of its source, ``copies`` taken whole and ``taken`` words in all.

    ``weights`` belong to the sources in the order of their names, null last, and repeat when there are more sources.
    """
    sized = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words_of(F.col(text_col))).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(PLACES)).cast("int").alias("place")))
    by_place = saved(sized.groupBy("source", "place").agg(F.sum("size").alias("size")))
    totals = sorted(by_place.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    targets = water_fill([r[1] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], max_repeats)
    rows = []
    for (source, size), target in zip(totals, targets):
        copies = int(target / size) if size else 0
        rows.append((source, size, target, copies, max(0.0, target - copies * size)))
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, whole int, rest double")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size")
    places = (
        by_place.withColumn("before", before).withColumnRenamed("source", "of")
        .join(plan, F.col("of").eqNullSafe(F.col("source")))
        .where("before <= rest and rest < before + size")
        .select("of", F.col("place").alias("end"), (F.col("rest") - F.col("before")).alias("left"))
    )
    # Only the documents of a source's last place are put in order, a small part of the source.
    rank = F.struct(F.xxhash64(F.lit(seed), F.col("id")).alias("hash"), F.col("id"))
    before = F.sum("size").over(Window.partitionBy("of").orderBy("rank")) - F.col("size")
    ends = (
        sized.join(F.broadcast(places) if len(rows) <= 100_000 else places, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("end")))
        .select("of", "end", "left", "size", rank.alias("rank")).withColumn("before", before)
        .where("before <= left and left < before + size")
        .select("of", "end", F.col("rank").alias("last"), (F.col("left") - F.col("before")).alias("part"))
    )
    plan = plan.join(ends, F.col("of").eqNullSafe(F.col("source")), "left").drop("of").withColumnRenamed("source", "of")
    earlier = (F.col("place") < F.col("end")) | ((F.col("place") == F.col("end")) & (rank < F.col("last")))
    whole = F.col("whole") + F.coalesce(earlier, F.lit(False)).cast("int")
    part = F.when((F.col("place") == F.col("end")) & (rank == F.col("last")), F.round("part")).otherwise(0)
    return (
        sized.join(F.broadcast(plan) if len(rows) <= 100_000 else plan, F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", whole.alias("copies"),
                (whole * F.col("size") + part).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, a part of it as a text cut after so many words."""
    plan = mix(docs, weights, max_repeats, seed, id_col, text_col, source_col)
    plan = (
        plan.where("taken > 0").groupBy(F.col(id_col).alias("id"))
        .agg(F.max("copies").alias("copies"), F.max(F.col("taken") - F.col("copies") * F.col("size")).alias("words"))
    )
    text = F.col(f"row.{text_col}")
    pieces = F.split(text, r"(?<=\s)(?=\S)")
    start = F.array_join(F.slice(pieces, F.lit(1), (F.col("words") + text.rlike(r"^\s").cast("int")).cast("int")), "")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies") + (F.col("words") > 0).cast("int")))
    return (
        docs.select(F.struct("*").alias("row")).withColumn("id", F.col(f"row.{id_col}"))
        .join(plan, "id").select("row", "copies", "words", copy.alias("copy"))
        .select(F.col("row").withField(text_col, F.when(F.col("copy") > F.col("copies"), start).otherwise(text)).alias("row"))
        .select("row.*")
    )
