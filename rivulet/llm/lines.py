"""Deletes runs of lines that already occurred earlier in a document collection, found by winnowing.

The smallest line hash of every window of ``min_lines`` consecutive lines is a fingerprint. Two equal runs of that length
have the same smallest line, so they share a fingerprint, and neighbouring windows mostly choose the same one. Only
fingerprints are exchanged and joined. Those that occur in one place only are done with. From the others the match is
extended to the lines before and after, as far as the windows reach that chose them; where these agree with an earlier
place, they are deleted. Matches that overlap join up to longer runs. A line of more than ``LONG_WORDS`` words is a passage
by itself and a window of its own.

"Earlier" means a smaller document id, then a smaller text hash where rows share an id, then a smaller place in the text.
Repeated rows count as one document and stay equal. Lines without a word neither count towards a run nor interrupt it, and
go with a run that encloses them. A null text stays null; an emptied document stays as an empty text. No document is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import saved

#: Consecutive lines that must recur before they are deleted.
MIN_LINES = 2
#: A line with more words than this is deleted even if it recurs alone.
LONG_WORDS = 50
_LONG_LINE = rf"^\s*+(?:\S++\s++){{{LONG_WORDS}}}\S"


def _document(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def fingerprints(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, the line hash ``fp`` and, as ``windows``, the hash and extent of the windows that chose it, one row per fingerprint."""
    lines = F.filter(F.transform(F.split(F.col(text_col), "\n"), lambda line, at: F.when(line.rlike(r"\S"), F.struct(
        at.alias("at"), F.xxhash64(line).alias("hash"), ((F.length(line) > 2 * LONG_WORDS) & line.rlike(_LONG_LINE)).alias("long")))), lambda line: line.isNotNull())
    at, part = (lambda i: F.get("lines", i).at), (lambda i: F.slice("hashes", i + 1, min_lines))
    window = lambda i: F.struct((i + F.array_position(part(i), F.array_min(part(i)))).alias("place"), F.array_min(part(i)).alias("fp"),
                                F.xxhash64(part(i)).alias("hash"), at(i).alias("first"), at(i + min_lines - 1).alias("last"))
    starts = F.when(F.size("lines") >= min_lines, F.sequence(F.lit(0), F.size("lines") - min_lines)).otherwise(F.array().cast("array<int>"))
    # At most min_lines windows in a row choose the same place.
    chosen = F.filter(F.transform("chosen", lambda w, i: F.when(
        (i == 0) | (F.get("chosen", i - 1).place != w.place),
        F.struct(w.fp.alias("fp"), F.filter(F.slice("chosen", i + 1, min_lines), lambda x: x.place == w.place).alias("windows")))), lambda f: f.isNotNull())
    # The hash of a long line differs from that of a window, so the two never match.
    alone = F.transform(F.filter("lines", lambda line: line.long), lambda line: F.struct(line.hash.alias("fp"), F.array(F.struct(
        F.lit(0).cast("bigint").alias("place"), line.hash.alias("fp"), F.xxhash64(F.lit(LONG_WORDS), line.hash).alias("hash"), line["at"].alias("first"), line["at"].alias("last"))).alias("windows")))
    return (
        docs.select(_document(id_col, text_col).alias("doc"), lines.alias("lines")).where(F.size("lines") > 0)
        .withColumn("hashes", F.col("lines.hash"))
        .withColumn("chosen", F.transform(starts, window))
        .select("doc", F.inline(F.concat(chosen, alone) if min_lines > 1 else chosen))
    )


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``first``, ``last``: stretches of lines, counted from 0, that repeat an earlier stretch. They may overlap."""
    marks = saved(fingerprints(docs, min_lines, id_col, text_col))
    place = F.struct("doc", F.get("windows", F.lit(0)).first)
    recurring = marks.groupBy("fp").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one < other").select("fp")
    extended = marks.join(recurring, "fp").select("doc", F.inline("windows")).select("doc", "hash", "first", "last")
    earliest = extended.groupBy("hash").agg(F.min(F.struct("doc", "first")).alias("origin"), F.max(F.struct("doc", "first")).alias("other"))
    return extended.join(earliest.where("origin < other").drop("other"), "hash").where(F.struct("doc", "first") > F.col("origin")).select("doc", "first", "last")


def _cut(docs: DataFrame, min_lines: int, id_col: str, text_col: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with repeats cut out of its text, and the counts ``lines`` and ``removed``."""
    gone = repeated_runs(docs, min_lines, id_col, text_col).groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return (
        docs.select(F.struct("*").alias("row"), _document(id_col, text_col).alias("doc")).join(gone, "doc", "left")
        .select("row", "gone", F.split(F.col(f"row.{text_col}"), "\n").alias("lines"))
        .select(F.col("row").withField(text_col, F.when(F.col("gone").isNull(), F.col(f"row.{text_col}")).otherwise(text)).alias("row"),
                F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("lines"), F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("removed"))
    )


def without_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later repeats cut out of the text and all else as it is."""
    return _cut(docs, min_lines, id_col, text_col).select("row.*")


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same, with a struct ``line_dedup`` of the counts ``lines`` and ``removed``, which replaces a column of that name."""
    found = _cut(docs, min_lines, id_col, text_col)
    return found.select("row.*", F.struct("lines", "removed").alias("counts")).drop("line_dedup").withColumnRenamed("counts", "line_dedup")
