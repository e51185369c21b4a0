"""Quality rules for documents, tried as a cascade that stops at the first rejection.

Every document gets word, symbol and repetition counts. Documents that fail the base conditions on them are
rejected at once. The rest pass through a list of further rules. How much time a rule takes and how many
documents it rejects is measured on a small sample, and rules that reject most per second are tried first;
later ones never run for a document that is already rejected. The order changes the speed, not the verdict.

Null and empty texts have no words and are rejected. Equal rows get equal verdicts. Columns other than the id
and the text are never looked at, whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import words_of

#: Counts of each document, in the order in which they are returned.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Documents on which the rules are timed, and how often each is read per measurement.
SAMPLE_ROWS = 400
SAMPLE_REPEATS = 4


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the text and a function that returns a count by its name."""

    name: str
    rejects: Callable[[Column, Callable[[str], Column]], Column]


#: The shares are those commonly used for web text; the word lengths leave room for languages with long compounds.
#: Many scripts write vowels as combining marks. These belong to their letters: they are no symbols and make no word longer.
RULES = (
    Rule("symbols", lambda text, n: n("n_symbols") * 10 > n("n_words")),
    Rule("word length", lambda text, n: ~((n("word_chars") - F.regexp_count(text, F.lit(r"\p{M}"))) / n("n_words")).between(2, 15)),
    Rule("repeated lines", lambda text, n: (n("n_dup_lines") > 3) & (n("n_dup_lines") * 10 > 3 * (F.regexp_count(text, F.lit("\n")) + 1))),
    Rule("capitals", lambda text, n: F.length(F.regexp_replace(text, r"\P{Lu}+", "")) * 2 > n("word_chars")),
    Rule("letters", lambda text, n: F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")) * 10 > 4 * n("word_chars")),
    Rule("exclamations", lambda text, n: F.regexp_count(text, F.lit("!")) * 5 > n("n_words")),
    Rule("cut lines", lambda text, n: F.regexp_count(text, F.lit(r"(\.\.\.|…)\s*(\n|\z)")) * 10 > 3 * (F.regexp_count(text, F.lit("\n")) + 1)),
)


def base_failed(n: Callable[[str], Column]) -> Column:
    """Too short, or more than half of the words lie in three-word sequences that recur in the text."""
    return (n("n_words") < 50) | (100 * n("n_repeat_words") > 50 * n("n_words"))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as one struct column ``row``, and the counts beside it.

    Recurring three-word windows are found by sorting one number per window: a hash of its words whose lowest
    bits give way to its position. Windows with equal hashes are then neighbours that still know their place. The
    longer the text, the fewer bits are left, so the full hashes decide whether neighbours are equal, and a window
    that stands between two equal ones by chance is passed over.

    The counts leave through ``explode`` so that a later filter on them runs on the finished numbers. Spark would
    otherwise move it below these steps and compute the windows anew for each element.
    """
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    window = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    place = lambda w: w.bitwiseAND(F.col("low")).cast("int")
    same = lambda a, b: (a.bitwiseXOR(b) <= F.col("low")) & (F.get("hashes", place(a)) == F.get("hashes", place(b)))
    found = F.filter("windows", lambda w, i: same(w, F.get("windows", i + 1)) | same(w, F.get("windows", i - 1))
                     | same(w, F.get("windows", i + 2)) | same(w, F.get("windows", i - 2)))
    covered = F.flatten(F.transform(found, lambda w: F.array(place(w), place(w) + 1, place(w) + 2)))
    return (
        docs.select(F.struct("*").alias("row"))
        .select("row", words_of(F.col(f"row.{text_col}")).alias("words"))
        .select("row", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                (F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + 1.0))) - 1).cast("long").alias("low"),
                F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("hashes"))
        .withColumn("high", F.bitwise_not("low").bitwiseAND(F.lit(2**63 - 1)))
        .withColumn("windows", F.sort_array(F.transform("hashes", lambda h, i: h.bitwiseAND(F.col("high")).bitwiseOR(i))))
        .select("row", "n_words", "word_chars",
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(lines).alias("n_lines"), F.size(F.array_distinct(lines)).alias("n_lines_once"),
                F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))
        .withColumn("n_dup_lines", (F.col("n_lines") - F.col("n_lines_once")).cast("long"))
        .select("row", F.explode(F.array(F.struct(*COUNTS))).alias("counts"))
        .select("row", "counts.*")
    )


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> list[Rule]:
    """``rules`` by documents rejected per second on a sample, most first."""
    spark = docs.sparkSession
    texts = [(r[0],) for r in docs.select(text_col).where(F.col(text_col).isNotNull()).take(SAMPLE_ROWS)]
    if len(rules) < 2 or not texts:
        return list(rules)
    counted = with_counts(spark.createDataFrame(texts, f"`{text_col}` string"), text_col).cache()
    sample = counted.where(~base_failed(F.col)).select("*", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def measured(rejects: Column) -> tuple[float, float]:
        count = sample.select(F.sum(rejects.cast("double")))
        count.collect()
        began = time.perf_counter()
        rejected = count.collect()[0][0] or 0.0
        return rejected, time.perf_counter() - began

    _, idle = measured(F.lit(False))
    rates = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects(F.col(f"row.{text_col}"), F.col))
        rates[rule.name] = rejected / max(seconds - idle, 1e-3)
    counted.unpersist()
    return sorted(rules, key=lambda rule: -rates[rule.name])


def _judged(docs: DataFrame, rules: Sequence[Rule], text_col: str) -> DataFrame:
    verdict = F.when(base_failed(F.col), False)
    for rule in ordered_rules(docs, rules, text_col):
        verdict = verdict.when(rule.rejects(F.col(f"row.{text_col}"), F.col), False)
    return with_counts(docs, text_col).select("*", base_failed(F.col).alias("base_failed"), verdict.otherwise(True).alias("kept"))


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``."""
    return _judged(docs, rules, text_col).select(F.col(f"row.{id_col}").alias(id_col), *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return _judged(docs, rules, text_col).where("kept").select("row.*")
