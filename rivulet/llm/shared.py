"""Pieces that several operators of this package use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_dir

#: Characters between words: the space and the ASCII controls from tab to carriage return.
WORD_GAP = r"[ \t\n\x0B\f\r]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; no words for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, so that a lost executor repeats nothing before it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_vectors(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds a null, NaN or infinite component."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))
