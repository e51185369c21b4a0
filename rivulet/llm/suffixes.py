"""Removes long byte strings that another document with a smaller id has too.

A byte is removed if it lies in a string of ``length`` bytes that also starts somewhere in an earlier document. To
find these strings, suffixes of the texts are sorted, spread over the machines:

1. Exact copies are set aside; all but the first one are covered as a whole.
2. Each window of ``length`` bytes names a place in it, its anchor: where the short string with the smallest hash
   begins. Equal windows name the same place, so it is enough to compare the suffixes that begin at anchors, and only
   those whose short string occurs in two documents.
3. Tasks sort the suffixes of their documents into runs, each followed by the bytes before it, nearest first. Of rows
   that are equal, only the first goes on. Runs are cut by ranges of the alphabet and travel front-coded: each row as
   the length of the prefix that it shares with the one before, and the rest.
4. A task per range merges its runs with a loser tree. Its matches compare shared prefix lengths first and look at
   bytes only beyond them, so a prefix that is known to be equal is never compared again. The lengths then tell which
   windows are equal after their anchor, and a sort of the bytes before it does the same for the other side.

Strings are judged on the input, not on what is left after removals. Matches never reach over the end of a document.
A null text is an empty one. Documents shorter than ``length`` stay as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import saved

LENGTH = 50
#: Bytes of the short strings that are hashed, suffixes in a run, and suffixes in a range on average.
GRAM, RUN, RANGE = 16, 500_000, 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**31 - 1)
#: Bits of a hash that are shuffled. Two that agree by chance cost a needless comparison, not a wrong result.
_SENT = np.uint64(2**48 - 1)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the fewest and most bytes that its windows have before it."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        hashes = hashes[:-size] * _MIX + (hashes[size:] ^ hashes[size:] >> np.uint64(31))
        size *= 2
    hashes = hashes * _MIX ^ hashes >> np.uint64(29)
    least, span, wanted = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    windows = len(data) - length + 1
    chosen = (np.minimum(least[:windows], least[wanted - span:][:windows]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    places = chosen[first]
    return (hashes[places] & _SENT).view(np.int64), places, places - np.r_[first[1:] - 1, windows - 1], places - first


def packed(column: np.ndarray | bytes) -> bytes:
    return zlib.compress(column, 1)


def unpacked(column: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(column), kind)


def rows_at(data: bytes, places: np.ndarray, fewest: np.ndarray, most: np.ndarray, length: int) -> np.ndarray:
    """The bytes from each place on, those before it from right to left, and the two counts of its windows.

    Bytes that lie in none of its windows are zero.
    """
    before = length - GRAM
    padded = np.frombuffer(bytes(before) + data + bytes(length), np.uint8)
    around = np.lib.stride_tricks.sliding_window_view(padded, before + length)[places]
    after = np.where(np.arange(length) < (length - fewest)[:, None], around[:, before:], 0)
    ahead = np.where(np.arange(before) < most[:, None], around[:, :before][:, ::-1], 0)
    return np.hstack([after, ahead, np.stack([fewest, most], 1)]).astype(np.uint8)


def shared_prefixes(keys: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of ``keys`` shares with the row before."""
    differ = keys[1:] != keys[:-1]
    return np.r_[0, np.where(differ.any(1), differ.argmax(1), keys.shape[1])][:len(keys)]


def sorted_order(keys: np.ndarray, *then: np.ndarray) -> np.ndarray:
    """The order of the rows of ``keys`` by their bytes; equal ones by the columns ``then``."""
    words = np.ascontiguousarray(np.pad(keys, ((0, 0), (0, -keys.shape[1] % 8)))).view(">u8").astype(np.uint64)
    return np.lexsort((*then[::-1], *words.T[::-1]))


def front_coded(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Length of the prefix shared with the row before, for each row of sorted ``keys``, and the bytes beyond it."""
    shared = shared_prefixes(keys).astype(np.uint8)
    return shared, keys[np.arange(keys.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: np.ndarray, rest: bytes, length: int) -> Iterator[bytes]:
    """The keys of a front-coded run."""
    key, at = b"", 0
    for n in shared.tolist():
        key = key[:n] + rest[at:at + length - n]
        at += length - n
        yield key


def merged(runs: list[tuple[np.ndarray, bytes]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """All keys of sorted front-coded ``runs`` in order: the run, the length of the prefix shared with the key before, and the key.

    Each inner node of the tree holds the loser of the match there with the length of the prefix that it shares with
    the key that beat it. Against the next key from below, the one that shares more with the last winner is smaller.
    """
    heads, count = [decoded(*run, length) for run in runs], len(runs)
    shares = [iter(run[0].tolist()) for run in runs]
    keys: list[bytes | None] = [None] * count
    common = [0] * count

    def advance(run: int) -> None:
        keys[run] = next(heads[run], None)
        common[run] = next(shares[run], 0)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        x, y = keys[a], keys[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        n = common[a]
        while n < length and x[n] == y[n]:
            n += 1
        winner, loser = (a, b) if n == length or x[n] < y[n] else (b, a)
        common[loser] = n
        return winner, loser

    for run in range(count):
        advance(run)
        common[run] = 0
    losers = [0] * count

    def build(node: int) -> int:
        if node >= count:
            return node - count
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if count > 1 else 0
    while keys[winner] is not None:
        yield winner, common[winner], keys[winner]
        advance(winner)
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _runs(texts: DataFrame, bounds: list[bytes], length: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes whose hash is in the row's ``marks``, cut at ``bounds``.

    Rows with a negative ``part`` hold what a run itself shows to be repeated: ``shared`` is empty, ``starts`` and
    ``rest`` are the first and last places where a repeated string begins.
    """
    edges = np.array(bounds, dtype=f"S{GRAM}")

    def cut(ids: list[np.ndarray], places: list[np.ndarray], keys: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        who, where, key = np.concatenate(ids), np.concatenate(places), np.concatenate(keys)
        order = sorted_order(key, who)
        who, where, key = who[order], where[order], key[order]
        new = shared_prefixes(key) < key.shape[1]
        known = who > who[np.flatnonzero(new)][np.cumsum(new) - 1]
        first, last = where[known] - key[known, -1], where[known] - key[known, -2]
        if known.any():
            yield pd.DataFrame({"part": [-1 - TaskContext.get().partitionId()], "ids": [packed(who[known])], "starts": [packed(first.astype(np.int32))],
                                "shared": [b""], "rest": [packed(last.astype(np.int32))]})
        who, where, key = who[~known], where[~known], key[~known]
        ends = np.searchsorted(np.ascontiguousarray(key[:, :GRAM]).view(f"S{GRAM}").ravel(), edges) if len(edges) else []
        for part, (a, b) in enumerate(zip([0, *ends], [*ends, len(key)])):
            if a < b:
                shared, rest = front_coded(key[a:b])
                yield pd.DataFrame({"part": [part], "ids": [packed(who[a:b])], "starts": [packed(where[a:b])], "shared": [packed(shared)], "rest": [packed(rest)]})

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, places, keys, held = [], [], [], 0
        for frame in frames:
            for doc, data, marks in frame.itertuples(index=False):
                if marks is None:
                    continue
                mark, *found = anchors(data, length)
                wanted = np.isin(mark, marks)
                found = [column[wanted] for column in found]
                for i in range(0, len(found[0]), RUN):
                    at, fewest, most = (column[i:i + RUN] for column in found)
                    ids.append(np.full(len(at), doc, np.int64))
                    places.append(at.astype(np.int32))
                    keys.append(rows_at(data, at, fewest, most, length))
                    held += len(at)
                    if held >= RUN:
                        yield from cut(ids, places, keys)
                        ids, places, keys, held = [], [], [], 0
        if held:
            yield from cut(ids, places, keys)

    return texts.mapInPandas(sort, "part int, ids binary, starts binary, shared binary, rest binary")


def repeated_windows(ids: np.ndarray, keys: np.ndarray, common: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most bytes before each anchor in its windows that an earlier document has; -1 as most if there are none.

    ``keys`` are sorted rows of :func:`rows_at` and ``common`` their shared prefixes.
    """
    before = keys[:, length:-2]
    order = sorted_order(before)
    alike = shared_prefixes(before[order])
    side = np.empty(len(ids), np.int64)
    low, high = np.full(len(ids), length), np.full(len(ids), -1)
    for ahead in range(length - GRAM + 1):
        rows = np.flatnonzero((keys[:, -2] <= ahead) & (ahead <= keys[:, -1]))
        side[order] = np.cumsum(alike < ahead)
        _, window = np.unique((np.cumsum(common < length - ahead) * (len(ids) + 1) + side)[rows], return_inverse=True)
        first = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(first, window, ids[rows])
        again = rows[ids[rows] > first[window]]
        low[again], high[again] = np.minimum(low[again], ahead), ahead
    return low, high


def _merge_range(length: int):
    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        ids = [unpacked(x) for x in frame["ids"]]
        starts = [unpacked(x, np.int32) for x in frame["starts"]]
        if frame["part"].iloc[0] < 0:
            who, first, last = np.concatenate(ids), np.concatenate(starts), np.concatenate([unpacked(x, np.int32) for x in frame["rest"]])
        else:
            width = 2 * length - GRAM + 2
            source, common, keys = zip(*merged([(unpacked(s, np.uint8), zlib.decompress(r)) for s, r in zip(frame["shared"], frame["rest"])], width))
            source, who, where = np.array(source), np.empty(len(source), np.int64), np.empty(len(source), np.int32)
            for run in range(len(ids)):
                who[source == run], where[source == run] = ids[run], starts[run]
            low, high = repeated_windows(who, np.frombuffer(b"".join(keys), np.uint8).reshape(-1, width), np.array(common), length)
            found = high >= 0
            who, first, last = who[found], (where - high)[found], (where - low)[found]
        return pd.DataFrame({"id": who, "first": first, "last": last})
    return merge


def repeated_starts(docs: DataFrame, copies: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes begin that an earlier document has; from rows ``id``, ``data``, but for the ids in ``copies``.

    Each row ``id``, ``first``, ``last`` is for the stretch of text around one anchor, with its first and last such place. All strings of a stretch overlap at the anchor, so they cover it without a gap.

    Copies count as one text when recurring hashes are sought. The join with the texts is an outer one, so that
    Spark can use its shuffle of them again when the caller joins the result to the same rows.
    """
    mark = F.pandas_udf(lambda texts: texts.map(lambda data: np.unique(anchors(data, length)[0])), "array<long>")
    marks = docs.select("id", F.xxhash64("data").alias("text"), F.explode(mark("data")).alias("mark")).repartition("mark")
    # Both uses of the marks need the same columns, so that they share one shuffle.
    recurring = marks.groupBy("mark").agg(F.min("text").alias("one"), F.max("text").alias("other"), F.count("id").alias("n")).where("one < other and n > 1").select("mark")
    wanted = saved(marks.join(recurring, "mark").groupBy("id").agg(F.collect_list("mark").alias("marks"), F.min("text").alias("text")).join(copies, "id", "left_anti"))
    parts = max(1, round((wanted.agg(F.sum(F.size("marks"))).first()[0] or 0) / RANGE))
    texts = docs.join(wanted.select("id", "marks"), "id", "left").select("id", "data", "marks")
    bounds = []
    if parts > 1:
        place = (F.rand(5) * F.greatest(F.length("data") - GRAM, F.lit(1))).cast("int") + 1
        sample = docs.where(F.length("data") >= length).select(F.substring("data", place, F.lit(GRAM)).alias("key"))
        keys = sorted(bytes(r[0]) for r in sample.sample(min(1.0, 200 * parts / max(1, wanted.count())), 5).limit(400 * parts).collect())
        bounds = sorted({keys[i * len(keys) // parts] for i in range(1, parts)}) if keys else []
    return _runs(texts, bounds, length).groupBy("part").applyInPandas(_merge_range(length), "id long, first int, last int")


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept`` (the bytes left) of every document."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    digests = saved(rows.where(F.length("data") >= length).select("id", F.sha2("data", 256).alias("digest")))
    first = saved(digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    copies = saved(digests.join(first, "digest").where("id > first").select("id"))
    starts = repeated_starts(rows, copies, length).groupBy("id").agg(*(F.collect_list(c).alias(c) for c in ("first", "last")))
    found = starts.withColumn("whole", F.lit(False)).unionByName(copies.withColumn("whole", F.lit(True)), allowMissingColumns=True)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, data, first, last, whole in frame.itertuples(index=False):
                change = np.zeros(len(data) + 1, np.int64)
                if first is not None:
                    np.add.at(change, first, 1)
                    np.add.at(change, np.asarray(last) + length, -1)
                gone = np.cumsum(change)[:-1] > 0 if whole is not True else np.ones(len(data), bool)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(found, "id", "left").mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
