"""Mines hard negatives: vectors that score close to an anchor's positives but have another label.

Candidates are ordered by label and place on a Hilbert curve, and written as Parquet blocks of neighbours. A zone map keeps
the smallest and largest value of every dimension in a block. By interval arithmetic it bounds the scores that an anchor can
reach in the block. An anchor then reads only blocks that can hold a score in one of its windows:

* for positives, rows of its own label that score at least as high as the best ones in the anchor's own block;
* for negatives, rows of another label whose score is between two shares of a positive's score.

Anchors are read in packs against shares of the blocks, so no task holds all of either. Scores are inner products of whole
numbers and exact; equal scores go to the smaller id.

Rows take no part if their id, label or vector is null, or if the vector is empty or holds a null, NaN or infinite component. Shorter
vectors count as filled up with zeros. A repeated row counts once. An anchor without positives has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.shared import saved, whole_vectors

POSITIVES, NEGATIVES, SCALE = 5, 10, 256
#: A negative's score lies between these shares of the positive's score, in percent.
LOW_PERCENT, HIGH_PERCENT = 30, 90
#: Rows in a block, anchors in a pack, and windows' results held before they are cut to the best.
BLOCK, PACK, HELD = 2048, 512, 1_000_000
#: The curve runs through the widest dimensions, each cut into 2**CURVE_BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
LEAST, MOST = -2**63, 2**63 - 1

_BLOCK = ("block long, ids binary, labels binary, vectors binary, floors binary, asks binary, "
          "low_label long, high_label long, lows array<long>, highs array<long>")
_PACK = "pack long, ids binary, labels binary, vectors binary"


def hilbert_places(steps: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row on the Hilbert curve through a grid with 2**bits steps per dimension."""
    axes = [column.copy() for column in steps.astype(np.int64).T]
    if not axes:
        return np.zeros(len(steps), np.int64)
    # From the coarsest cell down, turn each half-size cell so that the curve enters and leaves it at the right corners.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    # Neighbouring cells differ in one axis, so their order is that of a Gray code.
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros(len(steps), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(steps), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flip) >> bit & 1
    return place


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``, in floating point where that is exact too."""
    largest = [float(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a vector between ``lows`` and ``highs`` of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, lows) + products(down, highs), products(up, highs) + products(down, lows)


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, -1)


def _blocks(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` (``id``, ``label``, ``asks``, ``vector``) as blocks of neighbours with their zone maps.

    ``floors`` holds for each row that asks the ``k``-th best score of its label in its own block: its positives reach that.
    """
    extent = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).collect()
    width = len(extent)
    spread = sorted(extent, key=lambda r: (r[1] - r[2], r[0]))[:CURVE_DIMENSIONS]
    places, lows, highs = (np.array([r[i] for r in spread], np.int64) for i in range(3))

    def on_curve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = np.zeros((len(frame), width), np.int64)
            for row, vector in zip(vectors, frame["vector"]):
                row[:len(vector)] = vector
            steps = (vectors[:, places] - lows) / (highs - lows + 1) * 2**CURVE_BITS
            yield frame.assign(place=hilbert_places(steps.astype(np.int64), CURVE_BITS), vector=[v.tobytes() for v in vectors])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            keys = list(zip(frame["id"], frame["label"], frame["vector"]))
            frame = frame[[key != before for key, before in zip(keys, [last, *keys])]]
            last = keys[-1] if keys else last
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start:start + BLOCK].sort_values("id")
                ids, labels, asks = part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), part["asks"].to_numpy(bool)
                vectors = _matrix(b"".join(part["vector"]), len(part))
                same = (labels[asks][:, None] == labels[None, :]) & (ids[asks][:, None] != ids[None, :])
                scores = np.where(same, products(vectors[asks], vectors), LEAST)
                floors = np.partition(scores, -k, axis=1)[:, -k] if len(part) >= k else np.full(asks.sum(), LEAST)
                yield pd.DataFrame({
                    "block": [xxhash.xxh64_intdigest(ids.tobytes() + labels.tobytes()) >> 1], "ids": [ids.tobytes()], "labels": [labels.tobytes()],
                    "vectors": [vectors.tobytes()], "floors": [floors.astype(np.int64).tobytes()], "asks": [asks.tobytes()],
                    "low_label": [labels.min()], "high_label": [labels.max()], "lows": [vectors.min(0)], "highs": [vectors.max(0)]})

    ordered = rows.mapInPandas(on_curve, "id long, label long, asks boolean, vector binary, place long")
    return ordered.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id", "vector").mapInPandas(pack, _BLOCK)


def _packs(blocks: DataFrame) -> DataFrame:
    """The rows that ask, in packs that follow the order of the blocks, each with one window: from its floor up."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> pd.DataFrame:
            ids, labels, vectors, floors = map(np.concatenate, zip(*held))
            held.clear()
            windows = [{"slot": slot, "tag": int(ids[slot]), "low": int(floor), "high": MOST} for slot, floor in enumerate(floors)]
            return pd.DataFrame({"pack": [ids[0]], "ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.tobytes()], "windows": [windows]})

        for frame in frames:
            for row in frame.itertuples(index=False):
                asks = np.frombuffer(row.asks, bool)
                if asks.any():
                    held.append((np.frombuffer(row.ids, np.int64)[asks], np.frombuffer(row.labels, np.int64)[asks],
                                 _matrix(row.vectors, len(asks))[asks], np.frombuffer(row.floors, np.int64)))
                if sum(len(h[0]) for h in held) >= PACK:
                    yield packed()
        if held:
            yield packed()

    return blocks.select("ids", "labels", "vectors", "floors", "asks").mapInPandas(pack, f"{_PACK}, {_WINDOWS}")


_WINDOWS = "windows array<struct<slot:int, tag:long, low:long, high:long>>"


def _windows(windows: list) -> np.ndarray:
    """``slot``, ``tag``, ``low`` and ``high`` of each window, as four columns."""
    return np.array([(w["slot"], w["tag"], w["low"], w["high"]) for w in windows], np.int64).reshape(-1, 4).T


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> list[tuple[np.ndarray, ...]]:
    """Only the ``k`` best of each window, from arrays of window, score and id."""
    window, score, ids = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, -score, window))
    window, score, ids = window[order], score[order], ids[order]
    first = np.arange(len(window)) - np.searchsorted(window, window) < k
    return [(window[first], score[first], ids[first])]


def _in_windows(packs: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor``, ``tag``, ``id`` and ``score`` of rows in the windows, among them the ``k`` best of each window."""
    rows = blocks.agg(F.sum(F.length("ids") / 8)).first()[0] or 0
    # The number of shares and their size both grow with the root of the number of rows.
    shares = max(1, int(np.ceil(np.sqrt(8 * rows / BLOCK))))
    blocks = blocks.withColumn("share", F.pmod("block", F.lit(shares)).cast("int"))
    zones = blocks.groupBy("share").agg(F.collect_list(F.struct("block", "low_label", "high_label", "lows", "highs")).alias("zones"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            needed = []
            for row in frame.itertuples(index=False):
                labels = np.frombuffer(row.labels, np.int64)
                slot, _, low, high = _windows(row.windows)
                least, greatest = score_bounds(_matrix(row.vectors, len(labels)), np.array([z["lows"] for z in row.zones]), np.array([z["highs"] for z in row.zones]))
                from_label, to_label = (np.array([z[c] for z in row.zones]) for c in ("low_label", "high_label"))
                label = labels[slot][:, None]
                fits = (from_label <= label) & (label <= to_label) if same_label else (from_label != label) | (to_label != label)
                reads = (fits & (greatest[slot] >= low[:, None]) & (least[slot] <= high[:, None])).any(0)
                needed.append([z["block"] for z, read in zip(row.zones, reads) if read])
            yield frame.drop(columns="zones").assign(needed=needed)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack, found = None, []

        def results() -> pd.DataFrame:
            window, score, ids = _best(found, k)[0]
            return pd.DataFrame({"anchor": pack[1][windows[0]][window], "tag": windows[1][window], "id": ids, "score": score})

        for frame in frames:
            for row in frame.itertuples(index=False):
                if pack is None or pack[0] != row.pack:
                    if found:
                        yield results()
                    ids = np.frombuffer(row.ids, np.int64)
                    pack, found = (row.pack, ids, np.frombuffer(row.labels, np.int64), _matrix(row.vectors, len(ids))), []
                    windows = _windows(row.windows)
                found += _block_windows(pack, windows, row, same_label, k)
                if sum(len(f[0]) for f in found) > HELD:
                    found = _best(found, k)
        if found:
            yield results()

    asked = packs.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")).join(zones, "share")
    asked = asked.mapInPandas(choose, f"share int, {_PACK}, {_WINDOWS}, needed array<long>").where(F.size("needed") > 0)
    there = blocks.select("share", "block", *[F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors")])
    # A merge join gives all blocks of a pack one after another, from a buffer that can spill.
    reads = asked.hint("merge").join(there, "share").where(F.array_contains("needed", F.col("block"))).drop("needed", "share", "block")
    return reads.mapInPandas(search, "anchor long, tag long, id long, score long")


def _block_windows(pack: tuple, windows: np.ndarray, block, same_label: bool, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Window, score and id of the best ``k`` rows of a block in every window of a pack."""
    _, anchors, labels, vectors = pack
    ids, own = np.frombuffer(block.block_ids, np.int64), np.frombuffer(block.block_labels, np.int64)
    scores = products(vectors, _matrix(block.block_vectors, len(ids)))
    fits = ((own[None, :] == labels[:, None]) == same_label) & (ids[None, :] != anchors[:, None])
    slots, _, lows, highs = windows
    for slot in np.unique(slots):
        rows = np.flatnonzero(fits[slot])
        # The rows of a block are in the order of their ids, and the sort keeps it among equal scores.
        rows = rows[np.argsort(-scores[slot, rows], kind="stable")]
        score = scores[slot, rows]
        for window in np.flatnonzero(slots == slot):
            start = np.searchsorted(-score, -highs[window])
            end = min(start + k, np.searchsorted(-score, -lows[window], "right"))
            if start < end:
                yield np.full(end - start, window), score[start:end], ids[rows[start:end]]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    The positives of a row that ``is_anchor`` holds for are its best ``positives`` other rows of the same label. For each
    of them, the best ``negatives`` rows of other labels in its window are returned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
                          whole_vectors(F.col(vector_col), scale).alias("vector")).where("id is not null and label is not null and size(vector) > 0")
    blocks = saved(_blocks(rows, positives))
    packs = saved(_packs(blocks))
    first = lambda count, *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id")) <= count
    found = _in_windows(packs, blocks, True, positives).drop("tag")
    found = saved(found.withColumn("first", first(positives, "anchor")).where("first"))

    # Each pack gets the windows of its anchors' positives.
    slots = packs.select("pack", F.posexplode("windows.tag").alias("slot", "anchor"))
    window = F.struct("slot", F.col("id").alias("tag"), F.ceil(F.col("score") * low_percent / 100).alias("low"), F.floor(F.col("score") * high_percent / 100).alias("high"))
    windows = slots.join(found, "anchor").select("pack", window.alias("window")).where("window.low <= window.high").groupBy("pack").agg(F.collect_list("window").alias("windows"))
    near = _in_windows(packs.drop("windows").join(windows, "pack"), blocks, False, negatives)
    order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    scores = found.select("anchor", F.col("id").alias("tag"), F.col("score").alias("positive_score"))
    return ranked.join(scores, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
