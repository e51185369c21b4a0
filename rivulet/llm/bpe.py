"""Byte-pair encoding with a given vocabulary, and decoding back.

Within a word, the rank of every adjacent pair of symbols is a leaf of a segment tree whose nodes hold the smallest
rank below them, the leftmost of equal ones. The root names the next merge. A merge changes three leaves, each in
logarithmic time, so even a text without a single gap is encoded in n log n. Words that recur are encoded once per
process and kept in a bounded table.

The vocabulary is a tokenizers JSON file with byte-level BPE and an end-of-word suffix. It is read on the driver and
sent to the executors. Whole texts are encoded; a null text is an empty one and has no tokens. Equal texts give equal
results.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words kept per process, and bytes of ids after which rows are passed on.
MAX_WORDS, MAX_BYTES = 250_000, 8 << 20


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def merge(ids: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """``ids`` after all merges: always the lowest rank, and of equal ranks the leftmost, until no pair has one."""
    n = len(ids)
    if n < 2:
        return ids
    ids, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
    none, leaves = (len(merged) + 1) * n, 1 << (n - 2).bit_length()
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        if (rank := ranks.get((ids[i], ids[i + 1]))) is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(i: int) -> None:
        j = after[i]
        rank = ranks.get((ids[i], ids[j])) if j < n else None
        node, value = leaves + i, none if rank is None else rank * n + i
        while node and tree[node] != value:
            tree[node] = value
            node >>= 1
            value = min(tree[2 * node], tree[2 * node + 1]) if node else value

    while tree[1] != none:
        rank, i = divmod(tree[1], n)
        j = after[i]
        ids[i], after[i] = merged[rank], after[j]
        if after[j] < n:
            before[after[j]] = i
        if j < n - 1:
            after[j] = n
            update(j)
        update(i)
        if before[i] >= 0:
            update(before[i])
    out, i = [], 0
    while i < n:
        out.append(ids[i])
        i = after[i]
    return out


class Encoder:
    """Encodes texts with the vocabulary of a tokenizers JSON file, given as its content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        self.symbols = byte_symbols()
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, tuple[bytes, str]] = {}

    def _look_up(self, word: str) -> tuple[bytes, str]:
        if (entry := self.known.get(word)) is None:
            symbols = [self.symbols[b] for b in word.encode()]
            symbols[-1] += self.suffix
            ids = merge([self.vocab[s] for s in symbols if s in self.vocab], self.ranks, self.merged)
            entry = np.array(ids, np.int32).tobytes(), self.decode(ids)
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            self.known[word] = entry
        return entry

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as 32-bit integers, and the text that they decode to."""
        entries = []
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else (text,):
            if part in self.special:
                entries.append((np.int32(self.special[part]).tobytes(), part))
            else:
                # Each character is lower-cased by itself, without the special form of a sigma that ends a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                entries += map(self._look_up, self.word.findall(part))
        return b"".join([e[0] for e in entries]), " ".join([e[1] for e in entries])

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` with a space between them."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=1)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array of int) and ``decoded`` for each document; ``vocabulary`` is the path of the JSON file."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            ids, texts, start, size = [], [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                found, decoded = encoder.encode(text.as_py() or "")
                ids.append(found)
                texts.append(decoded)
                size += len(found)
                if size > MAX_BYTES or row == batch.num_rows:
                    ends = np.cumsum([0, *map(len, ids)]) // 4
                    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, row - start), lists, pa.array(texts, pa.string())], ["id", "ids", "decoded"])
                    ids, texts, start, size = [], [], row, 0

    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
