"""Near copies by MinHash against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def direct_sets(texts):
    found = []
    for text in texts:
        words = WORD.findall(lower(text or ""))
        found.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return found


def direct_components(sets):
    component = [None] * len(sets)
    for i in range(len(sets)):
        todo = [i] if component[i] is None else []
        while todo:
            component[j := todo.pop()] = i
            for k, other in enumerate(sets):
                common = len(sets[j] & other)
                if component[k] is None and other and 100 * common >= 85 * len(sets[j] | other):
                    component[k] = i
                    todo.append(k)
    return component


def copies(draws):
    """Texts with copies of all degrees around the limit, chains of small changes, and odd rows."""
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two  three", "É é", "é É", "a b c d e", "a b c d e f"]
    for size in (20, 60, 300):
        for _ in range(6):
            words = [f"w{draws.randrange(500)}" for _ in range(size)]
            for changes in (0, 1, 2, 3, 4, 6, 9):
                new = list(words)
                for _ in range(changes * size // 100 + (changes > 0)):
                    new[draws.randrange(size)] = f"x{draws.randrange(10**6)}"
                texts.append(" ".join(new))
            for _ in range(4):
                words[draws.randrange(size)] = f"y{draws.randrange(10**6)}"
                texts.append("\n".join(words))
    return texts


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    sets = direct_sets(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, direct_components(sets)))}


def test_components_match_all_pairs(spark):
    check(spark, copies(random.Random(1)))


def test_groups_that_are_split_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART_SIGNATURES", 5)
    monkeypatch.setattr(minhash, "PART_SHINGLES", 900)
    check(spark, copies(random.Random(2)))


def test_estimate_is_close_to_the_similarity():
    draws = np.random.default_rng(1)
    for common in (0, 300, 850, 1000):
        shared = draws.integers(0, 2**63, common, np.uint64)
        bits = []
        for _ in range(2):
            own = draws.integers(0, 2**63, (1000 - common) // 2, np.uint64)
            bits.append(np.frombuffer(minhash.signature(np.unique(np.concatenate([shared, own])))[1], np.uint8)[None, :])
        assert abs(minhash.estimated_similarity(*bits)[0] - common / 1000) < 0.2


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A b  c"), (3, None)], "doc_id long, text string")
    assert sorted(minhash.near_copies(docs).collect()) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert minhash.near_copies(docs.where(F.lit(False))).count() == 0
