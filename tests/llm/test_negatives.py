"""Hard negatives against a full search. All rows are made up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import negatives


def direct(rows):
    """Rows of the result, from ``(id, label, whole-number vector)``."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in rows if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            found |= {(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(near, 1)}
    return found


def test_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 40)
    monkeypatch.setattr(negatives, "PACK", 8)
    draws = np.random.default_rng(5)
    # Vectors lie around few places, so that zone maps rule blocks out; some are equal.
    places = draws.normal(size=(6, 5))
    rows = [(i, int(draws.integers(0, 4)), [float(x) for x in places[i % 6] + draws.normal(size=5) * 0.2]) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(30)] + [(450, 77, [1.0] * 5)]
    odd = [(1000, None, [1.0] * 5), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [float("nan")]), (1040, 1, []), rows[20], rows[21]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, rank int")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = direct([(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows])
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_curve_visits_every_cell_by_steps_of_one():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        place = negatives.hilbert_places(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_bounds_enclose_all_scores_of_a_block():
    draws = np.random.default_rng(6)
    anchors, block = draws.integers(-50, 50, (20, 7)), draws.integers(-50, 50, (30, 7))
    least, greatest = negatives.score_bounds(anchors, block.min(0)[None], block.max(0)[None])
    scores = anchors @ block.T
    assert (least <= scores).all() and (scores <= greatest).all()
