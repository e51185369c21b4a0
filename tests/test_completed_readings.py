"""Censored quantiles, completed years, feature rows and unit slips on invented rows."""

import datetime as dt
import math
import random

import pytest

from rivulet.operators.censored import censored_quantiles
from rivulet.plans import completion, distributions, slips
from rivulet.schemas import CANONICAL, MONTHLY

PROBS = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def product_limit(rows, p):
    """The quantile computed value by value from (value, censored)."""
    known = sorted({v for v, censored in rows if not censored})

    def kept(y):
        return 1 - sum(v == y and not c for v, c in rows) / sum(v <= y for v, _ in rows)

    share = lambda x: math.prod(kept(y) for y in known if y > x)
    if not known or share(known[0]) * kept(known[0]) >= p - 1e-9:
        return None
    return next(x for x in known if share(x) >= p - 1e-9)


def test_censored_quantiles_match_the_definition(spark):
    draws = random.Random(4)
    groups = {"example": [(1.0, False), (2.0, False), (4.0, False), (3.0, True)], "all": [(1.0, True), (2.0, True)],
              "low": [(1.0, True)] * 3 + [(2.0, False)], "one": [(5.0, False)], None: [(1.0, False), (2.0, True)]}
    groups |= {f"r{i}": [(float(draws.randrange(1, 30)), draws.random() < i / 10) for _ in range(60)] for i in range(10)}
    table = spark.createDataFrame([(k, *row) for k, rows in groups.items() for row in rows] + [("one", None, False)], "k string, v double, low boolean")
    found = {r.k: r for r in censored_quantiles(table.repartition(7), ["k"], "v", "low", PROBS).collect()}
    assert found.keys() == groups.keys() and tuple(found["example"])[3:] == (1.0, 2.0, 2.0)
    for k, rows in groups.items():
        assert tuple(found[k])[1:] == (len(rows), sum(c for _, c in rows), *(product_limit(rows, p) for p in PROBS.values())), k


def monthly(spark, rows):
    """Monthly statistics from (station, parameter, month, mean)."""
    return spark.createDataFrame([(1.0, 2.0, s, code, code, "ppm", "A", month, 3, float(mean), 0.1, 0.1) for s, code, month, mean in rows], MONTHLY)


def test_year_is_completed_without_looking_at_the_own_mean(spark):
    rows = [(f"s{i}", "TN", month, (i + 1) * (1 + month % 4)) for i in range(6) for month in range(1, 13) if (i + month) % 5] + [("s0", "rare", 3, 7.0)]
    estimates = lambda rows: {(r.station_id, r.param_code, r.month): (r["mean"], r.estimate) for r in completion.complete_year(monthly(spark, rows)).collect()}
    before = estimates(rows)
    assert len(before) == 7 * 12
    assert {k: v[0] for k, v in before.items() if v[0] is not None} == {r[:3]: r[3] for r in rows}
    # The only mean of a parameter says nothing about its own month, but does about the station's other months.
    assert [month for (_, code, month), v in before.items() if code == "rare" and v[1] is None] == [3] and before["s0", "rare", 4][1] == pytest.approx(7)
    changed = ("s2", "TN", 7, 1e6)
    after = estimates([changed if r[:3] == changed[:3] else r for r in rows])
    assert after[changed[:3]][1] == pytest.approx(before[changed[:3]][1]) and after["s2", "TN", 6][1] > before["s2", "TN", 6][1]
    # A station that lies high in its other months is estimated high in a month that it lacks.
    assert before["s5", "TN", 5][0] is None and before["s5", "TN", 5][1] > before["s1", "TN", 4][1]
    assert completion.complete_year(monthly(spark, rows).limit(0)).count() == 0


def test_features_have_one_place_per_parameter(spark):
    schema = "lat double, lon double, station_id string, origin string, month int, param_code string, unit string, pt_value double"
    rows = [(1.0, 2.0, "s", "A", 1, "b", "x", 1.0), (1.0, 2.0, "s", "A", 1, "b", "y", 2.0), (1.0, 2.0, "s", "A", 1, "C", "x", 5.0),
            (1.0, 2.0, "s", "B", 1, "a`b", "x", 7.0), (1.0, 2.0, "t", "A", 1, "b", "x", float("nan")), (1.0, 2.0, "t", "A", 1, "z", "x", None)]
    table = spark.createDataFrame(rows, schema)
    found = {r.origin: (r.features, r.measured) for r in distributions.station_month_features(table).collect()}
    assert found == {"A": ([5.0, None, 1.5], 2), "B": ([None, 7.0, None], 1)}
    assert distributions.station_month_features(table.limit(0)).collect() == []


def test_unit_slips(spark):
    def station(name, unit, values):
        return [(None, 2.0, dt.date(2000, 1, 1), name, "TN", "Nitrogen", float(v), unit, "A") for v in values]

    rows = station("s", "ppm", [1, 2, 3, 4, 2500, 2500, 0.002]) + station("few", "ppm", [1, 1, 1, 1000]) + station("s", "Cel", [1, 1, 1, 1, 1000]) + station("t", "ppm", [1, 1, 1, 1, 31])
    for factor in (1.0, 1e-6):
        table = spark.createDataFrame([(*r[:6], r[6] * factor, *r[7:]) for r in rows], CANONICAL)
        found = sorted((r.value / factor, r.station_median / factor, r.likely_value / factor) for r in slips.unit_slip_suspects(table).collect())
        assert found == [pytest.approx(x) for x in [(0.002, 3, 2), (2500, 3, 2.5), (2500, 3, 2.5)]]
