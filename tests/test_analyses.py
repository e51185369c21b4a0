"""Trends, nearest stations, correlations and preparation checks on invented rows, against direct computations."""

import datetime as dt
import math
import random
from statistics import median

import numpy as np
import pytest

from rivulet.operators.nearest import nearest_of_other_groups
from rivulet.plans import distributions, trends
from rivulet.schemas import CANONICAL, MONTHLY_KEYS


def readings(spark, rows):
    """Canonical readings from (station, day, value)."""
    return spark.createDataFrame([(1.0, 2.0, day, station, "TN", "Nitrogen", value, "ppm", "A") for station, day, value in rows], CANONICAL)


def test_trend_of_one_month(spark):
    row = trends.seasonal_trends(readings(spark, [("s", dt.date(2000 + i, 5, 1), x) for i, x in enumerate((1.0, 2.0, 4.0))])).first()
    assert (row.pairs, row.s, row.slope) == (3, 3, 1.5) and math.isclose(row.z, 1.044466, abs_tol=1e-6)
    assert row.asDict().keys() == {*MONTHLY_KEYS, "pairs", "s", "slope", "z"}


def test_trends_with_ties_gaps_and_repeats_match_a_direct_test(spark):
    draws = random.Random(3)
    rows = [(f"s{draws.randrange(12)}", dt.date(draws.choice([1990, 1991, 1995, 2003, 2004, 2010]), draws.choice([1, 2, 12]), draws.randrange(1, 28)), float(draws.randrange(1, 5)))
            for _ in range(500)] + [("alone", dt.date(2000, 1, 1), 1.0), ("alone", dt.date(2001, 2, 1), 2.0)]
    found = {r.station_id: (r.pairs, r.s, r.slope, r.z) for r in trends.seasonal_trends(readings(spark, rows)).collect()}
    expected = {}
    for station in {r[0] for r in rows}:
        slopes, s, variance = [], 0, 0.0
        for month in range(1, 13):
            by_year = {}
            for own, day, value in rows:
                if own == station and day.month == month:
                    by_year.setdefault(day.year, []).append(value)
            x = {year: sorted(values)[(len(values) - 1) // 2] for year, values in by_year.items()}
            pairs = [(i, j) for i in x for j in x if i < j]
            slopes += [(x[j] - x[i]) / (j - i) for i, j in pairs]
            s += sum((x[j] > x[i]) - (x[j] < x[i]) for i, j in pairs)
            n, ties = len(x), [list(x.values()).count(v) for v in set(x.values())]
            variance += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
        if slopes:
            expected[station] = (len(slopes), s, median(slopes), (s - (s > 0) + (s < 0)) / math.sqrt(variance) if s else 0.0)
    assert found.keys() == expected.keys() and "alone" not in found
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_nearest_stations_match_all_distances(spark):
    draws = np.random.default_rng(7)
    rows = [("ABC"[i % 3], f"s{i}", float(np.degrees(np.arcsin(draws.uniform(-1, 1)))), float(draws.uniform(-180, 180))) for i in range(300)]
    # A dense cluster, the poles, both sides of the 180th meridian, one place listed by several, and ties.
    rows += [("ABC"[i % 3], f"d{i}", 50 + float(draws.normal()) / 1000, 10 + float(draws.normal()) / 1000) for i in range(200)]
    rows += [("A", "pole", 90.0, 5.0), ("B", "pole", 90.0, -170.0), ("A", "east", 0.0, 179.999), ("B", "west", 0.0, -179.999), ("A", "x", 1.5, 2.5), ("B", "y", 1.5, 2.5),
             ("B", "a", 1.5, 2.5), ("C", "two", 1.5, 2.5), ("C", "two", 1.5, 2.6), ("A", "tie", 30.0, 60.0), ("B", "t2", 30.0, 60.25), ("B", "t1", 30.0, 59.75)]
    odd = [("A", "bad", None, 1.0), ("A", "bad", float("nan"), 1.0), ("B", "bad", 91.0, 1.0), ("B", "bad", 1.0, -181.0), rows[0]]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in nearest_of_other_groups(spark.createDataFrame(rows + odd, "origin string, station_id string, lat double, lon double")).collect()}
    lat, lon = (np.radians([r[i] for r in rows]) for i in (2, 3))
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(half)))
    assert len(found) == 2 * len(rows)
    for i, station in enumerate(rows):
        for other in {"A", "B", "C"} - {station[0]}:
            best = min((round(km[i, j], 9), *rows[j][1:]) for j in range(len(rows)) if rows[j][0] == other)
            match = found[station[:1] + station[1:] + (other,)]
            assert match[:3] == best[1:] and abs(match[3] - best[0]) < 1e-6


def test_nearest_station_needs_two_publishers(spark):
    alone = spark.createDataFrame([("A", "s", 1.0, 2.0)], "origin string, station_id string, lat double, lon double")
    assert nearest_of_other_groups(alone).count() == nearest_of_other_groups(alone.where("lat > 5")).count() == 0


def test_correlations_match_numpy(spark):
    draws = np.random.default_rng(8)
    rows = [(1.0, 2.0, f"s{i // 12}", "A", i % 12, code, x) for i in range(240) for base in [draws.normal()]
            for code, x in (("a", base), ("b", base + draws.normal()), ("c", -base), ("k", 0.1)) if draws.random() < 0.8]
    rows += [(1.0, 2.0, "s0", "B", 1, "a", float("nan")), (1.0, 2.0, "s0", "B", 1, "b", 1.0), (1.0, 2.0, "s0", "B", 2, "z", None)]
    table = spark.createDataFrame(rows, "lat double, lon double, station_id string, origin string, month int, param_code string, pt_value double")
    found = {(r.param_a, r.param_b): (r.n, r.correlation) for r in distributions.parameter_correlations(table).collect()}
    by_code = {code: {r[:5]: r[6] for r in rows[:-3] if r[5] == code} for code in "abck"}
    assert found.keys() == {(a, b) for a in "abck" for b in "abck" if a < b}
    for (a, b), (n, correlation) in found.items():
        both = by_code[a].keys() & by_code[b].keys()
        assert n == len(both)
        assert correlation is None if "k" in (a, b) else correlation == pytest.approx(np.corrcoef([by_code[a][k] for k in both], [by_code[b][k] for k in both])[0, 1])
