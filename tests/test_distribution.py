"""Order statistics, box plots, histograms, Q-Q points and Box-Cox against direct computation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.operators.distribution import box_outliers, box_summary, boxcox_fit, histogram, qq_line, qq_points
from rivulet.operators.ranks import exact_quantiles, ranked, sorted_values

FIVE = [1.0, 2.0, 3.0, 4.0, 10.0]


def _frame(spark, groups, partitions=None):
    rows = [(k, o, v) for k, values in groups.items() for o, v in values]
    df = spark.createDataFrame(rows, "k string, o string, v double")
    return df.repartition(partitions) if partitions else df


def _five(spark):
    return _frame(spark, {"a": [("x", v) for v in FIVE]})


def _boxcox_llf(x, lam):
    z = np.log(x) - np.log(x).mean()
    y = z if lam == 0 else np.expm1(lam * z) / lam
    return -np.log(y.var())


def _brute_lambda(x):
    grid = np.linspace(-15, 15, 30001)
    vals = np.array([_boxcox_llf(x, g) for g in grid])
    i = int(np.nanargmax(vals))
    a, b = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    ratio = (math.sqrt(5) - 1) / 2
    for _ in range(80):
        c, d = b - ratio * (b - a), a + ratio * (b - a)
        if _boxcox_llf(x, c) > _boxcox_llf(x, d):
            b = d
        else:
            a = c
    return (a + b) / 2


def test_statistics_on_five_values(spark):
    df = _five(spark)
    q = exact_quantiles(df, ["k"], "v", {"q99": 0.99}).first()
    assert q.n == 5 and math.isclose(q.q99, 9.76)
    box = box_summary(df, ["k", "o"], "v").first()
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == (2, 3, 4, 1, 4, 1)
    assert [r.v for r in box_outliers(df, box_summary(df, ["k", "o"], "v"), ["k", "o"], "v").collect()] == [10.0]
    hist = histogram(df, "k", "v").orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in hist] == [(1, 3.25, 3), (3.25, 5.5, 1), (5.5, 7.75, 0),
                                                              (7.75, 10, 1)]
    qq = [r.theoretical for r in qq_points(df, "k", "v").orderBy("i").collect()]
    for got, want in zip(qq, [-0.967422, -0.430727, 0.0, 0.430727, 0.967422]):
        assert math.isclose(got, want, abs_tol=1e-6)
    line = qq_line(df, "k", "v").first()
    assert line.intercept == 4 and math.isclose(line.slope, 3.162278, rel_tol=1e-6)
    lam = boxcox_fit(df, "k", "v").first()["lambda"]
    assert abs(lam - (-0.12072)) < 1e-5


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_and_quantiles_match_sorting(spark, partitions):
    rnd = random.Random(7)
    groups = {
        # one hot group holding most rows, a few small ones, ties and a single value
        "hot": [("x", float(rnd.randint(0, 50))) for _ in range(3000)],
        "small": [("y", rnd.random()) for _ in range(11)],
        "one": [("z", 5.0)],
        "ties": [("x", 2.0)] * 6,
    }
    df = _frame(spark, groups, partitions)
    got = {(r.k, r["rank"]): (r.value, r.n) for r in ranked(df, ["k"], "v").collect()}
    for k, values in groups.items():
        ordered = sorted(v for _, v in values)
        for i, v in enumerate(ordered, start=1):
            assert got[(k, i)] == (v, len(ordered))
    quant = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "q99": 0.99}).collect()}
    for k, values in groups.items():
        arr = np.array([v for _, v in values])
        assert math.isclose(quant[k].q1, float(np.quantile(arr, 0.25)), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(quant[k].q99, float(np.quantile(arr, 0.99)), rel_tol=1e-12, abs_tol=1e-12)


def test_a_value_that_most_rows_share_spreads_over_the_tasks(spark):
    hot = F.when(F.col("id") % 5 < 3, F.lit(7.0)).otherwise(F.col("id").cast("double"))
    df = spark.range(200_000).select(F.lit("k").alias("k"), hot.alias("v"))
    per_task = ranked(df, ["k"], "v").groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_if(F.col("value") == 7.0).alias("hot"), F.sum("rank").alias("ranks"))
    rows = per_task.collect()
    assert sum(r.hot for r in rows) == 120_000
    assert max(r.hot for r in rows) < 60_000
    assert sum(r.ranks for r in rows) == 200_000 * 200_001 // 2
    assert sorted_values(df, ["k"], "v").filter("value = 7.0").count() == 1


def test_histogram_counts_sum_to_n_and_cover_constant_groups(spark):
    rnd = random.Random(3)
    groups = {"skewed": [("x", rnd.lognormvariate(0, 1)) for _ in range(500)], "flat": [("x", 3.0)] * 4,
              "iqr0": [("x", 1.0)] * 10 + [("x", 9.0)]}
    hist = histogram(_frame(spark, groups), "k", "v").collect()
    for k, values in groups.items():
        rows = [r for r in hist if r.k == k]
        assert sum(r["count"] for r in rows) == len(values)
        assert sorted(r.bin for r in rows) == list(range(1, len(rows) + 1))
        assert len(rows) <= 50
    assert len([r for r in hist if r.k == "flat"]) == 1
    assert len([r for r in hist if r.k == "iqr0"]) == 3


def test_boxcox_matches_direct_search_and_ignores_scale(spark):
    rnd = random.Random(11)
    groups = {"lognormal": [("x", rnd.lognormvariate(1, 0.6)) for _ in range(300)],
              "square": [("x", (rnd.random() + 0.1) ** 2) for _ in range(200)],
              "constant": [("x", 2.0)] * 5}
    df = _frame(spark, groups)
    fit = {r.k: r["lambda"] for r in boxcox_fit(df, "k", "v").collect()}
    assert fit["constant"] is None
    for k in ("lognormal", "square"):
        x = np.array([v for _, v in groups[k]])
        assert abs(fit[k] - _brute_lambda(x)) < 1e-5
    scaled = spark.createDataFrame([(k, o, v * 1000.0) for k, o, v in df.collect()], df.schema)
    refit = {r.k: r["lambda"] for r in boxcox_fit(scaled, "k", "v").collect()}
    for k in ("lognormal", "square"):
        assert abs(refit[k] - fit[k]) < 1e-5


def test_boxcox_finds_far_lambdas_and_leaves_out_groups_without_a_key(spark):
    rnd = random.Random(5)
    groups = {"close": [("x", 1000 + rnd.random()) for _ in range(100)], "left": [("x", 10 - rnd.lognormvariate(0, 0.5)) for _ in range(300)],
              "two": [("x", 1.0)] * 9 + [("x", 2.0)], "heavy": [("x", rnd.paretovariate(0.7)) for _ in range(400)], None: [("x", 1.0), ("x", 2.0)]}
    fit = {r.k: r["lambda"] for r in boxcox_fit(_frame(spark, groups), "k", "v").collect()}
    assert fit[None] is None
    for k in ("left", "two", "heavy"):
        assert abs(fit[k] - _brute_lambda(np.array([v for _, v in groups[k]]))) < 1e-4, k
    x = np.array([v for _, v in groups["close"]])
    assert _boxcox_llf(x, fit["close"]) >= max(_boxcox_llf(x, fit["close"] + d) for d in (-5.0, 5.0))


def test_boxcox_rejects_non_positive_values(spark):
    df = _frame(spark, {"a": [("x", 1.0), ("x", 0.0), ("x", 2.0)]})
    with pytest.raises(ValueError):
        boxcox_fit(df, "k", "v")


def test_approximate_quantiles_and_station_counts_stay_within_bounds(spark, test_data_root):
    from pyspark.sql import functions as F

    from rivulet.jobs import harmonized
    from rivulet.plans import distributions as dist
    from rivulet.plans import harmonize

    obs = harmonized.harmonize_observations(spark, f"{test_data_root}/odd").checkpoint()
    values = {}
    for r in obs.select("param_code", "value").collect():
        values.setdefault(r.param_code, []).append(r.value)
    for r in dist.approx_quantiles(obs).collect():
        ordered = sorted(values[r.param_code])
        n = len(ordered)
        assert r.n == n and r.q25 <= r.q50 <= r.q75 <= r.q99
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            positions = [i + 1 for i, v in enumerate(ordered) if v == q]
            assert positions, "the estimate is one of the values"
            assert min(abs(i - p * n) for i in positions) <= max(0.01 * n, 1)
    exact = {(r.origin, r.param_code): r.s for r in
             obs.groupBy("origin", "param_code").agg(F.count_distinct("station_id").alias("s")).collect()}
    for r in harmonize.approx_station_counts(obs).collect():
        assert abs(r.stations - exact[(r.origin, r.param_code)]) <= 0.05 * exact[(r.origin, r.param_code)]


def _box_by_hand(values):
    """Quartiles, whiskers and outliers of one group computed directly with numpy."""
    x = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = (float(np.quantile(x, p)) for p in (0.25, 0.5, 0.75))
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    lower = min(float(x[x >= lo_fence].min()), q1)
    upper = max(float(x[x <= hi_fence].max()), q3)
    outliers = int(((x < lower) | (x > upper)).sum())
    return q1, med, q3, lower, upper, outliers


def test_box_summary_matches_direct_computation(spark):
    rng = random.Random(11)
    groups = {
        "single": [("a", 5.0)],
        "ties": [("a", 2.0)] * 6 + [("a", 9.0)],
        "spread": [("a", rng.lognormvariate(0, 1.5)) for _ in range(300)],
        "far": [("a", float(v)) for v in range(1, 21)] + [("a", 500.0), ("a", -400.0)],
        "gap": [("a", 1.0), ("a", 1.0), ("a", 1.0), ("a", 50.0), ("a", 51.0), ("a", 52.0), ("a", 1000.0)],
    }
    got = {r.k: r for r in box_summary(_frame(spark, groups, partitions=5), ["k", "o"], "v").collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        expected = _box_by_hand([v for _, v in rows])
        r = got[key]
        actual = (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers)
        assert all(math.isclose(a, e, rel_tol=1e-12, abs_tol=1e-12) for a, e in zip(actual[:5], expected[:5])), key
        assert actual[5] == expected[5], key
        assert r.n == len(rows)
