"""The normalised distribution table against a direct pandas/numpy computation on the same groups."""

import math

import numpy as np
import pandas as pd

from rivulet.jobs import distributions as dj
from rivulet.plans import distributions as dist
from tests.test_distribution import _brute_lambda


def _adjusted_skew(x: np.ndarray):
    n = len(x)
    if n < 3:
        return None
    if x.min() == x.max():
        return 0.0
    d = x - x.mean()
    m2, m3 = (d ** 2).mean(), (d ** 3).mean()
    return math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5


def _close(a, b, tol):
    return (a is None or (isinstance(a, float) and math.isnan(a))) and b is None or \
        (a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol))


def test_normalize_matches_direct_computation(spark, test_data_root):
    data_dir = f"{test_data_root}/sf0.001"
    trimmed = dj.trim_to_limits(spark, data_dir)
    groups = dist.stable_groups(trimmed).toPandas()
    got = dist.normalize(trimmed).toPandas()
    keys = ["lat", "lon", "station_id", "param_code", "param_desc", "unit", "origin", "month"]
    assert len(got) == len(groups)
    assert set(map(tuple, got[keys].values)) == set(map(tuple, groups[keys].values))
    merged = got.merge(groups[keys + ["mean"]], on=keys, suffixes=("", "_direct"))
    for code, g in merged.groupby("param_code"):
        means = g["mean_direct"].to_numpy()
        lam = _brute_lambda(means) if means.min() < means.max() else None
        got_lam = g["lambda"].iloc[0]
        assert (lam is None and pd.isna(got_lam)) or abs(got_lam - lam) <= max(1e-4 * abs(lam), 1e-5), code
        assert _close(g["skew"].iloc[0], _adjusted_skew(means), 1e-6), code
        if lam is not None:
            pt = np.log(means) if lam == 0 else np.expm1(got_lam * np.log(means)) / got_lam
            assert np.allclose(g["pt_value"].to_numpy(), pt, rtol=1e-9, atol=1e-12), code
            assert _close(g["pt_skew"].iloc[0], _adjusted_skew(pt), 1e-6), code
