"""The three source preparations and the monthly statistics on small hand-built tables."""

import math

from pyspark.sql import functions as F

from rivulet.plans import gemstat, glorich, harmonize, waterbase
from rivulet.schemas import CANONICAL_COLUMNS, MONTHLY
from tests.builders import gems_tables, glorich_tables, rules, waterbase_tables


def _sources(spark):
    st, pr, sm, _ = gems_tables(spark)
    si, props, meas = waterbase_tables(spark)
    loc, gpar, wide = glorich_tables(spark)
    return [gemstat.prepare_lenient(st, pr, sm), waterbase.prepare(si, props, meas),
            glorich.prepare(loc, gpar, wide)]


def test_gemstat_lenient_keeps_flagged_negative_and_unlocated(spark):
    st, pr, sm, _ = gems_tables(spark)
    out = gemstat.prepare_lenient(st, pr, sm)
    assert out.columns == CANONICAL_COLUMNS
    rows = sorted((r.station_id, r.param_code, r.value) for r in out.collect())
    assert rows == [("G1", "TEMP", -0.5), ("G1", "TEMP", 20.0), ("G1", "TN", 0.5), ("G1", "TN", 1.0),
                    ("G1", "TN", 3.0), ("G3", "TN", 4.0)]


def test_gemstat_strict_keeps_located_allowlisted_positive_unflagged(spark):
    st, pr, sm, allow = gems_tables(spark)
    out = gemstat.prepare_strict(st, pr, sm, allow)
    assert sorted(r.value for r in out.collect()) == [1.0, 3.0]


def test_waterbase_keeps_surface_sites_with_a_coordinate(spark):
    si, props, meas = waterbase_tables(spark)
    out = waterbase.prepare(si, props, meas)
    assert sorted((r.station_id, r.value) for r in out.collect()) == [("W1", 2.0), ("W1", 4.0), ("W2", 5.0)]


def test_glorich_unpivots_and_drops_remarks(spark):
    loc, gpar, wide = glorich_tables(spark)
    long = glorich.long_readings(wide)
    assert long.count() == 8
    out = glorich.prepare(loc, gpar, wide).collect()
    assert sorted((r.param_code, r.value) for r in out) == [("TN", 100.0), ("pH", 7.0), ("pH", 7.0), ("pH", 7.6)]
    assert {(r.lat, r.lon, r.station_id) for r in out} == {(47.25, 8.5, "100")}


def test_harmonized_monthly_statistics(spark):
    union = harmonize.combine_sources(_sources(spark))
    assert union.count() == 13
    monthly = harmonize.monthly_climatology(harmonize.harmonize(union, rules(spark)))
    assert [f.name for f in monthly.schema.fields] == [f.name for f in MONTHLY.fields]
    got = {(r.origin, r.station_id, r.param_code, r.unit, r.month): (r["count"], r.mean, r.std, r.cv)
           for r in monthly.collect()}
    expected = {
        ("GEMStat", "G1", "TN", "ppm", 7): (3, 1.5, 1.322876, 0.881917),
        ("GEMStat", "G1", "Temp_water", "Cel", 7): (1, 20.0, None, None),
        ("Waterbase", "W1", "Hg", "ppm", 3): (2, 0.003, 0.001414, 0.471405),
        ("GLORICH", "100", "pH", "", 5): (3, 7.2, 0.346410, 0.048113),
        ("GLORICH", "100", "TN", "ppm", 5): (1, 1.401, None, None),
    }
    assert set(got) == set(expected)
    for key, (n, mean, std, cv) in expected.items():
        g = got[key]
        assert g[0] == n and math.isclose(g[1], mean, rel_tol=1e-9)
        for a, b in ((g[2], std), (g[3], cv)):
            # expected figures are given to six decimals
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=0, abs_tol=5e-7)


def test_rejects_and_kept_rows_add_up(spark):
    union = harmonize.combine_sources(_sources(spark))
    kept = harmonize.harmonize(union, rules(spark)).count()
    rejected = harmonize.rejects(union, rules(spark))
    assert kept + rejected.count() == union.count()
    reasons = {r.reason for r in rejected.collect()}
    assert reasons <= {"no_rule", "not_positive", "no_date"}
    assert rejected.filter(F.col("value") == -0.5).first().reason == "not_positive"


def test_unit_catalog_keeps_null_first(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("a", "x"), ("b", "B"), ("b", "a")],
                               "param_code string, unit string")
    from rivulet.operators.aggregates import unit_catalog
    got = {r.param_code: r.units for r in unit_catalog(df, ["param_code"]).collect()}
    assert got == {"a": [None, "x"], "b": ["B", "a"]}


def test_plain_unpivot_keeps_nulls_and_distinct_union_drops_repeats(spark):
    from rivulet.operators.cleaning import union_distinct
    from rivulet.operators.reshape import unpivot_values
    wide = spark.createDataFrame([(1, "7,5", None)], "id int, pH string, TN string")
    assert sorted(map(tuple, unpivot_values(wide, ["id"], ["pH", "TN"]).collect())) == [(1, "TN", None), (1, "pH", "7,5")]
    other = spark.createDataFrame([("7,5", 1, None), ("7,5", 2, None)], "pH string, id int, TN string")
    assert sorted(r.id for r in union_distinct([wide, other]).collect()) == [1, 2]
