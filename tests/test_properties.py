"""Properties that hold for any input: idempotence, row-count laws and independence from partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.aggregates import monthly_stats
from rivulet.operators.cleaning import dedupe_rows
from rivulet.operators.distribution import boxcox_value
from rivulet.operators.reshape import remark_pairs, unpivot_with_remarks

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.one_of(st.none(), st.sampled_from(["1,5", "2", " 3,0 ", "x", "", "-1", "NaN"]))
remarks = st.one_of(st.none(), st.sampled_from(["<", "~", "e"]))
wide_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["2001-01-01", "2001-01-02"]),
                               texts, remarks, texts, remarks, texts), min_size=0, max_size=25)
WIDE = "stat_id bigint, result_datetime string, A string, A_vrc string, B string, B_vrc string, C string"

readings = st.lists(st.tuples(st.sampled_from([1.0, 2.0, None]), st.sampled_from(["s1", "s2"]),
                              st.sampled_from(["p", "q"]), st.sampled_from(["", "u", None]),
                              st.integers(1, 12), st.floats(0.1, 100.0)), min_size=1, max_size=40)
READINGS = "lat double, station_id string, param_code string, unit string, m int, value double"


@SETTINGS
@given(rows=wide_rows)
def test_dedupe_is_idempotent_and_unpivot_multiplies_by_pairs(spark, rows):
    df = spark.createDataFrame(rows, WIDE)
    once = dedupe_rows(df)
    assert once.count() == dedupe_rows(once).count() == len(set(rows))
    pairs = remark_pairs(df.columns)
    assert pairs == [("A", "A_vrc"), ("B", "B_vrc")]
    assert unpivot_with_remarks(once, ["stat_id", "result_datetime"]).count() == len(set(rows)) * len(pairs)


@SETTINGS
@given(rows=readings, partitions=st.integers(1, 5))
def test_monthly_counts_sum_to_eligible_rows_whatever_the_partitioning(spark, rows, partitions):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, READINGS).withColumn("date", F.make_date(F.lit(2001), "m", F.lit(1)))
    keys = ["lat", "station_id", "param_code", "unit"]
    eligible = sum(1 for r in rows if r[0] is not None and r[3] is not None)
    one = monthly_stats(df, keys)
    many = monthly_stats(df.repartition(partitions), keys)
    assert (one.agg(F.sum("count")).first()[0] or 0) == eligible
    def norm(d):
        return sorted((tuple(r[:-1]), round(r[-1], 9)) for r in d.drop("std", "cv").collect())
    assert norm(one) == norm(many)


@SETTINGS
@given(values=st.lists(st.floats(0.01, 1000.0), min_size=2, max_size=30, unique=True),
       lam=st.floats(-3.0, 3.0))
def test_boxcox_keeps_order(spark, values, lam):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.y for r in df.select(boxcox_value("x", F.lit(lam)).alias("y")).orderBy("x").collect()]
    assert all(a <= b for a, b in zip(out, out[1:]))
