"""Merging versioned measurement records keeps the latest version per record id."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.jobs.sources import waterbase_latest_versions
from rivulet.operators.cleaning import spread_rows
from rivulet.plans.waterbase import latest_versions, quality_counts, upsert_versions
from rivulet.sources.tables import read_table
from tests.builders import WB_MEASUREMENTS


def _row(uid, version_day, value, remarks=None):
    return (uid, "XA", "S1", "RW", "P1", None, "mg/L", "2010-01-01", value, False, None, "A", remarks,
            dt.datetime(2011, 1, version_day))


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_latest_version_and_tie_breaks(spark):
    rows = [
        _row(1, 1, 5.0), _row(1, 3, 4.0), _row(1, 2, 9.0),          # latest load wins
        _row(2, 1, None), _row(2, 1, 1.0), _row(2, 1, float("nan")),  # NaN above numbers, null lowest
        _row(3, 1, 2.0, None), _row(3, 1, 2.0, "b"), _row(3, 1, 2.0, "a"),  # greatest remarks
        _row(4, 1, 1.0), _row(4, 1, 1.0),                            # exact repeats count once
    ]
    got = {r.uid: r for r in latest_versions(spark.createDataFrame(rows, WB_MEASUREMENTS)).collect()}
    assert got[1].result_observed_value == 4.0
    assert str(got[2].result_observed_value) == "nan"
    assert got[3].remarks == "b"
    assert len(got) == 4


def test_upsert_is_idempotent_and_order_free(spark):
    batch_a = spark.createDataFrame([_row(1, 1, 5.0), _row(2, 2, 1.0)], WB_MEASUREMENTS)
    batch_b = spark.createDataFrame([_row(1, 4, 6.0), _row(2, 1, 7.0), _row(3, 1, 3.0)], WB_MEASUREMENTS)
    ab = upsert_versions(latest_versions(batch_a), batch_b)
    ba = upsert_versions(latest_versions(batch_b), batch_a)
    assert _as_set(ab) == _as_set(ba)
    assert _as_set(upsert_versions(ab, batch_b)) == _as_set(ab)
    assert {r.uid: r.result_observed_value for r in ab.collect()} == {1: 6.0, 2: 1.0, 3: 3.0}


def test_rows_of_one_large_part_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(0, 20_000, 1, 1).selectExpr("id", "nullif(id % 3, 0) AS v")
        sizes = [r["count"] for r in spread_rows(rows).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 5_000
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_steps_that_hold_measurements_in_memory_spread_them_first(spark, scratch_dir):
    spark.createDataFrame([_row(1, 1, 5.0), _row(1, 2, 6.0)], WB_MEASUREMENTS).write.parquet(f"{scratch_dir}/wb_measurements.parquet")
    measurements = read_table(spark, scratch_dir, "wb_measurements")
    for rows in (quality_counts(measurements), waterbase_latest_versions(spark, scratch_dir)):
        assert "REBALANCE_PARTITIONS_BY_COL" in rows._jdf.queryExecution().toString()
