"""Streaming ingest of record versions: batch sizes, arrival order and restarts do not change the result."""

import glob

import pytest
from pyspark.sql import functions as F

from rivulet.plans import waterbase
from rivulet.sources.tables import read_table
from rivulet.streaming.waterbase import committed_snapshot, compact_versions, current_versions, ingest_versions


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stream_restart_equals_batch(spark, test_data_root, scratch_dir):
    data_dir = f"{test_data_root}/odd"
    meas = read_table(spark, data_dir, "wb_measurements")
    bounds = meas.agg(F.percentile_approx(F.unix_micros("metadata_begin_life_span_version"),
                                          [0.3, 0.7], 1000).alias("b")).first().b
    version = F.unix_micros("metadata_begin_life_span_version")
    slices = [meas.filter(version <= bounds[0]),
              meas.filter((version > bounds[0]) & (version <= bounds[1])),
              meas.filter(version > bounds[1])]
    source = f"{scratch_dir}/landing"
    state = f"{scratch_dir}/state"
    for part in slices[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    ingest_versions(spark, source, state, meas.schema, max_files_per_trigger=1)
    # the job stops here; more versions land, and it restarts on the same state
    slices[2].coalesce(1).write.mode("append").parquet(source)
    ingest_versions(spark, source, state, meas.schema, max_files_per_trigger=1)
    ingest_versions(spark, source, state, meas.schema, max_files_per_trigger=1)

    streamed = current_versions(spark, state, meas.schema)
    assert _rows(streamed) == _rows(waterbase.latest_versions(meas))
    batches = spark.read.parquet(f"{state}/versions").select("batch_id").distinct().count()
    assert batches == 3


@pytest.mark.parametrize("every", [1, 2])
def test_snapshots_keep_the_merge_unchanged(spark, test_data_root, scratch_dir, every):
    data_dir = f"{test_data_root}/odd"
    meas = read_table(spark, data_dir, "wb_measurements")
    version = F.unix_micros("metadata_begin_life_span_version")
    bounds = meas.agg(F.percentile_approx(version, [0.3, 0.7], 1000).alias("b")).first().b
    slices = [meas.filter(version <= bounds[0]),
              meas.filter((version > bounds[0]) & (version <= bounds[1])),
              meas.filter(version > bounds[1])]
    source = f"{scratch_dir}/landing"
    state = f"{scratch_dir}/state"
    for part in slices[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    ingest_versions(spark, source, state, meas.schema, max_files_per_trigger=1, snapshot_every=every)
    slices[2].coalesce(1).write.mode("append").parquet(source)
    ingest_versions(spark, source, state, meas.schema, max_files_per_trigger=1, snapshot_every=every)

    expected = _rows(waterbase.latest_versions(meas))
    assert committed_snapshot(spark, state) == (2 if every == 1 else 1)
    assert _rows(current_versions(spark, state, meas.schema)) == expected
    # a replayed batch finds its snapshot committed and leaves it as it is
    compact_versions(spark, state, meas.schema, committed_snapshot(spark, state))
    assert spark.read.parquet(f"{state}/snapshot_commits").count() == (3 if every == 1 else 1)
    assert _rows(current_versions(spark, state, meas.schema)) == expected


def test_default_state_resumes_after_a_new_file(spark, test_data_root, scratch_dir):
    from rivulet.jobs import streams

    data_dir, source = f"{test_data_root}/odd", f"{scratch_dir}/landing"
    meas = read_table(spark, data_dir, "wb_measurements")
    early = F.coalesce(F.col("uid"), F.lit("")) < meas.agg(F.expr("max_by(uid, xxhash64(uid))")).first()[0]
    state = streams._state_dir(spark, source, "waterbase_ingest")
    read = []
    for part in (meas.filter(early), meas.filter(~early)):
        part.coalesce(1).write.mode("append").parquet(source)
        streams.waterbase_stream_ingest(spark, data_dir, source_path=source)
        log = spark.read.parquet(f"{state}/versions")
        read.append({r.batch_id: r["count"] for r in log.groupBy("batch_id").count().collect()})
    assert list(read[0]) == [0] and sorted(read[1]) == [0, 1] and read[1][0] == read[0][0]
    assert _rows(current_versions(spark, state, meas.schema)) == _rows(waterbase.latest_versions(meas))


def test_streamed_monthly_table_equals_batch_counterpart(spark, test_data_root, scratch_dir):
    from rivulet.jobs.harmonized import monthly_climatology_current
    from rivulet.jobs.streams import monthly_climatology_stream

    data_dir = f"{test_data_root}/odd"
    streamed = monthly_climatology_stream(spark, data_dir, state_dir=f"{scratch_dir}/state")
    batch = monthly_climatology_current(spark, data_dir)
    assert streamed.columns == batch.columns

    groups = lambda table: {tuple(r)[:8]: tuple(r)[8:] for r in table.fillna(-1, ["std", "cv"]).collect()}
    found, expected = groups(streamed), groups(batch)
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v, rel=1e-9) for k, v in expected.items())


def test_monthly_groups_change_batch_by_batch(spark, test_data_root, scratch_dir):
    from rivulet.jobs.harmonized import monthly_climatology_current
    from rivulet.jobs.streams import monthly_climatology_stream

    data_dir, source, state = f"{test_data_root}/odd", f"{scratch_dir}/landing", f"{scratch_dir}/state"
    rows = read_table(spark, data_dir, "wb_measurements")
    # The first batch lacks the newest versions; the second brings them, the third repeats some older ones.
    newest = rows.agg(F.expr("percentile_approx(metadata_begin_life_span_version, 0.97)")).first()[0]
    late = F.col("metadata_begin_life_span_version") > newest
    for part in (rows.filter(~late), rows.filter(late), rows.filter(~late).limit(50)):
        part.coalesce(1).write.mode("append").parquet(source)
        streamed = monthly_climatology_stream(spark, data_dir, source_path=source, state_dir=state, max_files_per_trigger=1)
    groups = lambda table: {tuple(r)[:8]: tuple(r)[8:] for r in table.fillna(-1, ["std", "cv"]).collect()}
    expected, found = groups(monthly_climatology_current(spark, data_dir)), groups(streamed)
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v, rel=1e-9) for k, v in expected.items())
    written = {r.batch_id: r["count"] for r in spark.read.parquet(f"{state}/groups/*/monthly").groupBy("batch_id").count().collect()}
    assert written[1] < written[0] / 3 and 2 not in written


def test_first_batch_enters_with_the_other_tables(spark, test_data_root, scratch_dir):
    from rivulet.jobs.streams import monthly_climatology_stream

    for _ in range(2):  # Running again finds nothing new and changes nothing.
        streamed = monthly_climatology_stream(spark, f"{test_data_root}/odd", state_dir=f"{scratch_dir}/state")
        groups = spark.read.parquet(f"{scratch_dir}/state/groups/*/start")
        assert groups.where("origin = 'Waterbase'").count() > 0 and {r.upto for r in groups.select("upto").distinct().collect()} == {0}
        written = spark.read.parquet(f"{scratch_dir}/state/groups/*/monthly").drop("batch_id")
        assert sorted(map(str, written.collect())) == sorted(map(str, streamed.collect()))
    assert not glob.glob(f"{scratch_dir}/state/groups/*/changes")
