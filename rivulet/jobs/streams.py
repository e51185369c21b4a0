"""Streaming jobs over the Waterbase-style measurement versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rivulet.jobs import sources
from rivulet.plans import harmonize, waterbase
from rivulet.plans.refresh import input_digest
from rivulet.session import checkpoint_dir
from rivulet.sources.tables import RAW_TABLES, read_table, river_tables, table_path
from rivulet.streaming import monthly
from rivulet.streaming.waterbase import current_versions, ingest_versions, last_batch, replaced_versions


def _state_dir(spark: SparkSession, source: str, job: str) -> str:
    """Named after the job and the folder it reads, so that a run after new files arrived resumes."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:20]
    return f"{checkpoint_dir(spark).rstrip('/')}/rivulet-stream/{job}/{name}"


def waterbase_stream_ingest(spark: SparkSession, data_dir: str, source_path: str | None = None,
                            state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream measurement versions into the record table; returns canonical river readings of the latest versions.

    ``source_path`` is the folder the versions arrive in (default: the
    measurement table of ``data_dir``); ``state_dir`` holds the stream's
    checkpoint and versions log and defaults to a folder under the cluster's
    checkpoint folder, so running again resumes instead of starting over.
    """
    t = river_tables(spark, data_dir)
    source = source_path or table_path(data_dir, "wb_measurements")
    state = state_dir or _state_dir(spark, source, "waterbase_ingest")
    schema = read_table(spark, data_dir, "wb_measurements").schema
    ingest_versions(spark, source, state, schema, max_files_per_trigger)
    latest = current_versions(spark, state, schema)
    return waterbase.prepare(t.wb_sites, t.wb_properties, latest, dedupe_measurements=False)


def monthly_climatology_stream(spark: SparkSession, data_dir: str, source_path: str | None = None,
                               state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly statistics current while measurement versions stream in; returns the current table.

    The readings of all other tables enter the groups' state once, together with the first batch. After that, each batch
    changes only the groups of the records that it brings versions of. When another table changes, the state is built again.
    """
    t = river_tables(spark, data_dir)
    source = source_path or table_path(data_dir, "wb_measurements")
    state = (state_dir or _state_dir(spark, source, "monthly")).rstrip("/")
    schema = read_table(spark, data_dir, "wb_measurements").schema
    groups = f"{state}/groups/{input_digest(spark, data_dir, [name for name in RAW_TABLES if name != 'wb_measurements'])}"

    def river_readings(versions: DataFrame) -> DataFrame:
        prepared = waterbase.prepare(t.wb_sites, t.wb_properties, versions, dedupe_measurements=False)
        return harmonize.harmonize(harmonize.combine_sources([prepared]), t.param_rules)

    def begin(versions: DataFrame, upto: int) -> None:
        others = harmonize.combine_sources([sources.gemstat_prepare_lenient(spark, data_dir), sources.glorich_prepare(spark, data_dir)])
        readings = harmonize.harmonize(others, t.param_rules).unionByName(river_readings(versions))
        monthly.write_start(monthly.group_sums(readings), groups, upto)

    loaded = last_batch(spark, state)
    if loaded >= 0 and monthly.started_after(spark, groups) is None:
        begin(current_versions(spark, state, schema), loaded)

    def change(_: DataFrame, batch_id: int) -> None:
        start = monthly.started_after(spark, groups)
        if start is None or batch_id > start:
            before, after = replaced_versions(spark, state, schema, batch_id)
            if start is not None:
                monthly.apply_change(spark, groups, batch_id, river_readings(after), river_readings(before))
                return
            begin(after, batch_id)
            start = batch_id
        if batch_id == start:
            monthly.write_started(spark, groups, batch_id)

    ingest_versions(spark, source, state, schema, max_files_per_trigger, after_batch=change)
    if monthly.started_after(spark, groups) is None:
        begin(current_versions(spark, state, schema), -1)
    return monthly.statistics(monthly.current_sums(spark, groups))
