"""Stream Waterbase-style measurement versions into a record table keyed by uid.

Measurement records are loaded in batches over time; a record id (uid) may
come again with a later load time and a corrected value. The stream reads the
measurement folder as files arrive. Each micro-batch is reduced to its newest
version per uid and written to a versions log under the state folder, in a
sub-folder named by the batch id. A replayed batch after a failure rewrites
its own folder with the same rows, so nothing is lost or counted twice, and
the stream's checkpoint records which files were read, so a restart resumes
where it stopped.

The current record table is the newest version per uid over the whole log:
the same idempotent, order-free merge as ``rivulet.plans.waterbase.latest_versions``,
so the result does not depend on batch sizes, arrival order or restarts.

Every few batches the log is folded into a snapshot of the current table
(one row per uid), written to its own folder and then committed by appending
its batch id to a small commit log. Readers merge the newest committed
snapshot with only the batch folders after it, so a merge reads the current
records plus recent versions instead of every version ever loaded. A
snapshot is never rewritten once committed, so a crash while writing one
leaves an uncommitted folder that readers ignore.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans import waterbase
from rivulet.session import checkpoint_dir

BATCH_COLUMN = "batch_id"
# Batches between snapshots of the current record table.
SNAPSHOT_EVERY = 8


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream lists the files under its path and discovers partitions from
    the folder it starts at, which fails when the path is a single file. As a
    one-name glob, the path works whether it names one file or a folder.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{name[:-1]}[{name[-1]}]" if name else path


def versions_log(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/versions"


def ingest_versions(spark: SparkSession, source_path: str, state_dir: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None,
                    after_batch: Callable[[DataFrame, int], None] | None = None,
                    snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Read every file now in ``source_path`` as a stream into the versions log, then stop.

    ``after_batch(current_versions, batch_id)`` runs once a batch is in the log,
    for outputs that must be kept current after each batch. Every
    ``snapshot_every`` batches the log is folded into a committed snapshot.
    """
    state = state_dir.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(_as_glob(source_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = waterbase.latest_versions(batch)
        newest.write.mode("overwrite").parquet(f"{versions_log(state)}/{BATCH_COLUMN}={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            compact_versions(spark, state, schema, batch_id)
        if after_batch is not None:
            after_batch(current_versions(spark, state, schema), batch_id)

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state}/progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def snapshot_path(state_dir: str, upto: int) -> str:
    return f"{state_dir.rstrip('/')}/snapshots/upto={upto}"


def _commit_log(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/snapshot_commits"


def committed_snapshot(spark: SparkSession, state_dir: str, below: int | None = None) -> int | None:
    """Batch id of the newest committed snapshot (optionally one below ``below``), or None."""
    try:
        commits = spark.read.schema("upto long").parquet(_commit_log(state_dir))
    except AnalysisException:
        return None
    if below is not None:
        commits = commits.filter(F.col("upto") < F.lit(below))
    return commits.agg(F.max("upto").alias("upto")).first()["upto"]


def _merged(spark: SparkSession, state_dir: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Newest version per uid over batches up to ``upto`` (all batches when None)."""
    try:
        log = spark.read.schema(schema).parquet(versions_log(state_dir))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if upto is not None:
        log = log.filter(F.col(BATCH_COLUMN) <= F.lit(upto))
    base_upto = committed_snapshot(spark, state_dir, below=upto)
    if base_upto is None:
        return waterbase.latest_versions(log.select(*schema.names))
    base = spark.read.schema(schema).parquet(snapshot_path(state_dir, base_upto))
    recent = log.filter(F.col(BATCH_COLUMN) > F.lit(base_upto)).select(*schema.names)
    return waterbase.latest_versions(base.unionByName(recent))


def current_versions(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The newest version of every record ingested so far."""
    return _merged(spark, state_dir, schema)


def replaced_versions(spark: SparkSession, state_dir: str, schema: T.StructType, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The records that a batch brings versions of, as they were before it and as they are after it."""
    checkpoint_dir(spark)
    brought = spark.read.schema(schema).parquet(f"{versions_log(state_dir)}/{BATCH_COLUMN}={batch_id}")
    before = _merged(spark, state_dir, schema, batch_id - 1).join(brought.select("uid"), "uid", "left_semi").select(*schema.names).checkpoint()
    # The log holds one version per record and batch, so new records need no merge.
    return before, brought if before.isEmpty() else waterbase.upsert_versions(before, brought)


def last_batch(spark: SparkSession, state_dir: str) -> int:
    """Id of the newest batch in the versions log, -1 without one."""
    try:
        newest = spark.read.parquet(versions_log(state_dir)).agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return -1
    return -1 if newest is None else newest


def compact_versions(spark: SparkSession, state_dir: str, schema: T.StructType, upto: int) -> None:
    """Fold the versions log up to batch ``upto`` into a snapshot and commit it.

    The snapshot is built from the previous committed snapshot and the batches
    after it. A snapshot already committed for ``upto`` (a replayed batch) is
    left as it is: the merge is idempotent, so it would come out the same.
    """
    if committed_snapshot(spark, state_dir, below=upto + 1) == upto:
        return
    _merged(spark, state_dir, schema, upto).write.mode("overwrite").parquet(snapshot_path(state_dir, upto))
    spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").parquet(
        _commit_log(state_dir))
