"""Session settings that the jobs rely on, and access to the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, skewed join partitions are split, and times
# are interpreted in UTC so that calendar days do not depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` as the cluster configures it, and makes sure
    the context checkpoints there. When only the context has a directory (set
    with ``setCheckpointDir``), that one is used. The library never invents a
    machine-local folder: a job that needs to cut lineage fails clearly when
    none is configured.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not current:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current
