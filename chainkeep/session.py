"""Spark session settings and the shared scratch area.

Lineage is cut by writing Parquet tables into the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private temporary folder (tests, a laptop run).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "chainkeep",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings the jobs need on any session: UTC wall clock, dynamic overwrite.

    IN filters of up to 1,000 values reach Parquet as equalities, so key probes
    can use row-group statistics and Bloom filters.  Tables of many height buckets
    are listed by a few tasks, not by one for each bucket.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", "1000")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainkeep-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/chainkeep-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether a path (or a folder) is there; storage errors are raised, not taken for a no."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(at) and (not folder or files.getFileStatus(at).isDirectory())


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder; read it back.

    This cuts the lineage: it is used before a table is overwritten from a plan
    that reads it, and so that a lost executor does not recompute a long plan.
    A Parquet stage costs one job (a reliable RDD checkpoint of an unpersisted
    plan costs two) and later reads of it prune columns and push filters.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
