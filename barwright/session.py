"""Session helpers: time zone, the shared work folder and table I/O."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    Days and hour buckets are UTC event time, so the session zone is UTC.
    AQE re-plans joins and coalesces small shuffles at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    It is the folder named in ``spark.checkpoint.dir`` itself, so that a later
    application with the same setting finds the tables and streams of an
    earlier one.  Only a local-mode session without the setting gets a fresh
    private folder, which then serves the whole session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="barwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """Path of a named output table under the work folder.

    Outputs are kept per source folder (a short hash of its path), so jobs run
    over different inputs in one session never overwrite each other.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tables/{tag}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder (for one run's scratch output)."""
    return f"{work_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back.

    Reading back cuts the lineage, so a rerun writes the same table and later
    stages start from stored data instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the checkpoint folder and cut its lineage.

    Used where one derived table feeds several branches of a job, so it is
    computed once and the plan stays small.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def data_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code wrote itself and no longer needs."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
