"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.session import data_path, fresh_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table of the corpus."""
    return spark.read.parquet(data_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared work folder and read it back.

    The stored copy is computed once, survives lost executors and keeps the
    plans that use it short.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
