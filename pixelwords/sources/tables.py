"""Named Parquet tables in one folder, and saved pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder", "file", or None where there is nothing, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with wildcards, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]


def save_stage(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage as Parquet and return it read back.

    Reading back cuts the lineage: later steps start from the saved files, so a
    lost executor never forces earlier stages to run again.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_stage(spark: SparkSession, path: str, required: list[str] | None = None) -> DataFrame:
    """A saved stage; fails early when a required column is missing."""
    df = spark.read.parquet(path)
    missing = [c for c in (required or []) if c not in df.columns]
    if missing:
        raise ValueError(f"stage at {path} lacks columns {missing}")
    return df
