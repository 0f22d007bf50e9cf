"""Stored Parquet tables: replaced as a whole, or partition by partition.

A table that jobs replace as a whole is a folder of numbered versions. Writing one never
touches the others, and it counts only once Spark has marked it complete. So a job may
compute the new contents from the table itself, and one that stops halfway leaves the last
complete version in place. Older versions stay until their owner deletes them.

Partition rewrites use dynamic partition overwrite, so only the partitions present in the
new data are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formledger.session import ensure_checkpoint_dir

_VERSION = re.compile(r"v[0-9]{8}$")


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and its handle there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _folder(spark, path)
    return fs.exists(where)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions at ``path``, complete or not, oldest first."""
    fs, where = _folder(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
    return sorted(n for n in names if _VERSION.match(n))


def _complete(spark: SparkSession, path: str) -> str | None:
    """Where the last complete version of the table lies. A folder without versions is a plain table."""
    versions = _versions(spark, path)
    if not versions:
        return path if exists(spark, path) else None
    return next((f"{path}/{name}" for name in reversed(versions) if exists(spark, f"{path}/{name}/_SUCCESS")), None)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of the table, or None without one."""
    found = _complete(spark, path)
    return None if found is None else spark.read.parquet(found)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the table; its absence is an error."""
    found = read_or_none(spark, path)
    if found is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return found


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Write a plain table, optionally partitioned, sorted within files for min/max skipping.

    What ``path`` held before goes as a whole, whichever partitions ``df`` has rows for."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rewrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace a stored table with ``df``, which may be computed from it, and return what was written."""
    spark = df.sparkSession
    last = (_versions(spark, path) or ["v00000000"])[-1]
    version = f"{path}/v{int(last[1:]) + 1:08d}"
    write_table(df, version, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(version)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the last complete version of a stored table."""
    found = _complete(df.sparkSession, path)
    if found is None:
        raise FileNotFoundError(f"no complete table at {path}")
    df.write.mode("append").parquet(found)


def rewrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.checkpoint(eager=True)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
