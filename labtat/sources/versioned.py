"""Versioned Parquet tables: each rewrite lands in a new version folder.

Parquet has no in-place update, and a job must not overwrite the files it is
reading.  A table root therefore holds ``v00000``, ``v00001``, ... folders;
readers take the highest complete version (one holding ``_SUCCESS``), and a
merge writes the next one, so the previous version stays readable until the
new one is complete.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{5})$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root.rstrip('/')}/v{v[-1]:05d}" if v else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its folder."""
    spark = df.sparkSession
    v = versions(spark, root)
    path = f"{root.rstrip('/')}/v{(v[-1] + 1) if v else 0:05d}"
    df.write.mode("overwrite").parquet(path)
    return path
