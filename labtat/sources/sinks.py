"""Writing reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row and no index column, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=None, dynamic: bool = False) -> None:
    """Write a table as Parquet.  With ``dynamic``, only the partitions present in
    ``df`` are replaced, so a rerun rewrites its own partitions instead of appending."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
