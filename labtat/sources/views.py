"""Publishing the lab tables and turnaround views for SQL users, and running SQL files."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.operators import fact as fact_ops
from labtat.operators import sla
from labtat.sources.tables import LabTables

TABLE_VIEWS = ("analytes", "specimens", "results", "qc_events")
SLA_VIEWS = ("sla_result_v", "sla_shift_v", "sla_site_v", "sla_order_shift_v")


def register_views(tables: LabTables) -> list[str]:
    """Publish the four lab tables and the four turnaround views as temp views.

    A temp view keeps the plan it was created with, so call this again after a
    table is replaced.  Publishing twice replaces the earlier names.
    """
    fact = fact_ops.fact_from(tables)
    views = {
        "analytes": tables.analytes,
        "specimens": tables.specimens,
        "results": tables.results,
        "qc_events": tables.qc_events,
        "sla_result_v": fact_ops.sla_result(fact),
        "sla_shift_v": sla.sla_by_shift(fact),
        "sla_site_v": sla.sla_by_site(fact),
        "sla_order_shift_v": sla.order_sla_by_shift(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    """One row per published name with the rows a full read of it returns."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view_name"), "rows")
             for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_sql_file(path: str) -> str:
    """The text of a SQL file; a blank file is rejected."""
    text = Path(path).read_text(encoding="utf-8").strip()
    if not text:
        raise ValueError(f"{path} is empty")
    return text.rstrip(";").strip()


def sql_file_query(spark: SparkSession, path: str) -> DataFrame:
    """Run the query saved in ``path`` against the published views."""
    return spark.sql(read_sql_file(path))
