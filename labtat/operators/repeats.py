"""Repeat testing: the same test on the same patient again within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import pct
from labtat.functions.time import US_PER_HOUR, micros
from labtat.operators import fact as fact_ops


def repeat_testing_share(results: DataFrame, specimens: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per patient and test: results, repeats and their share.

    A result is a repeat when the one before it, by collection time, is at most
    ``within_hours`` older.  Results of one collection time are counted together
    first, so even a patient with very many results sorts only as many rows as
    there are collection times.  Rows without a patient are left out.
    """
    rows = (fact_ops.distinct_results(results, ["result_id", "specimen_id", "analyte_code"])
            .join(fact_ops.distinct_specimens(specimens, ["specimen_id", "patient_id", "collected_ts"]), "specimen_id")
            .where(F.col("patient_id") != ""))
    times = rows.groupBy("patient_id", "analyte_code", micros("collected_ts").alias("_us")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.lag("_us").over(Window.partitionBy("patient_id", "analyte_code").orderBy("_us"))
    soon = F.coalesce(F.col("_us") - before <= F.lit(within_hours * US_PER_HOUR), F.lit(False))
    return (times.withColumn("_repeats", F.col("_n") - 1 + soon.cast("int"))
            .groupBy("patient_id", "analyte_code").agg(F.sum("_n").alias("n"), F.sum("_repeats").alias("repeats"))
            .select("patient_id", "analyte_code", "n", "repeats", pct(F.col("repeats"), F.col("n")).alias("repeat_pct")))


REPEAT_TESTING_SHARE_SQL = """
WITH r AS (SELECT DISTINCT result_id, specimen_id, analyte_code FROM results),
s AS (SELECT DISTINCT specimen_id, patient_id, collected_ts FROM specimens),
j AS (
  SELECT patient_id, analyte_code, epoch_us(collected_ts) AS us,
         LAG(epoch_us(collected_ts)) OVER (PARTITION BY patient_id, analyte_code ORDER BY collected_ts) AS before
  FROM r JOIN s USING (specimen_id) WHERE patient_id <> ''
),
g AS (
  SELECT patient_id, analyte_code, COUNT(*) AS n, COUNT(*) FILTER (WHERE us - before <= 86400000000) AS repeats
  FROM j GROUP BY ALL
)
SELECT *, CAST((20000 * repeats + n) // (2 * n) AS DOUBLE) / 100 AS repeat_pct FROM g
"""
