"""Daily summaries that answer any longer period, so that no period rereads the raw tables.

A quantile sketch per test and day, and a sketch of the patients per site and day,
take a few kilobytes each and merge in any combination.  Days are stored as
partitions, so a new or corrected day replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.functions.time import minutes_from_us, utc_date
from labtat.sources.sinks import write_parquet

TAT_ACCURACY = 2048  # rank error about 0.2% of n, however many days are merged
PATIENT_ENTRIES = 16  # log2 of the patients that a sketch keeps: exact up to 65,536, then within 0.5% or so
PROBABILITIES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def _periods(day: Column, *units: str) -> Column:
    """The periods that a day belongs to; ``all`` has no start yet."""
    start = lambda unit: F.lit(None).cast("date") if unit == "all" else day if unit == "day" else F.trunc(day, unit)
    return F.inline(F.array(*(F.struct(F.lit(unit).alias("period"), start(unit).alias("period_start")) for unit in units)))


def _with_start(answers: DataFrame, days: DataFrame, day: str) -> DataFrame:
    """``answers`` with the earliest stored day as the start of the period ``all``."""
    first = days.agg(F.min(day).alias("_first"))  # one row
    return answers.join(F.broadcast(first)).withColumn("period_start", F.coalesce("period_start", "_first")).drop("_first")


def store_daily_turnaround(fact: DataFrame, path: str) -> None:
    """Write one turnaround sketch per test and UTC receipt date; days that ``fact`` lacks stay as they are."""
    daily = fact.groupBy(utc_date("received_ts").alias("received_date"), "analyte_code").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("tat_us", F.lit(TAT_ACCURACY)).alias("sketch"))
    write_parquet(daily, path, partition_by=["received_date"], dynamic=True)


def turnaround_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Per test and day, week, month or the whole time: count and approximate percentiles, from the stored days alone."""
    days = spark.read.parquet(path)
    merged = (days.select("analyte_code", "n", "sketch", _periods(F.col("received_date"), "day", "week", "month", "all"))
              .groupBy("analyte_code", "period", "period_start")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    at = lambda p: minutes_from_us(F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)))
    return (_with_start(merged, days, "received_date")
            .select("analyte_code", "period", "period_start", "n", *(at(p).alias(name) for name, p in PROBABILITIES.items()))
            .orderBy("analyte_code", "period", "period_start"))


def store_daily_patients(specimens: DataFrame, path: str) -> None:
    """Write one sketch of the patients seen per site and UTC collection date; other days stay as they are."""
    daily = (specimens.where(F.col("source_site").isNotNull() & (F.col("patient_id") != ""))
             .groupBy(utc_date("collected_ts").alias("collected_date"), "source_site")
             .agg(F.theta_sketch_agg("patient_id", F.lit(PATIENT_ENTRIES)).alias("sketch")))
    write_parquet(daily, path, partition_by=["collected_date"], dynamic=True)


def shared_patients(spark: SparkSession, path: str) -> DataFrame:
    """Per month or the whole time and pair of sites: about how many patients were seen at both."""
    days = spark.read.parquet(path)
    sites = (days.select("source_site", "sketch", _periods(F.col("collected_date"), "month", "all"))
             .groupBy("period", "period_start", "source_site").agg(F.theta_union_agg("sketch", F.lit(PATIENT_ENTRIES)).alias("sketch")))
    side = lambda name: F.struct(F.col("source_site").alias("site"), "sketch").alias(name)
    start = F.coalesce("period_start", F.lit("1970-01-01").cast("date")).alias("_start")  # no null, which a join drops
    a, b = sites.select("period", "period_start", start, side("a")), sites.select("period", start, side("b"))
    pairs = a.join(b, ["period", "_start"]).where(F.col("a.site") < F.col("b.site"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return (_with_start(pairs, days, "collected_date")
            .select("period", "period_start", F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b"), shared.alias("shared"))
            .orderBy("period", "period_start", "site_a", "site_b"))
