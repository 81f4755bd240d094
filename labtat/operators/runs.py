"""What analyser runs add to turnaround: its stages, the analysers and technicians behind it, and faster release.

Runs are summed up per result before they meet the fact, so a result stays one
row however often it was run, and repeated deliveries of a run change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, sum_us
from labtat.functions.time import US_PER_MINUTE, micros

STAGES = ("collection", "transport", "queue", "analysis", "review")


def run_times(runs: DataFrame) -> DataFrame:
    """Per result: ``started`` and ``finished`` in microseconds, the latter null if any of its runs has no end."""
    return (runs.where("result_id is not null").groupBy("result_id")
            .agg(F.min(micros("started_ts")).alias("started"), F.max(micros("finished_ts")).alias("_end"),
                 F.bool_and(F.col("finished_ts").isNotNull()).alias("_ended"))
            .select("result_id", "started", F.when(F.col("_ended"), F.col("_end")).alias("finished")))


def test_stage_times(fact: DataFrame, orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per test and stage from order to verified result: mean minutes, share of the whole, and the mean of missed results.

    Only results with all six times in order count; equal times are in order.
    """
    ordered = orders.where("specimen_id is not null").groupBy("specimen_id").agg(F.min(micros("ordered_ts")).alias("ordered"))
    times = [F.col("ordered"), micros("collected_ts"), micros("received_ts"), F.col("started"), F.col("finished"), micros("verified_ts")]
    spans = [end - start for start, end in zip(times, times[1:])]
    counted = (fact.join(ordered, "specimen_id").join(run_times(runs), "result_id")
               .select("analyte_code", "hit", *(span.alias(name) for name, span in zip(STAGES, spans)))
               .where(" and ".join(f"{name} >= 0" for name in STAGES)))  # a missing time makes its stages null
    sums = counted.groupBy("analyte_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("hit")).alias("missed"),
        *(F.struct(sum_us(F.col(s)).alias("all"), sum_us(F.when(~F.col("hit"), F.col(s))).alias("missed")).alias(s) for s in STAGES))
    total = sum((F.col(f"{s}.all") for s in STAGES[1:]), F.col(f"{STAGES[0]}.all"))
    rows = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(s).alias("stage"), F.col(f"{s}.all").cast("decimal(38,0)").alias("us"),
                              F.col(f"{s}.missed").cast("decimal(38,0)").alias("missed_us")) for i, s in enumerate(STAGES)))
    return (sums.select("analyte_code", "n", "missed", total.cast("decimal(38,0)").alias("total"), F.inline(rows))
            .orderBy("analyte_code", "place")
            .select("analyte_code", "stage", "n", mean_minutes(F.col("us"), F.col("n")).alias("avg_min"),
                    pct(F.col("us"), F.col("total")).alias("share_pct"),
                    mean_minutes(F.col("missed_us"), F.col("missed")).alias("avg_min_missed")))


def sla_bench_drilldown(fact: DataFrame, runs: DataFrame) -> DataFrame:
    """Turnaround and target hits per bench, per analyser on it and per technician at that analyser.

    A result belongs to its last run.  Names are compared in upper case without
    surrounding blanks; a missing name is a value of its own.  ``mix_hit_pct`` is what
    the rows would reach if each test did as well as it does in the whole lab.
    """
    name = lambda c: F.upper(F.trim(c)).alias(c)
    last = (runs.where("result_id is not null").groupBy("result_id")
            .agg(F.max(F.struct("started_ts", "run_id", name("instrument_id"), name("technician_id"))).alias("last")))
    cells = (fact.join(last, "result_id", "left")
             .groupBy("bench", F.col("last.instrument_id").alias("instrument"), F.col("last.technician_id").alias("technician"), "analyte_code")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"), sum_us(F.col("tat_us")).alias("us")))
    test = Window.partitionBy("analyte_code")  # cells, not results: their number follows staff and tests
    usual = F.col("n") * F.sum("hits").over(test) / F.sum("n").over(test)
    none = F.lit(None).cast("string")

    def level(place: int, label: str, instrument: Column, technician: Column) -> Column:
        return F.struct(F.lit(place).alias("place"), F.lit(label).alias("level"), instrument.alias("instrument_id"),
                        technician.alias("technician_id"))

    levels = F.array(level(0, "bench", none, none), level(1, "instrument", F.col("instrument"), none),
                     level(2, "technician", F.col("instrument"), F.col("technician")))
    keys = ["place", "level", "bench", "instrument_id", "technician_id"]
    return (cells.withColumn("usual", usual).select("bench", "n", "hits", "us", "usual", F.inline(levels)).groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.sum("us").alias("us"), F.sum("usual").alias("usual"))
            .orderBy(*keys)
            .select(*keys[1:], "n", mean_minutes(F.col("us").cast("decimal(38,0)"), F.col("n")).alias("avg_tat_min"),
                    pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"),
                    # The nudge keeps exact halves, which a sum of fractions may miss by a hair, rounding up.
                    F.round(100 * F.col("usual") / F.col("n") + 1e-10, 2).alias("mix_hit_pct")))


def autoverify_whatif(fact: DataFrame, runs: DataFrame, shift: str = "Day") -> DataFrame:
    """Per test: target hits of one shift as recorded, and if normal results were released when the analyser finishes.

    ``fact`` carries ``abnormal_flag``.  A result is eligible if it is flagged normal and
    all of its runs ended between receipt and verification.
    """
    received, verified, finished = micros("received_ts"), micros("verified_ts"), F.col("finished")
    eligible = F.coalesce((F.col("abnormal_flag") == "N") & finished.between(received, verified), F.lit(False))
    soon = finished - received <= F.col("sla_min").cast("long") * US_PER_MINUTE
    return (fact.where(F.col("shift") == shift).join(run_times(runs), "result_id", "left").withColumn("eligible", eligible)
            .groupBy("analyte_code")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible"), F.count_if("hit").alias("hits"),
                 F.count_if(F.when(F.col("eligible"), soon).otherwise(F.col("hit"))).alias("whatif"),
                 sum_us(F.when(F.col("eligible"), verified - finished)).alias("us"))
            .select("analyte_code", "n", "eligible", pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"),
                    pct(F.col("whatif"), F.col("n")).alias("whatif_hit_pct"),
                    mean_minutes(F.col("us"), F.col("eligible")).alias("review_min"))
            .orderBy("analyte_code"))
