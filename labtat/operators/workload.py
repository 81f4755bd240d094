"""What moves turnaround: bench backlog, intake load, test mix, companion tests, QC timing and bad days.

Each operator first reduces the fact to one row per hour, day or combination of
codes, whose number does not grow with the results; everything after that,
windows included, runs on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import WIDE, mean_minutes, pct, round_ratio, sum_us
from labtat.functions.time import US_PER_HOUR, hour_start, micros, utc_date, utc_hour
from labtat.operators.intake import rolling_intake_clock
from labtat.operators.joins import broadcast_if_small
from labtat.session import checkpoint_root


def bench_backlog_hourly(fact: DataFrame) -> DataFrame:
    """Per bench and UTC hour: tests received, verified, and still waiting at the hour's end.

    Quiet hours are listed too.  Results verified before receipt never waited and
    are left out.
    """
    checkpoint_root(fact.sparkSession)
    event = lambda ts, came, went: F.struct(hour_start(ts).alias("hr"), F.lit(came).alias("came"), F.lit(went).alias("went"))
    hourly = (fact.where(F.col("tat_us") >= 0)
              .select("bench", F.inline(F.array(event("received_ts", 1, 0), event("verified_ts", 0, 1))))
              .groupBy("bench", "hr").agg(F.sum("came").alias("received"), F.sum("went").alias("verified"))
              .checkpoint())
    first, last = hourly.agg(F.min(micros("hr")), F.max(micros("hr"))).first()
    hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"), F.lit(US_PER_HOUR).cast("long"))
    spine = hourly.select("bench").distinct().select("bench", F.explode(F.transform(hours, F.timestamp_micros)).alias("hr"))
    so_far = Window.partitionBy("bench").orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (spine.join(hourly, ["bench", "hr"], "left").select("bench", "hr", count("received"), count("verified"))
            .withColumn("pending", F.sum(F.col("received") - F.col("verified")).over(so_far))
            .orderBy("bench", "hr"))


def intake_surge_sla(fact: DataFrame, specimens: DataFrame) -> DataFrame:
    """Turnaround and target hits by intake load at receipt, in four bands of the hours' six-hour load.

    The bands are cut at the quartiles of the load over all clock hours.
    """
    checkpoint_root(fact.sparkSession)
    loads = rolling_intake_clock(specimens).select("hr", F.col("rolling_6hr_total").alias("load")).checkpoint()
    cuts = loads.agg(F.percentile("load", [0.25, 0.5, 0.75])).first()[0] or []  # three numbers
    band = sum(((F.col("load") > F.lit(c)).cast("int") for c in cuts), F.lit(1))
    hourly = fact.groupBy(hour_start("received_ts").alias("hr")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"), sum_us(F.col("tat_us")).alias("us"))
    return (hourly.join(loads, "hr").groupBy(band.alias("load_band"))
            .agg(F.min("load").alias("min_load"), F.max("load").alias("max_load"), F.sum("n").alias("n"),
                 F.sum("us").alias("us"), F.sum("hits").alias("hits"))
            .select("load_band", "min_load", "max_load", "n", mean_minutes(F.col("us"), F.col("n")).alias("avg_tat_min"),
                    pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"))
            .orderBy("load_band"))


def site_gap_drivers(fact: DataFrame) -> DataFrame:
    """Per site: its hit percentage, and the one the whole lab reaches on the site's mix of work.

    ``mix_pct`` weighs lab-wide percentages by the site's tests and priorities,
    ``mix_shift_pct`` by its shifts too; ``lab_pct`` is that of all results.
    """
    cells = fact.groupBy("source_site", "analyte_code", "priority", "shift").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"))

    def lab_rate(*keys: str):
        same = Window.partitionBy(*keys)
        return F.sum("hits").over(same) / F.sum("n").over(same)

    rated = (cells.withColumn("mix", lab_rate("analyte_code", "priority"))
             .withColumn("mix_shift", lab_rate("analyte_code", "priority", "shift")))
    sites = rated.groupBy("source_site").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.sum(F.col("n") * F.col("mix")).alias("mix"),
        F.sum(F.col("n") * F.col("mix_shift")).alias("mix_shift"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per site
    share = lambda part: 100 * F.col(part) / F.col("n")
    return sites.select(
        "source_site", "n", share("hits").alias("hit_pct"), share("mix").alias("mix_pct"),
        share("mix_shift").alias("mix_shift_pct"),
        (100 * F.sum("hits").over(everywhere) / F.sum("n").over(everywhere)).alias("lab_pct"),
    ).orderBy(F.col("source_site").asc_nulls_last())


def companion_test_delay(fact: DataFrame) -> DataFrame:
    """Per ordered pair of tests: mean turnaround of the first with and without the second on its specimen.

    Specimens are first summed up by the set of tests that they carry, so pairs
    are formed per such set and not per specimen.
    """
    sums = lambda: (F.sum("n").alias("n"), F.sum("us").alias("us"))
    per_test = fact.groupBy("specimen_id", "analyte_code").agg(F.count(F.lit(1)).alias("n"), sum_us(F.col("tat_us")).alias("us"))
    panels = (per_test.groupBy("specimen_id").agg(F.sort_array(F.collect_list(F.struct("analyte_code", "n", "us"))).alias("tests"))
              .select(F.col("tests.analyte_code").alias("panel"), F.inline("tests"))
              .groupBy("panel", "analyte_code").agg(*sums()))
    # The pair of a test with itself stands for all of its results.
    pairs = panels.select("analyte_code", F.explode("panel").alias("companion_code"), "n", "us") \
                  .groupBy("analyte_code", "companion_code").agg(*sums())
    own = F.col("analyte_code") == F.col("companion_code")
    of_test = lambda c: F.max(F.when(own, F.col(c))).over(Window.partitionBy("analyte_code"))
    return (pairs.withColumns({"n_without": of_test("n") - F.col("n"), "us_without": of_test("us") - F.col("us")})
            .where(~own)
            .select("analyte_code", "companion_code", F.col("n").alias("n_with"),
                    mean_minutes(F.col("us"), F.col("n")).alias("avg_tat_with"), "n_without",
                    mean_minutes(F.col("us_without"), F.col("n_without")).alias("avg_tat_without"))
            .orderBy("analyte_code", "companion_code"))


def sla_control_chart(fact: DataFrame) -> DataFrame:
    """Per test and receipt date: hit percentage, and whether it lies over three standard errors below the usual.

    With H of N hits overall and h of n on the day, the day is below the limit when
    ``(H n - h N)^2 > 9 H (N - H) n`` and ``H n > h N``, which is exact in whole numbers.
    """
    daily = fact.groupBy("analyte_code", utc_date("received_ts").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"))
    test = Window.partitionBy("analyte_code")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    gap = (wide("all_hits") * wide("n") - wide("hits") * wide("all_n")).cast(WIDE)
    spread = (wide("all_hits") * wide("misses")).cast(WIDE) * wide("n") * 9
    # Beyond 18 digits the square no longer fits; doubles then tell the two apart well enough.
    exceeds = F.when(F.abs(gap) < F.lit(10 ** 18), gap.cast("decimal(18,0)") * gap.cast("decimal(18,0)") > spread) \
               .otherwise(gap.cast("double") * gap.cast("double") > spread.cast("double"))
    usual = F.col("all_hits") / F.col("all_n")
    limit = usual - 3 * F.sqrt(usual * (1 - usual) / F.col("n"))
    return (daily.withColumns({"all_n": F.sum("n").over(test), "all_hits": F.sum("hits").over(test)})
            .withColumn("misses", F.col("all_n") - F.col("all_hits"))
            .select("analyte_code", "received_date", "n", pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"),
                    F.round(100 * F.greatest(limit, F.lit(0.0)), 2).alias("lower_limit_pct"),
                    ((gap > 0) & exceeds).alias("below_limit"))
            .orderBy("analyte_code", "received_date"))


def qc_run_exposure(fact: DataFrame, qc_events: DataFrame) -> DataFrame:
    """Per bench and UTC hour of day: QC runs, failed ones, and the mean number of results verified within an hour after.

    A result meets only the runs of its own clock hour and the one before, so a
    busy bench costs no more than a quiet one.
    """
    runs = qc_events.distinct().select("bench", "severity", micros("event_ts").alias("run_us"), utc_hour("event_ts").alias("run_hour"))
    hour = lambda us: us - F.pmod(us, F.lit(US_PER_HOUR))
    near = runs.select("bench", "run_hour", "run_us", F.explode(F.array(
        hour(F.col("run_us")), hour(F.col("run_us")) + US_PER_HOUR)).alias("at"))
    results = fact.select("bench", micros("verified_ts").alias("us")).withColumn("at", hour(F.col("us")))
    exposed = (results.join(broadcast_if_small(near), ["bench", "at"])
               .where((F.col("us") - F.col("run_us")).between(0, US_PER_HOUR))
               .groupBy("bench", "run_hour").agg(F.count(F.lit(1)).alias("exposed")))
    return (runs.groupBy("bench", "run_hour").agg(F.count(F.lit(1)).alias("runs"),
                                                  F.count_if(F.col("severity") == "fail").alias("failed_runs"))
            .join(exposed, ["bench", "run_hour"], "left")
            .select("bench", "run_hour", "runs", "failed_runs",
                    round_ratio(F.coalesce("exposed", F.lit(0)), F.col("runs"), 1).alias("avg_exposed"))
            .orderBy("bench", "run_hour"))
