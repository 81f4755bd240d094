"""What happens over time on benches and analysers: tests in progress, busy time, the latest QC run, waits.

Benches, analysers and common tests each hold a large share of all rows, so none is
put into one task.  Events are cut at clock hours or sorted into short buckets; a
bucket is worked on alone, and what came before it is carried in as one number from
sums per bucket, whose count follows the calendar and not the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, sum_us
from labtat.functions.time import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, micros, minutes_from_us
from labtat.operators import fact as fact_ops
from labtat.operators.joins import broadcast_if_small

SINCE_STEP, SINCE_LAST = 15, 240  # minutes since a QC run: width of a band, and start of the last one


def _bucket(us: Column, width: int) -> Column:
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def bench_peak_in_progress(fact: DataFrame) -> DataFrame:
    """Per bench and UTC date: the largest number of tests in progress at once and the first instant of it.

    A test is in progress from receipt until just before its verification; one
    verified at or before receipt never is.  Dates on which nothing was in progress have no row.
    """
    day = lambda us: _bucket(us, US_PER_DAY)
    event = lambda us, change: F.struct(us.alias("us"), F.lit(change).alias("change"))
    came, went = F.col("came"), F.col("went")
    # A test that lasts past midnight also marks that instant, so a date without events of its own is known.
    midnights = F.when(day(went) > day(came), F.transform(F.sequence(day(came) + 1, day(went)), lambda d: event(d * US_PER_DAY, 0)))
    changes = (fact.where(F.col("tat_us") > 0)
               .select("bench", micros("received_ts").alias("came"), micros("verified_ts").alias("went"))
               .select("bench", F.inline(F.concat(F.array(event(came, 1), event(went, -1)), F.coalesce(midnights, F.array()))))
               .groupBy("bench", "us").agg(F.sum("change").alias("change"))
               .withColumn("hour", _bucket(F.col("us"), US_PER_HOUR)))
    hours = changes.groupBy("bench", "hour").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("bench").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("bench", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("bench", "hour").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.withColumn("level", F.sum("change").over(so_far)).join(carried, ["bench", "hour"])
    return (levels.withColumn("level", F.col("level") + F.col("carried")).where("level > 0")
            .groupBy("bench", day(F.col("us")).alias("day")).agg(F.max(F.struct("level", (-F.col("us")).alias("us"))).alias("top"))
            .select("bench", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("top.level").alias("peak"),
                    F.timestamp_micros(-F.col("top.us")).alias("peak_ts"))
            .orderBy("bench", "day"))


def instrument_busy_time(runs: DataFrame) -> DataFrame:
    """Per analyser and UTC date: runs, their minutes added up, and minutes with at least one run going on.

    Runs without an analyser or an end after their start are left out; names are
    compared in upper case without surrounding blanks.
    """
    name = F.upper(F.trim("instrument_id"))
    start, end, hour = F.col("start"), F.col("end"), F.col("hour")
    pieces = (runs.select("run_id", name.alias("instrument_id"), micros("started_ts").alias("start"), micros("finished_ts").alias("end"))
              .where((F.col("instrument_id") != "") & (start < end)).distinct()
              .withColumn("hour", F.explode(F.sequence(_bucket(start, US_PER_HOUR), _bucket(end - 1, US_PER_HOUR))))
              .withColumn("first", (hour == _bucket(start, US_PER_HOUR)) | (F.pmod(hour, F.lit(24)) == 0))
              .withColumns({"start": F.greatest(start, hour * US_PER_HOUR), "end": F.least(end, (hour + 1) * US_PER_HOUR)}))
    before = Window.partitionBy("instrument_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest(start, F.coalesce(F.max("end").over(before), start))  # not yet covered by earlier runs
    total = lambda c: minutes_from_us(F.sum(c))
    return (pieces.withColumn("busy", F.greatest(fresh, F.lit(0)))
            .groupBy("instrument_id", F.date_from_unix_date(F.floor(hour / 24).cast("int")).alias("run_date"))
            .agg(F.count_if("first").alias("runs"), total(end - start).alias("run_min"), total("busy").alias("busy_min"))
            .orderBy("instrument_id", "run_date"))


def tat_since_last_qc(fact: DataFrame, qc_events: DataFrame) -> DataFrame:
    """Turnaround and target hits by severity of the bench's latest QC run and the minutes since.

    Each run holds until the next one on its bench.  Results look up the runs that
    hold in their clock hour, or the bench's last run of all, which holds for good.
    Results without an earlier run form one row of nulls.
    """
    runs = qc_events.select("qc_id", "bench", micros("event_ts").alias("from"), "severity").distinct()
    later = Window.partitionBy("bench").orderBy("from", "qc_id")
    runs = runs.withColumn("to", F.lead("from").over(later))
    last = runs.where("to is null").select("bench", F.struct("from", "severity").alias("last"))
    held = runs.where(F.col("from") < F.col("to")).select(
        "bench", "to", F.struct("from", "severity").alias("held"),
        F.explode(F.sequence(_bucket(F.col("from"), US_PER_HOUR), _bucket(F.col("to") - 1, US_PER_HOUR))).alias("hour"))
    rows = fact.select("bench", micros("verified_ts").alias("us"), "tat_us", "hit").withColumn("hour", _bucket(F.col("us"), US_PER_HOUR))
    held, last = broadcast_if_small(held), broadcast_if_small(last)
    found = rows.join(last, "bench", "left").join(
        held, (rows["bench"] == held["bench"]) & (rows["hour"] == held["hour"])
        & (rows["us"] >= F.col("held.from")) & (rows["us"] < F.col("to")), "left")
    run = F.when(F.col("us") >= F.col("last.from"), F.col("last")).otherwise(F.col("held"))
    since = _bucket(F.col("us") - F.col("run.from"), SINCE_STEP * US_PER_MINUTE) * SINCE_STEP
    return (found.select("us", "tat_us", "hit", run.alias("run"))
            .groupBy(F.col("run.severity").alias("severity"), F.least(since, F.when(since.isNotNull(), SINCE_LAST)).cast("int").alias("since_min"))
            .agg(F.count(F.lit(1)).alias("n"), sum_us(F.col("tat_us")).alias("us"), F.count_if("hit").alias("hits"))
            .select("severity", "since_min", "n", mean_minutes(F.col("us"), F.col("n")).alias("avg_tat_min"),
                    pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"))
            .orderBy(F.col("severity").asc_nulls_first(), "since_min"))


def ordered_waits(orders: DataFrame, specimens: DataFrame, results: DataFrame) -> DataFrame:
    """Per specimen and ordered test: ``wait`` in microseconds from receipt to its first result, and whether it was ``answered``.

    An unanswered test has waited until the latest load of results.  Negative waits are left out.
    """
    units = (orders.where("specimen_id is not null").select("specimen_id", F.explode("analyte_codes").alias("analyte_code"))
             .where("analyte_code is not null").distinct())
    first = results.groupBy("specimen_id", "analyte_code").agg(F.min(micros("verified_ts")).alias("_first"))
    end = results.agg(F.max(micros("loaded_ts")).alias("_end"))  # one row
    received = micros("received_ts")
    return (units.join(fact_ops.distinct_specimens(specimens, ["specimen_id", "received_ts"]), "specimen_id")
            .join(first, ["specimen_id", "analyte_code"], "left").join(F.broadcast(end))
            .select("specimen_id", "analyte_code", F.col("_first").isNotNull().alias("answered"),
                    (F.coalesce("_first", "_end") - received).alias("wait"))
            .where("wait >= 0"))


def first_result_survival(waits: DataFrame, shares=(0.5, 0.1, 0.05)) -> DataFrame:
    """Per test: units, unanswered ones, and when the estimated share still waiting falls to each of ``shares``.

    The product-limit estimate counts unanswered units as waiting for as long as
    they were watched.  It multiplies over minutes first and then within the few that decide.
    """
    counts = (waits.groupBy("analyte_code", "wait").agg(F.count_if("answered").alias("d"), F.count(F.lit(1)).alias("all"))
              .withColumn("minute", _bucket(F.col("wait"), US_PER_MINUTE)))
    minutes = counts.groupBy("analyte_code", "minute").agg(F.sum("all").alias("all_min"))
    onward = Window.partitionBy("analyte_code").orderBy(F.col("minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = minutes.select("analyte_code", "minute", F.coalesce(F.sum("all_min").over(onward), F.lit(0)).alias("after"))
    rest = Window.partitionBy("analyte_code", "minute").orderBy(F.col("wait").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.col("after") + F.sum("all").over(rest)
    # Logarithms add up where shares multiply; the last unit's share of zero is close enough at 1e-300.
    steps = counts.join(after, ["analyte_code", "minute"]).withColumn("at_risk", at_risk) \
        .withColumn("step", F.log(F.greatest(1 - F.col("d") / F.col("at_risk"), F.lit(1e-300))))
    sums = steps.groupBy("analyte_code", "minute").agg(F.sum("step").alias("total"))
    earlier = Window.partitionBy("analyte_code").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("analyte_code", "minute", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("carried"))
    so_far = Window.partitionBy("analyte_code", "minute").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    share = F.exp(F.sum("step").over(so_far) + F.col("carried"))
    reached = lambda q: minutes_from_us(F.min(F.when((F.col("d") > 0) & (F.col("share") <= q + 1e-9), F.col("wait"))))
    return (steps.join(carried, ["analyte_code", "minute"]).withColumn("share", share).groupBy("analyte_code")
            .agg(F.sum("all").alias("n"), F.sum(F.col("all") - F.col("d")).alias("unanswered"),
                 *(reached(q).alias(f"p{round(100 * (1 - q))}") for q in shares))
            .orderBy("analyte_code"))
