"""QC proximity: did a failed QC run on the result's bench precede it closely?

A row is *near a failure* when a QC event with severity exactly ``fail`` on the
same bench (exact, case-sensitive) lies in ``[t - L, t]``, both ends included,
where ``t`` is the row's time (verification by default) and ``L`` the
look-back.  The event's own test code is ignored.

Plan at scale.  The only equality key is the bench (a handful of values), so a
direct join would compare each result with every failure on its bench and
shuffle into a few tasks.  Instead failures are reduced to one row per
``(bench, k = floor(event_us / L))`` holding the earliest and latest failure of
that bucket.  A row at time ``t`` in bucket ``k`` is near a failure exactly when
``earliest(k) <= t`` or ``latest(k - 1) >= t - L``.  Both lookups come from one
bucket table keyed by ``(bench, k)``: a many-to-one left join that never
multiplies or drops rows, broadcast when the bucket table is small (its size
grows with the QC history, not with the results).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, round_ratio, sum_us
from labtat.functions.time import US_PER_HOUR, US_PER_MINUTE, micros
from labtat.operators.fact import analyte_lookup
from labtat.operators.joins import broadcast_if_small

FAIL = "fail"


def failure_buckets(qc_events: DataFrame, minutes: float = 60, severity: str = FAIL) -> DataFrame:
    """Per (bench, bucket k): earliest failure in k and latest failure in k - 1, in epoch µs."""
    look_us = int(round(minutes * US_PER_MINUTE))
    if look_us <= 0:
        raise ValueError("the look-back must be positive")
    fails = (qc_events
             .where((F.col("severity") == F.lit(severity)) & F.col("bench").isNotNull()
                    & F.col("event_ts").isNotNull())
             .select(F.col("bench").alias("_qc_bench"), micros("event_ts").alias("_ev_us")))
    ev = F.col("_ev_us")
    per = (fails.withColumn("_k", ((ev - F.pmod(ev, F.lit(look_us))) / F.lit(look_us)).cast("long"))
           .groupBy("_qc_bench", "_k")
           .agg(F.min("_ev_us").alias("_first_us"), F.max("_ev_us").alias("_last_us")))
    here = per.select("_qc_bench", "_k", "_first_us")
    before = per.select("_qc_bench", (F.col("_k") + 1).alias("_k"), F.col("_last_us").alias("_prev_last_us"))
    return here.join(before, ["_qc_bench", "_k"], "full_outer")


def flag_near_fail(df: DataFrame, qc_events: DataFrame, ts_col: str = "verified_ts",
                   bench_col: str = "bench", minutes: float = 60, severity: str = FAIL,
                   out: str = "near_fail") -> DataFrame:
    """Add boolean ``out``: a failure on the row's bench within ``minutes`` before ``ts_col``.

    Keeps every input row exactly once; the flag is never null.
    """
    look_us = int(round(minutes * US_PER_MINUTE))
    buckets = broadcast_if_small(failure_buckets(qc_events, minutes, severity))
    t = micros(ts_col)
    # Floor division by a positive constant; exact on longs.
    k = ((t - F.pmod(t, F.lit(look_us))) / F.lit(look_us)).cast("long")
    keyed = df.withColumn("_t_us", t).withColumn("_k", k)
    joined = keyed.join(
        buckets,
        (keyed["_k"] == buckets["_k"]) & (keyed[bench_col] == buckets["_qc_bench"]),
        "left",
    ).drop(buckets["_k"])
    near = (F.coalesce(F.col("_first_us") <= F.col("_t_us"), F.lit(False))
            | F.coalesce(F.col("_prev_last_us") >= F.col("_t_us") - F.lit(look_us), F.lit(False)))
    return (joined.withColumn(out, near)
            .drop("_t_us", "_k", "_qc_bench", "_first_us", "_prev_last_us"))


def qc_near_fail(fact: DataFrame, qc_events: DataFrame, minutes: float = 60) -> DataFrame:
    """One row per fact result with its bench, verification time and near-failure flag."""
    return (flag_near_fail(fact.select("result_id", "bench", "verified_ts"), qc_events, minutes=minutes)
            .select("result_id", "bench", "verified_ts", "near_fail"))


def _impact(flagged: DataFrame, keys, with_pct: bool = False) -> DataFrame:
    agg = flagged.groupBy(*keys).agg(sum_us(F.col("tat_us")).alias("_sum_us"),
                                     F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("hit")).alias("_hits"))
    cols = [*keys, mean_minutes(F.col("_sum_us"), F.col("n")).alias("avg_tat")]
    if with_pct:
        cols.append(pct(F.col("_hits"), F.col("n")).alias("sla_hit_pct"))
    cols.append("n")
    return agg.select(*cols)


def qc_impact(fact: DataFrame, qc_events: DataFrame, minutes: float = 60) -> DataFrame:
    """Mean turnaround and count near a bench failure against all others, false first."""
    flagged = flag_near_fail(fact, qc_events, minutes=minutes)
    return _impact(flagged, ["near_fail"]).orderBy("near_fail")


def qc_uplift(impact: DataFrame) -> DataFrame:
    """One row: both rounded means, their difference and the whole-percent rise.

    A missing group reads 0.0; the difference and rise are then null, and the
    rise is also null when the normal mean is 0.  Works on the rounded means,
    in tenths of a minute, so the arithmetic is exact.
    """
    tenths = F.round(F.col("avg_tat") * 10, 0).cast("long")
    row = impact.agg(
        F.max(F.when(~F.col("near_fail"), tenths)).alias("_normal10"),
        F.max(F.when(F.col("near_fail"), tenths)).alias("_fail10"),
    )
    delta10 = F.col("_fail10") - F.col("_normal10")
    return row.select(
        (F.coalesce(F.col("_normal10"), F.lit(0)).cast("double") / 10).alias("normal_tat"),
        (F.coalesce(F.col("_fail10"), F.lit(0)).cast("double") / 10).alias("qc_fail_tat"),
        (delta10.cast("double") / 10).alias("delta_min"),
        F.when(F.col("_normal10") != 0, round_ratio(delta10 * 100, F.col("_normal10"), 0)).alias("uplift_pct"),
    )


def qc_impact_by_bench(fact: DataFrame, qc_events: DataFrame, minutes: float = 60) -> DataFrame:
    """QC-failure effect per bench: mean turnaround, hit percentage and count per flag."""
    flagged = flag_near_fail(fact, qc_events, minutes=minutes)
    return _impact(flagged, ["bench", "near_fail"], with_pct=True).orderBy("bench", "near_fail")


def qc_impact_by_shift(fact: DataFrame, qc_events: DataFrame, minutes: float = 60) -> DataFrame:
    """QC-failure effect per receipt shift, false first within a shift."""
    flagged = flag_near_fail(fact, qc_events, minutes=minutes)
    return _impact(flagged, ["shift", "near_fail"]).orderBy("shift", "near_fail")


def near_fail_miss_share(fact: DataFrame, qc_events: DataFrame, minutes: float = 60) -> DataFrame:
    """Per bench: misses, misses near a failure and their share (null without misses)."""
    flagged = flag_near_fail(fact, qc_events, minutes=minutes)
    agg = flagged.groupBy("bench").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("hit")).alias("misses"),
        F.count_if(~F.col("hit") & F.col("near_fail")).alias("near_fail_misses"),
    )
    return (agg.withColumn("pct_misses_near_fail", pct(F.col("near_fail_misses"), F.col("misses")))
            .orderBy("bench"))


def failure_recovery(fact: DataFrame, qc_events: DataFrame) -> DataFrame:
    """Per bench failure: the next good run, minutes until it, and the results verified in between.

    Spans are spelled out in clock hours.  Hours inside a span meet sums per bench
    and hour; only the two hours at its ends meet single results, so a span without
    recovery costs no more than its hours, and no bench is gathered in one task.
    """
    runs = qc_events.select("qc_id", "bench", "event_ts", "severity").distinct()
    # Newest first, the later runs are those already read, so the window grows by one run a row.
    later = Window.partitionBy("bench").orderBy(-micros("event_ts")).rangeBetween(Window.unboundedPreceding, -1)
    good = F.when(F.col("severity").isin("info", "warn"), F.col("event_ts"))
    spans = (runs.withColumn("recovered_ts", F.min(good).over(later)).where(F.col("severity") == F.lit(FAIL))
             .select("qc_id", "bench", F.col("event_ts").alias("failed_ts"), "recovered_ts"))
    rows = fact.select("bench", micros("verified_ts").alias("_us"), "tat_us")
    last = rows.agg(F.max("_us").alias("_last"))  # one row
    hour = lambda us: F.floor(us / F.lit(US_PER_HOUR))
    spans = (spans.join(F.broadcast(last)).withColumn("_from", micros("failed_ts"))
             .withColumn("_to", F.coalesce(micros("recovered_ts"), F.greatest("_last", "_from"), "_from")))
    hours = spans.select("qc_id", "failed_ts", "bench", "_from", "_to",
                         F.explode(F.sequence(hour(F.col("_from")), hour(F.col("_to")))).alias("_hour"))
    edge = (F.col("_hour") == hour(F.col("_from"))) | (F.col("_hour") == hour(F.col("_to")))
    rows = rows.withColumn("_hour", hour(F.col("_us")))
    per_hour = rows.groupBy("bench", "_hour").agg(F.count(F.lit(1)).alias("_n"), sum_us(F.col("tat_us")).alias("_sum"))
    inner = hours.where(~edge).join(per_hour, ["bench", "_hour"]).select("qc_id", "failed_ts", "bench", "_n", "_sum")
    ends = (rows.join(broadcast_if_small(hours.where(edge)), ["bench", "_hour"])
            .where(F.col("_us").between(F.col("_from"), F.col("_to")))
            .groupBy("qc_id", "failed_ts", "bench").agg(F.count(F.lit(1)).alias("_n"), sum_us(F.col("tat_us")).alias("_sum"))
            .select("qc_id", "failed_ts", "bench", "_n", "_sum"))
    key = ["qc_id", "failed_ts", "bench"]
    sums = inner.unionByName(ends).groupBy(*key).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    return spans.join(sums, key, "left").select(
        "qc_id", "bench", "failed_ts", "recovered_ts",
        ((micros("recovered_ts") - micros("failed_ts")) / F.lit(US_PER_MINUTE)).alias("recovery_min"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n"), mean_minutes(F.col("_sum"), F.col("_n")).alias("avg_tat"))


def check_near_fail_share(results: DataFrame, analytes: DataFrame, qc_events: DataFrame,
                          minutes: float = 60) -> DataFrame:
    """Share of all distinct results verified within the look-back after a bench failure.

    Specimens are not consulted; a result with an unknown test has no bench, is
    never flagged and stays in the denominator.
    """
    rows = results.select("result_id", "analyte_code", "verified_ts").distinct()
    benches = analyte_lookup(analytes).select("analyte_code", "bench")
    flagged = flag_near_fail(rows.join(benches, "analyte_code", "left"), qc_events, minutes=minutes)
    return (flagged.agg(F.count_if(F.col("near_fail")).alias("_hits"), F.count(F.lit(1)).alias("_n"))
            .select(pct(F.col("_hits"), F.col("_n")).alias("pct_results_near_fail")))
