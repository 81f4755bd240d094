"""Expected-time models and schedule enrichment from the lab's business rules.

The rules are deterministic: where the lab's planning assumptions draw a
random amount (courier handling, pickup offset, processing spread), the
amount is an argument, a number or a Column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, sum_us
from labtat.functions.time import (
    US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, add_minutes, day_start, is_weekend, micros, utc_minute,
)
from labtat.operators.joins import broadcast_if_small
from labtat.operators.qc import flag_near_fail

# Scheduled QC hours per bench and day.
QC_SLOT_HOURS = (9, 15, 21)
# Clinics send a batch pickup at this UTC hour of the collection day.
PICKUP_HOUR = 18
# Tests run in hourly batches (they wait for the next whole hour).
BATCHED_TESTS = ("A1C", "LIPID")


def _num(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def qc_schedule(analytes: DataFrame, qc_events: DataFrame, hours=QC_SLOT_HOURS) -> DataFrame:
    """Expected QC slots: every stored bench x every UTC date of the QC period x ``hours``.

    The output is inherently the product of benches, days and hours; it is
    generated by exploding the day and hour sequences on each bench row.
    """
    bounds = qc_events.agg(F.min(micros("event_ts")).alias("_lo"), F.max(micros("event_ts")).alias("_hi"))
    first_day = ((F.col("_lo") - F.pmod(F.col("_lo"), F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("long")
    last_day = ((F.col("_hi") - F.pmod(F.col("_hi"), F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("long")
    benches = analytes.select("bench").distinct()
    # A global aggregate is exactly one row: each bench row looks up the QC period
    # and expands it into its own day and hour slots.
    slots = (benches.join(F.broadcast(bounds.where(F.col("_lo").isNotNull())), how="inner", on=F.lit(True))
             .select("bench", F.explode(F.sequence(first_day, last_day)).alias("_day"))
             .select("bench", "_day", F.explode(F.array(*[F.lit(h) for h in hours])).alias("_h")))
    slot_us = F.col("_day") * F.lit(US_PER_DAY) + F.col("_h").cast("long") * F.lit(US_PER_HOUR)
    return slots.select("bench", F.timestamp_micros(slot_us).alias("slot_ts")).orderBy("bench", "slot_ts")


def qc_schedule_adherence(analytes: DataFrame, qc_events: DataFrame, minutes: float = 60,
                          hours=QC_SLOT_HOURS) -> DataFrame:
    """Per bench: expected slots with no QC run of any severity in ``[slot, slot + minutes)``.

    Runs are reduced to per-(bench, bucket) earliest and latest times; a slot in
    bucket k is covered when latest(k) >= slot or earliest(k + 1) < slot + L.
    """
    look_us = int(round(minutes * US_PER_MINUTE))
    slots = qc_schedule(analytes, qc_events, hours)
    ev = micros("event_ts")
    runs = (qc_events.where(F.col("bench").isNotNull() & F.col("event_ts").isNotNull())
            .select(F.col("bench").alias("_qb"), ev.alias("_ev"))
            .withColumn("_k", ((F.col("_ev") - F.pmod(F.col("_ev"), F.lit(look_us))) / F.lit(look_us)).cast("long"))
            .groupBy("_qb", "_k").agg(F.min("_ev").alias("_first"), F.max("_ev").alias("_last")))
    here = runs.select("_qb", "_k", "_last")
    after = runs.select("_qb", (F.col("_k") - 1).alias("_k"), F.col("_first").alias("_next_first"))
    buckets = broadcast_if_small(here.join(after, ["_qb", "_k"], "full_outer"))
    s_us = micros("slot_ts")
    keyed = slots.withColumn("_s", s_us).withColumn(
        "_k", ((F.col("_s") - F.pmod(F.col("_s"), F.lit(look_us))) / F.lit(look_us)).cast("long"))
    joined = keyed.join(buckets, (keyed["bench"] == buckets["_qb"]) & (keyed["_k"] == buckets["_k"]), "left")
    covered = (F.coalesce(F.col("_last") >= F.col("_s"), F.lit(False))
               | F.coalesce(F.col("_next_first") < F.col("_s") + F.lit(look_us), F.lit(False)))
    agg = joined.groupBy("bench").agg(F.count(F.lit(1)).alias("slots"),
                                      F.count_if(~covered).alias("missed_slots"))
    return (agg.withColumn("missed_pct", pct(F.col("missed_slots"), F.col("slots"))).orderBy("bench"))


def pseudonymize(df: DataFrame, key_col: str = "patient_id", salt: str = "", out: str = "patient_key") -> DataFrame:
    """Add a salted one-way surrogate: lower-case hex SHA-1 of the key's UTF-8 text then the salt.

    A surrogate key, not an anonymity guarantee.
    """
    return df.withColumn(out, F.sha1(F.concat(F.col(key_col).cast("string"), F.lit(salt))))


def pseudonymize_patients(specimens: DataFrame, salt: str) -> DataFrame:
    """One row per distinct specimen with its patient surrogate key."""
    rows = specimens.select("specimen_id", "patient_id").distinct()
    return pseudonymize(rows, "patient_id", salt).select("specimen_id", "patient_key")


def expected_receipt(specimens: DataFrame, sites: DataFrame, handling_min=0, pickup_offset_min=0) -> DataFrame:
    """Expected lab receipt from courier time and, for clinics, the evening batch pickup.

    Hospital sites: collection + courier + handling.  Clinics: the later of that
    and 18:00 UTC on the collection day + pickup offset + courier.
    """
    rows = specimens.select("specimen_id", "source_site", "collected_ts", "received_ts").distinct()
    site = broadcast_if_small(sites.select(F.col("site").alias("source_site"), "courier_min", "is_hospital")
                              .distinct())
    joined = rows.join(site, "source_site")
    direct = add_minutes("collected_ts", F.col("courier_min") + _num(handling_min))
    pickup = add_minutes(day_start("collected_ts"),
                         F.lit(PICKUP_HOUR * 60) + _num(pickup_offset_min) + F.col("courier_min"))
    expected = F.when(F.col("is_hospital"), direct).otherwise(F.greatest(direct, pickup))
    return joined.select("specimen_id", "source_site", "collected_ts", "received_ts",
                         expected.alias("expected_received_ts"))


def receipt_delay_vs_expected(specimens: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: actual against expected transport time, and the share received late."""
    e = expected_receipt(specimens, sites)
    transit = micros("received_ts") - micros("collected_ts")
    expected = micros("expected_received_ts") - micros("collected_ts")
    agg = e.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("n"),
        sum_us(transit).alias("_t"),
        sum_us(expected).alias("_e"),
        F.count_if(F.col("received_ts") > F.col("expected_received_ts")).alias("_late"),
    )
    return (agg.select("source_site", "n",
                       mean_minutes(F.col("_t"), F.col("n")).alias("avg_transit_min"),
                       mean_minutes(F.col("_e"), F.col("n")).alias("avg_expected_transit_min"),
                       pct(F.col("_late"), F.col("n")).alias("late_pct"))
            .orderBy("source_site"))


def expected_processing(fact: DataFrame, u=0.5) -> DataFrame:
    """Expected verification time per result from the processing rules.

    proc_factor = test term x shift term x weekend term x priority term;
    base_min = target x proc_factor + batch wait; expected = receipt + base_min.
    """
    u = _num(u)
    batched = F.col("analyte_code").isin(*BATCHED_TESTS)
    test_term = F.when(batched, F.lit(0.40) + F.lit(0.10) * u).otherwise(F.lit(0.60) + F.lit(0.12) * u)
    # Receipt shift terms: Night 0.90, Evening 0.95, Day 1.05.
    shift_term = (F.when(F.col("shift") == "Night", F.lit(0.90))
                  .when(F.col("shift") == "Evening", F.lit(0.95))
                  .otherwise(F.lit(1.05)))
    weekend_term = F.when(is_weekend("received_ts"), F.lit(1.03)).otherwise(F.lit(1.0))
    priority_term = F.when(F.col("priority") == "STAT", F.lit(0.50)).otherwise(F.lit(1.0))
    proc = test_term * shift_term * weekend_term * priority_term
    wait = F.when(batched, F.pmod(F.lit(60) - utc_minute("received_ts"), F.lit(60))).otherwise(F.lit(0))
    out = (fact.withColumn("proc_factor", proc)
           .withColumn("batch_wait_min", wait.cast("int"))
           .withColumn("base_min", F.col("sla_min").cast("double") * F.col("proc_factor")
                       + F.col("batch_wait_min").cast("double")))
    return out.withColumn("expected_verified_ts", add_minutes("received_ts", F.col("base_min")))


def apply_qc_hold(df: DataFrame, qc_events: DataFrame, ts_col: str = "expected_verified_ts",
                  hold_min: float = 60, minutes: float = 60) -> DataFrame:
    """Add ``held`` (a bench failure within ``minutes`` before ``ts_col``) and ``held_ts``.

    The hold is applied once, on the pre-hold time; the held time is not re-tested.
    """
    flagged = flag_near_fail(df, qc_events, ts_col=ts_col, minutes=minutes, out="held")
    held_ts = F.when(F.col("held"), add_minutes(ts_col, F.lit(float(hold_min)))).otherwise(F.col(ts_col))
    return flagged.withColumn("held_ts", held_ts)


def tat_vs_expected(fact: DataFrame, qc_events: DataFrame, u=0.5) -> DataFrame:
    """Per test: actual turnaround against the processing rules plus QC holds."""
    held = apply_qc_hold(expected_processing(fact, u), qc_events)
    exp_us = micros("held_ts") - micros("received_ts")
    agg = held.groupBy("analyte_code").agg(
        F.count(F.lit(1)).alias("n"),
        sum_us(F.col("tat_us")).alias("_a"),
        sum_us(exp_us).alias("_e"),
        F.count_if(F.col("verified_ts") > F.col("held_ts")).alias("_later"),
    )
    return (agg.select("analyte_code", "n",
                       mean_minutes(F.col("_a"), F.col("n")).alias("avg_tat_min"),
                       mean_minutes(F.col("_e"), F.col("n")).alias("avg_expected_min"),
                       pct(F.col("_later"), F.col("n")).alias("later_pct"))
            .orderBy("analyte_code"))
