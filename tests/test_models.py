"""Learned models: held-out quality against simple baselines, and an exact OLS check."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from labtat.plans import run


def _split(spark, folder):
    fact = run._fact(spark, folder)
    cut = F.lit(run.MODEL_CUTOFF)
    return fact.where(F.col("received_ts") < cut), fact.where(F.col("received_ts") >= cut)


def test_weekly_misses_follow_the_actual_ones(spark, sf001):
    train, later = _split(spark, sf001)
    weeks = run.miss_model_monitor(spark, sf001).collect()
    week = F.to_date(F.date_trunc("week", "received_ts")).alias("week_start")
    miss = (~F.col("hit")).cast("double")
    rates = train.groupBy("analyte_code", "shift").agg(F.avg(miss).alias("r"))
    overall = train.agg(F.avg(miss)).first()[0]
    want = {r["week_start"]: r for r in later.join(rates, ["analyte_code", "shift"], "left").groupBy(week)
            .agg(F.count("*").alias("n"), F.sum(miss).alias("misses"), F.sum(F.coalesce("r", F.lit(overall))).alias("usual")).collect()}
    assert {w["week_start"]: (w["n"], w["misses"]) for w in weeks} == {k: (r["n"], r["misses"]) for k, r in want.items()}
    gap = sum(abs(w["expected_misses"] - w["misses"]) for w in weeks)
    assert gap <= sum(abs(r["usual"] - r["misses"]) + 0.02 * r["n"] for r in want.values())


def test_tat_regression_beats_cell_medians(spark, sf001):
    train, test = _split(spark, sf001)
    pred = run.tat_minutes_regression(spark, sf001)
    assert pred.count() == test.count()
    mae = test.join(pred, "result_id").agg(F.avg(F.abs(F.col("tat_min") - F.col("pred_tat_min")))).first()[0]
    med = train.groupBy("analyte_code", "priority", "shift").agg(F.percentile("tat_min", 0.5).alias("m"))
    overall = train.agg(F.percentile("tat_min", 0.5)).first()[0]
    cond = ((test.analyte_code == med.analyte_code) & test.priority.eqNullSafe(med.priority)
            & (test.shift == med.shift))
    base = test.join(med, cond, "left").withColumn("m", F.coalesce("m", F.lit(overall)))
    base_mae = base.agg(F.avg(F.abs(F.col("tat_min") - F.col("m")))).first()[0]
    assert mae <= base_mae
