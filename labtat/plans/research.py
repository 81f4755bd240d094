"""Turnaround data for outside research: no patient, specimen or result ids, and no rare combinations."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.functions.rounding import round_ratio
from labtat.functions.time import US_PER_DAY, US_PER_MINUTE, hour_start, micros
from labtat.operators import fact as fact_ops
from labtat.operators.joins import broadcast_if_small
from labtat.session import checkpoint_root
from labtat.sources.sinks import write_parquet
from labtat.sources.tables import LabTables

GROUP = ["source_site", "priority", "analyte_code"]
MAX_WEEKS = 52


def patient_mask(secret: str):
    """A function of the patient id that gives a keyed digest and a number of weeks, both fixed per patient.

    It runs in Python because a secret inside a Spark expression would stand in
    query plans, and with them in Spark's event log.
    """
    if not secret:
        raise ValueError("a release needs a secret")

    @F.pandas_udf("patient_key string, weeks int")
    def mask(patient: pd.Series) -> pd.DataFrame:
        digests = {p: hmac.digest(secret.encode(), p.encode(), hashlib.sha256) for p in patient.unique()}
        keys = {p: (d[:20].hex(), 1 + int.from_bytes(d[20:], "big") % MAX_WEEKS) for p, d in digests.items()}
        return pd.DataFrame([keys[p] for p in patient], columns=["patient_key", "weeks"])
    return mask


def research_release(tables: LabTables, secret: str, out_dir: str, min_patients: int = 5) -> DataFrame:
    """Write ``release`` and the counts of ``report`` (rows released and withheld) under ``out_dir``; return the release.

    Rows without a patient are no part of it.  A site, priority and test with fewer than
    ``min_patients`` patients are withheld together.  Each patient's times move back by
    whole weeks, so weekdays, hours and distances between a patient's rows stay.
    """
    spark = tables.results.sparkSession
    checkpoint_root(spark)
    # Coalesced because Python may see rows before the filter does.
    patient = F.lower(F.trim(F.coalesce("patient_id", F.lit(""))))
    masked = (tables.specimens.where(F.trim("patient_id") != "")
              .withColumn("mask", patient_mask(secret)(patient)).select("*", "mask.*"))
    fact = fact_ops.build_fact(tables.results, masked, tables.analytes, specimen_extra=["patient_key", "weeks"])
    moved = F.timestamp_micros(micros(hour_start("received_ts")) - F.col("weeks").cast("long") * F.lit(7 * US_PER_DAY))
    rows = fact.select("patient_key", *GROUP, moved.alias("received_hr"), "shift",
                       round_ratio(F.col("tat_us"), F.lit(US_PER_MINUTE), 0).cast("long").alias("tat_min"), "hit").checkpoint()
    rare = (rows.select("patient_key", *GROUP).distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("patients"))
            .where(F.col("patients") < min_patients).select(*(F.col(c).alias(f"_{c}") for c in GROUP)))
    same = [rows[c].eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    write_parquet(rows.join(broadcast_if_small(rare), same, "left_anti"), f"{out_dir}/release")
    release = spark.read.parquet(f"{out_dir}/release")
    kept = release.count()
    report = spark.range(1).select(F.lit(kept).alias("released"), F.lit(rows.count() - kept).alias("withheld"))
    write_parquet(report, f"{out_dir}/report")
    return release
