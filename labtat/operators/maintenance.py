"""Calibration what-ifs and report-time maintenance.

Calibration rescales each test's turnaround so its 95th percentile lands at a
chosen point of a target band.  It rewrites measured times, so its output is a
what-if table written beside the source, never over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.functions.time import US_PER_MINUTE, micros
from labtat.operators.fact import distinct_specimens
from labtat.operators.joins import broadcast_if_small
from labtat.operators.percentiles import (
    SCALE, exact_percentiles, interpolate, minutes_1dp, minutes_exact, order_statistics,
)
from labtat.session import checkpoint_root


def _u(u) -> Column:
    return u if isinstance(u, Column) else F.lit(float(u))


def scale_factor(p95_x100: Column, sla_min: Column, band, clamp, u) -> tuple[Column, Column]:
    """The wanted p95 in minutes and the clamped factor that leads to it.

    A zero p95 gives the upper clamp, because ``least`` skips the null ratio.
    """
    lo, hi = band
    p95, sla = minutes_exact(p95_x100), sla_min.cast("double")
    target = sla * F.lit(lo) + sla * F.lit(hi - lo) * _u(u)
    ratio = target / F.when(p95 != 0, p95)
    return target, F.greatest(F.lit(clamp[0]), F.least(F.lit(clamp[1]), ratio))


def p95_scale_factors(fact: DataFrame, band=(0.90, 0.96), clamp=(0.70, 1.30), u=0.5) -> DataFrame:
    """Per test: target p95 = ``sla_min x (lo + (hi - lo) x u)``, factor = target / p95, clamped.

    ``u`` (a number or Column) replaces a random draw in the band.
    """
    q = exact_percentiles(fact, ["analyte_code", "sla_min"], "tat_us", (0.95,))
    target, factor = scale_factor(F.col("_x100_0"), F.col("sla_min"), band, clamp, u)
    return q.select("analyte_code", "sla_min", minutes_exact(F.col("_x100_0")).alias("p95_min"),
                    target.alias("target_p95"), factor.alias("scale_factor"))


def rescale_us(tat_us: Column, factor: Column) -> Column:
    """Turnaround times a factor, rounded half away from zero to whole microseconds."""
    return F.round(tat_us.cast("double") * factor, 0).cast("long")


def calibrate_results(results: DataFrame, specimens: DataFrame, factors: DataFrame) -> DataFrame:
    """Distinct results with ``verified_ts`` moved to receipt + TAT x factor.

    Results without a specimen or without a factor keep their stored time; all
    other columns are unchanged.
    """
    cols = results.columns
    rows = results.repartition("specimen_id").distinct()  # the join below needs no further shuffle
    spec = distinct_specimens(specimens, ["specimen_id", "received_ts"])
    fac = broadcast_if_small(factors.select("analyte_code", "scale_factor").distinct())
    joined = rows.join(spec, "specimen_id", "left").join(fac, "analyte_code", "left")
    tat = micros("verified_ts") - micros("received_ts")
    moved = F.timestamp_micros(micros("received_ts") + rescale_us(tat, F.col("scale_factor")))
    new_ts = F.when(F.col("received_ts").isNotNull() & F.col("scale_factor").isNotNull(), moved) \
              .otherwise(F.col("verified_ts"))
    return joined.withColumn("verified_ts", new_ts).select(*cols)


def backfill_reported_ts(specimens: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct specimens with ``reported_ts`` set to the latest verification of their results.

    A specimen without results keeps its stored value.  Idempotent.
    """
    cols = specimens.columns
    last = results.groupBy("specimen_id").agg(F.max("verified_ts").alias("_last"))
    return (specimens.repartition("specimen_id").distinct().join(last, "specimen_id", "left")
            .withColumn("reported_ts", F.coalesce(F.col("_last"), F.col("reported_ts")))
            .select(*cols))


def calibrate_until_in_band(fact: DataFrame, band=(0.90, 0.96), clamp=(0.70, 1.30), u=0.5,
                            max_rounds: int = 10) -> DataFrame:
    """Repeat p95 calibration until every test's p95 is inside its band or ``max_rounds`` pass.

    Scaling by a positive factor and rounding keeps the order of the turnarounds,
    so the two values around a test's p95 stay the ones around it.  One pass over
    the fact reads them; all rounds then run on one row per test.
    """
    checkpoint_root(fact.sparkSession)
    lo_p, hi_p = (int(round(b * SCALE)) for b in band)
    around = order_statistics(fact, ["analyte_code", "sla_min"], "tat_us", (0.95,))
    p95 = lambda pair: interpolate(pair["low"], pair["high"], F.col("_p0.frac100"))

    def scaled(pair: Column) -> Column:
        _, factor = scale_factor(p95(pair), F.col("sla_min"), band, clamp, u)
        return F.struct(*(F.coalesce(rescale_us(pair[c], factor), pair[c]).alias(c) for c in ("low", "high")))

    start = F.array(F.struct(F.col("_p0.low").alias("low"), F.col("_p0.high").alias("high")))
    after = F.aggregate(F.array(*map(F.lit, range(max_rounds))), start,
                        lambda done, _: F.concat(done, F.array(scaled(F.element_at(done, -1)))))
    target_x100 = F.col("sla_min").cast("long") * F.lit(US_PER_MINUTE)
    rounds = (around.select("analyte_code", "sla_min", "_p0", F.posexplode(after).alias("rounds", "pair"))
              .select("analyte_code", "sla_min", "rounds", p95(F.col("pair")).alias("_x100"))
              .withColumn("in_band", F.col("_x100").between(target_x100 * lo_p, target_x100 * hi_p))
              .checkpoint())
    settled = rounds.groupBy("rounds").agg(F.bool_and("in_band").alias("all_in")).where(F.coalesce("all_in", F.lit(True)))
    last = settled.agg(F.min("rounds")).first()[0]
    return (rounds.where(F.col("rounds") == (max_rounds if last is None else last))
            .select("analyte_code", "sla_min", "rounds", minutes_1dp(F.col("_x100")).alias("p95_min"), "in_band")
            .orderBy("analyte_code"))


# ------------------------------------------------------------ table upkeep

def latest_per_key(df: DataFrame, key: str, order_col: str = "loaded_ts") -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (copies collapse).

    ``max_by`` over a struct keeps the whole row in one aggregate buffer per key,
    so the reduction is partial (map-side) and no key's rows are gathered.
    """
    cols = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(packed, F.struct(F.col(order_col), packed)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
            .select(*df.columns))


def merge_by_key(base: DataFrame, batch: DataFrame, key: str, order_col: str = "loaded_ts") -> DataFrame:
    """Upsert: batch rows replace base rows with the same key, new keys are inserted,
    other base rows stay.  Merging the same batch again gives the same table."""
    incoming = latest_per_key(batch, key, order_col)
    kept = base.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*base.columns))


def assign_keys(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Give each new row a fresh key above the largest existing one.

    Keys are ``max + 1 + monotonically_increasing_id()``: unique across tasks
    without a global sort.  Persist the result (write it) before child rows use
    it, so a recomputation cannot hand out different keys.
    """
    top = existing.agg(F.max(key).alias("_top")).first()["_top"]
    base = int(top) if top is not None else 0
    return (new.withColumn(key, F.lit(base + 1) + F.monotonically_increasing_id())
            .select(*existing.columns))
