"""Evening pickup times that keep the lab's busiest hour as quiet as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.functions.time import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, micros
from labtat.operators import fact as fact_ops
from labtat.operators.joins import broadcast_if_small

PICKUP_HOUR = 18
OFFSETS_MIN = (-60, -30, 0, 30, 60)


def receipts_by_offset(specimens: DataFrame, sites: DataFrame, offsets=OFFSETS_MIN) -> DataFrame:
    """Per site: ``loads``, the receipts expected in each UTC hour of day, one list of 24 per pickup offset.

    Hospitals bring specimens at once, clinics with the evening's pickup or after it.
    """
    sites = broadcast_if_small(sites.distinct())
    rows = fact_ops.distinct_specimens(specimens, ["specimen_id", "source_site", "collected_ts"])
    collected = micros("collected_ts")
    midnight = collected - F.pmod(collected, F.lit(US_PER_DAY))

    def hour(offset: int):
        pickup = midnight + F.lit(PICKUP_HOUR * US_PER_HOUR + offset * US_PER_MINUTE)
        sent = F.when(F.col("is_hospital"), collected).otherwise(F.greatest(collected, pickup))
        return F.floor(F.pmod(sent + F.col("courier_min").cast("long") * US_PER_MINUTE, F.lit(US_PER_DAY)) / US_PER_HOUR).cast("int")

    # Specimens with the same hours under every offset are summed up before offsets are told apart.
    counts = (rows.join(sites, rows["source_site"] == sites["site"])
              .groupBy("site", F.array(*map(hour, offsets)).alias("hours")).agg(F.count(F.lit(1)).alias("n"))
              .select("site", "n", F.posexplode("hours").alias("choice", "hour"))
              .groupBy("site", "choice", "hour").agg(F.sum("n").alias("n")))
    loads = counts.groupBy("site").agg(F.collect_list(F.struct("choice", "hour", "n")).alias("loads"))
    return sites.join(loads, "site", "left").select("site", "is_hospital", "loads")


def lowest_peak(fixed: np.ndarray, options: np.ndarray) -> tuple[int, list[int]]:
    """Choose one row of each ``options[i]`` so that the largest hour of their sum with ``fixed`` is smallest.

    An exact search that gives up a branch once some stretch of hours must hold too
    much on average.  Its time can grow fast with the number of clinics, not with specimens.
    """
    hours = options.shape[2]
    spans = [(a, b) for a in range(hours) for b in range(a + 1, hours + 1)]
    inside = np.array([[a <= h < b for a, b in spans] for h in range(hours)], dtype=np.int64)
    widths = inside.sum(axis=0)
    order = np.argsort(-options.max(axis=(1, 2)), kind="stable")  # large clinics first
    sums = options[order] @ inside
    rest = np.vstack([np.cumsum(sums.min(axis=1)[::-1], axis=0)[::-1], np.zeros((1, len(spans)), np.int64)])
    best = [int((fixed + options.max(axis=1).sum(axis=0)).max()) + 1, []]

    def search(place: int, load: np.ndarray, chosen: list[int]) -> None:
        if place == len(order):
            best[:] = [int(load[widths == 1].max()), chosen]
            return
        loads = load + sums[place]
        bounds = (-(-(loads + rest[place + 1]) // widths)).max(axis=1)
        for choice in np.argsort(bounds, kind="stable"):
            if bounds[choice] >= best[0]:
                break
            search(place + 1, loads[choice], [*chosen, int(choice)])

    search(0, fixed @ inside, [])
    plan = [0] * len(order)
    for clinic, choice in zip(order, best[1]):
        plan[clinic] = choice
    return best[0], plan


def courier_stagger_plan(specimens: DataFrame, sites: DataFrame, offsets=OFFSETS_MIN) -> DataFrame:
    """Per clinic: its pickup offset in the plan with the lowest possible peak, that peak, and the one without offsets."""
    rows = receipts_by_offset(specimens, sites, offsets).orderBy("site").collect()  # 24 hours per site and offset
    loads = np.zeros((len(rows), len(offsets), 24), dtype=np.int64)
    for i, row in enumerate(rows):
        for choice, hour, n in row["loads"] or ():
            loads[i, choice, hour] = n
    clinic = np.array([not r["is_hospital"] for r in rows], dtype=bool)
    fixed = loads[~clinic, 0].sum(axis=0)
    peak, plan = lowest_peak(fixed, loads[clinic])
    current = int((fixed + loads[clinic, offsets.index(0)].sum(axis=0)).max())
    names = [r["site"] for r in rows if not r["is_hospital"]]
    return specimens.sparkSession.createDataFrame(
        [(name, offsets[choice], peak, current) for name, choice in zip(names, plan)],
        "site string, pickup_offset_min int, peak long, current_peak long")
