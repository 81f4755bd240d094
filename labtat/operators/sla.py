"""SLA rollups over the turnaround fact.

Every rollup shares one plan shape: a partial (map-side) hash aggregate of
``(sum of tat_us, count, hit count)`` per group, one small shuffle of the
partial states, then exact rounding of the ratios.  Hot groups (the emergency
site, the busiest test) cost nothing extra because only partial sums move.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, sum_us
from labtat.functions.time import iso_weekday, utc_date, utc_hour


def _order(col: str, nulls: str = "last", descending: bool = False):
    c = F.col(col)
    if descending:
        return c.desc_nulls_last() if nulls == "last" else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls == "last" else c.asc_nulls_first()


def summarize(fact: DataFrame, keys, mean_name: str = "avg_tat_min",
              pct_name: str = "sla_hit_pct", n_name: str = "n", misses_name: str | None = None) -> DataFrame:
    """Mean turnaround (1 decimal), hit percentage (2 decimals) and count per group."""
    keys = list(keys)
    agg = fact.groupBy(*keys).agg(
        sum_us(F.col("tat_us")).alias("_sum_us"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("hit")).alias("_hits"),
    )
    cols = [*keys,
            mean_minutes(F.col("_sum_us"), F.col("_n")).alias(mean_name),
            pct(F.col("_hits"), F.col("_n")).alias(pct_name),
            F.col("_n").alias(n_name)]
    if misses_name:
        cols.append((F.col("_n") - F.col("_hits")).alias(misses_name))
    return agg.select(*cols)


def sla_overall(fact: DataFrame) -> DataFrame:
    """Share of all fact results that hit, one row; null on an empty fact."""
    return (fact.agg(F.count_if(F.col("hit")).alias("_hits"), F.count(F.lit(1)).alias("_n"))
                .select(pct(F.col("_hits"), F.col("_n")).alias("overall_result_sla_pct")))


def sla_by_shift(fact: DataFrame) -> DataFrame:
    """SLA triple per receipt shift, best first (ties by shift)."""
    return summarize(fact, ["shift"]).orderBy(F.col("sla_hit_pct").desc(), F.col("shift").asc())


def sla_by_site(fact: DataFrame) -> DataFrame:
    """SLA triple per stored collection site, best first (ties by site, null last)."""
    return (summarize(fact, ["source_site"])
            .orderBy(F.col("sla_hit_pct").desc(), _order("source_site", "last")))


def sla_by_analyte_shift(fact: DataFrame) -> DataFrame:
    """SLA triple per observed (test, shift) pair: the scorecard cells."""
    return summarize(fact, ["analyte_code", "shift"]).orderBy("analyte_code", "shift")


def sla_by_priority(fact: DataFrame) -> DataFrame:
    """STAT against ROUTINE (and stored variants) under the same per-test targets."""
    return (summarize(fact, ["priority"], mean_name="avg_tat", pct_name="sla_pct")
            .orderBy(_order("priority", "last")))


def sla_by_site_shift(fact: DataFrame) -> DataFrame:
    """SLA triple per (site, receipt shift)."""
    return (summarize(fact, ["source_site", "shift"])
            .orderBy(_order("source_site", "last"), "shift"))


def sla_by_analyte_priority(fact: DataFrame) -> DataFrame:
    """SLA triple per (test, stored priority), to check STAT really is faster."""
    return (summarize(fact, ["analyte_code", "priority"])
            .orderBy("analyte_code", _order("priority", "last")))


def sla_by_day(fact: DataFrame) -> DataFrame:
    """Daily trend by UTC receipt date, with the miss count."""
    return (summarize(fact.withColumn("received_date", utc_date("received_ts")), ["received_date"],
                      misses_name="misses")
            .orderBy("received_date"))


def sla_weekday_shift(fact: DataFrame) -> DataFrame:
    """SLA triple by ISO weekday (Monday 1) and shift of receipt."""
    return (summarize(fact.withColumn("iso_weekday", iso_weekday("received_ts")), ["iso_weekday", "shift"])
            .orderBy("iso_weekday", "shift"))


def _order_rollup(fact: DataFrame, key: str) -> DataFrame:
    """Per specimen: did all its fact results hit?  Then per ``key``.

    The first aggregate is keyed by specimen_id, so it runs inside the fact's
    specimen_id partitioning without another shuffle.
    """
    orders = fact.groupBy("specimen_id", key).agg(F.bool_and("hit").alias("all_hit"))
    return (orders.groupBy(key)
            .agg(F.count_if(F.col("all_hit")).alias("_hits"), F.count(F.lit(1)).alias("orders"))
            .select(key, pct(F.col("_hits"), F.col("orders")).alias("order_sla_pct"), "orders"))


def order_sla_by_shift(fact: DataFrame) -> DataFrame:
    """Share of specimens whose every result hit, per receipt shift, best first."""
    return _order_rollup(fact, "shift").orderBy(F.col("order_sla_pct").desc(), "shift")


def order_sla_by_site(fact: DataFrame) -> DataFrame:
    """Share of fully on-time specimens per stored site, best first (null site first on ties)."""
    return (_order_rollup(fact, "source_site")
            .orderBy(F.col("order_sla_pct").desc(), _order("source_site", "first")))


def _misses(fact: DataFrame, keys) -> DataFrame:
    """Miss counts per group with each group's share of all misses (total taken first)."""
    per = fact.where(~F.col("hit")).groupBy(*keys).agg(F.count(F.lit(1)).alias("miss_ct"))
    # The total is a window over an already aggregated, small table.
    total = F.sum("miss_ct").over(Window.partitionBy())
    return per.withColumn("pct_of_misses", pct(F.col("miss_ct"), total))


def miss_pareto(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k (test, shift) cells holding the largest share of all misses."""
    return (_misses(fact, ["analyte_code", "shift"])
            .orderBy(F.col("pct_of_misses").desc(), "analyte_code", "shift")
            .limit(k)
            .select("analyte_code", "shift", "miss_ct", "pct_of_misses"))


def miss_pareto_by_site(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k (site, test) pairs with the most misses and their share of all misses."""
    return (_misses(fact, ["source_site", "analyte_code"])
            .orderBy(F.col("miss_ct").desc(), _order("source_site", "first"), "analyte_code")
            .limit(k)
            .select("source_site", "analyte_code", "miss_ct", "pct_of_misses"))


def check_hit_band(fact: DataFrame, lo: float = 0.80, hi: float = 0.99) -> DataFrame:
    """Tests whose unrounded hit fraction lies outside the inclusive band [lo, hi]."""
    per = fact.groupBy("analyte_code").agg(F.count_if(F.col("hit")).alias("_hits"),
                                           F.count(F.lit(1)).alias("_n"))
    # Compare exactly in decimals: hits < lo * n or hits > hi * n.
    lo_n = F.lit(Decimal(str(lo))) * F.col("_n")
    hi_n = F.lit(Decimal(str(hi))) * F.col("_n")
    outside = (F.col("_hits") < lo_n) | (F.col("_hits") > hi_n)
    return (per.where(outside)
               .select("analyte_code", (F.col("_hits") / F.col("_n")).alias("hit"))
               .orderBy("analyte_code"))


def sla_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """SLA triple per UTC hour of receipt (0-23), finer than the three shifts."""
    return (summarize(fact.withColumn("receipt_hour", utc_hour("received_ts")), ["receipt_hour"])
            .orderBy("receipt_hour"))


def sla_by_bench(fact: DataFrame) -> DataFrame:
    """SLA triple per bench of the test, best first (ties by bench).

    The bench is the unit that is staffed and runs QC, so this is where a
    target miss becomes a staffing or instrument question.
    """
    return summarize(fact, ["bench"]).orderBy(F.col("sla_hit_pct").desc(), _order("bench", "last"))


def tat_stage_breakdown(fact: DataFrame) -> DataFrame:
    """Per (site, test): mean transport and in-lab minutes and transport's share of the total.

    Transport runs from collection to lab receipt, in-lab time from receipt to
    verification (the turnaround the target measures).  The share is
    ``100 x sum(transport) / sum(transport + in-lab)``, exact to 2 decimals,
    null when the total is zero.  Only partial sums per group are shuffled.
    """
    transport_us = F.unix_micros("received_ts") - F.unix_micros("collected_ts")
    agg = fact.groupBy("source_site", "analyte_code").agg(
        sum_us(transport_us).alias("_transport"),
        sum_us(F.col("tat_us")).alias("_in_lab"),
        F.count(F.lit(1)).alias("n"),
    )
    return (agg.select("source_site", "analyte_code", "n",
                       mean_minutes(F.col("_transport"), F.col("n")).alias("avg_transport_min"),
                       mean_minutes(F.col("_in_lab"), F.col("n")).alias("avg_in_lab_min"),
                       pct(F.col("_transport"), F.col("_transport") + F.col("_in_lab")).alias("transport_share_pct"))
            .orderBy(_order("source_site", "last"), "analyte_code"))
