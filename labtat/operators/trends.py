"""Is it more than chance?  Lasting changes of a test's hit percentage, and sites that stand apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import pct
from labtat.functions.time import utc_date

MIN_DATES, STANDARD_ERRORS = 7, 3  # of a period between changes; of a change that counts


def periods(values: np.ndarray, first: int = 0) -> Iterator[tuple[int, int]]:
    """Half-open ranges of ``values`` between lasting changes of their mean.

    A range is cut where its two parts lie closest to their own means, if that is
    ``STANDARD_ERRORS`` better than one mean; both parts are then treated alike.
    """
    k, cuts = len(values), np.arange(MIN_DATES, len(values) - MIN_DATES + 1)
    if len(cuts):
        centred = values - values.mean()
        left = np.cumsum(centred)[cuts - 1]  # the right part sums to its negative
        whole = (centred ** 2).sum()
        within = whole - left ** 2 / cuts - left ** 2 / (k - cuts)
        best = int(np.argmin(np.round(within, 6)))  # equal but for rounding: the earliest
        if whole > 1e-9 and whole - within[best] >= STANDARD_ERRORS ** 2 * within[best] / (k - 2):
            yield from periods(values[:cuts[best]], first)
            yield from periods(values[cuts[best]:], first + int(cuts[best]))
            return
    yield first, first + k


def sla_change_points(fact: DataFrame) -> DataFrame:
    """Per test, the periods between lasting changes of its daily hit percentage, with the results of each.

    Results are first counted per test and receipt date; a test's dates, which
    the calendar bounds, are then searched in one place.
    """
    daily = fact.groupBy("analyte_code", utc_date("received_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        parts = [days[a:b] for a, b in periods((100 * days["hits"] / days["n"]).to_numpy())]
        return pd.DataFrame({"analyte_code": days["analyte_code"][0], "first_date": [p["date"].iloc[0] for p in parts],
                             "last_date": [p["date"].iloc[-1] for p in parts], "n": [p["n"].sum() for p in parts],
                             "hits": [p["hits"].sum() for p in parts]})

    return (daily.groupBy("analyte_code")
            .applyInPandas(split, "analyte_code string, first_date date, last_date date, n long, hits long")
            .select("analyte_code", "first_date", "last_date", "n", pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"))
            .orderBy("analyte_code", "first_date"))


def site_gap_interval(fact: DataFrame) -> DataFrame:
    """Per stored site: its hit percentage less that of all other sites, with a 95% interval.

    Results of one specimen are late together, so chance is judged by specimen:
    the spread is that of the specimens' hits around what their results would give
    on average.  It follows from sums of squares, so one pass serves all sites.
    """
    per_specimen = fact.groupBy("source_site", "specimen_id").agg(
        F.count(F.lit(1)).cast("double").alias("m"), F.count_if("hit").cast("double").alias("h"))
    names = ("n", "hits", "hh", "hm", "mm")
    sites = per_specimen.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("specimens"), F.sum("m").alias("n"), F.sum("h").alias("hits"),
        F.sum(F.col("h") * F.col("h")).alias("hh"), F.sum(F.col("h") * F.col("m")).alias("hm"), F.sum(F.col("m") * F.col("m")).alias("mm"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per site
    sites = sites.withColumns({f"rest_{c}": F.sum(c).over(everywhere) - F.col(c) for c in names})

    def share(of: str):
        return F.try_divide(F.col(f"{of}hits"), F.col(f"{of}n"))

    def variance(of: str):
        p = share(of)
        squares = F.col(f"{of}hh") - 2 * p * F.col(f"{of}hm") + p * p * F.col(f"{of}mm")
        return F.try_divide(F.greatest(squares, F.lit(0.0)), F.col(f"{of}n") * F.col(f"{of}n"))

    reach = 196 * F.sqrt(variance("") + variance("rest_"))
    return (sites.withColumns({"gap_pct": 100 * (share("") - share("rest_")), "reach": reach})
            .select("source_site", F.col("n").cast("long").alias("n"), "specimens", "gap_pct",
                    (F.col("gap_pct") - F.col("reach")).alias("low_pct"), (F.col("gap_pct") + F.col("reach")).alias("high_pct"),
                    (F.abs("gap_pct") > F.col("reach")).alias("beyond_chance"))
            .orderBy(F.col("source_site").asc_nulls_first()))
