"""The test-by-shift scorecard: matrix, cell means, best and worst cells, insight lines.

Cells are the rows of ``sla_by_analyte_shift`` with their hit percentage
already rounded to 2 decimals; every cell weighs the same regardless of its
result count.  Percentages are handled as integer hundredths so means and gaps
round exactly.  The cell table has at most (tests x shifts) rows, so the
whole-table windows below run on a tiny, already aggregated input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtat.functions.rounding import round_ratio
from labtat.functions.time import SHIFTS


def _hundredths(col: str = "sla_hit_pct"):
    return F.round(F.col(col) * 100, 0).cast("long")


def sla_matrix(cells: DataFrame) -> DataFrame:
    """One row per test with Day, Evening and Night cell percentages (null where absent),
    ordered by the mean of the row's non-null cells, best first, ties by test."""
    wide = cells.groupBy("analyte_code").pivot("shift", list(SHIFTS)).agg(F.first("sla_hit_pct"))
    for s in SHIFTS:
        if s not in wide.columns:
            wide = wide.withColumn(s, F.lit(None).cast("double"))
    present = [F.when(F.col(s).isNotNull(), 1).otherwise(0) for s in SHIFTS]
    total = [F.coalesce(F.round(F.col(s) * 100, 0).cast("long"), F.lit(0)) for s in SHIFTS]
    row_mean = reduce(lambda a, b: a + b, total).cast("double") / reduce(lambda a, b: a + b, present)
    return (wide.withColumn("_mean", row_mean)
            .orderBy(F.col("_mean").desc(), "analyte_code")
            .select("analyte_code", *[F.col(s).cast("double").alias(s) for s in SHIFTS]))


def sla_cell_mean(cells: DataFrame) -> DataFrame:
    """Unweighted mean of the cell percentages, 2 decimals; null without cells."""
    return (cells.agg(F.sum(_hundredths()).alias("_s"), F.count(F.lit(1)).alias("_c"))
            .select(round_ratio(F.col("_s"), F.col("_c") * 100, 2).alias("overall_mean")))


def sla_top_cells(cells: DataFrame, k: int = 3) -> DataFrame:
    """The k best cells, ties by test then shift."""
    return (cells.orderBy(F.col("sla_hit_pct").desc(), "analyte_code", "shift").limit(k)
            .select("analyte_code", "shift", "sla_hit_pct"))


def sla_bottom_cells(cells: DataFrame, k: int = 3) -> DataFrame:
    """The k worst cells and their gap below the unweighted cell mean (1 decimal)."""
    everything = Window.partitionBy()
    with_mean = (cells.withColumn("_h", _hundredths())
                 .withColumn("_s", F.sum("_h").over(everything))
                 .withColumn("_c", F.count(F.lit(1)).over(everything)))
    gap = round_ratio(F.col("_s") - F.col("_h") * F.col("_c"), F.col("_c") * 100, 1)
    return (with_mean.orderBy("sla_hit_pct", "analyte_code", "shift").limit(k)
            .select("analyte_code", "shift", "sla_hit_pct", gap.alias("below_mean")))


def sla_shift_summary(cells: DataFrame) -> DataFrame:
    """Unweighted mean of cell percentages per shift, best first."""
    return (cells.groupBy("shift").agg(F.sum(_hundredths()).alias("_s"), F.count(F.lit(1)).alias("_c"))
            .select("shift", round_ratio(F.col("_s"), F.col("_c") * 100, 2).alias("sla_hit_pct"))
            .orderBy(F.col("sla_hit_pct").desc(), "shift"))


def sla_insights(cells: DataFrame, k: int = 3) -> DataFrame:
    """Ordered plain-text lines: overall cell mean, best and worst cells, shift means."""
    overall = sla_cell_mean(cells).select(
        F.lit(1).alias("section"), F.lit(1).alias("position"),
        F.format_string("Mean target hit rate over test and shift cells: %.2f%%", F.col("overall_mean"))
        .alias("line"))
    rank_top = Window.orderBy(F.col("sla_hit_pct").desc(), "analyte_code", "shift")
    top = sla_top_cells(cells, k).select(
        F.lit(2).alias("section"), F.row_number().over(rank_top).alias("position"),
        F.format_string("Best cell: %s on %s shift at %.2f%%", "analyte_code", "shift", "sla_hit_pct")
        .alias("line"))
    rank_low = Window.orderBy("sla_hit_pct", "analyte_code", "shift")
    low = sla_bottom_cells(cells, k).select(
        F.lit(3).alias("section"), F.row_number().over(rank_low).alias("position"),
        F.format_string("Weakest cell: %s on %s shift at %.2f%%, %.1f points below the cell mean",
                        "analyte_code", "shift", "sla_hit_pct", "below_mean").alias("line"))
    rank_shift = Window.orderBy(F.col("sla_hit_pct").desc(), "shift")
    shifts = sla_shift_summary(cells).select(
        F.lit(4).alias("section"), F.row_number().over(rank_shift).alias("position"),
        F.format_string("%s shift: %.2f%% mean over its test cells", "shift", "sla_hit_pct").alias("line"))
    return overall.unionByName(top).unionByName(low).unionByName(shifts).orderBy("section", "position")
