"""The per-result turnaround fact, the base of every SLA operator.

A result's turnaround (TAT) runs from the specimen's receipt to the result's
verification; it meets its target (a *hit*) when it is at most the test's
``tat_target_minutes``, equality and negative turnaround included.  The shift
is the receipt shift, by UTC hour.

Plan at scale: results and specimens are both hash-partitioned on
``specimen_id`` once; repeated rows collapse inside that partitioning (rows
equal in their key are copies, so keeping one row per key drops only copies;
deduplicating specimens on their key rather than on whole rows lets Catalyst
prune every specimen column a query does not use) and the sort-merge
join on ``specimen_id`` reuses it without a second shuffle.  The test table is
broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.functions.time import elapsed_us, minutes_from_us, shift_of, US_PER_MINUTE
from labtat.operators.joins import broadcast_if_small
from labtat.sources.tables import LabTables

RESULT_COLUMNS = ["result_id", "specimen_id", "analyte_code", "verified_ts"]
SPECIMEN_COLUMNS = ["specimen_id", "source_site", "priority", "collected_ts", "received_ts"]

SLA_RESULT_COLUMNS = ["result_id", "specimen_id", "source_site", "shift", "analyte_code",
                      "sla_min", "tat_min", "hit", "received_ts", "verified_ts"]


def distinct_results(results: DataFrame, columns=None) -> DataFrame:
    """One row per stored result, partitioned by ``specimen_id`` for the fact join.

    The key ``result_id`` is itself among the columns, so deduplicating whole
    rows (a hash aggregate) prunes as much as deduplicating on the key would.
    """
    cols = list(columns or RESULT_COLUMNS)
    return results.select(*cols).repartition("specimen_id").distinct()


def distinct_specimens(specimens: DataFrame, columns=None) -> DataFrame:
    """One row per stored specimen, partitioned by ``specimen_id``.

    Deduplicating on the key keeps the other columns as plain aggregates, so
    those a query never reads are pruned from the scan and the shuffle.
    """
    cols = list(columns or SPECIMEN_COLUMNS)
    rows = specimens.select(*cols).repartition("specimen_id")
    return rows.dropDuplicates(["specimen_id"]) if "specimen_id" in cols else rows.distinct()


def analyte_lookup(analytes: DataFrame) -> DataFrame:
    """Test code, bench and target, deduplicated and broadcast when small."""
    look = (analytes.select("analyte_code", "bench", F.col("tat_target_minutes").alias("sla_min"))
            .distinct())
    return broadcast_if_small(look)


def with_turnaround(df: DataFrame) -> DataFrame:
    """Add ``tat_us``, ``tat_min``, ``hit`` and ``shift`` to joined result rows."""
    tat_us = elapsed_us("received_ts", "verified_ts")
    return (df.withColumn("tat_us", tat_us)
              .withColumn("tat_min", minutes_from_us(F.col("tat_us")))
              .withColumn("hit", F.col("tat_us") <= F.col("sla_min").cast("long") * F.lit(US_PER_MINUTE))
              .withColumn("shift", shift_of("received_ts")))


def build_fact(results: DataFrame, specimens: DataFrame, analytes: DataFrame, result_extra=(), specimen_extra=()) -> DataFrame:
    """Distinct results joined to distinct specimens and tests on exact stored values.

    Columns: result_id, specimen_id, analyte_code, verified_ts, source_site,
    priority, collected_ts, received_ts, bench, sla_min, tat_us, tat_min, hit, shift.
    Unmatched rows drop (inner joins).  The ``extra`` columns are carried along.
    """
    joined = (distinct_results(results, [*RESULT_COLUMNS, *result_extra])
              .join(distinct_specimens(specimens, [*SPECIMEN_COLUMNS, *specimen_extra]), "specimen_id")
              .join(analyte_lookup(analytes), "analyte_code"))
    return with_turnaround(joined)


def fact_from(tables: LabTables) -> DataFrame:
    return build_fact(tables.results, tables.specimens, tables.analytes)


def sla_result(fact: DataFrame) -> DataFrame:
    """One row per verified result with site, shift, target, turnaround and hit."""
    return fact.select(*SLA_RESULT_COLUMNS)
