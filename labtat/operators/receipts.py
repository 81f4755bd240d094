"""Receipt times of specimens, stored so that a small batch of results reads only its part.

Specimen ids rise with receipt time, so the results of one batch refer to few
ranges of ids.  The stored table has one folder per range; a batch opens the
folders that its own ids name, late results included, and no others.  Rows are
sorted by day of receipt and id within a file, so a reader that wants a few days
or a span of ids skips the pages of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.functions.time import unix_day
from labtat.operators.fact import distinct_results, distinct_specimens
from labtat.operators.joins import broadcast_if_small
from labtat.session import scratch_folder
from labtat.sources.sinks import write_parquet

RANGE_BITS = 24  # a folder holds the specimens that agree in all but the last 24 bits of their id
MOST_SPANS = 32  # each span of ids is a condition of its own; with more of them, whole folders are read
SCHEMA = "specimen_id long, received_ts timestamp, received_day long, id_range long"


def store_receipts(specimens: DataFrame, path: str) -> None:
    """Write the receipt time of each specimen; ranges that ``specimens`` names are replaced, others stay."""
    rows = distinct_specimens(specimens, ["specimen_id", "received_ts"]) \
        .withColumn("received_day", unix_day("received_ts")) \
        .withColumn("id_range", F.shiftright("specimen_id", RANGE_BITS))
    write_parquet(rows.hint("rebalance", "id_range").sortWithinPartitions("id_range", "received_day", "specimen_id"), path,
                  partition_by=["id_range"], dynamic=True)


def with_receipt(results: DataFrame, path: str) -> DataFrame:
    """``results`` with ``received_ts`` of their specimen; results without a stored specimen drop."""
    spark = results.sparkSession
    spans = (results.where("specimen_id is not null").groupBy(F.shiftright("specimen_id", RANGE_BITS))
             .agg(F.min("specimen_id"), F.max("specimen_id")).collect())
    receipts = spark.read.schema(SCHEMA).parquet(path).where(F.col("id_range").isin([s[0] for s in spans]))
    if 0 < len(spans) <= MOST_SPANS:
        receipts = receipts.where(reduce(or_, (F.col("specimen_id").between(low, high) for _, low, high in spans)))
    # Merged, as a broadcast for every batch would add up in Spark's driver.
    return results.join(receipts.drop("id_range", "received_day").hint("merge"), "specimen_id")


def receipts_around(results: DataFrame, path: str) -> DataFrame:
    """The stored receipts of the days on which ``results`` were verified and of the days before."""
    days = [r[0] for r in results.select(unix_day("verified_ts")).distinct().collect() if r[0] is not None]
    return (results.sparkSession.read.schema(SCHEMA).parquet(path)
            .where(F.col("received_day").isin(sorted({*days, *(d - 1 for d in days)}))).drop("received_day", "id_range"))


@contextmanager
def received(results: DataFrame, path: str, distinct: bool = False) -> Iterator[DataFrame]:
    """The rows of :func:`with_receipt`, to be used within the block, for results of a few days.

    A range of ids may span months, but most results are verified on the day of
    receipt or the next.  They are looked up among the specimens of those days, so
    no others are read; only results left over are looked up among all.  With
    ``distinct``, equal rows count once; they are removed where the lookup needs the
    rows anyway, after the days were read.
    """
    with scratch_folder(results.sparkSession, "receipts") as folder:
        rows = distinct_results(results, results.columns) if distinct else results
        looked_up = rows.join(receipts_around(results, path).hint("merge"), "specimen_id", "left")
        write_parquet(looked_up, f"{folder}/looked_up")
        rows = results.sparkSession.read.schema(looked_up.schema).parquet(f"{folder}/looked_up")
        # The few rows left over are used three times, so they are kept apart.
        write_parquet(rows.where("received_ts is null").drop("received_ts"), f"{folder}/left_over")
        left_over = broadcast_if_small(results.sparkSession.read.schema(results.schema).parquet(f"{folder}/left_over"))
        yield rows.where("received_ts is not null").unionByName(with_receipt(left_over, path))
