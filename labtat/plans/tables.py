"""Table maintenance jobs: upserts, keyed appends and an incrementally kept daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.functions.rounding import mean_minutes, pct, sum_us
from labtat.functions.time import utc_date
from labtat.operators import fact as fact_ops
from labtat.operators.maintenance import assign_keys, merge_by_key
from labtat.operators.receipts import received
from labtat.sources.sinks import write_parquet
from labtat.sources.versioned import read_current, write_next


def upsert(spark: SparkSession, table_root: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into the current version of the table and publish the result
    as the next version; return the new current table."""
    merged = merge_by_key(read_current(spark, table_root), batch, key)
    write_next(merged, table_root)
    return read_current(spark, table_root)


def append_with_keys(spark: SparkSession, table_path: str, mapping_path: str, new: DataFrame,
                     key: str) -> DataFrame:
    """Bulk-append ``new`` rows (without keys) to the table at ``table_path``.

    The rows with their assigned keys are first written to ``mapping_path`` (the
    mapping child rows use), then appended to the table as new files; existing
    files are not rewritten.  Returns the mapping.
    """
    existing = spark.read.parquet(table_path)
    write_parquet(assign_keys(existing, new, key), mapping_path)
    mapping = spark.read.parquet(mapping_path)
    mapping.write.mode("append").parquet(table_path)
    return mapping


def update_daily_sla(spark: SparkSession, state_root: str, batch_results: DataFrame,
                     receipts: str, targets: DataFrame, batch_label: str) -> None:
    """Fold one load batch of results into the stored daily SLA summary.

    ``receipts`` is a folder written by ``store_receipts``, of which a batch reads
    only its own days, and ``targets`` the result of ``analyte_lookup``.  The batch's
    fact rows go to a ledger partitioned by receipt date and batch label, so
    rerunning a batch replaces its own files.  Then only the receipt
    dates the batch touches are re-summed from the ledger, counting each result
    once however often it was delivered, and rewritten in the summary (dynamic
    partition overwrite).  The summary keeps exact sums, not rounded values.
    """
    ledger_path, summary_path = f"{state_root}/ledger", f"{state_root}/summary"
    with received(batch_results.select(*fact_ops.RESULT_COLUMNS), receipts, distinct=True) as rows:
        fresh = (fact_ops.with_turnaround(rows.join(targets, "analyte_code"))
                 .select("result_id", utc_date("received_ts").alias("received_date"), "tat_us", "hit")
                 .withColumn("load_batch", F.lit(batch_label)))
        write_parquet(fresh, ledger_path, partition_by=["received_date", "load_batch"], dynamic=True)
    ledger = spark.read.schema(fresh.schema).parquet(ledger_path)
    touched = ledger.where(F.col("load_batch") == batch_label).select("received_date").distinct().collect()
    # Named dates let the reader open their folders only.
    counted = (ledger.where(F.col("received_date").isin([r[0] for r in touched]))
               .dropDuplicates(["received_date", "result_id"]))
    sums = counted.groupBy("received_date").agg(
        sum_us(F.col("tat_us")).alias("sum_us"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hit")).alias("hits"))
    write_parquet(sums, summary_path, partition_by=["received_date"], dynamic=True)


def read_daily_sla(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored daily summary with its rounded figures."""
    s = spark.read.parquet(f"{state_root}/summary")
    return (s.select("received_date", mean_minutes(F.col("sum_us"), F.col("n")).alias("avg_tat_min"),
                     pct(F.col("hits"), F.col("n")).alias("sla_hit_pct"), "n",
                     (F.col("n") - F.col("hits")).alias("misses"))
            .orderBy("received_date"))
