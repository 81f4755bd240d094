"""Structured Streaming jobs over landing folders of lab extract files.

Sources are folders where extract files land, usually but not always in load order.
Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted without losing or double-counting rows, and every job
runs as ordinary micro-batches (``trigger`` defaults to processing everything
available, then stopping; pass ``{"processingTime": "1 minute"}`` to keep it
running).

Repeated deliveries of a row are identical, so the first copy of each key counts
and later ones are dropped.  A file may land days behind the others; a watermark
would silently drop its rows, so the keys seen stay in the state store, which
every stream keeps on disk (RocksDB) rather than in memory.

Summaries are republished after each micro-batch with ``foreachBatch``, from a
streaming aggregate in complete mode or, where results need their specimen, from
stored running totals.  Both hold one row per group (shift, hour, window),
bounded by the calendar, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtat.functions.rounding import WIDE, mean_minutes, pct, sum_us
from labtat.functions.time import US_PER_HOUR, hour_start, micros
from labtat.operators import fact as fact_ops
from labtat.operators.joins import broadcast_if_small
from labtat.operators.qc import flag_near_fail
from labtat.operators.receipts import with_receipt
from labtat.session import state_on_disk
from labtat.sources.schemas import ABNORMAL_FLAGS, PRIORITIES, SCHEMAS
from labtat.sources.sinks import write_parquet

KEYS = {"results": "result_id", "specimens": "specimen_id"}


def extract_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the extract files landing in ``folder`` under the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def dedupe(stream: DataFrame, table: str) -> DataFrame:
    """Drop repeated deliveries, however late they land."""
    return stream.dropDuplicates([KEYS[table]])


def _start(df: DataFrame, checkpoint: str, mode: str, trigger, sink=None, path: str | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer = writer.foreachBatch(sink) if sink is not None else writer.format("parquet").option("path", path)
    with state_on_disk(df.sparkSession):
        return writer.start()


def _publish_hours(batch: DataFrame, hour: str, open_hours: int, path: str, shown: str = "true") -> None:
    """Rewrite the hourly summary, marking the hours whose lateness allowance has passed.

    The clock is the newest load time seen (``_loaded`` per group), so a replayed
    batch closes the same hours again.  Groups that are not ``shown`` only move the clock.
    """
    batch = batch.persist()
    clock = batch.agg(F.max(micros("_loaded"))).first()[0] or 0
    closed = micros(hour) + F.lit(open_hours * US_PER_HOUR) <= F.lit(clock)
    write_parquet(batch.where(shown).withColumn("closed", closed).drop("_loaded"), path)
    batch.unpersist()


def read_hours(spark: SparkSession, path: str, finished: bool = False) -> DataFrame:
    """The closed hours of a summary; once the feed has ended (``finished``), the open ones too."""
    hours = spark.read.parquet(path)
    return (hours if finished else hours.where("closed")).drop("closed")


# ------------------------------------------------------------------ ingest

def results_bad_rule(analytes: DataFrame):
    """Rule for streamed results: no verification time, an unknown flag or an unknown test."""
    codes = analytes.select("analyte_code").where(F.col("analyte_code").isNotNull()).distinct()
    # Known test codes: a dimension, size-checked once when the rule is built.
    known_codes = broadcast_if_small(codes.withColumn("_known", F.lit(True)))

    def mark(batch: DataFrame) -> DataFrame:
        known = batch.join(known_codes, "analyte_code", "left")
        bad = (F.col("verified_ts").isNull()
               | (F.col("abnormal_flag").isNotNull() & ~F.col("abnormal_flag").isin(*ABNORMAL_FLAGS))
               | F.col("_known").isNull())
        return known.withColumn("_bad", bad).drop("_known")
    return mark


def specimens_bad_rule():
    """Rule for streamed specimens: a null anywhere, an unknown priority or times out of order."""
    def mark(batch: DataFrame) -> DataFrame:
        any_null = F.lit(False)
        for c in SCHEMAS["specimens"].fieldNames():
            any_null = any_null | F.col(c).isNull()
        bad = (any_null | ~F.col("priority").isin(*PRIORITIES)
               | (F.col("received_ts") < F.col("collected_ts"))
               | (F.col("reported_ts") < F.col("received_ts")))
        return batch.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    return mark


def ingest(stream: DataFrame, table: str, mark, target: str, quarantine: str, checkpoint: str,
           trigger=None) -> StreamingQuery:
    """Append each good row once to ``target`` and bad rows to ``quarantine``.

    Each micro-batch writes into its own ``batch_id`` partition with dynamic
    overwrite, so replaying a batch after a failure rewrites the same files.
    """
    columns = SCHEMAS[table].fieldNames()

    def sink(batch: DataFrame, batch_id: int) -> None:
        marked = mark(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        for path, cond in ((target, ~F.col("_bad")), (quarantine, F.col("_bad"))):
            (marked.where(cond).select(*columns, "batch_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
        marked.unpersist()

    return _start(dedupe(stream, table), checkpoint, "append", trigger, sink=sink)


def read_ingested(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The ingested table without its batch partition column."""
    return spark.read.parquet(target).select(*SCHEMAS[table].fieldNames())


# ------------------------------------------------------------- live facts

def _batch_facts(batch: DataFrame, receipts: str, targets: DataFrame) -> DataFrame:
    """New results with receipt time, test and turnaround; reads only the receipts that they name."""
    return fact_ops.with_turnaround(with_receipt(batch, receipts).join(targets, "analyte_code"))


def _add_up(sums: DataFrame, batch_id: int, keys: list[str], totals: str) -> DataFrame:
    """Totals per ``keys`` of all micro-batches so far; the column ``_loaded`` keeps its latest time.

    Every batch has a folder of its own and adds to the one before it, so a
    replayed batch counts once.
    """
    if batch_id:
        sums = sums.unionByName(sums.sparkSession.read.schema(sums.schema).parquet(f"{totals}/{batch_id - 1}"))
    total = sums.groupBy(*keys).agg(*((F.max if c == "_loaded" else F.sum)(c).alias(c)
                                      for c in sums.columns if c not in keys))
    write_parquet(total, f"{totals}/{batch_id}")
    return sums.sparkSession.read.schema(total.schema).parquet(f"{totals}/{batch_id}")


def sla_by_shift(results_stream: DataFrame, receipts: str, analytes: DataFrame, out: str,
                 checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the per-shift SLA triple current from exact running sums.

    ``receipts`` is a folder written by ``store_receipts``; it is looked up anew
    for each micro-batch, so specimens stored meanwhile are found.
    """
    rows = dedupe(results_stream, "results").select(*fact_ops.RESULT_COLUMNS)
    targets = fact_ops.analyte_lookup(analytes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sums = _batch_facts(batch, receipts, targets).groupBy("shift").agg(
            sum_us(F.col("tat_us")).cast(WIDE).alias("_sum_us"), F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("hit")).alias("_hits"))
        total = _add_up(sums, batch_id, ["shift"], f"{checkpoint}/totals")
        batch.unpersist()
        write_parquet(total.select("shift", mean_minutes(F.col("_sum_us"), F.col("_n")).alias("avg_tat_min"),
                                   pct(F.col("_hits"), F.col("_n")).alias("sla_hit_pct"), F.col("_n").alias("n")), out)
    return _start(rows, f"{checkpoint}/stream", "append", trigger, sink=sink)


def order_sla_by_shift(results_stream: DataFrame, specimens: DataFrame, analytes: DataFrame, out: str,
                       checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the per-shift share of fully on-time specimens current.

    Per-specimen state: each specimen is remembered once as an order and once
    more if any of its results missed, so a late result can flip it.
    """
    rows = dedupe(results_stream, "results").select(*fact_ops.RESULT_COLUMNS)
    fact = fact_ops.with_turnaround(rows.join(fact_ops.distinct_specimens(specimens), "specimen_id")
                                    .join(fact_ops.analyte_lookup(analytes), "analyte_code"))
    kinds = F.when(F.col("hit"), F.array(F.lit("order"))).otherwise(F.array(F.lit("order"), F.lit("miss")))
    events = fact.select("specimen_id", "shift", F.explode(kinds).alias("kind")).dropDuplicates(["kind", "specimen_id"])
    agg = events.groupBy("shift").agg(F.count_if(F.col("kind") == "order").alias("orders"),
                                      F.count_if(F.col("kind") == "miss").alias("_missed"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select("shift", pct(F.col("orders") - F.col("_missed"), F.col("orders")).alias("order_sla_pct"),
                      "orders")
         .write.mode("overwrite").parquet(out))
    return _start(agg, checkpoint, "complete", trigger, sink=sink)


def qc_near_fail_alerts(results_stream: DataFrame, receipts: str, analytes: DataFrame,
                        qc_events: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each streamed result verified within an hour after a bench failure, once.

    ``receipts`` is a folder written by ``store_receipts``.  Each micro-batch has
    its own ``batch_id`` partition in ``out``, which a replay replaces.
    """
    rows = dedupe(results_stream, "results").select(*fact_ops.RESULT_COLUMNS)
    targets = fact_ops.analyte_lookup(analytes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        alerts = flag_near_fail(_batch_facts(batch, receipts, targets), qc_events).where("near_fail") \
            .select("result_id", "bench", "verified_ts", F.lit(batch_id).alias("batch_id"))
        write_parquet(alerts, out, partition_by=["batch_id"], dynamic=True)
        batch.unpersist()
    return _start(rows, checkpoint, "append", trigger, sink=sink)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of :func:`qc_near_fail_alerts`; none before the first."""
    return spark.read.schema("result_id long, bench string, verified_ts timestamp, batch_id int").parquet(out) \
        .drop("batch_id")


def hourly_sla(results_stream: DataFrame, receipts: str, analytes: DataFrame, out: str,
               checkpoint: str, lateness_hours: int = 2, trigger=None) -> StreamingQuery:
    """Per (verification hour, test): hit percentage over results loaded before the
    hour's end plus ``lateness_hours``; later rows are left out by rule.

    Every row moves the clock that closes hours, also one that came too late or
    has no specimen.  ``receipts`` is a folder written by ``store_receipts``.
    """
    rows = dedupe(results_stream, "results").select(*fact_ops.RESULT_COLUMNS, "loaded_ts") \
        .withColumn("window_start", hour_start("verified_ts"))
    in_time = micros("loaded_ts") < micros("window_start") + F.lit((1 + lateness_hours) * US_PER_HOUR)
    targets, keys = fact_ops.analyte_lookup(analytes), ["window_start", "analyte_code"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sums = _batch_facts(batch.where(in_time), receipts, targets).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("hit")).alias("_hits"))
        # Stored first: a plan that reads the batch twice would run the deduplication again.
        write_parquet(sums, f"{checkpoint}/sums/{batch_id}")
        sums = batch.sparkSession.read.schema(sums.schema).parquet(f"{checkpoint}/sums/{batch_id}")
        clock = batch.groupBy(*keys).agg(F.max("loaded_ts").alias("_loaded"))
        total = _add_up(clock.join(sums, keys, "left"), batch_id, keys, f"{checkpoint}/totals")
        batch.unpersist()
        hours = total.select(*keys, "n", pct(F.col("_hits"), F.col("n")).alias("sla_hit_pct"), "_loaded")
        _publish_hours(hours, "window_start", 1 + lateness_hours, out, shown="n > 0")
    return _start(rows, f"{checkpoint}/stream", "append", trigger, sink=sink)


def hourly_intake_late(specimens_stream: DataFrame, out: str, late_out: str, checkpoint: str,
                       close_after_hours: int = 6, trigger=None) -> list[StreamingQuery]:
    """Hourly intake where an hour closes ``close_after_hours`` after it ends.

    A specimen is on time when loaded before its hour's end plus the allowance;
    later rows are counted as late and also appended to a side table.  Two
    queries share the source: the hourly summary and the late-row side table.
    """
    rows = dedupe(specimens_stream, "specimens").withColumn("hr", hour_start("received_ts"))
    late = micros("loaded_ts") >= micros("hr") + F.lit((1 + close_after_hours) * US_PER_HOUR)
    flagged = rows.withColumn("late", late)
    agg = flagged.groupBy("hr").agg(F.count_if(~F.col("late")).alias("received_count"),
                                    F.count_if(F.col("late")).alias("late_count"),
                                    F.max("loaded_ts").alias("_loaded"))
    summary = _start(agg, f"{checkpoint}/summary", "complete", trigger,
                     sink=lambda batch, batch_id: _publish_hours(batch, "hr", 1 + close_after_hours, out))
    side = _start(flagged.where(F.col("late")).drop("late"), f"{checkpoint}/late", "append", trigger,
                  path=late_out)
    return [summary, side]


def rolling_intake(specimens_stream: DataFrame, out: str, checkpoint: str, hours: int = 6,
                   trigger=None) -> StreamingQuery:
    """Sliding ``hours``-hour intake windows, sliding by one hour, on UTC hour boundaries."""
    rows = dedupe(specimens_stream, "specimens")
    agg = rows.groupBy(F.window("received_ts", f"{hours} hours", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("received_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "received_count").write.mode("overwrite").parquet(out))
    return _start(agg, checkpoint, "complete", trigger, sink=sink)


def await_all(queries) -> None:
    """Wait until every query has processed what is available and stopped."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
