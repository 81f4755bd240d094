"""Live alerts for specimens that still have no result when the longest turnaround target has passed.

The state store keeps, per specimen, its own row and its first result, whichever
comes first.  Specimens still waiting are stored beside the checkpoint after each
micro-batch, so an alert needs no further row of that specimen.  The clock is the
load time that both feeds have reached: if one of them stands still, nothing is
called overdue for want of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtat.functions.time import US_PER_MINUTE, micros
from labtat.session import state_on_disk
from labtat.sources.schemas import SCHEMAS
from labtat.sources.sinks import write_parquet

ALERT = "specimen_id long, source_site string, priority string, received_ts timestamp, overdue_ts timestamp"


def _per_specimen(rows: DataFrame) -> DataFrame:
    """One row per specimen: its own row, its first result and how far both feeds had come with it."""
    return rows.groupBy("specimen_id").agg(F.max("specimen").alias("specimen"), F.max("came").alias("came"),
                                           F.min("answered").alias("answered"), F.max("done").alias("done"))


def overdue_specimens(specimens: DataFrame, results: DataFrame, analytes: DataFrame, out: str, checkpoint: str,
                      allowance: str = "10 minutes", trigger=None) -> StreamingQuery:
    """Append one alert per specimen without a result loaded by its deadline, once the deadline has passed.

    ``specimens`` and ``results`` are streams in load order; rows may lag behind
    their own feed by up to ``allowance``, and alerts wait that much longer.  Each
    micro-batch has its own ``batch_id`` partition in ``out``, which a replay replaces.
    """
    longest = (analytes.agg(F.max("tat_target_minutes")).first()[0] or 0) * US_PER_MINUTE
    deadline = F.timestamp_micros(micros("received_ts") + F.lit(longest))
    came = specimens.select("specimen_id", F.struct(deadline.alias("overdue_ts"), "received_ts", "source_site", "priority").alias("specimen"),
                            F.col("loaded_ts").alias("came"))
    done = results.select("specimen_id", F.col("loaded_ts").alias("answered"), F.col("loaded_ts").alias("done"))
    known = _per_specimen(came.unionByName(done, allowMissingColumns=True))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, waiting = batch.sparkSession, f"{checkpoint}/waiting"
        if batch_id:
            batch = _per_specimen(batch.unionByName(spark.read.schema(batch.schema).parquet(f"{waiting}/{batch_id - 1}")))
        batch = batch.persist()
        feeds = batch.agg(*(F.max(micros(c)) for c in ("came", "done"))).first()
        clock = None if None in feeds else min(feeds)
        late = F.coalesce(micros(F.col("specimen.overdue_ts") + F.expr(f"INTERVAL '{allowance}'")) <= F.lit(clock), F.lit(False))
        unanswered = batch.where("specimen_id is not null and specimen is not null") \
            .where("answered is null or answered > specimen.overdue_ts")
        # A row without a specimen keeps how far the feeds had come.
        reached = spark.range(1).select(*(F.timestamp_micros(F.lit(us).cast("long")).alias(c) for c, us in zip(("came", "done"), feeds)))
        write_parquet(unanswered.where(~late).unionByName(reached, allowMissingColumns=True), f"{waiting}/{batch_id}")
        alerts = unanswered.where(late).select("specimen_id", "specimen.source_site", "specimen.priority", "specimen.received_ts",
                                               "specimen.overdue_ts", F.lit(batch_id).alias("batch_id"))
        if batch_id:  # a later delivery of an overdue specimen raises no second alert
            raised = spark.read.schema(f"{ALERT}, batch_id int").parquet(out).where(F.col("batch_id") < batch_id)
            alerts = alerts.join(raised, "specimen_id", "left_anti")
        write_parquet(alerts, out, partition_by=["batch_id"], dynamic=True)
        batch.unpersist()

    writer = (known.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/stream")
              .trigger(**(trigger or {"availableNow": True})).foreachBatch(sink))
    with state_on_disk(known.sparkSession):
        return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of :func:`overdue_specimens`."""
    return spark.read.schema(f"{ALERT}, batch_id int").parquet(out).drop("batch_id")


def heartbeat(spark: SparkSession, folder: str, table: str, at: dt.datetime) -> None:
    """Tell the streams on ``folder`` that the feed has delivered everything loaded before ``at``.

    Quiet hours and the end of a feed bring no rows that would move the clock.
    The file holds one row with nothing but its load time.
    """
    row = {name: None for name in SCHEMAS[table].fieldNames()} | {"loaded_ts": at}
    spark.createDataFrame([tuple(row.values())], SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
