"""Files that land far behind the others reach the streams' results like any other."""

import datetime as dt
import re

from pyspark.sql import functions as F

from labtat.operators import receipts
from labtat.operators.fact import analyte_lookup
from labtat.plans import tables
from labtat.sources.schemas import RESULTS
from labtat.streaming import live

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def result(number: int, day: int) -> tuple:
    """A made-up result, loaded an hour after its verification."""
    verified = START + dt.timedelta(days=day)
    return (number, number, "CMP", None, None, "N", verified, verified + dt.timedelta(hours=1))


def test_late_file_is_ingested_once(spark, tmp_path):
    analytes = spark.createDataFrame([("CMP", "chem", 60)], "analyte_code string, bench string, tat_target_minutes int")
    days = [[result(1, 5), result(2, 5)], [result(3, 9)], [result(4, 0), result(1, 5)]]  # the last file is the oldest
    for rows in days:
        spark.createDataFrame(rows, RESULTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = live.extract_stream(spark, f"{tmp_path}/landing", "results", files_per_batch=1)
        live.await_all(live.ingest(stream, "results", live.results_bad_rule(analytes), f"{tmp_path}/target",
                                   f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"))
    stored = live.read_ingested(spark, f"{tmp_path}/target", "results")
    assert sorted(r["result_id"] for r in stored.collect()) == [1, 2, 3, 4]


def test_open_hours_are_held_back(spark, tmp_path):
    specimens = spark.createDataFrame([(i, "p", t, t, t, "A", "STAT", t) for i, t in enumerate(
        START + dt.timedelta(hours=h) for h in (0, 1, 8))], live.SCHEMAS["specimens"])
    specimens.write.parquet(f"{tmp_path}/landing")
    stream = live.extract_stream(spark, f"{tmp_path}/landing", "specimens")
    live.await_all(live.hourly_intake_late(stream, f"{tmp_path}/hours", f"{tmp_path}/late", f"{tmp_path}/checkpoint"))
    assert live.read_hours(spark, f"{tmp_path}/hours").count() == 2
    assert live.read_hours(spark, f"{tmp_path}/hours", finished=True).count() == 3


def store(spark, rows, path) -> str:
    """Receipts of made-up specimens, given as (id, hour of receipt)."""
    specimens = spark.createDataFrame([(i, "p", t, t, t, "A", "STAT", t) for i, t in (
        (i, START + dt.timedelta(hours=h)) for i, h in rows)], live.SCHEMAS["specimens"])
    receipts.store_receipts(specimens, path)
    return path


def test_batch_reads_only_its_receipts(spark, tmp_path):
    far = 5 << receipts.RANGE_BITS
    path = store(spark, [(1, 0), (far, 3), (far, 3), (far + 1, 4)], f"{tmp_path}/receipts")
    batch = spark.createDataFrame([(far,), (far + 2,)], "specimen_id long")
    found = receipts.with_receipt(batch, path)
    assert [r["specimen_id"] for r in found.collect()] == [far]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*id_range#\d+L = 5\)", plan)
    assert receipts.with_receipt(batch.limit(0), path).count() == 0
    store(spark, [(1, 7)], path)  # one range is replaced, the other stays
    assert spark.read.parquet(path).count() == 3


def test_receipts_are_not_broadcast_per_batch(spark, tmp_path, capsys):
    """Even a small store of receipts is merged: copies of it for every batch would add up in Spark's driver."""
    path = store(spark, [(1, 0), (2, 3)], f"{tmp_path}/receipts")
    receipts.with_receipt(spark.createDataFrame([(7, 1)], "result_id long, specimen_id long"), path).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_batch_shuffles_only_receipts_of_its_days(spark, tmp_path):
    """Late results, those without a time and those verified before receipt still find their specimen."""
    path = store(spark, [(i, 24 * i) for i in range(40)], f"{tmp_path}/receipts")
    at = lambda day: START + dt.timedelta(days=day, hours=1)
    batch = spark.createDataFrame([(5, at(5)), (5, at(5)), (6, at(7)), (7, at(20)), (8, None), (9, at(6)), (99, at(5)), (None, at(5))],
                                  "specimen_id long, verified_ts timestamp")
    with receipts.received(batch, path) as found:
        assert sorted(r["specimen_id"] for r in found.collect()) == [5, 5, 6, 7, 8, 9]
    with receipts.received(batch, path, distinct=True) as found:
        assert sorted(r["specimen_id"] for r in found.collect()) == [5, 6, 7, 8, 9]
    assert sorted(r["specimen_id"] for r in receipts.receipts_around(batch.where("specimen_id = 5"), path).collect()) == [4, 5]


def test_lookup_skips_receipts_of_other_days_and_ids(spark, tmp_path):
    """Files are sorted by day and id, and both lookups give the reader limits by which it skips pages."""
    path = store(spark, [(i, 24 * (i % 7)) for i in range(40)], f"{tmp_path}/receipts")
    for file in {r[0] for r in spark.read.parquet(path).selectExpr("_metadata.file_path").collect()}:
        stored = [(r["received_day"], r["specimen_id"]) for r in spark.read.parquet(file).collect()]
        assert stored == sorted(stored)
    pushed = lambda df: re.search(r"PushedFilters: \[.*?\], ReadSchema", df._jdf.queryExecution().executedPlan().toString()).group()
    batch = spark.createDataFrame([(5, START), (9, START), (None, None)], "specimen_id long, verified_ts timestamp")
    assert "received_day" in pushed(receipts.receipts_around(batch, path))
    found = receipts.with_receipt(batch, path)
    assert "GreaterThanOrEqual(specimen_id,5)" in pushed(found) and "LessThanOrEqual(specimen_id,9)" in pushed(found)
    assert sorted(r["specimen_id"] for r in found.collect()) == [5, 9]
    # More spans than are worth a condition each: the folders are read whole.
    wide = spark.range(receipts.MOST_SPANS + 1).select((F.col("id") * (1 << receipts.RANGE_BITS) + 3).alias("specimen_id"))
    assert [r["specimen_id"] for r in receipts.with_receipt(wide, path).collect()] == [3]


def test_daily_summary_over_odd_batches(spark, tmp_path):
    """Repeated, late and unmatched results and null keys; made-up rows of (result, specimen, minutes after receipt)."""
    path, root = store(spark, [(1, 0), (2, 24), (3, 48)], f"{tmp_path}/receipts"), f"{tmp_path}/daily"
    analytes = spark.createDataFrame([("CMP", "chem", 60)], "analyte_code string, bench string, tat_target_minutes int")
    first = [(10, 1, 30), (10, 1, 30), (11, 2, 90), (12, 99, 5), (13, None, 5), (14, 3, None)]
    late = [(10, 1, 30), (15, 1, 7 * 1440), (16, 2, 60)]

    def load(rows, label) -> list[tuple]:
        made = [(r, s, "CMP", None, None, "N", None if m is None else START + dt.timedelta(days=(s or 1) - 1, minutes=m), START)
                for r, s, m in rows]
        tables.update_daily_sla(spark, root, spark.createDataFrame(made, RESULTS), path, analyte_lookup(analytes), label)
        return [(r["received_date"].day, r["n"], r["misses"]) for r in tables.read_daily_sla(spark, root).collect()]

    assert load(first, "a") == [(3, 1, 0), (4, 1, 1), (5, 1, 1)]
    assert load(late, "b") == load(late, "b") == [(3, 2, 1), (4, 2, 1), (5, 1, 1)]


def test_any_row_closes_hours(spark, tmp_path):
    """The clock also follows results that have no specimen; batches add up across restarts."""
    path = store(spark, [(1, 0), (2, 0)], f"{tmp_path}/receipts")
    analytes = spark.createDataFrame([("CMP", "chem", 60)], "analyte_code string, bench string, tat_target_minutes int")
    for rows in [[(1, 1, 0.5)], [(2, 2, 0.9), (1, 1, 0.5)], [(3, 99, 8)]]:  # result, specimen, hour of verification
        made = [(r, s, "CMP", None, None, "N", t, t) for r, s, t in (
            (r, s, START + dt.timedelta(hours=h)) for r, s, h in rows)]
        spark.createDataFrame(made, RESULTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = live.extract_stream(spark, f"{tmp_path}/landing", "results", files_per_batch=1)
        live.await_all(live.hourly_sla(stream, path, analytes, f"{tmp_path}/hours", f"{tmp_path}/checkpoint"))
        closed = live.read_hours(spark, f"{tmp_path}/hours").collect()
        assert len(closed) == (rows[0][0] == 3)
    assert (closed[0]["n"], closed[0]["sla_hit_pct"]) == (2, 100.0)
    assert live.read_hours(spark, f"{tmp_path}/hours", finished=True).count() == 1


def test_state_partitions_follow_the_cores(spark, tmp_path):
    """Every micro-batch opens each partition of the state, so a session with many does not pass them on."""
    key, most = "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.createDataFrame([(1, "p", START, START, START, "A", "STAT", START)], live.SCHEMAS["specimens"]).write.parquet(f"{tmp_path}/landing")
    spark.conf.set(key, 3 * most)
    try:
        live.await_all(live.rolling_intake(live.extract_stream(spark, f"{tmp_path}/landing", "specimens"), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        assert spark.conf.get(key) == str(3 * most)
    finally:
        spark.conf.set(key, before)
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == most


def test_restart_replays_no_earlier_batches(spark, tmp_path):
    """Each batch leaves state that a restarted stream opens as it is, without logs of changes to go through."""
    for number in range(2):
        row = (number, "p", START, START, START, "A", "STAT", START)
        spark.createDataFrame([row], live.SCHEMAS["specimens"]).write.mode("append").parquet(f"{tmp_path}/landing")
        live.await_all(live.rolling_intake(live.extract_stream(spark, f"{tmp_path}/landing", "specimens"), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    stored = [p.suffix for p in (tmp_path / "checkpoint/state").rglob("*") if p.is_file()]
    assert ".zip" in stored and ".changelog" not in stored
