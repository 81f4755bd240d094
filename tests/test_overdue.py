"""Overdue alerts come once, only after the deadline, and survive restarts."""

import datetime as dt

from labtat.session import STATE_STORE
from labtat.sources.schemas import RESULTS, SPECIMENS
from labtat.streaming import live, overdue

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def at(minute: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def specimen(number: int, received: float, loaded: float) -> tuple:
    """A made-up specimen."""
    return number, "p", at(received), at(received), at(received), None, "STAT", at(loaded)


def result(number: int, loaded: float) -> tuple:
    """A made-up result of the specimen with the same number."""
    return number, number, "ANY", None, None, "N", at(loaded), at(loaded)


def test_alerts_come_once_and_in_time(spark, tmp_path):
    analytes = spark.createDataFrame([("A", "chem", 30), ("B", "chem", 60)], "analyte_code string, bench string, tat_target_minutes int")
    steps = [
        # 1 is answered exactly at its deadline, 2 a minute late, 3 never; 5 has its result before its own row.
        ([specimen(1, 0, 1), specimen(2, 1, 2), specimen(3, 2, 3)], [result(5, 3)], None, []),
        ([specimen(1, 0, 1.5), specimen(5, 0, 50)], [result(1, 60)], None, []),
        ([specimen(4, 70, 100), specimen(6, 5, 100)], [result(2, 62), result(4, 100)], None, [2, 3, 6]),  # 6 was itself loaded after its deadline
        ([specimen(3, 2, 101), specimen(7, 100, 101)], [], 159, [2, 3, 6]),
        ([], [], 162, [2, 3, 6, 7]),
        ([specimen(3, 2, 501)], [result(3, 501)], 1000, [2, 3, 6, 7]),
    ]
    for specimens, results, quiet_until, want in steps:
        for table, schema, rows in (("specimens", SPECIMENS, specimens), ("results", RESULTS, results)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
            if quiet_until:
                overdue.heartbeat(spark, f"{tmp_path}/{table}", table, at(quiet_until))
        streams = [live.extract_stream(spark, f"{tmp_path}/{t}", t) for t in ("specimens", "results")]
        live.await_all(overdue.overdue_specimens(*streams, analytes, f"{tmp_path}/out", f"{tmp_path}/checkpoint", "1 second"))
        alerts = spark.read.schema(overdue.ALERT).parquet(f"{tmp_path}/out").orderBy("specimen_id").collect()
        assert [r["specimen_id"] for r in alerts] == want
    assert [(r["overdue_ts"] - r["received_ts"]).total_seconds() for r in alerts] == [3600] * 4


def test_needs_no_session_setting(spark, tmp_path):
    """Alerts also come in a session with Spark's own state store, whose setting is left as it was."""
    key, own = STATE_STORE[0], "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, own)
    try:
        for table, schema, rows in (("specimens", SPECIMENS, [specimen(1, 0, 1), specimen(2, 0, 500)]), ("results", RESULTS, [result(2, 500)])):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}")
        analytes = spark.createDataFrame([("A", "chem", 30)], "analyte_code string, bench string, tat_target_minutes int")
        streams = [live.extract_stream(spark, f"{tmp_path}/{t}", t) for t in ("specimens", "results")]
        live.await_all(overdue.overdue_specimens(*streams, analytes, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        assert spark.conf.get(key) == own
    finally:
        spark.conf.set(key, before)
    assert sorted(r["specimen_id"] for r in overdue.read_alerts(spark, f"{tmp_path}/out").collect()) == [1, 2]
