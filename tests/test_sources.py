"""Readers and sinks: declared schemas, key-range slicing, versioned tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from labtat import session
from labtat.session import FIRST_PARTITIONS, TASK_SHARE, scratch_folder
from labtat.sources import database, versioned
from labtat.sources.schemas import RESULTS
from labtat.sources.tables import SchemaMismatch, load_tables, read_table


@pytest.mark.parametrize("slices", [1, 2, 7, 64])
def test_range_slices_read_every_row_once(spark, odd, slices):
    results = load_tables(spark, odd).results
    # Add rows with a missing key and keys outside the bounds used for slicing.
    extra = spark.createDataFrame([(None,), (-5,), (10**15,)], "result_id long")
    rows = results.select("result_id").unionByName(extra)
    rows.createOrReplaceTempView("slice_check")
    lo, hi = results.agg(F.min("result_id"), F.max("result_id")).first()
    preds = database.range_predicates("result_id", lo, hi, slices)
    parts = [spark.sql(f"SELECT result_id FROM slice_check WHERE {p}") for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = sorted((r[0] is None, r[0] or 0) for r in union.collect())
    want = sorted((r[0] is None, r[0] or 0) for r in rows.collect())
    assert got == want


def test_credentials_come_from_configuration(spark):
    spark.conf.set(database.USER_KEY, "reader")
    try:
        assert database.connection_properties(spark)["user"] == "reader"
    finally:
        spark.conf.unset(database.USER_KEY)


def test_mistyped_column_is_an_error(spark, odd, tmp_path):
    bad = str(tmp_path / "t")
    load_tables(spark, odd).results.withColumn("verified_ts", F.col("verified_ts").cast("string")) \
        .write.parquet(f"{bad}/results.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "results")
    missing = str(tmp_path / "m")
    load_tables(spark, odd).results.drop("loaded_ts").write.parquet(f"{missing}/results.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, missing, "results")


def test_declared_schema_is_kept(spark, odd):
    assert load_tables(spark, odd).results.schema == RESULTS


def test_versioned_table_reads_latest_complete_version(spark, tmp_path):
    root = str(tmp_path / "table")
    versioned.write_next(spark.range(3), root)
    versioned.write_next(spark.range(5), root)
    assert versioned.versions(spark, root) == [0, 1]
    assert versioned.read_current(spark, root).count() == 5


def test_scratch_folder_goes_after_use(spark):
    with scratch_folder(spark, "kept-briefly") as folder:
        spark.range(3).write.parquet(f"{folder}/numbers")
        assert spark.read.parquet(f"{folder}/numbers").count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{folder}/numbers")


def test_larger_tables_make_more_tasks(spark, odd):
    """A task's share of shuffled data is bounded, unless the session was given a size of its own."""
    key, wanted = TASK_SHARE
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        load_tables(spark, odd)
        assert spark.conf.get(key) in (wanted, "16777216b")
        spark.conf.set(key, "5m")
        load_tables(spark, odd)
        assert spark.conf.get(key) in ("5m", "5242880b")
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def test_larger_tables_make_more_shuffle_partitions(spark, odd, monkeypatch):
    """Few partitions in the session's settings do not make a task's share grow with the tables."""
    before = spark.conf.get(FIRST_PARTITIONS, None)
    try:
        spark.conf.unset(FIRST_PARTITIONS)
        load_tables(spark, odd)
        assert spark.conf.get(FIRST_PARTITIONS, None) is None  # small tables need no more than the session has
        monkeypatch.setattr(session, "STORED_SHARE", 1000)
        load_tables(spark, odd)
        most = int(spark.conf.get(FIRST_PARTITIONS))
        assert most > int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.setattr(session, "STORED_SHARE", 2000)
        load_tables(spark, odd)
        assert int(spark.conf.get(FIRST_PARTITIONS)) == most
    finally:
        spark.conf.set(FIRST_PARTITIONS, before) if before else spark.conf.unset(FIRST_PARTITIONS)
