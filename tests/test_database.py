"""Sliced database reads: every row once, whatever the key gaps, nulls and slice count."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from labtat.sources.database import range_predicates, read_results, read_specimens
from labtat.sources.schemas import RESULTS, SPECIMENS

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
PROPS = {"driver": DERBY}


def _stage(spark, rows, schema, table):
    """Copy rows into a private in-memory Derby database (inside this process) and return its URL."""
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]}"
    df = spark.createDataFrame(rows, schema)
    df = df.toDF(*[c.upper() for c in df.columns])
    (df.write.format("jdbc").option("url", f"{url};create=true").option("dbtable", table)
     .option("driver", DERBY).mode("overwrite").save())
    return url


def _t(minute):
    return dt.datetime(2025, 3, 1, 8, 0) + dt.timedelta(minutes=minute)


# Made-up results for the test: wide gaps in result_id, a repeated row, a negative key
# and nulls in the optional columns.
RESULT_ROWS = [
    (1, 10, "GLU", Decimal("5.1000"), "mmol/L", "N", _t(30), _t(40)),
    (2, 10, "K", None, None, None, _t(31), _t(41)),
    (2, 10, "K", None, None, None, _t(31), _t(41)),
    (-5, 11, "NA", Decimal("140.0000"), "mmol/L", "H", _t(50), _t(60)),
    (1000, 12, "HGB", Decimal("13.2500"), "g/dL", "L", _t(70), _t(90)),
    (1001, 12, "PLT", Decimal("250.0000"), "10^9/L", "N", _t(71), _t(91)),
    (999999, 13, "INR", Decimal("1.1000"), None, "N", _t(120), _t(200)),
]


def test_predicates_cover_every_key_once():
    preds = range_predicates("k", 3, 1000, 7)
    assert len(preds) == 7
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM range(-20, 1100) r(k) UNION ALL SELECT NULL")
    total = 0
    for p in preds:
        total += con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0]
    assert total == con.execute("SELECT count(*) FROM t").fetchone()[0]
    assert range_predicates("k", 5, 5, 4) == ["1 = 1"]
    with pytest.raises(ValueError):
        range_predicates("k", 0, 10, 0)


@pytest.mark.parametrize("slices", [1, 2, 3, 8, 50])
def test_results_read_whole_under_any_slicing(spark, slices):
    url = _stage(spark, RESULT_ROWS, RESULTS, "RESULTS")
    got = read_results(spark, url, "RESULTS", slices=slices, props=PROPS)
    assert got.schema == RESULTS
    assert sorted(got.collect(), key=str) == sorted(spark.createDataFrame(RESULT_ROWS, RESULTS).collect(), key=str)


def test_query_source_and_empty_source(spark):
    url = _stage(spark, RESULT_ROWS, RESULTS, "RESULTS")
    some = read_results(spark, url, "(SELECT * FROM RESULTS WHERE SPECIMEN_ID = 12) q", slices=4, props=PROPS)
    assert sorted(r["result_id"] for r in some.collect()) == [1000, 1001]
    none = read_results(spark, url, "(SELECT * FROM RESULTS WHERE 1 = 0) q", slices=4, props=PROPS)
    assert none.count() == 0 and none.schema == RESULTS


def test_specimens_keep_null_keys_and_copies(spark):
    # Made-up specimens: one has no key, one is delivered twice.
    rows = [
        (None, "P-1", _t(0), _t(20), _t(90), "ED", "STAT", _t(95)),
        (7, "P-2", _t(1), _t(21), _t(91), "CLINIC_A", "ROUTINE", _t(96)),
        (7, "P-2", _t(1), _t(21), _t(91), "CLINIC_A", "ROUTINE", _t(96)),
        (70000, "P-3", _t(2), _t(22), _t(92), "WARD_3", "STAT", _t(97)),
    ]
    url = _stage(spark, rows, SPECIMENS, "SPECIMENS")
    got = read_specimens(spark, url, "SPECIMENS", slices=5, props=PROPS)
    assert sorted(got.collect(), key=str) == sorted(spark.createDataFrame(rows, SPECIMENS).collect(), key=str)
