"""Declared schemas of the lab extracts, and their row rules.

Timestamps are instants (``TimestampType``, microseconds, UTC).  The rule
lists below are the allowed values the lab's schema declares.
"""

from __future__ import annotations

from pyspark.sql import types as T

ANALYTES = T.StructType([
    T.StructField("analyte_code", T.StringType()),
    T.StructField("analyte_name", T.StringType()),
    T.StructField("bench", T.StringType()),
    T.StructField("tat_target_minutes", T.IntegerType()),
])

COLLECTION_SITES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("courier_min", T.IntegerType()),
    T.StructField("is_hospital", T.BooleanType()),
])

SPECIMENS = T.StructType([
    T.StructField("specimen_id", T.LongType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("collected_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("reported_ts", T.TimestampType()),
    T.StructField("source_site", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("loaded_ts", T.TimestampType()),
])

RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("specimen_id", T.LongType()),
    T.StructField("analyte_code", T.StringType()),
    T.StructField("result_value", T.DecimalType(18, 4)),
    T.StructField("result_unit", T.StringType()),
    T.StructField("abnormal_flag", T.StringType()),
    T.StructField("verified_ts", T.TimestampType()),
    T.StructField("loaded_ts", T.TimestampType()),
])

QC_EVENTS = T.StructType([
    T.StructField("qc_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("bench", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("analyte_code", T.StringType()),
])

TEST_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("specimen_id", T.LongType()),
    T.StructField("ordered_ts", T.TimestampType()),
    T.StructField("analyte_codes", T.ArrayType(T.StringType())),
])

TEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("result_id", T.LongType()),
    T.StructField("instrument_id", T.StringType()),
    T.StructField("technician_id", T.StringType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("finished_ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "analytes": ANALYTES,
    "collection_sites": COLLECTION_SITES,
    "specimens": SPECIMENS,
    "results": RESULTS,
    "qc_events": QC_EVENTS,
    "test_orders": TEST_ORDERS,
    "test_runs": TEST_RUNS,
}

# Primary key of each lab table.
PRIMARY_KEYS = {
    "analytes": "analyte_code",
    "specimens": "specimen_id",
    "results": "result_id",
    "qc_events": "qc_id",
}

# Allowed values of the coded columns, exact and case-sensitive.
BENCHES = ("chem", "heme", "coag")
PRIORITIES = ("STAT", "ROUTINE")
ABNORMAL_FLAGS = ("N", "L", "H")
SEVERITIES = ("info", "warn", "fail")

# Columns that may hold nulls; every other column is required.
NULLABLE = {
    "results": ("result_value", "result_unit", "abnormal_flag"),
    "qc_events": ("analyte_code",),
}


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that must never be null."""
    optional = set(NULLABLE.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]
