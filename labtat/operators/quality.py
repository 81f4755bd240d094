"""Data-quality checks: the constraints the lab schema declares, audited in Spark.

Parquet enforces no keys or row rules, so these checks run on ingest.  Each is a
single aggregate (or one anti-join) per table, returning counts rather than
verdicts; a person or the ingest job decides what to do with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.functions.rounding import pct
from labtat.functions.time import US_PER_MINUTE, elapsed_us, utc_date
from labtat.operators.fact import distinct_results, distinct_specimens
from labtat.sources.schemas import (
    ABNORMAL_FLAGS, BENCHES, PRIMARY_KEYS, PRIORITIES, SEVERITIES, required_columns,
)
from labtat.sources.tables import LabTables


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_clock_skew(specimens: DataFrame) -> DataFrame:
    """Distinct specimens received before collection and reported before receipt (null when empty)."""
    rows = specimens.select("specimen_id", "collected_ts", "received_ts", "reported_ts").distinct()
    return rows.agg(
        F.sum((F.col("received_ts") < F.col("collected_ts")).cast("long")).alias("bad_received"),
        F.sum((F.col("reported_ts") < F.col("received_ts")).cast("long")).alias("bad_reported"),
    )


def check_negative_tat(results: DataFrame, specimens: DataFrame) -> DataFrame:
    """Joined results verified strictly before their specimen's receipt (0 when nothing joins)."""
    joined = (distinct_results(results, ["result_id", "specimen_id", "verified_ts"])
              .join(distinct_specimens(specimens, ["specimen_id", "received_ts"]), "specimen_id"))
    return joined.agg(F.count_if(F.col("verified_ts") < F.col("received_ts")).alias("bad_rows"))


def _not_in(col: str, allowed) -> F.Column:
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*allowed)


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


# Row rules per table: (rule name, violation predicate).  A rule on a null passes.
def row_rules() -> dict[str, list[tuple[str, F.Column]]]:
    return {
        "analytes": [
            ("not_null", _any_null(required_columns("analytes"))),
            ("bench_allowed", _not_in("bench", BENCHES)),
            ("target_positive", F.col("tat_target_minutes") <= 0),
        ],
        "specimens": [
            ("not_null", _any_null(required_columns("specimens"))),
            ("priority_allowed", _not_in("priority", PRIORITIES)),
            ("received_after_collected", F.col("received_ts") < F.col("collected_ts")),
            ("reported_after_received", F.col("reported_ts") < F.col("received_ts")),
        ],
        "results": [
            ("not_null", _any_null(required_columns("results"))),
            ("flag_allowed", _not_in("abnormal_flag", ABNORMAL_FLAGS)),
        ],
        "qc_events": [
            ("not_null", _any_null(required_columns("qc_events"))),
            ("bench_allowed", _not_in("bench", BENCHES)),
            ("severity_allowed", _not_in("severity", SEVERITIES)),
        ],
    }


def check_row_rules(tables: LabTables) -> DataFrame:
    """Violations per (table, rule), all twelve rules always present; rows as stored."""
    frames = []
    for name, rules in row_rules().items():
        df = getattr(tables, name)
        counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(rule) for rule, pred in rules])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(rule).cast("long").alias("violations"))
            for rule, _ in rules])).alias("r")).select("r.*")
        frames.append(stacked)
    return _union(frames)


def check_primary_keys(tables: LabTables) -> DataFrame:
    """Per lab table: key values stored in two or more rows."""
    frames = []
    for name, key in PRIMARY_KEYS.items():
        df = getattr(tables, name)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(per_key.agg(F.count_if(F.col("_c") > 1).alias("duplicate_keys"))
                      .select(F.lit(name).alias("table_name"), "duplicate_keys"))
    return _union(frames)


def check_foreign_keys(tables: LabTables) -> DataFrame:
    """Rows (repeats counted) whose non-null reference has no parent row."""
    spec_ids = tables.specimens.select("specimen_id").distinct()
    codes = tables.analytes.select("analyte_code").distinct()

    def orphans(df: DataFrame, col: str, parent: DataFrame, label: str) -> DataFrame:
        refs = df.select(col).where(F.col(col).isNotNull())
        return (refs.join(parent, col, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
                .select(F.lit(label).alias("relation"), "orphans"))

    return _union([
        orphans(tables.results, "specimen_id", spec_ids, "results.specimen_id"),
        orphans(tables.results, "analyte_code", codes, "results.analyte_code"),
        orphans(tables.qc_events, "analyte_code", codes, "qc_events.analyte_code"),
    ])


def check_repeated_rows(tables: LabTables) -> DataFrame:
    """Per extract: stored rows, distinct rows (nulls equal) and the difference, in one pass."""
    frames = []
    for name, df in tables.as_dict().items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(per_row.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("stored_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "stored_rows", "distinct_rows",
                 (F.col("stored_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


def check_stale_reports(specimens: DataFrame, results: DataFrame) -> DataFrame:
    """Specimens whose report time differs from their last result verification."""
    last = (distinct_results(results, ["result_id", "specimen_id", "verified_ts"])
            .groupBy("specimen_id").agg(F.max("verified_ts").alias("_last")))
    spec = distinct_specimens(specimens, ["specimen_id", "received_ts", "reported_ts"])
    joined = spec.join(last, "specimen_id")
    return joined.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("reported_ts") < F.col("_last")).alias("reported_before_last"),
        F.count_if(F.col("reported_ts") > F.col("_last")).alias("reported_after_last"),
        F.count_if(F.col("reported_ts") == F.col("received_ts")).alias("reported_at_receipt"),
    )


def _strip_lower(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def code_variant_audit(tables: LabTables) -> DataFrame:
    """Coded values outside their allowed lists and the allowed value each matches
    after ignoring case and surrounding white space (else null).

    Each table is read once for all of its coded columns; the lists meet only the distinct values.
    """
    lists = {"bench": BENCHES, "priority": PRIORITIES, "abnormal_flag": ABNORMAL_FLAGS, "severity": SEVERITIES}
    coded = {"analytes": ["bench"], "specimens": ["priority", "source_site"], "results": ["abnormal_flag", "analyte_code"],
             "qc_events": ["bench", "severity", "analyte_code"]}
    fixed = tables.analytes.sparkSession.createDataFrame(
        [(column, value) for column, values in lists.items() for value in values], "column_name string, allowed string")
    allowed = fixed.union(tables.collection_sites.select(F.lit("source_site"), "site")) \
        .union(tables.analytes.select(F.lit("analyte_code"), "analyte_code")).where(F.col("allowed").isNotNull()).distinct()

    def count_values(name: str, columns: list[str]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))
        return (tables.as_dict()[name].select(F.inline(pairs)).where(F.col("value").isNotNull())
                .groupBy(F.lit(name).alias("table_name"), "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))

    counts = _union([count_values(*item) for item in coded.items()])
    outside = counts.join(allowed.withColumnRenamed("allowed", "value"), ["column_name", "value"], "left_anti")
    return (outside.withColumn("_norm", _strip_lower(F.col("value")))
            .join(allowed.withColumn("_norm", _strip_lower(F.col("allowed"))), ["column_name", "_norm"], "left")
            .groupBy("table_name", "column_name", "value", "rows").agg(F.min("allowed").alias("maps_to"))
            .orderBy("table_name", "column_name", "value"))


def late_loads_audit(specimens: DataFrame, results: DataFrame, minutes: float = 60) -> DataFrame:
    """Per table and UTC event date: rows, rows loaded more than ``minutes`` after the event."""
    limit_us = int(round(minutes * US_PER_MINUTE))

    def per_day(df: DataFrame, key: str, event: str, label: str) -> DataFrame:
        rows = df.select(key, event, "loaded_ts").distinct()
        agg = rows.groupBy(utc_date(event).alias("event_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(elapsed_us(event, "loaded_ts") > F.lit(limit_us)).alias("late_rows"),
        )
        return agg.select(F.lit(label).alias("table_name"), "event_date", "rows", "late_rows",
                          pct(F.col("late_rows"), F.col("rows")).alias("late_pct"))

    return (per_day(specimens, "specimen_id", "received_ts", "specimens")
            .unionByName(per_day(results, "result_id", "verified_ts", "results"))
            .orderBy("table_name", "event_date"))
