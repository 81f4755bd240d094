"""Whole jobs: ingest, report export, scorecard report, sanity report, fact table.

Each job takes its inputs as DataFrames (or a folder) and its output location
as an argument, writes with overwrite semantics so a rerun replaces its own
output, and returns a small summary DataFrame read from what it wrote.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtat.functions.rounding import pct, round_ratio
from labtat.functions.time import utc_date
from labtat.operators import fact as fact_ops
from labtat.operators import intake, maintenance, percentiles, qc, quality, scorecard, sla
from labtat.operators.joins import broadcast_if_small
from labtat.session import checkpoint_root, scratch_folder
from labtat.sources.sinks import export_csv, write_parquet
from labtat.sources.tables import LabTables
from labtat.sources.views import register_views, sql_file_query


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _one_row(frames) -> DataFrame:
    """Side-by-side columns of single-row aggregates (each frame is exactly one row)."""
    return reduce(lambda a, b: a.join(F.broadcast(b), how="inner", on=F.lit(True)), frames)


# ---------------------------------------------------------------- ingest

def _broken(rules) -> F.Column:
    """Array of the names of the rules a row breaks (empty when the row is good)."""
    named = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    return F.filter(F.array(*named), lambda x: x.isNotNull())


def lab_ingest(tables: LabTables, out_dir: str) -> DataFrame:
    """Collapse repeated rows, validate, write clean tables and a quarantine table.

    Good rows go to ``<out_dir>/clean/<table>``; bad rows, with the names of the
    rules they break, to ``<out_dir>/quarantine/<table>``.  Results must reference
    a good specimen and a good test; QC rows a good test when they name one.
    Output: per table, rows read, kept and quarantined.
    """
    spark = tables.analytes.sparkSession
    rules = quality.row_rules()
    checked = {}
    for name, df in tables.as_dict().items():
        # Partitioned as the reference check below needs it.
        rows = (df.repartition("specimen_id") if "specimen_id" in df.columns else df).distinct()
        checked[name] = rows.withColumn("broken_rules", _broken(rules[name]) if name in rules
                                        else F.array().cast("array<string>"))

    good_specs = checked["specimens"].where(F.size("broken_rules") == 0).select("specimen_id").distinct()
    good_codes = checked["analytes"].where(F.size("broken_rules") == 0).select("analyte_code").distinct()
    # Valid test codes: a dimension, broadcast only after the row-count check.
    code_ok = broadcast_if_small(good_codes.withColumn("_code_ok", F.lit(True)))
    # Reference checks: anti-joins mark rows whose parent is missing among good rows.
    res = checked["results"]
    res = (res.join(good_specs.withColumn("_spec_ok", F.lit(True)), "specimen_id", "left")
              .join(code_ok, "analyte_code", "left"))
    res = res.withColumn("broken_rules", F.concat(
        "broken_rules",
        F.when(F.col("_spec_ok").isNull(), F.array(F.lit("specimen_known"))).otherwise(F.array()),
        F.when(F.col("_code_ok").isNull(), F.array(F.lit("analyte_known"))).otherwise(F.array()),
    )).select(*tables.results.columns, "broken_rules")
    qcs = checked["qc_events"]
    qcs = qcs.join(code_ok, "analyte_code", "left")
    qcs = qcs.withColumn("broken_rules", F.concat(
        "broken_rules",
        F.when(F.col("analyte_code").isNotNull() & F.col("_code_ok").isNull(),
               F.array(F.lit("analyte_known"))).otherwise(F.array()),
    )).select(*tables.qc_events.columns, "broken_rules")
    checked["results"], checked["qc_events"] = res, qcs

    with scratch_folder(spark, "ingest") as folder:
        for name, df in checked.items():
            # Materialise once, then split: the checks run a single time per table.
            write_parquet(df, f"{folder}/{name}")
            done = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            write_parquet(done.where(F.size("broken_rules") == 0).drop("broken_rules"), f"{out_dir}/clean/{name}")
            write_parquet(done.where(F.size("broken_rules") > 0), f"{out_dir}/quarantine/{name}")

    def rows(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(column))

    return _union([
        _one_row([rows(df, "rows_read"), rows(spark.read.parquet(f"{out_dir}/clean/{name}"), "rows_kept"),
                  rows(spark.read.parquet(f"{out_dir}/quarantine/{name}"), "rows_quarantined")])
        .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined")
        for name, df in tables.as_dict().items()])


# ---------------------------------------------------------------- reports

# What the reports read of the fact.
REPORT_COLUMNS = ["analyte_code", "source_site", "shift", "bench", "sla_min", "verified_ts", "tat_us", "hit"]


def operational_reports(tables: LabTables, fact: DataFrame) -> dict[str, DataFrame]:
    """The five operational reports over the turnaround ``fact``, by output name."""
    return {
        "sla_by_shift": sla.sla_by_shift(fact),
        "sla_by_site": sla.sla_by_site(fact),
        "qc_fail_impact": qc.qc_impact(fact, tables.qc_events),
        "rolling_6hr": intake.rolling_intake(tables.specimens),
        "percentiles_by_analyte": percentiles.tat_percentiles_by_analyte(fact),
    }


def _write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each report as a CSV folder under ``out_dir`` and return what can be read back."""
    written = {}
    for name, df in reports.items():
        export_csv(df, f"{out_dir}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).option("header", True).csv(f"{out_dir}/{name}")
    return written


def sla_report_export(tables: LabTables, out_dir: str) -> DataFrame:
    """Write each operational report as a CSV folder under ``out_dir``; return row counts
    read back from the written files.  The fact is joined once and kept for all reports."""
    fact = fact_ops.fact_from(tables).select(*REPORT_COLUMNS).persist(StorageLevel.DISK_ONLY)
    written = _write_reports(operational_reports(tables, fact), out_dir)
    fact.unpersist()
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
                   for name, df in written.items()])


def nightly_lab_release(tables: LabTables, out_dir: str) -> DataFrame:
    """Clean the extracts and publish tables, turnaround fact and reports under ``out_dir``.

    Only rows that :func:`lab_ingest` keeps are published; the others go to
    ``<out_dir>/quarantine`` with the rules they break.  The published specimens
    carry the latest verification time of their good results as report time.
    Tables are Parquet and reports CSV; a rerun replaces them all.  Output: name,
    row count and path of each.
    """
    spark = tables.analytes.sparkSession
    lab_ingest(tables, out_dir)
    paths = {name: f"{out_dir}/clean/{name}" for name in tables.as_dict()}
    clean = {name: spark.read.parquet(path) for name, path in paths.items()}
    paths["specimens"] = f"{out_dir}/tables/specimens"
    write_parquet(maintenance.backfill_reported_ts(clean["specimens"], clean["results"]), paths["specimens"])
    published = LabTables(**clean | {"specimens": spark.read.parquet(paths["specimens"])})

    fact = fact_ops.fact_from(published).persist(StorageLevel.DISK_ONLY)
    paths["sla_result"] = f"{out_dir}/tables/sla_result"
    write_parquet(fact_ops.sla_result(fact), paths["sla_result"])
    reports = _write_reports(operational_reports(published, fact), f"{out_dir}/reports")
    fact.unpersist()
    outputs = published.as_dict() | {"sla_result": spark.read.parquet(paths["sla_result"])} | reports
    paths |= {name: f"{out_dir}/reports/{name}" for name in reports}
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("output"), "rows", F.lit(paths[name]).alias("path"))
                   for name, df in outputs.items()])


def analyte_shift_scorecard_report(spark: SparkSession, tables: LabTables, sql_file: str,
                                   out_dir: str) -> DataFrame:
    """Run the test-by-shift SQL file over the published views, pivot it into the
    matrix, write matrix (CSV) and insight lines (text); return the matrix."""
    register_views(tables)
    checkpoint_root(spark)
    cells = sql_file_query(spark, sql_file).checkpoint()  # one row per test and shift, read three times
    matrix = scorecard.sla_matrix(cells)
    export_csv(matrix, f"{out_dir}/sla_matrix")
    (scorecard.sla_insights(cells).select("line").coalesce(1)
     .write.mode("overwrite").text(f"{out_dir}/sla_insights"))
    return matrix


def data_sanity_report(tables: LabTables) -> DataFrame:
    """The five load checks in one row, as measurements for a person to judge."""
    fact = fact_ops.fact_from(tables)
    return _one_row([
        quality.check_clock_skew(tables.specimens),
        intake.check_evening_share(tables.specimens),
        qc.check_near_fail_share(tables.results, tables.analytes, tables.qc_events),
        quality.check_negative_tat(tables.results, tables.specimens)
        .select(F.col("bad_rows").alias("negative_tat_rows")),
        sla.check_hit_band(fact).agg(F.count(F.lit(1)).alias("analytes_out_of_band")),
    ]).select("bad_received", "bad_reported", "pct_evening_receipts", "pct_results_near_fail",
              "negative_tat_rows", "analytes_out_of_band")


# ---------------------------------------------------------------- fact table

def fact_table_build(tables: LabTables, out_dir: str) -> DataFrame:
    """Write the per-result fact with priority, bench and QC flag, partitioned by
    UTC receipt date (a rerun replaces its partitions); return per-date counts."""
    fact = fact_ops.fact_from(tables)
    flagged = qc.flag_near_fail(fact, tables.qc_events)
    table = flagged.select(*fact_ops.SLA_RESULT_COLUMNS, "priority", "bench", "near_fail",
                           utc_date("received_ts").alias("received_date"))
    # Cluster rows by date so each task writes few partition files; large dates are split.
    write_parquet(table.hint("rebalance", "received_date"), out_dir, partition_by=["received_date"], dynamic=True)
    written = table.sparkSession.read.parquet(out_dir)
    return (written.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(F.col("near_fail")).alias("near_fail_rows"),
    ).orderBy("received_date"))


# ---------------------------------------------------------------- late loads

def sla_by_day_as_loaded(tables: LabTables, lag_days: int = 2) -> DataFrame:
    """Per receipt date d: hit percentage known from rows loaded before d + lag days
    against the final one, and the drift in percentage points."""
    r = fact_ops.distinct_results(tables.results, [*fact_ops.RESULT_COLUMNS, "loaded_ts"]) \
        .withColumnRenamed("loaded_ts", "_r_loaded")
    s = fact_ops.distinct_specimens(tables.specimens, [*fact_ops.SPECIMEN_COLUMNS, "loaded_ts"]) \
        .withColumnRenamed("loaded_ts", "_s_loaded")
    fact = fact_ops.with_turnaround(r.join(s, "specimen_id").join(fact_ops.analyte_lookup(tables.analytes),
                                                                   "analyte_code"))
    day = utc_date("received_ts")
    cutoff = F.timestamp_micros((F.unix_date(F.date_add(day, lag_days)).cast("long") * 86_400_000_000))
    asof = (F.col("_r_loaded") < cutoff) & (F.col("_s_loaded") < cutoff)
    g = fact.groupBy(day.alias("received_date")).agg(
        F.count_if(asof).alias("n_asof"),
        F.count_if(asof & F.col("hit")).alias("_h_asof"),
        F.count(F.lit(1)).alias("n_final"),
        F.count_if(F.col("hit")).alias("_h_final"),
    )
    wide = lambda c: F.col(c).cast("decimal(18,0)")  # products of counts outgrow a long
    drift = round_ratio((wide("_h_asof") * wide("n_final") - wide("_h_final") * wide("n_asof")) * 100,
                        wide("n_asof") * wide("n_final"), 2)
    return (g.select("received_date", "n_asof", pct(F.col("_h_asof"), F.col("n_asof")).alias("sla_hit_pct_asof"),
                     "n_final", pct(F.col("_h_final"), F.col("n_final")).alias("sla_hit_pct_final"),
                     F.when(F.col("n_asof") > 0, drift).alias("drift_pp"))
            .orderBy("received_date"))


SCORECARD_SQL_FILE = str(Path(__file__).resolve().parent / "sql" / "sla_by_analyte_shift.sql")
