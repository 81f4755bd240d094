"""Scorecards and whole jobs: reference SQL, written outputs and reruns."""

import os

import pytest

from labtat.operators import sla_sql
from labtat.plans import jobs, jobs_sql, run
from labtat.sources.tables import LabTables, load_tables
from tests.conftest import assert_same, duck

CASES = [
    ("sla_matrix", run.sla_matrix, jobs_sql.SLA_MATRIX_SQL, True),
    ("sla_cell_mean", run.sla_cell_mean, jobs_sql.SLA_CELL_MEAN_SQL, True),
    ("sla_top_cells", run.sla_top_cells, jobs_sql.SLA_TOP_CELLS_SQL, True),
    ("sla_bottom_cells", run.sla_bottom_cells, jobs_sql.SLA_BOTTOM_CELLS_SQL, True),
    ("sla_shift_summary", run.sla_shift_summary, jobs_sql.SLA_SHIFT_SUMMARY_SQL, True),
    ("load_lab_tables", run.load_lab_tables, jobs_sql.LOAD_LAB_TABLES_SQL, False),
    ("fact_table_build", run.fact_table_build, jobs_sql.FACT_TABLE_BUILD_SQL, True),
    ("sla_by_day_as_loaded", run.sla_by_day_as_loaded, jobs_sql.SLA_BY_DAY_AS_LOADED_SQL, True),
    ("analyte_shift_scorecard_report", run.analyte_shift_scorecard_report, jobs_sql.SLA_MATRIX_SQL, True),
    ("sql_file_analyte_shift", run.sql_file_analyte_shift, sla_sql.SLA_BY_ANALYTE_SHIFT_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_sanity_report_combines_the_checks(spark, odd):
    row = run.data_sanity_report(spark, odd).collect()
    assert len(row) == 1
    skew = run.check_clock_skew(spark, odd).first()
    assert row[0]["bad_received"] == skew["bad_received"]
    assert row[0]["negative_tat_rows"] == run.check_negative_tat(spark, odd).first()["bad_rows"]
    assert row[0]["analytes_out_of_band"] == run.check_hit_band(spark, odd).count()


def test_views_count_what_they_publish(spark, odd):
    rows = {r["view_name"]: r["rows"] for r in run.register_sla_views(spark, odd).collect()}
    assert set(rows) == {"analytes", "specimens", "results", "qc_events",
                         "sla_result_v", "sla_shift_v", "sla_site_v", "sla_order_shift_v"}
    assert rows["sla_result_v"] == run.sla_result(spark, odd).count()
    again = {r["view_name"]: r["rows"] for r in run.register_sla_views(spark, odd).collect()}
    assert again == rows


def test_blank_sql_file_is_rejected(spark, odd, tmp_path):
    blank = tmp_path / "blank.sql"
    blank.write_text("  \n")
    with pytest.raises(ValueError):
        jobs.analyte_shift_scorecard_report(spark, load_tables(spark, odd), str(blank), str(tmp_path / "out"))


def test_report_export_writes_every_report(spark, odd, tmp_path):
    out = str(tmp_path / "reports")
    t = load_tables(spark, odd)
    first = {r["report"]: r["rows"] for r in jobs.sla_report_export(t, out).collect()}
    assert set(first) == {"sla_by_shift", "sla_by_site", "qc_fail_impact", "rolling_6hr", "percentiles_by_analyte"}
    again = {r["report"]: r["rows"] for r in jobs.sla_report_export(t, out).collect()}
    assert again == first
    assert first["rolling_6hr"] == run.rolling_intake(spark, odd).count()
    header = spark.read.option("header", True).csv(f"{out}/sla_by_shift").columns
    assert header == ["shift", "avg_tat_min", "sla_hit_pct", "n"]


def test_ingest_partitions_rows_and_reruns(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    t = load_tables(spark, odd)
    first = {r["table_name"]: tuple(r)[1:] for r in jobs.lab_ingest(t, out).collect()}
    _, distinct = duck(odd, "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM specimens)")
    read, kept, bad = first["specimens"]
    assert kept + bad == distinct[0][0]
    assert first == {r["table_name"]: tuple(r)[1:] for r in jobs.lab_ingest(t, out).collect()}
    clean = spark.read.parquet(f"{out}/clean/results")
    assert clean.count() == first["results"][1]
    q = spark.read.parquet(f"{out}/quarantine/results")
    assert q.where("size(broken_rules) = 0").count() == 0
    assert os.path.isdir(f"{out}/clean/specimens")


def test_fact_table_rerun_replaces_partitions(spark, odd, tmp_path):
    tables, out = load_tables(spark, odd), str(tmp_path / "fact")
    first = jobs.fact_table_build(tables, out).collect()
    stored = sorted(map(str, spark.read.parquet(out).collect()))
    assert sum(r["rows"] for r in first) == len(stored) == run.sla_result(spark, odd).count()
    assert jobs.fact_table_build(tables, out).collect() == first
    assert sorted(map(str, spark.read.parquet(out).collect())) == stored


def test_ingest_names_the_broken_rules(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    jobs.lab_ingest(load_tables(spark, odd), out)
    found = {(r[0], r[1]) for r in spark.read.parquet(f"{out}/quarantine/results")
             .selectExpr("result_id", "explode(broken_rules) AS rule").collect() if r[1] in ("specimen_known", "flag_allowed")}
    _, want = duck(odd, """
        WITH good AS (
          SELECT specimen_id FROM specimens
          WHERE priority IN ('STAT', 'ROUTINE') AND received_ts >= collected_ts AND reported_ts >= received_ts
            AND source_site IS NOT NULL AND patient_id IS NOT NULL)
        SELECT DISTINCT result_id, 'specimen_known' FROM results WHERE specimen_id NOT IN (SELECT specimen_id FROM good)
        UNION SELECT DISTINCT result_id, 'flag_allowed' FROM results WHERE abnormal_flag NOT IN ('N', 'L', 'H')""")
    assert found == set(want)


def test_nightly_release_publishes_good_rows_only(spark, odd, tmp_path):
    out, tables = str(tmp_path / "release"), load_tables(spark, odd)
    first = {r["output"]: r for r in jobs.nightly_lab_release(tables, out).collect()}
    assert len(first) == 11 and all(r["path"].startswith(out) for r in first.values())
    assert first == {r["output"]: r for r in jobs.nightly_lab_release(tables, out).collect()}
    read = lambda name: spark.read.parquet(first[name]["path"])
    results, specimens = read("results"), read("specimens")
    bad = spark.read.parquet(f"{out}/quarantine/results")
    assert results.count() == first["results"]["rows"] and results.join(bad, "result_id", "left_semi").count() == 0
    last = results.groupBy("specimen_id").agg({"verified_ts": "max"}).withColumnRenamed("max(verified_ts)", "last")
    assert specimens.join(last, "specimen_id").where("last != reported_ts").count() == 0
    assert read("sla_result").count() == first["sla_result"]["rows"] == results.count()
    shifts = spark.read.option("header", True).csv(first["sla_by_shift"]["path"])
    assert shifts.count() == first["sla_by_shift"]["rows"] == 3


def test_nightly_release_of_empty_tables(spark, odd, tmp_path):
    empty = LabTables(**{name: df.limit(0) for name, df in load_tables(spark, odd).as_dict().items()})
    rows = jobs.nightly_lab_release(empty, str(tmp_path / "release")).collect()
    assert len(rows) == 11 and all(r["rows"] == 0 for r in rows if r["output"] != "rolling_6hr")


def test_insight_lines_say_what_the_scorecard_says(spark, odd):
    lines = run.sla_insights(spark, odd).collect()
    assert [(r["section"], r["position"]) for r in lines] == [(1, 1), *((s, p) for s in (2, 3, 4) for p in (1, 2, 3))]
    mean = run.sla_cell_mean(spark, odd).first()["overall_mean"]
    want = [f"Mean target hit rate over test and shift cells: {mean:.2f}%"]
    want += [f"Best cell: {r[0]} on {r[1]} shift at {r[2]:.2f}%" for r in run.sla_top_cells(spark, odd).collect()]
    want += [f"Weakest cell: {r[0]} on {r[1]} shift at {r[2]:.2f}%, {r[3]:.1f} points below the cell mean"
             for r in run.sla_bottom_cells(spark, odd).collect()]
    want += [f"{r[0]} shift: {r[1]:.2f}% mean over its test cells" for r in run.sla_shift_summary(spark, odd).collect()]
    assert [r["line"] for r in lines] == want
