"""Ready-to-run jobs: each takes a session and the folder holding the lab
extracts (``<name>.parquet`` per table) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; they only wire
readers to operators, so every operator stays usable on any DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import os
import secrets

from pyspark.ml import PipelineModel

from labtat.operators import (enrich, intake, maintenance, models, percentiles, pickups, progress, qc, quality, repeats, runs,
                              scorecard, sla, trends, workload)
from labtat.operators import fact as fact_ops
from labtat.plans import jobs, orders, research, summaries
from labtat.session import scratch_dir
from labtat.sources.sinks import write_parquet
from labtat.sources.tables import load_tables, read_table, table_row_counts
from labtat.sources.views import register_views, sql_file_query, view_row_counts


def _fact(spark: SparkSession, path: str) -> DataFrame:
    return fact_ops.fact_from(load_tables(spark, path))


def sla_result(spark: SparkSession, path: str) -> DataFrame:
    return fact_ops.sla_result(_fact(spark, path))


def sla_overall(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_overall(_fact(spark, path))


def sla_by_shift(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_shift(_fact(spark, path))


def sla_by_site(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_site(_fact(spark, path))


def sla_by_analyte_shift(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_analyte_shift(_fact(spark, path))


def sla_by_priority(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_priority(_fact(spark, path))


def sla_by_site_shift(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_site_shift(_fact(spark, path))


def sla_by_analyte_priority(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_analyte_priority(_fact(spark, path))


def sla_by_day(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_day(_fact(spark, path))


def sla_weekday_shift(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_weekday_shift(_fact(spark, path))


def order_sla_by_shift(spark: SparkSession, path: str) -> DataFrame:
    return sla.order_sla_by_shift(_fact(spark, path))


def order_sla_by_site(spark: SparkSession, path: str) -> DataFrame:
    return sla.order_sla_by_site(_fact(spark, path))


def miss_pareto(spark: SparkSession, path: str) -> DataFrame:
    return sla.miss_pareto(_fact(spark, path))


def miss_pareto_by_site(spark: SparkSession, path: str) -> DataFrame:
    return sla.miss_pareto_by_site(_fact(spark, path))


def check_hit_band(spark: SparkSession, path: str) -> DataFrame:
    return sla.check_hit_band(_fact(spark, path))


def sla_by_hour_of_day(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_hour_of_day(_fact(spark, path))


def sla_by_bench(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_bench(_fact(spark, path))


def tat_stage_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return sla.tat_stage_breakdown(_fact(spark, path))


# QC proximity

def qc_failure_recovery(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.failure_recovery(fact_ops.fact_from(t), t.qc_events)


def repeat_testing_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return repeats.repeat_testing_share(t.results, t.specimens)


def qc_near_fail(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.qc_near_fail(fact_ops.fact_from(t), t.qc_events)


def qc_impact(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.qc_impact(fact_ops.fact_from(t), t.qc_events)


def qc_uplift(spark: SparkSession, path: str) -> DataFrame:
    return qc.qc_uplift(qc_impact(spark, path))


def qc_impact_by_bench(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.qc_impact_by_bench(fact_ops.fact_from(t), t.qc_events)


def qc_impact_by_shift(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.qc_impact_by_shift(fact_ops.fact_from(t), t.qc_events)


def near_fail_miss_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.near_fail_miss_share(fact_ops.fact_from(t), t.qc_events)


def check_near_fail_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return qc.check_near_fail_share(t.results, t.analytes, t.qc_events)


# Intake

def hour_timeline(spark: SparkSession, path: str) -> DataFrame:
    return intake.hour_timeline(load_tables(spark, path).specimens)


def hourly_intake(spark: SparkSession, path: str) -> DataFrame:
    return intake.hourly_intake(load_tables(spark, path).specimens)


def hourly_intake_by_site(spark: SparkSession, path: str) -> DataFrame:
    return intake.hourly_intake_by_site(load_tables(spark, path).specimens)


def rolling_intake(spark: SparkSession, path: str) -> DataFrame:
    return intake.rolling_intake(load_tables(spark, path).specimens)


def rolling_intake_clock(spark: SparkSession, path: str) -> DataFrame:
    return intake.rolling_intake_clock(load_tables(spark, path).specimens)


def transfer_suspects(spark: SparkSession, path: str) -> DataFrame:
    return intake.transfer_suspects(load_tables(spark, path).specimens)


def transfer_suspect_sla(spark: SparkSession, path: str) -> DataFrame:
    return intake.transfer_suspect_sla(_fact(spark, path))


def check_evening_share(spark: SparkSession, path: str) -> DataFrame:
    return intake.check_evening_share(load_tables(spark, path).specimens)


# Data quality

def check_clock_skew(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_clock_skew(load_tables(spark, path).specimens)


def check_negative_tat(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.check_negative_tat(t.results, t.specimens)


def check_row_rules(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_row_rules(load_tables(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(load_tables(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(load_tables(spark, path))


def check_repeated_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_repeated_rows(load_tables(spark, path))


def check_stale_reports(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.check_stale_reports(t.specimens, t.results)


def code_variant_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.code_variant_audit(load_tables(spark, path))


def late_loads_audit(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.late_loads_audit(t.specimens, t.results)


# Percentiles

def tat_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_analyte(_fact(spark, path))


def tat_percentiles_by_priority(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_priority(_fact(spark, path))


def tat_percentiles_by_site(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_site(_fact(spark, path))


def tat_percentiles_by_analyte_shift(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_analyte_shift(_fact(spark, path))


def tat_outliers(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_outliers(_fact(spark, path))


def tat_percentiles_approx(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_analyte_approx(_fact(spark, path))


def tat_percentiles_by_site_approx(spark: SparkSession, path: str) -> DataFrame:
    return percentiles.tat_percentiles_by_site_approx(_fact(spark, path))


def distinct_patients_by_site_approx(spark: SparkSession, path: str) -> DataFrame:
    return intake.distinct_patients_by_site_approx(load_tables(spark, path).specimens)


# Calibration and maintenance

def p95_scale_factors(spark: SparkSession, path: str) -> DataFrame:
    """Per test, the factor that moves its 95th percentile turnaround into the target band."""
    return maintenance.p95_scale_factors(_fact(spark, path))


def calibrate_results(spark: SparkSession, path: str) -> DataFrame:
    """Write the what-if results as a new table in the shared scratch area and read it back."""
    t = load_tables(spark, path)
    factors = maintenance.p95_scale_factors(fact_ops.fact_from(t))
    out = scratch_dir(spark, "results_calibrated")
    write_parquet(maintenance.calibrate_results(t.results, t.specimens, factors), out)
    return spark.read.parquet(out)


def backfill_reported_ts(spark: SparkSession, path: str) -> DataFrame:
    """Write the backfilled specimens as a table in the shared scratch area and read it back."""
    t = load_tables(spark, path)
    out = scratch_dir(spark, "specimens_backfilled")
    write_parquet(maintenance.backfill_reported_ts(t.specimens, t.results), out)
    return spark.read.parquet(out)


def calibrate_until_in_band(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.calibrate_until_in_band(_fact(spark, path))


# Enrichment from the lab's rules

PATIENT_SALT = "lab-salt-01"


def qc_schedule(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return enrich.qc_schedule(t.analytes, t.qc_events)


def qc_schedule_adherence(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return enrich.qc_schedule_adherence(t.analytes, t.qc_events)


def pseudonymize_patients(spark: SparkSession, path: str) -> DataFrame:
    return enrich.pseudonymize_patients(load_tables(spark, path).specimens, PATIENT_SALT)


def expected_receipt(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return (enrich.expected_receipt(t.specimens, t.collection_sites)
            .select("specimen_id", "source_site", "collected_ts", "expected_received_ts"))


def receipt_delay_vs_expected(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return enrich.receipt_delay_vs_expected(t.specimens, t.collection_sites)


def expected_processing(spark: SparkSession, path: str) -> DataFrame:
    return (enrich.expected_processing(_fact(spark, path))
            .select("result_id", "proc_factor", "batch_wait_min", "base_min", "expected_verified_ts"))


def apply_qc_hold(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    expected = enrich.expected_processing(fact_ops.fact_from(t))
    return (enrich.apply_qc_hold(expected, t.qc_events)
            .select("result_id", "expected_verified_ts", "held", "held_ts"))


def tat_vs_expected(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return enrich.tat_vs_expected(fact_ops.fact_from(t), t.qc_events)


# Workload and the causes of misses

def bench_backlog_hourly(spark: SparkSession, path: str) -> DataFrame:
    return workload.bench_backlog_hourly(_fact(spark, path))


def intake_surge_sla(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return workload.intake_surge_sla(fact_ops.fact_from(t), t.specimens)


def site_gap_drivers(spark: SparkSession, path: str) -> DataFrame:
    return workload.site_gap_drivers(_fact(spark, path))


def companion_test_delay(spark: SparkSession, path: str) -> DataFrame:
    return workload.companion_test_delay(_fact(spark, path))


def sla_control_chart(spark: SparkSession, path: str) -> DataFrame:
    return workload.sla_control_chart(_fact(spark, path))


def qc_run_exposure(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return workload.qc_run_exposure(fact_ops.fact_from(t), t.qc_events)


# Progress over time

def bench_peak_in_progress(spark: SparkSession, path: str) -> DataFrame:
    return progress.bench_peak_in_progress(_fact(spark, path))


def instrument_busy_time(spark: SparkSession, path: str) -> DataFrame:
    return progress.instrument_busy_time(read_table(spark, path, "test_runs"))


def tat_since_last_qc(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return progress.tat_since_last_qc(fact_ops.fact_from(t), t.qc_events)


def first_result_survival(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return progress.first_result_survival(progress.ordered_waits(read_table(spark, path, "test_orders"), t.specimens, t.results))


def sla_change_points(spark: SparkSession, path: str) -> DataFrame:
    return trends.sla_change_points(_fact(spark, path))


def site_gap_interval(spark: SparkSession, path: str) -> DataFrame:
    return trends.site_gap_interval(_fact(spark, path))


def tat_sketch_by_period(spark: SparkSession, path: str) -> DataFrame:
    where = scratch_dir(spark, "daily_turnaround")
    summaries.store_daily_turnaround(_fact(spark, path), where)
    return summaries.turnaround_by_period(spark, where)


def shared_patients_by_site(spark: SparkSession, path: str) -> DataFrame:
    where = scratch_dir(spark, "daily_patients")
    summaries.store_daily_patients(load_tables(spark, path).specimens, where)
    return summaries.shared_patients(spark, where)


def order_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_reconciliation(read_table(spark, path, "test_orders"), load_tables(spark, path).results,
                                       scratch_dir(spark, "order_reconciliation"))


# Analyser runs

def test_stage_times(spark: SparkSession, path: str) -> DataFrame:
    return runs.test_stage_times(_fact(spark, path), read_table(spark, path, "test_orders"), read_table(spark, path, "test_runs"))


def sla_bench_drilldown(spark: SparkSession, path: str) -> DataFrame:
    return runs.sla_bench_drilldown(_fact(spark, path), read_table(spark, path, "test_runs"))


def autoverify_whatif(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    fact = fact_ops.build_fact(t.results, t.specimens, t.analytes, result_extra=["abnormal_flag"])
    return runs.autoverify_whatif(fact, read_table(spark, path, "test_runs"))


# Scorecard

def _cells(spark: SparkSession, path: str) -> DataFrame:
    return sla.sla_by_analyte_shift(_fact(spark, path))


def sla_matrix(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_matrix(_cells(spark, path))


def sla_cell_mean(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_cell_mean(_cells(spark, path))


def sla_top_cells(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_top_cells(_cells(spark, path))


def sla_bottom_cells(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_bottom_cells(_cells(spark, path))


def sla_shift_summary(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_shift_summary(_cells(spark, path))


def sla_insights(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.sla_insights(_cells(spark, path))


# Whole jobs

def load_lab_tables(spark: SparkSession, path: str) -> DataFrame:
    return table_row_counts(load_tables(spark, path))


def lab_ingest(spark: SparkSession, path: str) -> DataFrame:
    return jobs.lab_ingest(load_tables(spark, path), scratch_dir(spark, "lab_ingest"))


def sla_report_export(spark: SparkSession, path: str) -> DataFrame:
    return jobs.sla_report_export(load_tables(spark, path), scratch_dir(spark, "sla_reports"))


def nightly_lab_release(spark: SparkSession, path: str) -> DataFrame:
    return jobs.nightly_lab_release(load_tables(spark, path), scratch_dir(spark, "nightly_release"))


def analyte_shift_scorecard_report(spark: SparkSession, path: str) -> DataFrame:
    return jobs.analyte_shift_scorecard_report(spark, load_tables(spark, path), jobs.SCORECARD_SQL_FILE,
                                               scratch_dir(spark, "scorecard"))


def data_sanity_report(spark: SparkSession, path: str) -> DataFrame:
    return jobs.data_sanity_report(load_tables(spark, path))


def register_sla_views(spark: SparkSession, path: str) -> DataFrame:
    names = register_views(load_tables(spark, path))
    return view_row_counts(spark, names)


def sql_file_analyte_shift(spark: SparkSession, path: str) -> DataFrame:
    register_views(load_tables(spark, path))
    return sql_file_query(spark, jobs.SCORECARD_SQL_FILE)


def fact_table_build(spark: SparkSession, path: str) -> DataFrame:
    return jobs.fact_table_build(load_tables(spark, path), scratch_dir(spark, "sla_fact"))


def sla_by_day_as_loaded(spark: SparkSession, path: str) -> DataFrame:
    return jobs.sla_by_day_as_loaded(load_tables(spark, path))


def research_release(spark: SparkSession, path: str) -> DataFrame:
    """Release under the secret in ``LAB_RELEASE_SECRET``; without one, under a secret that nobody can use again."""
    secret = os.environ.get("LAB_RELEASE_SECRET") or secrets.token_hex(32)
    return research.research_release(load_tables(spark, path), secret, scratch_dir(spark, "research_release"))


def courier_stagger_plan(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return pickups.courier_stagger_plan(t.specimens, t.collection_sites)


# Learned models

# Results received before this instant train the turnaround models; later ones are scored.
MODEL_CUTOFF = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)
# Intake forecast: eleven training weeks, then two forecast weeks.
FORECAST_TRAIN = (dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc), dt.datetime(2025, 5, 19, tzinfo=dt.timezone.utc))
FORECAST_TEST = (dt.datetime(2025, 5, 19, tzinfo=dt.timezone.utc), dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc))


def tat_miss_classifier(spark: SparkSession, path: str) -> DataFrame:
    train, test = models.split_at(_fact(spark, path), MODEL_CUTOFF)
    where = scratch_dir(spark, "miss_model")
    models.fit_miss_classifier(train).write().overwrite().save(where)
    return models.score_miss(PipelineModel.load(where), test)


def miss_model_monitor(spark: SparkSession, path: str) -> DataFrame:
    train, later = models.split_at(_fact(spark, path), MODEL_CUTOFF)
    where = scratch_dir(spark, "miss_model")
    models.fit_miss_classifier(train).write().overwrite().save(where)
    return models.weekly_misses(PipelineModel.load(where), later)


def tat_minutes_regression(spark: SparkSession, path: str) -> DataFrame:
    train, test = models.split_at(_fact(spark, path), MODEL_CUTOFF)
    where = scratch_dir(spark, "tat_model")
    models.fit_tat_regression(train).write().overwrite().save(where)
    return models.score_tat(PipelineModel.load(where), test)


def intake_forecast(spark: SparkSession, path: str) -> DataFrame:
    specimens = load_tables(spark, path).specimens
    train = models.hourly_counts(specimens, *FORECAST_TRAIN)
    profile = models.fit_weekly_profile(train)
    test_hours = models.hourly_counts(specimens.limit(0), *FORECAST_TEST).select("hr")
    return models.forecast_hours(profile, test_hours)


def proc_factor_fit(spark: SparkSession, path: str) -> DataFrame:
    return models.fit_proc_factors(_fact(spark, path))


def qc_hold_detection(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    fact = fact_ops.fact_from(t)
    held = enrich.apply_qc_hold(enrich.expected_processing(fact), t.qc_events)
    return models.detect_qc_holds(held).orderBy("result_id")
