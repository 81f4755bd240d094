"""QC proximity, intake series and data-quality checks against independent DuckDB SQL."""

import pytest

from labtat.operators import intake_sql, qc, qc_sql, quality_sql, repeats
from labtat.plans import run
from tests.conftest import assert_same

CASES = [
    ("qc_near_fail", run.qc_near_fail, qc_sql.QC_NEAR_FAIL_SQL, False),
    ("qc_failure_recovery", run.qc_failure_recovery, qc_sql.QC_FAILURE_RECOVERY_SQL, False),
    ("repeat_testing_share", run.repeat_testing_share, repeats.REPEAT_TESTING_SHARE_SQL, False),
    ("qc_impact", run.qc_impact, qc_sql.QC_IMPACT_SQL, True),
    ("qc_uplift", run.qc_uplift, qc_sql.QC_UPLIFT_SQL, True),
    ("qc_impact_by_bench", run.qc_impact_by_bench, qc_sql.QC_IMPACT_BY_BENCH_SQL, True),
    ("qc_impact_by_shift", run.qc_impact_by_shift, qc_sql.QC_IMPACT_BY_SHIFT_SQL, True),
    ("near_fail_miss_share", run.near_fail_miss_share, qc_sql.NEAR_FAIL_MISS_SHARE_SQL, True),
    ("check_near_fail_share", run.check_near_fail_share, qc_sql.CHECK_NEAR_FAIL_SHARE_SQL, True),
    ("hour_timeline", run.hour_timeline, intake_sql.HOUR_TIMELINE_SQL, False),
    ("hourly_intake", run.hourly_intake, intake_sql.HOURLY_INTAKE_SQL, True),
    ("hourly_intake_by_site", run.hourly_intake_by_site, intake_sql.HOURLY_INTAKE_BY_SITE_SQL, True),
    ("rolling_intake", run.rolling_intake, intake_sql.ROLLING_INTAKE_SQL, True),
    ("rolling_intake_clock", run.rolling_intake_clock, intake_sql.ROLLING_INTAKE_CLOCK_SQL, True),
    ("transfer_suspects", run.transfer_suspects, intake_sql.TRANSFER_SUSPECTS_SQL, True),
    ("transfer_suspect_sla", run.transfer_suspect_sla, intake_sql.TRANSFER_SUSPECT_SLA_SQL, True),
    ("check_evening_share", run.check_evening_share, intake_sql.CHECK_EVENING_SHARE_SQL, True),
    ("check_clock_skew", run.check_clock_skew, quality_sql.CHECK_CLOCK_SKEW_SQL, True),
    ("check_negative_tat", run.check_negative_tat, quality_sql.CHECK_NEGATIVE_TAT_SQL, True),
    ("check_row_rules", run.check_row_rules, quality_sql.CHECK_ROW_RULES_SQL, False),
    ("check_primary_keys", run.check_primary_keys, quality_sql.CHECK_PRIMARY_KEYS_SQL, False),
    ("check_foreign_keys", run.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS_SQL, False),
    ("check_repeated_rows", run.check_repeated_rows, quality_sql.CHECK_REPEATED_ROWS_SQL, False),
    ("check_stale_reports", run.check_stale_reports, quality_sql.CHECK_STALE_REPORTS_SQL, True),
    ("code_variant_audit", run.code_variant_audit, quality_sql.CODE_VARIANT_AUDIT_SQL, True),
    ("late_loads_audit", run.late_loads_audit, quality_sql.LATE_LOADS_AUDIT_SQL, True),
]


def test_recovery_of_a_bench_with_very_many_runs(spark):
    """Made-up runs, one a second, of which every thousandth fails: each recovers a second later."""
    runs = spark.range(200_000).selectExpr(
        "id AS qc_id", "timestamp_seconds(1740000000 + id) AS event_ts", "'chem' AS bench",
        "IF(id % 1000 = 0, 'fail', 'info') AS severity", "CAST(null AS string) AS analyte_code")
    fact = spark.createDataFrame([], "bench string, verified_ts timestamp, tat_us long")
    found = qc.failure_recovery(fact, runs).groupBy("recovery_min", "n").count().collect()
    assert [(round(60 * r["recovery_min"], 6), r["n"], r["count"]) for r in found] == [(1.0, 0, 200)]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=ordered)
