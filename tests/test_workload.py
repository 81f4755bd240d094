"""Workload operators against independent DuckDB SQL, on clean, odd and empty tables."""

import pytest

from labtat.operators import fact as fact_ops
from labtat.operators import workload, workload_sql
from labtat.plans import run
from labtat.sources.tables import load_tables
from tests.conftest import assert_same

CASES = [
    ("bench_backlog_hourly", run.bench_backlog_hourly, workload_sql.BENCH_BACKLOG_HOURLY_SQL),
    ("intake_surge_sla", run.intake_surge_sla, workload_sql.INTAKE_SURGE_SLA_SQL),
    ("site_gap_drivers", run.site_gap_drivers, workload_sql.SITE_GAP_DRIVERS_SQL),
    ("companion_test_delay", run.companion_test_delay, workload_sql.COMPANION_TEST_DELAY_SQL),
    ("sla_control_chart", run.sla_control_chart, workload_sql.SLA_CONTROL_CHART_SQL),
    ("qc_run_exposure", run.qc_run_exposure, workload_sql.QC_RUN_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=True)


def test_empty_results_give_empty_summaries(spark, odd):
    t = load_tables(spark, odd)
    fact = fact_ops.build_fact(t.results.limit(0), t.specimens, t.analytes)
    for summary in (workload.bench_backlog_hourly(fact), workload.intake_surge_sla(fact, t.specimens.limit(0)),
                    workload.site_gap_drivers(fact), workload.companion_test_delay(fact), workload.sla_control_chart(fact)):
        assert summary.count() == 0
    exposure = workload.qc_run_exposure(fact, t.qc_events)
    assert exposure.count() > 0 and exposure.where("avg_exposed <> 0").count() == 0
