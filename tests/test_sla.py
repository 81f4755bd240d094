"""SLA rollups against independent DuckDB SQL, on clean and odd tables."""

import pytest

from labtat.operators import sla_sql
from labtat.plans import run
from tests.conftest import assert_same

CASES = [
    ("sla_result", run.sla_result, sla_sql.SLA_RESULT_SQL, False),
    ("sla_overall", run.sla_overall, sla_sql.SLA_OVERALL_SQL, True),
    ("sla_by_shift", run.sla_by_shift, sla_sql.SLA_BY_SHIFT_SQL, True),
    ("sla_by_site", run.sla_by_site, sla_sql.SLA_BY_SITE_SQL, True),
    ("sla_by_analyte_shift", run.sla_by_analyte_shift, sla_sql.SLA_BY_ANALYTE_SHIFT_SQL, True),
    ("sla_by_priority", run.sla_by_priority, sla_sql.SLA_BY_PRIORITY_SQL, True),
    ("sla_by_site_shift", run.sla_by_site_shift, sla_sql.SLA_BY_SITE_SHIFT_SQL, True),
    ("sla_by_analyte_priority", run.sla_by_analyte_priority, sla_sql.SLA_BY_ANALYTE_PRIORITY_SQL, True),
    ("sla_by_day", run.sla_by_day, sla_sql.SLA_BY_DAY_SQL, True),
    ("sla_weekday_shift", run.sla_weekday_shift, sla_sql.SLA_WEEKDAY_SHIFT_SQL, True),
    ("order_sla_by_shift", run.order_sla_by_shift, sla_sql.ORDER_SLA_BY_SHIFT_SQL, True),
    ("order_sla_by_site", run.order_sla_by_site, sla_sql.ORDER_SLA_BY_SITE_SQL, True),
    ("miss_pareto", run.miss_pareto, sla_sql.MISS_PARETO_SQL, True),
    ("miss_pareto_by_site", run.miss_pareto_by_site, sla_sql.MISS_PARETO_BY_SITE_SQL, True),
    ("check_hit_band", run.check_hit_band, sla_sql.CHECK_HIT_BAND_SQL, True),
    ("sla_by_bench", run.sla_by_bench, sla_sql.SLA_BY_BENCH_SQL, True),
    ("sla_by_hour_of_day", run.sla_by_hour_of_day, sla_sql.SLA_BY_HOUR_OF_DAY_SQL, True),
    ("tat_stage_breakdown", run.tat_stage_breakdown, sla_sql.TAT_STAGE_BREAKDOWN_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=ordered)
