"""Stages, analysers and faster release against reference SQL and hand-built rows."""

import pytest

from labtat.operators import runs_sql
from labtat.plans import run
from tests.conftest import assert_same

CASES = [
    ("stage_times", run.test_stage_times, runs_sql.TEST_STAGE_TIMES_SQL),
    ("bench_drilldown", run.sla_bench_drilldown, runs_sql.SLA_BENCH_DRILLDOWN_SQL),
    ("autoverify_whatif", run.autoverify_whatif, runs_sql.AUTOVERIFY_WHATIF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=True)


def test_levels_hold_every_result_once(spark, odd):
    rows = run.sla_bench_drilldown(spark, odd).collect()
    total = run.sla_result(spark, odd).count()
    assert {level: sum(r["n"] for r in rows if r["level"] == level) for level in ("bench", "instrument", "technician")} \
        == {"bench": total, "instrument": total, "technician": total}


def test_earlier_release_never_costs_hits(spark, odd):
    assert all(r["whatif_hit_pct"] >= r["sla_hit_pct"] for r in run.autoverify_whatif(spark, odd).collect())
