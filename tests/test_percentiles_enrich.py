"""Percentiles, calibration and expected-time rules against independent DuckDB SQL."""

import pytest

from labtat.operators import enrich_sql, percentiles_sql
from labtat.plans import run
from tests.conftest import assert_same, duck

CASES = [
    ("tat_percentiles", run.tat_percentiles, percentiles_sql.TAT_PERCENTILES_SQL, True),
    ("tat_percentiles_by_priority", run.tat_percentiles_by_priority,
     percentiles_sql.TAT_PERCENTILES_BY_PRIORITY_SQL, True),
    ("tat_percentiles_by_site", run.tat_percentiles_by_site, percentiles_sql.TAT_PERCENTILES_BY_SITE_SQL, True),
    ("tat_percentiles_by_analyte_shift", run.tat_percentiles_by_analyte_shift,
     percentiles_sql.TAT_PERCENTILES_BY_ANALYTE_SHIFT_SQL, True),
    ("tat_outliers", run.tat_outliers, percentiles_sql.TAT_OUTLIERS_SQL, True),
    ("p95_scale_factors", run.p95_scale_factors, percentiles_sql.P95_SCALE_FACTORS_SQL, False),
    ("qc_schedule", run.qc_schedule, enrich_sql.QC_SCHEDULE_SQL, True),
    ("qc_schedule_adherence", run.qc_schedule_adherence, enrich_sql.QC_SCHEDULE_ADHERENCE_SQL, True),
    ("pseudonymize_patients", run.pseudonymize_patients, enrich_sql.PSEUDONYMIZE_PATIENTS_SQL, False),
    ("expected_receipt", run.expected_receipt, enrich_sql.EXPECTED_RECEIPT_SQL, False),
    ("receipt_delay_vs_expected", run.receipt_delay_vs_expected, enrich_sql.RECEIPT_DELAY_VS_EXPECTED_SQL, True),
    ("expected_processing", run.expected_processing, enrich_sql.EXPECTED_PROCESSING_SQL, False),
    ("apply_qc_hold", run.apply_qc_hold, enrich_sql.APPLY_QC_HOLD_SQL, False),
    ("tat_vs_expected", run.tat_vs_expected, enrich_sql.TAT_VS_EXPECTED_SQL, True),
    ("backfill_reported_ts", run.backfill_reported_ts, enrich_sql.BACKFILL_REPORTED_TS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=ordered)


def _ranked(folder, keys):
    sql = (percentiles_sql.FACT_CTE_SQL +
           f"SELECT {keys}, list(tat_us ORDER BY tat_us) FROM f GROUP BY {keys}")
    _, rows = duck(folder, sql)
    return {tuple(r[:-1]): r[-1] for r in rows}


@pytest.mark.parametrize("job,keys", [(run.tat_percentiles_approx, "analyte_code"),
                                      (run.tat_percentiles_by_site_approx, "source_site")])
def test_approx_percentiles_within_rank_error(spark, sf001, odd, job, keys):
    import math
    for folder in (sf001, odd):
        lists = _ranked(folder, keys)
        rows = job(spark, folder).collect()
        assert len(rows) == len(lists)
        for r in rows:
            vals = lists[(r[keys],)]
            n = len(vals)
            ps = [r["p50"], r["p90"], r["p95"]]
            assert ps == sorted(ps)
            for p, v in zip((0.5, 0.9, 0.95), ps):
                lo = min(max(math.floor((p - 0.01) * n), 1), n)
                hi = min(max(math.ceil((p + 0.01) * n), 1), n)
                assert vals[lo - 1] / 6e7 - 1e-9 <= v <= vals[hi - 1] / 6e7 + 1e-9


def test_distinct_patients_estimate_bounds(spark, sf001, odd):
    sql = """
    WITH s AS (SELECT DISTINCT specimen_id, patient_id, source_site, received_ts FROM specimens)
    SELECT source_site, CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS d, COUNT(*) AS n,
           COUNT(DISTINCT CASE WHEN patient_id <> '' THEN patient_id END) AS exact
    FROM s GROUP BY 1, 2"""
    for folder in (sf001, odd):
        _, rows = duck(folder, sql)
        exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
        got = run.distinct_patients_by_site_approx(spark, folder).collect()
        assert len(got) == len(exact)
        for g in got:
            n, e = exact[(g["source_site"], g["received_date"])]
            assert g["n_specimens"] == n
            assert g["patients"] <= n
            if e < 40:
                assert abs(g["patients"] - e) <= 2
            else:
                assert abs(g["patients"] - e) <= 0.05 * e
