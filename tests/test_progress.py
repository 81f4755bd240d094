"""Time-based operators, trends, stored summaries and the order job, on clean, odd and hand-built tables."""

import datetime as dt
import math

import numpy as np
import pytest

from labtat.functions.time import utc_date
from labtat.operators import fact as fact_ops
from labtat.operators import progress, progress_sql, sla_sql, trends
from labtat.plans import orders, run, summaries
from labtat.sources.tables import load_tables, read_table
from tests.conftest import assert_same, duck

CASES = [
    ("bench_peak_in_progress", run.bench_peak_in_progress, progress_sql.BENCH_PEAK_IN_PROGRESS_SQL),
    ("instrument_busy_time", run.instrument_busy_time, progress_sql.INSTRUMENT_BUSY_TIME_SQL),
    ("tat_since_last_qc", run.tat_since_last_qc, progress_sql.TAT_SINCE_LAST_QC_SQL),
    ("first_result_survival", run.first_result_survival, progress_sql.FIRST_RESULT_SURVIVAL_SQL),
    ("site_gap_interval", run.site_gap_interval, progress_sql.SITE_GAP_INTERVAL_SQL),
    ("shared_patients_by_site", run.shared_patients_by_site, progress_sql.SHARED_PATIENTS_BY_SITE_SQL),
    ("order_reconciliation", run.order_reconciliation, progress_sql.ORDER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql, ordered=True)


def _plain_periods(values):
    """The same search as ``trends.periods`` with every sum taken anew."""
    spread = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    cuts = [(round(spread(values[:c]) + spread(values[c:]), 6), c) for c in range(7, len(values) - 6)]
    if cuts and spread(values) > 1e-9:
        within, cut = min(cuts)
        if spread(values) - within >= 9 * within / (len(values) - 2):
            return _plain_periods(values[:cut]) + _plain_periods(values[cut:])
    return [len(values)]


def test_change_points_match_a_plain_search(spark, sf001, odd):
    for folder in (sf001, odd):
        _, rows = duck(folder, sla_sql.FACT_CTE_SQL + """
            SELECT analyte_code, CAST(received_ts AS DATE) AS d, COUNT(*) AS n, COUNT(*) FILTER (WHERE hit) AS h
            FROM f GROUP BY 1, 2 ORDER BY 1, 2""")
        want = []
        for code in dict.fromkeys(r[0] for r in rows):
            days = [r for r in rows if r[0] == code]
            for size in _plain_periods([100 * h / n for _, _, n, h in days]):
                part, days = days[:size], days[size:]
                want.append((code, part[0][1], part[-1][1], sum(r[2] for r in part)))
        assert [tuple(r)[:4] for r in run.sla_change_points(spark, folder).collect()] == want


def test_a_lasting_drop_is_found_where_it_begins():
    assert list(trends.periods(np.array([99.0] * 20 + [80.0] * 10))) == [(0, 20), (20, 30)]
    assert list(trends.periods(np.array([99.0] * 7 + [80.0] * 6))) == [(0, 13)]  # too short for two periods
    assert list(trends.periods(np.array([50.0] * 30))) == [(0, 30)]


def test_sketched_percentiles_stay_within_one_percent_in_rank(spark, sf001, odd):
    for folder in (sf001, odd):
        _, rows = duck(folder, sla_sql.FACT_CTE_SQL + """
            , d AS (SELECT analyte_code, tat_us, CAST(received_ts AS DATE) AS d FROM f),
            p AS (SELECT analyte_code, tat_us, 'day' AS period, d AS start FROM d
                  UNION ALL SELECT analyte_code, tat_us, 'week', CAST(date_trunc('week', d) AS DATE) FROM d
                  UNION ALL SELECT analyte_code, tat_us, 'month', CAST(date_trunc('month', d) AS DATE) FROM d
                  UNION ALL SELECT analyte_code, tat_us, 'all', (SELECT MIN(d) FROM d) FROM d)
            SELECT analyte_code, period, start, list(tat_us ORDER BY tat_us) FROM p GROUP BY 1, 2, 3""")
        exact = {tuple(r[:3]): r[3] for r in rows}
        got = run.tat_sketch_by_period(spark, folder).collect()
        assert len(got) == len(exact)
        for r in got:
            values = exact[r["analyte_code"], r["period"], r["period_start"]]
            n = len(values)
            assert r["n"] == n and r["p50"] <= r["p90"] <= r["p95"]
            for p in (50, 90, 95):
                low, high = max(math.floor((p - 1) * n / 100), 1), min(math.ceil((p + 1) * n / 100), n)
                assert values[low - 1] / 6e7 - 1e-9 <= r[f"p{p}"] <= values[high - 1] / 6e7 + 1e-9


def test_a_corrected_day_replaces_only_its_own_summary(spark, odd, tmp_path):
    fact, path = fact_ops.fact_from(load_tables(spark, odd)), str(tmp_path / "days")
    summaries.store_daily_turnaround(fact, path)
    before = {(r[0], r[2]): r["n"] for r in summaries.turnaround_by_period(spark, path).where("period = 'day'").collect()}
    day = sorted(before)[0][1]
    summaries.store_daily_turnaround(fact.where(utc_date("received_ts") == day).limit(1), path)
    after = {(r[0], r[2]): r["n"] for r in summaries.turnaround_by_period(spark, path).where("period = 'day'").collect()}
    assert {k: n for k, n in after.items() if k[1] != day} == {k: n for k, n in before.items() if k[1] != day}
    assert [n for k, n in after.items() if k[1] == day] == [1]


def test_order_lists_hold_what_the_sums_say(spark, odd, tmp_path):
    out, tables = str(tmp_path / "lists"), (read_table(spark, odd, "test_orders"), load_tables(spark, odd).results)
    sums = orders.order_reconciliation(*tables, out).collect()
    assert orders.order_reconciliation(*tables, out).collect() == sums  # a rerun replaces the lists
    missing, extra = spark.read.parquet(f"{out}/missing"), spark.read.parquet(f"{out}/extra")
    assert missing.agg({"missing": "sum"}).first()[0] == sum(r["missing"] for r in sums)
    assert extra.agg({"extra": "sum"}).first()[0] == sum(r["extra"] for r in sums)
    assert missing.where("order_id is not null and specimen_id is not null").count() == 0


def test_overlapping_runs_count_once_and_midnight_splits_them(spark):
    at = lambda day, hour, minute: dt.datetime(2025, 3, day, hour, minute)
    rows = [(1, 1, "chem-a ", None, at(1, 23, 30), at(2, 0, 30)), (2, 2, "CHEM-A", None, at(1, 23, 45), at(1, 23, 50)),
            (3, 3, "CHEM-A", None, at(1, 10, 0), at(1, 10, 0)), (4, 4, " ", None, at(1, 10, 0), at(1, 11, 0))]
    runs = spark.createDataFrame(rows, "run_id long, result_id long, instrument_id string, technician_id string, "
                                       "started_ts timestamp, finished_ts timestamp")
    assert [tuple(r)[2:] for r in progress.instrument_busy_time(runs).collect()] == [(2, 35.0, 30.0), (1, 30.0, 30.0)]
