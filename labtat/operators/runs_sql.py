"""Reference SQL (DuckDB dialect) for the operators over analyser runs, used by the tests."""

from labtat.operators.sla_sql import FACT_CTE_SQL


def _mean(us: str, n: str) -> str:
    """Mean minutes of summed microseconds, one decimal, half away from zero."""
    return f"CASE WHEN {n} > 0 THEN CAST(sign({us}) * ((20 * abs({us}) + {n} * 60000000) // ({n} * 120000000)) AS DOUBLE) / 10 END"


def _pct(part: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((20000 * CAST({part} AS HUGEINT) + {n}) // (2 * {n}) AS DOUBLE) / 100 END"


_RUN_TIMES_SQL = """
, u AS (SELECT result_id, epoch_us(MIN(started_ts)) AS started,
               CASE WHEN COUNT(*) = COUNT(finished_ts) THEN epoch_us(MAX(finished_ts)) END AS finished FROM test_runs GROUP BY 1)
"""

TEST_STAGE_TIMES_SQL = FACT_CTE_SQL + _RUN_TIMES_SQL + f"""
, o AS (SELECT specimen_id, epoch_us(MIN(ordered_ts)) AS ordered FROM test_orders GROUP BY 1),
t AS (SELECT analyte_code, hit, [ordered, epoch_us(collected_ts), epoch_us(received_ts), started, finished, epoch_us(verified_ts)] AS t
      FROM f JOIN o USING (specimen_id) JOIN u USING (result_id) WHERE started IS NOT NULL AND finished IS NOT NULL),
c AS (SELECT * FROM t WHERE t = list_sort(t)),
k AS (SELECT analyte_code, i, COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT hit) AS m, SUM(t[i + 1] - t[i]) AS us,
             SUM(t[i + 1] - t[i]) FILTER (WHERE NOT hit) AS us_m, SUM(t[6] - t[1]) AS total
      FROM c CROSS JOIN range(1, 6) AS g(i) GROUP BY 1, 2)
SELECT analyte_code, ['collection', 'transport', 'queue', 'analysis', 'review'][i] AS stage, n, {_mean('us', 'n')} AS avg_min,
       {_pct('us', 'total')} AS share_pct, {_mean('us_m', 'm')} AS avg_min_missed
FROM k ORDER BY analyte_code, i
"""

SLA_BENCH_DRILLDOWN_SQL = FACT_CTE_SQL + f"""
, last AS (SELECT result_id, upper(trim(instrument_id)) AS i, upper(trim(technician_id)) AS t FROM test_runs
           QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY started_ts DESC, run_id DESC) = 1),
w AS (SELECT bench, i, t, tat_us, hit, AVG(CAST(hit AS INT)) OVER (PARTITION BY analyte_code) AS usual FROM f LEFT JOIN last USING (result_id)),
l AS (SELECT 0 AS place, 'bench' AS level, bench, NULL AS instrument_id, NULL AS technician_id, tat_us, hit, usual FROM w
      UNION ALL SELECT 1, 'instrument', bench, i, NULL, tat_us, hit, usual FROM w
      UNION ALL SELECT 2, 'technician', bench, i, t, tat_us, hit, usual FROM w),
g AS (SELECT place, level, bench, instrument_id, technician_id, COUNT(*) AS n, SUM(tat_us) AS us, COUNT(*) FILTER (WHERE hit) AS h,
             AVG(usual) AS usual FROM l GROUP BY ALL)
SELECT level, bench, instrument_id, technician_id, n, {_mean('us', 'n')} AS avg_tat_min, {_pct('h', 'n')} AS sla_hit_pct,
       round(100 * usual + 1e-10, 2) AS mix_hit_pct
FROM g ORDER BY place, bench, instrument_id NULLS FIRST, technician_id NULLS FIRST
"""

AUTOVERIFY_WHATIF_SQL = FACT_CTE_SQL + _RUN_TIMES_SQL + f"""
, n AS (SELECT DISTINCT result_id FROM results WHERE abnormal_flag = 'N'),
d AS (SELECT f.*, finished, epoch_us(received_ts) AS came, epoch_us(verified_ts) AS released,
             n.result_id IS NOT NULL AND COALESCE(finished BETWEEN epoch_us(received_ts) AND epoch_us(verified_ts), false) AS e
      FROM f LEFT JOIN u USING (result_id) LEFT JOIN n ON n.result_id = f.result_id WHERE shift = 'Day'),
g AS (SELECT analyte_code, COUNT(*) AS n, COUNT(*) FILTER (WHERE e) AS eligible, COUNT(*) FILTER (WHERE hit) AS h,
             COUNT(*) FILTER (WHERE hit OR (e AND finished - came <= CAST(sla_min AS BIGINT) * 60000000)) AS w, SUM(released - finished) FILTER (WHERE e) AS us
      FROM d GROUP BY 1)
SELECT analyte_code, n, eligible, {_pct('h', 'n')} AS sla_hit_pct, {_pct('w', 'n')} AS whatif_hit_pct, {_mean('us', 'eligible')} AS review_min
FROM g ORDER BY 1
"""
