"""Reference SQL (DuckDB) for the QC proximity operators.

The near-failure flag is stated as a plain correlated EXISTS, so it checks the
bucketed join of the DataFrame code independently.
"""

from labtat.operators.sla_sql import FACT_CTE_SQL

# Fact rows with the near-failure flag over a 60-minute look-back.
NEAR_FAIL_CTE_SQL = FACT_CTE_SQL + """
, q AS (SELECT DISTINCT bench, event_ts FROM qc_events WHERE severity = 'fail'),
j AS (
  SELECT f.*, EXISTS (
      SELECT 1 FROM q
      WHERE q.bench = f.bench
        AND epoch_us(q.event_ts) BETWEEN epoch_us(f.verified_ts) - 3600000000 AND epoch_us(f.verified_ts)
  ) AS near_fail
  FROM f
)
"""

_MEAN = ("CAST(sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000) "
         "// (COUNT(*) * 120000000)) AS DOUBLE) / 10")
_PCT = ("CAST((20000 * CAST(COUNT(*) FILTER (WHERE hit) AS HUGEINT) + COUNT(*)) "
        "// (2 * COUNT(*)) AS DOUBLE) / 100")

QC_NEAR_FAIL_SQL = NEAR_FAIL_CTE_SQL + """
SELECT result_id, bench, verified_ts, near_fail FROM j ORDER BY result_id
"""

QC_IMPACT_SQL = NEAR_FAIL_CTE_SQL + f"""
SELECT near_fail, {_MEAN} AS avg_tat, COUNT(*) AS n FROM j GROUP BY near_fail ORDER BY near_fail
"""

QC_UPLIFT_SQL = NEAR_FAIL_CTE_SQL + f"""
, i AS (SELECT near_fail, sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000)
                          // (COUNT(*) * 120000000)) AS t10
        FROM j GROUP BY near_fail),
p AS (SELECT MAX(t10) FILTER (WHERE NOT near_fail) AS n10, MAX(t10) FILTER (WHERE near_fail) AS f10 FROM i)
SELECT CAST(coalesce(n10, 0) AS DOUBLE) / 10 AS normal_tat,
       CAST(coalesce(f10, 0) AS DOUBLE) / 10 AS qc_fail_tat,
       CAST(f10 - n10 AS DOUBLE) / 10 AS delta_min,
       CASE WHEN n10 <> 0 THEN CAST(sign((f10 - n10) * n10)
            * ((2 * abs(100 * (f10 - n10)) + abs(n10)) // (2 * abs(n10))) AS DOUBLE) END AS uplift_pct
FROM p
"""

QC_IMPACT_BY_BENCH_SQL = NEAR_FAIL_CTE_SQL + f"""
SELECT bench, near_fail, {_MEAN} AS avg_tat, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM j GROUP BY bench, near_fail ORDER BY bench, near_fail
"""

QC_IMPACT_BY_SHIFT_SQL = NEAR_FAIL_CTE_SQL + f"""
SELECT shift, near_fail, {_MEAN} AS avg_tat, COUNT(*) AS n
FROM j GROUP BY shift, near_fail ORDER BY shift, near_fail
"""

NEAR_FAIL_MISS_SHARE_SQL = NEAR_FAIL_CTE_SQL + """
, m AS (SELECT bench, COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT hit) AS misses,
               COUNT(*) FILTER (WHERE NOT hit AND near_fail) AS near_fail_misses
        FROM j GROUP BY bench)
SELECT bench, n, misses, near_fail_misses,
       CASE WHEN misses > 0 THEN CAST((20000 * CAST(near_fail_misses AS HUGEINT) + misses)
            // (2 * misses) AS DOUBLE) / 100 END AS pct_misses_near_fail
FROM m ORDER BY bench
"""

CHECK_NEAR_FAIL_SHARE_SQL = """
WITH r AS (SELECT DISTINCT result_id, analyte_code, verified_ts FROM results),
a AS (SELECT DISTINCT analyte_code, bench FROM analytes),
j AS (
  SELECT EXISTS (
      SELECT 1 FROM qc_events q
      WHERE q.severity = 'fail' AND q.bench = a.bench
        AND epoch_us(q.event_ts) BETWEEN epoch_us(r.verified_ts) - 3600000000 AND epoch_us(r.verified_ts)
  ) AS near_fail
  FROM r LEFT JOIN a ON r.analyte_code = a.analyte_code
)
SELECT CASE WHEN COUNT(*) > 0 THEN CAST((20000 * CAST(COUNT(*) FILTER (WHERE near_fail) AS HUGEINT)
       + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS pct_results_near_fail
FROM j
"""

QC_FAILURE_RECOVERY_SQL = """
WITH q AS (SELECT DISTINCT qc_id, bench, event_ts, severity FROM qc_events),
f AS (
  SELECT qc_id, bench, event_ts AS failed_ts,
         (SELECT MIN(g.event_ts) FROM q g WHERE g.bench = q.bench AND g.severity IN ('info', 'warn')
          AND g.event_ts > q.event_ts) AS recovered_ts
  FROM q WHERE severity = 'fail'
),
r AS (
  SELECT a.bench, epoch_us(r.verified_ts) AS us, epoch_us(r.verified_ts) - epoch_us(s.received_ts) AS tat
  FROM (SELECT DISTINCT result_id, specimen_id, analyte_code, verified_ts FROM results) r
  JOIN (SELECT DISTINCT specimen_id, received_ts FROM specimens) s USING (specimen_id)
  JOIN (SELECT DISTINCT analyte_code, bench FROM analytes) a USING (analyte_code)
),
g AS (
  SELECT f.qc_id, f.bench, failed_ts, recovered_ts, COUNT(r.us) AS n, SUM(CAST(r.tat AS HUGEINT)) AS total
  FROM f LEFT JOIN r ON r.bench = f.bench AND r.us >= epoch_us(failed_ts)
       AND (recovered_ts IS NULL OR r.us <= epoch_us(recovered_ts))
  GROUP BY ALL
)
SELECT qc_id, bench, failed_ts, recovered_ts, (epoch_us(recovered_ts) - epoch_us(failed_ts)) / 60000000 AS recovery_min, n,
       CASE WHEN n > 0 THEN SIGN(total) * CAST((20 * ABS(total) + n * 60000000) // (2 * n * 60000000) AS DOUBLE) / 10 END AS avg_tat
FROM g
"""
