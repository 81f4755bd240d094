"""Reference SQL (DuckDB dialect) for the time-based operators and the order job, used by the tests."""

from labtat.operators.sla_sql import FACT_CTE_SQL

_FIGURES = """
       CAST(sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000) // (COUNT(*) * 120000000)) AS DOUBLE) / 10
         AS avg_tat_min,
       CAST((20000 * COUNT(*) FILTER (WHERE hit) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS sla_hit_pct
"""

BENCH_PEAK_IN_PROGRESS_SQL = FACT_CTE_SQL + """
, g AS (SELECT bench, received_ts AS r, verified_ts AS v FROM f WHERE verified_ts > received_ts),
days AS (SELECT bench, unnest(generate_series((SELECT MIN(date_trunc('day', r)) FROM g), (SELECT MAX(v) FROM g), INTERVAL 1 DAY)) AS t
         FROM (SELECT DISTINCT bench FROM g)),
e AS (SELECT bench, r AS t, 1 AS c FROM g UNION ALL SELECT bench, v, -1 FROM g UNION ALL SELECT bench, t, 0 FROM days),
l AS (SELECT bench, t, SUM(SUM(c)) OVER (PARTITION BY bench ORDER BY t) AS level FROM e GROUP BY bench, t),
m AS (SELECT *, row_number() OVER (PARTITION BY bench, CAST(t AS DATE) ORDER BY level DESC, t) AS place FROM l)
SELECT bench, CAST(t AS DATE) AS day, CAST(level AS BIGINT) AS peak, t AS peak_ts FROM m WHERE place = 1 AND level > 0 ORDER BY 1, 2
"""

INSTRUMENT_BUSY_TIME_SQL = """
WITH r AS (SELECT DISTINCT run_id, upper(trim(instrument_id)) AS instrument_id, started_ts AS s, finished_ts AS e FROM test_runs
           WHERE trim(instrument_id) <> '' AND finished_ts > started_ts),
d AS (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM r),
p AS (SELECT instrument_id, day, epoch_us(greatest(s, day)) AS s, epoch_us(least(e, day + INTERVAL 1 DAY)) AS e FROM d),
w AS (SELECT *, MAX(e) OVER (PARTITION BY instrument_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p)
SELECT instrument_id, CAST(day AS DATE) AS run_date, COUNT(*) AS runs, SUM(e - s) / 6e7 AS run_min,
       SUM(greatest(e - greatest(s, COALESCE(before, s)), 0)) / 6e7 AS busy_min
FROM w GROUP BY 1, 2 ORDER BY 1, 2
"""

TAT_SINCE_LAST_QC_SQL = FACT_CTE_SQL + """
, q AS (SELECT bench, event_ts, arg_max(severity, qc_id) AS severity FROM qc_events GROUP BY 1, 2),
j AS (SELECT f.*, q.severity, (epoch_us(f.verified_ts) - epoch_us(q.event_ts)) // 900000000 * 15 AS since
      FROM f ASOF LEFT JOIN q ON f.bench = q.bench AND f.verified_ts >= q.event_ts)
SELECT severity, CAST(CASE WHEN since > 240 THEN 240 ELSE since END AS INT) AS since_min, COUNT(*) AS n,""" + _FIGURES + """
FROM j GROUP BY 1, 2 ORDER BY severity NULLS FIRST, since_min
"""

FIRST_RESULT_SURVIVAL_SQL = """
WITH u AS (SELECT DISTINCT specimen_id, analyte_code FROM (SELECT specimen_id, unnest(analyte_codes) AS analyte_code FROM test_orders)
           WHERE specimen_id IS NOT NULL AND analyte_code IS NOT NULL),
s AS (SELECT DISTINCT specimen_id, received_ts FROM specimens),
v AS (SELECT specimen_id, analyte_code, MIN(verified_ts) AS first_ts FROM results GROUP BY 1, 2),
w AS (SELECT analyte_code, first_ts IS NOT NULL AS answered,
             epoch_us(COALESCE(first_ts, (SELECT MAX(loaded_ts) FROM results))) - epoch_us(received_ts) AS wait
      FROM u JOIN s USING (specimen_id) LEFT JOIN v USING (specimen_id, analyte_code)),
c AS (SELECT analyte_code, wait, COUNT(*) FILTER (WHERE answered) AS d, COUNT(*) AS n FROM w WHERE wait >= 0 GROUP BY 1, 2),
r AS (SELECT *, SUM(n) OVER (PARTITION BY analyte_code ORDER BY wait DESC) AS r FROM c),
k AS (SELECT *, exp(SUM(ln(greatest(1 - d / r, 1e-300))) OVER (PARTITION BY analyte_code ORDER BY wait)) AS share FROM r)
SELECT analyte_code, CAST(SUM(n) AS BIGINT) AS n, CAST(SUM(n - d) AS BIGINT) AS unanswered,
       MIN(wait) FILTER (WHERE d > 0 AND share <= 0.5 + 1e-9) / 6e7 AS p50,
       MIN(wait) FILTER (WHERE d > 0 AND share <= 0.1 + 1e-9) / 6e7 AS p90,
       MIN(wait) FILTER (WHERE d > 0 AND share <= 0.05 + 1e-9) / 6e7 AS p95
FROM k GROUP BY 1 ORDER BY 1
"""

SITE_GAP_INTERVAL_SQL = FACT_CTE_SQL + """
, sites AS (SELECT DISTINCT COALESCE(source_site, chr(1)) AS site FROM f),
t AS (SELECT site, COALESCE(source_site, chr(1)) = site AS own, specimen_id, COUNT(*) AS m, COUNT(*) FILTER (WHERE hit) AS h
      FROM f CROSS JOIN sites GROUP BY ALL),
p AS (SELECT *, SUM(h) OVER g / SUM(m) OVER g AS p, SUM(m) OVER g AS n FROM t WINDOW g AS (PARTITION BY site, own)),
v AS (SELECT site, own, MAX(p) AS p, MAX(n) AS n, COUNT(*) AS specimens, SUM((h - p * m) * (h - p * m)) / (MAX(n) * MAX(n)) AS v
      FROM p GROUP BY 1, 2),
i AS (SELECT a.site, a.n, a.specimens, 100 * (a.p - b.p) AS gap, 196 * sqrt(a.v + b.v) AS reach
      FROM v a LEFT JOIN v b ON a.site = b.site AND NOT b.own WHERE a.own)
SELECT CASE WHEN site <> chr(1) THEN site END AS source_site, CAST(n AS BIGINT) AS n, specimens, gap AS gap_pct, gap - reach AS low_pct,
       gap + reach AS high_pct, gap - reach > 0 OR gap + reach < 0 AS beyond_chance
FROM i ORDER BY source_site NULLS FIRST
"""

SHARED_PATIENTS_BY_SITE_SQL = """
WITH s AS (SELECT DISTINCT source_site, patient_id, CAST(collected_ts AS DATE) AS d FROM specimens
           WHERE source_site IS NOT NULL AND patient_id <> ''),
p AS (SELECT DISTINCT 'month' AS period, CAST(date_trunc('month', d) AS DATE) AS period_start, source_site, patient_id FROM s
      UNION ALL SELECT DISTINCT 'all', (SELECT MIN(d) FROM s), source_site, patient_id FROM s),
sites AS (SELECT DISTINCT period, period_start, source_site FROM p),
b AS (SELECT a.period, a.period_start, a.source_site AS site_a, b.source_site AS site_b, COUNT(*) AS shared
      FROM p a JOIN p b USING (period, period_start, patient_id) WHERE a.source_site < b.source_site GROUP BY ALL)
SELECT x.period, x.period_start, x.source_site AS site_a, y.source_site AS site_b, COALESCE(shared, 0) AS shared
FROM sites x JOIN sites y ON x.period = y.period AND x.period_start = y.period_start AND x.source_site < y.source_site
LEFT JOIN b ON b.period = x.period AND b.period_start = x.period_start AND site_a = x.source_site AND site_b = y.source_site
ORDER BY 1, 2, 3, 4
"""

ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM test_orders),
e AS (SELECT specimen_id, unnest(analyte_codes) AS analyte_code FROM o),
a AS (SELECT specimen_id, analyte_code, COUNT(*) AS ordered FROM e WHERE specimen_id IS NOT NULL AND analyte_code IS NOT NULL GROUP BY 1, 2),
b AS (SELECT specimen_id, analyte_code, COUNT(DISTINCT result_id) AS reported FROM results GROUP BY 1, 2),
j AS (SELECT COALESCE(a.analyte_code, b.analyte_code) AS analyte_code, COALESCE(ordered, 0) AS ordered, COALESCE(reported, 0) AS reported,
             least(COALESCE(ordered, 0), COALESCE(reported, 0)) AS matched, 0 AS not_taken FROM a FULL JOIN b USING (specimen_id, analyte_code)
      UNION ALL SELECT analyte_code, 1, 0, 0, 1 FROM e WHERE specimen_id IS NULL AND analyte_code IS NOT NULL)
SELECT analyte_code, CAST(SUM(ordered) AS BIGINT) AS ordered, CAST(SUM(reported) AS BIGINT) AS reported, CAST(SUM(matched) AS BIGINT) AS matched,
       CAST(SUM(ordered - matched) AS BIGINT) AS missing, CAST(SUM(reported - matched) AS BIGINT) AS extra,
       CAST(SUM(not_taken) AS BIGINT) AS not_taken
FROM j GROUP BY 1 ORDER BY 1
"""
