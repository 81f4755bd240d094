"""Reference SQL (DuckDB dialect) for the workload operators, used by the tests."""

from labtat.operators.sla_sql import FACT_CTE_SQL

BENCH_BACKLOG_HOURLY_SQL = FACT_CTE_SQL + """
, g AS (SELECT bench, received_ts AS r, verified_ts AS v, date_trunc('hour', received_ts) AS rh,
               date_trunc('hour', verified_ts) AS vh FROM f WHERE tat_us >= 0),
hours AS (SELECT unnest(generate_series((SELECT MIN(rh) FROM g), (SELECT MAX(vh) FROM g), INTERVAL 1 HOUR)) AS hr),
counts AS (SELECT bench, rh AS hr, COUNT(*) AS came, 0 AS went FROM g GROUP BY ALL
           UNION ALL SELECT bench, vh, 0, COUNT(*) FROM g GROUP BY ALL)
SELECT b.bench, hours.hr, CAST(COALESCE(SUM(came) FILTER (WHERE c.hr = hours.hr), 0) AS BIGINT) AS received,
       CAST(COALESCE(SUM(went) FILTER (WHERE c.hr = hours.hr), 0) AS BIGINT) AS verified,
       CAST(COALESCE(SUM(came - went), 0) AS BIGINT) AS pending
FROM (SELECT DISTINCT bench FROM g) b CROSS JOIN hours LEFT JOIN counts c ON c.bench = b.bench AND c.hr <= hours.hr
GROUP BY b.bench, hours.hr ORDER BY b.bench, hours.hr
"""

INTAKE_SURGE_SLA_SQL = FACT_CTE_SQL + """
, c AS (SELECT date_trunc('hour', received_ts) AS hr, COUNT(*) AS n
        FROM (SELECT DISTINCT specimen_id, received_ts FROM specimens) GROUP BY 1),
hours AS (SELECT unnest(generate_series((SELECT MIN(hr) FROM c), (SELECT MAX(hr) FROM c), INTERVAL 1 HOUR)) AS hr),
l AS (SELECT h.hr, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS load FROM hours h
      LEFT JOIN c ON c.hr BETWEEN h.hr - INTERVAL 5 HOUR AND h.hr GROUP BY 1),
q AS (SELECT quantile_cont(load, 0.25) AS a, quantile_cont(load, 0.5) AS b, quantile_cont(load, 0.75) AS c FROM l)
SELECT 1 + CAST(load > a AS INT) + CAST(load > b AS INT) + CAST(load > c AS INT) AS load_band,
       MIN(load) AS min_load, MAX(load) AS max_load, COUNT(*) AS n,
       CAST(sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000) // (COUNT(*) * 120000000)) AS DOUBLE) / 10
         AS avg_tat_min,
       CAST((20000 * COUNT(*) FILTER (WHERE hit) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS sla_hit_pct
FROM f JOIN l ON l.hr = date_trunc('hour', f.received_ts) CROSS JOIN q GROUP BY 1 ORDER BY 1
"""

SITE_GAP_DRIVERS_SQL = FACT_CTE_SQL + """
, w AS (SELECT source_site, 100.0 * CAST(hit AS INT) AS h,
               AVG(100.0 * CAST(hit AS INT)) OVER (PARTITION BY analyte_code, priority) AS mix,
               AVG(100.0 * CAST(hit AS INT)) OVER (PARTITION BY analyte_code, priority, shift) AS mix_shift,
               AVG(100.0 * CAST(hit AS INT)) OVER () AS lab FROM f)
SELECT source_site, COUNT(*) AS n, AVG(h) AS hit_pct, AVG(mix) AS mix_pct, AVG(mix_shift) AS mix_shift_pct,
       MAX(lab) AS lab_pct
FROM w GROUP BY 1 ORDER BY source_site NULLS LAST
"""

COMPANION_TEST_DELAY_SQL = FACT_CTE_SQL + """
, t AS (SELECT DISTINCT specimen_id, analyte_code FROM f),
p AS (SELECT DISTINCT a.analyte_code, b.analyte_code AS companion_code FROM t a JOIN t b USING (specimen_id)
      WHERE a.analyte_code <> b.analyte_code),
j AS (SELECT p.analyte_code, p.companion_code, f.tat_us, t.specimen_id IS NOT NULL AS together
      FROM p JOIN f ON f.analyte_code = p.analyte_code
      LEFT JOIN t ON t.specimen_id = f.specimen_id AND t.analyte_code = p.companion_code),
g AS (SELECT analyte_code, companion_code, COUNT(*) FILTER (WHERE together) AS n1, COUNT(*) FILTER (WHERE NOT together) AS n0,
             SUM(tat_us) FILTER (WHERE together) AS u1, SUM(tat_us) FILTER (WHERE NOT together) AS u0 FROM j GROUP BY ALL)
SELECT analyte_code, companion_code, n1 AS n_with,
       CAST(sign(u1) * ((20 * abs(u1) + n1 * 60000000) // (n1 * 120000000)) AS DOUBLE) / 10 AS avg_tat_with,
       n0 AS n_without,
       CASE WHEN n0 > 0 THEN CAST(sign(u0) * ((20 * abs(u0) + n0 * 60000000) // (n0 * 120000000)) AS DOUBLE) / 10 END
         AS avg_tat_without
FROM g ORDER BY 1, 2
"""

SLA_CONTROL_CHART_SQL = FACT_CTE_SQL + """
, d AS (SELECT analyte_code, CAST(received_ts AS DATE) AS received_date, COUNT(*) AS n,
               COUNT(*) FILTER (WHERE hit) AS h FROM f GROUP BY ALL),
t AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY analyte_code) AS HUGEINT) AS nn,
             CAST(SUM(h) OVER (PARTITION BY analyte_code) AS HUGEINT) AS hh FROM d)
SELECT analyte_code, received_date, n, CAST((20000 * h + n) // (2 * n) AS DOUBLE) / 100 AS sla_hit_pct,
       round(100 * greatest(hh / nn - 3 * sqrt((hh / nn) * (1 - hh / nn) / n), 0), 2) AS lower_limit_pct,
       hh * n > h * nn AND (hh * n - h * nn) * (hh * n - h * nn) > 9 * hh * (nn - hh) * n AS below_limit
FROM t ORDER BY 1, 2
"""

QC_RUN_EXPOSURE_SQL = FACT_CTE_SQL + """
, q AS (SELECT row_number() OVER () AS run, * FROM (SELECT DISTINCT * FROM qc_events)),
e AS (SELECT q.run, COUNT(f.result_id) AS exposed FROM q LEFT JOIN f
      ON f.bench = q.bench AND f.verified_ts BETWEEN q.event_ts AND q.event_ts + INTERVAL 60 MINUTE GROUP BY 1)
SELECT bench, CAST(hour(event_ts) AS INT) AS run_hour, COUNT(*) AS runs, COUNT(*) FILTER (WHERE severity = 'fail') AS failed_runs,
       CAST((20 * SUM(exposed) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS avg_exposed
FROM q JOIN e USING (run) GROUP BY 1, 2 ORDER BY 1, 2
"""
