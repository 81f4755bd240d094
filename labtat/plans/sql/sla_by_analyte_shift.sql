-- Turnaround summary per test and receipt shift, over the published result view.
-- Turnaround is recovered in whole microseconds so means and percentages round exactly
-- (half away from zero): mean minutes to 1 decimal, hit percentage to 2 decimals.
WITH m AS (
  SELECT analyte_code, shift, CAST(round(tat_min * 60000000) AS BIGINT) AS tat_us, hit
  FROM sla_result_v
), g AS (
  SELECT analyte_code, shift,
         SUM(CAST(tat_us AS DECIMAL(20, 0))) AS s,
         COUNT(*) AS n,
         COUNT_IF(hit) AS h
  FROM m
  GROUP BY analyte_code, shift
)
SELECT analyte_code,
       shift,
       CAST(sign(s) * ((abs(s) * 20 + n * 60000000) div (n * 120000000)) AS DOUBLE) / 10 AS avg_tat_min,
       CAST((h * 20000 + n) div (2 * n) AS DOUBLE) / 100 AS sla_hit_pct,
       n
FROM g
ORDER BY analyte_code, shift
