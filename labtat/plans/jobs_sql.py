"""Reference SQL (DuckDB) for the scorecard operators and whole jobs."""

from labtat.operators.qc_sql import NEAR_FAIL_CTE_SQL
from labtat.operators.sla_sql import FACT_CTE_SQL

# Scorecard cells in integer hundredths of a percent.
_CELLS_CTE = FACT_CTE_SQL + """
, cells AS (
  SELECT analyte_code, shift,
         (20000 * CAST(COUNT(*) FILTER (WHERE hit) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS h
  FROM f GROUP BY analyte_code, shift
)
"""

SLA_MATRIX_SQL = _CELLS_CTE + """
, m AS (
  SELECT analyte_code,
         MAX(h) FILTER (WHERE shift = 'Day') AS d, MAX(h) FILTER (WHERE shift = 'Evening') AS e,
         MAX(h) FILTER (WHERE shift = 'Night') AS nt, CAST(SUM(h) AS DOUBLE) / COUNT(*) AS mean_h
  FROM cells GROUP BY analyte_code
)
SELECT analyte_code, CAST(d AS DOUBLE) / 100 AS "Day", CAST(e AS DOUBLE) / 100 AS "Evening",
       CAST(nt AS DOUBLE) / 100 AS "Night"
FROM m ORDER BY mean_h DESC, analyte_code
"""

SLA_CELL_MEAN_SQL = _CELLS_CTE + """
SELECT CASE WHEN COUNT(*) > 0 THEN CAST((2 * SUM(h) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END
       AS overall_mean
FROM cells
"""

SLA_TOP_CELLS_SQL = _CELLS_CTE + """
SELECT analyte_code, shift, CAST(h AS DOUBLE) / 100 AS sla_hit_pct FROM cells
ORDER BY h DESC, analyte_code, shift LIMIT 3
"""

SLA_BOTTOM_CELLS_SQL = _CELLS_CTE + """
, t AS (SELECT SUM(h) AS s, COUNT(*) AS c FROM cells)
SELECT analyte_code, shift, CAST(h AS DOUBLE) / 100 AS sla_hit_pct,
       CAST(sign(s - h * c) * ((20 * abs(s - h * c) + 100 * c) // (200 * c)) AS DOUBLE) / 10 AS below_mean
FROM cells, t ORDER BY h, analyte_code, shift LIMIT 3
"""

SLA_SHIFT_SUMMARY_SQL = _CELLS_CTE + """
SELECT shift, CAST((2 * SUM(h) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS sla_hit_pct
FROM cells GROUP BY shift ORDER BY sla_hit_pct DESC, shift
"""

LOAD_LAB_TABLES_SQL = """
SELECT 'analytes' AS table_name, COUNT(*) AS rows FROM analytes
UNION ALL SELECT 'collection_sites', COUNT(*) FROM collection_sites
UNION ALL SELECT 'specimens', COUNT(*) FROM specimens
UNION ALL SELECT 'results', COUNT(*) FROM results
UNION ALL SELECT 'qc_events', COUNT(*) FROM qc_events
"""

FACT_TABLE_BUILD_SQL = NEAR_FAIL_CTE_SQL + """
SELECT CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS received_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE hit) AS hits, COUNT(*) FILTER (WHERE near_fail) AS near_fail_rows
FROM j GROUP BY 1 ORDER BY 1
"""

SLA_BY_DAY_AS_LOADED_SQL = """
WITH r AS (SELECT DISTINCT result_id, specimen_id, analyte_code, verified_ts, loaded_ts FROM results),
s AS (SELECT DISTINCT specimen_id, received_ts, loaded_ts FROM specimens),
f AS (
  SELECT CAST(s.received_ts AT TIME ZONE 'UTC' AS DATE) AS d,
         epoch_us(r.verified_ts) - epoch_us(s.received_ts) <= CAST(a.tat_target_minutes AS BIGINT) * 60000000 AS hit,
         r.loaded_ts AS rl, s.loaded_ts AS sl
  FROM r JOIN s ON r.specimen_id = s.specimen_id JOIN (SELECT DISTINCT analyte_code, tat_target_minutes
       FROM analytes) a ON r.analyte_code = a.analyte_code
), g AS (
  SELECT d, COUNT(*) FILTER (WHERE rl < make_timestamp((epoch_us(CAST(d AS TIMESTAMP)) + 2 * 86400000000))
                           AND sl < make_timestamp((epoch_us(CAST(d AS TIMESTAMP)) + 2 * 86400000000))) AS na,
         COUNT(*) FILTER (WHERE hit AND rl < make_timestamp((epoch_us(CAST(d AS TIMESTAMP)) + 2 * 86400000000))
                           AND sl < make_timestamp((epoch_us(CAST(d AS TIMESTAMP)) + 2 * 86400000000))) AS ha,
         COUNT(*) AS nf, COUNT(*) FILTER (WHERE hit) AS hf
  FROM f GROUP BY d
)
SELECT d AS received_date, na AS n_asof,
       CASE WHEN na > 0 THEN CAST((20000 * CAST(ha AS HUGEINT) + na) // (2 * na) AS DOUBLE) / 100 END
         AS sla_hit_pct_asof,
       nf AS n_final, CAST((20000 * CAST(hf AS HUGEINT) + nf) // (2 * nf) AS DOUBLE) / 100 AS sla_hit_pct_final,
       CASE WHEN na > 0 THEN CAST(sign(ha * nf - hf * na) * ((200 * 100 * abs(CAST(ha AS HUGEINT) * nf - hf * na)
            + na * nf) // (2 * na * nf)) AS DOUBLE) / 100 END AS drift_pp
FROM g ORDER BY d
"""
