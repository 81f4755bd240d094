"""Reference SQL (DuckDB) for the intake time series."""

from labtat.operators.sla_sql import FACT_CTE_SQL

# Hour start of receipt, in epoch microseconds, for distinct specimens.
_HOURS_CTE = """
WITH s AS (SELECT DISTINCT specimen_id, received_ts, source_site, collected_ts FROM specimens),
h AS (SELECT specimen_id, source_site,
             epoch_us(received_ts) - ((epoch_us(received_ts) % 3600000000) + 3600000000) % 3600000000 AS hr_us
      FROM s)
"""

HOUR_TIMELINE_SQL = """
WITH b AS (
  SELECT MIN(epoch_us(received_ts)) AS lo, MAX(epoch_us(received_ts)) AS hi FROM specimens
), bh AS (
  SELECT lo - ((lo % 3600000000) + 3600000000) % 3600000000 AS lo_h,
         hi - ((hi % 3600000000) + 3600000000) % 3600000000 AS hi_h FROM b WHERE lo IS NOT NULL
)
SELECT make_timestamp(lo_h + i * 3600000000) AS hr
FROM bh, range(0, (hi_h - lo_h) // 3600000000 + 1) t(i)
ORDER BY hr
"""

HOURLY_INTAKE_SQL = _HOURS_CTE + """
SELECT make_timestamp(hr_us) AS hr, COUNT(*) AS received_count FROM h GROUP BY hr_us ORDER BY hr_us
"""

HOURLY_INTAKE_BY_SITE_SQL = _HOURS_CTE + """
SELECT make_timestamp(hr_us) AS hr, source_site, COUNT(*) AS received_count
FROM h GROUP BY hr_us, source_site ORDER BY hr_us, source_site NULLS LAST
"""

ROLLING_INTAKE_SQL = _HOURS_CTE + """
, c AS (SELECT hr_us, COUNT(*) AS received_count FROM h GROUP BY hr_us)
SELECT make_timestamp(hr_us) AS hr, received_count,
       CAST(SUM(received_count) OVER (ORDER BY hr_us ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_6hr_total
FROM c ORDER BY hr_us
"""

ROLLING_INTAKE_CLOCK_SQL = _HOURS_CTE + """
, c AS (SELECT hr_us, COUNT(*) AS received_count FROM h GROUP BY hr_us),
t AS (SELECT lo + i * 3600000000 AS hr_us
      FROM (SELECT MIN(hr_us) AS lo, MAX(hr_us) AS hi FROM c WHERE hr_us IS NOT NULL) b,
           range(0, (hi - lo) // 3600000000 + 1) r(i)),
f AS (SELECT t.hr_us, coalesce(c.received_count, 0) AS received_count FROM t LEFT JOIN c USING (hr_us))
SELECT make_timestamp(hr_us) AS hr, CAST(received_count AS BIGINT) AS received_count,
       CAST(SUM(received_count) OVER (ORDER BY hr_us RANGE BETWEEN 18000000000 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_6hr_total
FROM f ORDER BY hr_us
"""

TRANSFER_SUSPECTS_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, source_site, collected_ts, received_ts FROM specimens),
g AS (SELECT source_site, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(collected_ts) > 3600000000) AS suspects
      FROM s GROUP BY source_site)
SELECT source_site, n, suspects, CAST((20000 * CAST(suspects AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100
       AS suspect_pct
FROM g ORDER BY source_site NULLS LAST
"""

CHECK_EVENING_SHARE_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, received_ts FROM specimens)
SELECT CASE WHEN COUNT(*) > 0 THEN CAST((20000 * CAST(COUNT(*) FILTER (WHERE
         ((epoch_us(received_ts) % 86400000000 + 86400000000) % 86400000000) // 3600000000 BETWEEN 16 AND 23)
         AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS pct_evening_receipts
FROM s
"""

TRANSFER_SUSPECT_SLA_SQL = FACT_CTE_SQL + """
SELECT source_site, received_ts > collected_ts + INTERVAL 60 MINUTE AS suspect, COUNT(*) AS n,
       CAST(sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000) // (COUNT(*) * 120000000)) AS DOUBLE) / 10
         AS avg_tat_min,
       CAST((20000 * COUNT(*) FILTER (WHERE hit) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS sla_hit_pct
FROM f GROUP BY 1, 2 ORDER BY source_site NULLS FIRST, suspect
"""
