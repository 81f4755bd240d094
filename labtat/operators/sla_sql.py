"""Reference SQL (DuckDB dialect) for the SLA rollups, used by the tests.

Each statement reads the lab tables registered as views under their own
names and states the result independently of the DataFrame code: copies
collapse with DISTINCT, times are compared in epoch microseconds, and
ratios are rounded half away from zero in integer arithmetic.
"""

# Turnaround fact over distinct results and specimens, exact stored join keys.
FACT_CTE_SQL = """
WITH r AS (SELECT DISTINCT result_id, specimen_id, analyte_code, verified_ts FROM results),
s AS (SELECT DISTINCT specimen_id, source_site, priority, collected_ts, received_ts FROM specimens),
a AS (SELECT DISTINCT analyte_code, bench, tat_target_minutes FROM analytes),
f AS (
  SELECT r.result_id, r.specimen_id, r.analyte_code, r.verified_ts,
         s.source_site, s.priority, s.collected_ts, s.received_ts,
         a.bench, a.tat_target_minutes AS sla_min,
         epoch_us(r.verified_ts) - epoch_us(s.received_ts) AS tat_us,
         (epoch_us(r.verified_ts) - epoch_us(s.received_ts))
           <= CAST(a.tat_target_minutes AS BIGINT) * 60000000 AS hit,
         CASE WHEN ((epoch_us(s.received_ts) % 86400000000 + 86400000000) % 86400000000)
                   // 3600000000 BETWEEN 7 AND 14 THEN 'Day'
              WHEN ((epoch_us(s.received_ts) % 86400000000 + 86400000000) % 86400000000)
                   // 3600000000 BETWEEN 15 AND 22 THEN 'Evening'
              ELSE 'Night' END AS shift
  FROM r JOIN s ON r.specimen_id = s.specimen_id
         JOIN a ON r.analyte_code = a.analyte_code
)
"""

# Exact rounding fragments: mean minutes to 1 decimal, percentage to 2 decimals.
_MEAN = ("CAST(sign(SUM(tat_us)) * ((20 * abs(SUM(tat_us)) + COUNT(*) * 60000000) "
         "// (COUNT(*) * 120000000)) AS DOUBLE) / 10")
_PCT = ("CAST((20000 * CAST(COUNT(*) FILTER (WHERE hit) AS HUGEINT) + COUNT(*)) "
        "// (2 * COUNT(*)) AS DOUBLE) / 100")

SLA_RESULT_SQL = FACT_CTE_SQL + """
SELECT result_id, specimen_id, source_site, shift, analyte_code, sla_min,
       CAST(tat_us AS DOUBLE) / 60000000 AS tat_min, hit, received_ts, verified_ts
FROM f ORDER BY result_id
"""

SLA_OVERALL_SQL = FACT_CTE_SQL + f"""
SELECT CASE WHEN COUNT(*) > 0 THEN {_PCT} END AS overall_result_sla_pct FROM f
"""

SLA_BY_SHIFT_SQL = FACT_CTE_SQL + f"""
SELECT shift, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY shift ORDER BY sla_hit_pct DESC, shift
"""

SLA_BY_SITE_SQL = FACT_CTE_SQL + f"""
SELECT source_site, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY source_site ORDER BY sla_hit_pct DESC, source_site NULLS LAST
"""

SLA_BY_ANALYTE_SHIFT_SQL = FACT_CTE_SQL + f"""
SELECT analyte_code, shift, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY analyte_code, shift ORDER BY analyte_code, shift
"""

SLA_BY_PRIORITY_SQL = FACT_CTE_SQL + f"""
SELECT priority, {_MEAN} AS avg_tat, {_PCT} AS sla_pct, COUNT(*) AS n
FROM f GROUP BY priority ORDER BY priority NULLS LAST
"""

SLA_BY_SITE_SHIFT_SQL = FACT_CTE_SQL + f"""
SELECT source_site, shift, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY source_site, shift ORDER BY source_site NULLS LAST, shift
"""

SLA_BY_ANALYTE_PRIORITY_SQL = FACT_CTE_SQL + f"""
SELECT analyte_code, priority, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY analyte_code, priority ORDER BY analyte_code, priority NULLS LAST
"""

SLA_BY_DAY_SQL = FACT_CTE_SQL + f"""
SELECT CAST(to_timestamp(((epoch_us(received_ts) - ((epoch_us(received_ts) % 86400000000
            + 86400000000) % 86400000000)) // 1000000)) AT TIME ZONE 'UTC' AS DATE) AS received_date,
       {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE NOT hit) AS misses
FROM f GROUP BY 1 ORDER BY 1
"""

SLA_WEEKDAY_SHIFT_SQL = FACT_CTE_SQL + f"""
SELECT CAST(isodow(received_ts AT TIME ZONE 'UTC') AS INTEGER) AS iso_weekday, shift,
       {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

_ORDER_PCT = ("CAST((20000 * CAST(COUNT(*) FILTER (WHERE all_hit) AS HUGEINT) + COUNT(*)) "
              "// (2 * COUNT(*)) AS DOUBLE) / 100")

ORDER_SLA_BY_SHIFT_SQL = FACT_CTE_SQL + f"""
, o AS (SELECT specimen_id, shift, bool_and(hit) AS all_hit FROM f GROUP BY specimen_id, shift)
SELECT shift, {_ORDER_PCT} AS order_sla_pct, COUNT(*) AS orders
FROM o GROUP BY shift ORDER BY order_sla_pct DESC, shift
"""

ORDER_SLA_BY_SITE_SQL = FACT_CTE_SQL + f"""
, o AS (SELECT specimen_id, source_site, bool_and(hit) AS all_hit FROM f GROUP BY specimen_id, source_site)
SELECT source_site, {_ORDER_PCT} AS order_sla_pct, COUNT(*) AS orders
FROM o GROUP BY source_site ORDER BY order_sla_pct DESC, source_site NULLS FIRST
"""

_MISS_PCT = ("CAST((20000 * CAST(miss_ct AS HUGEINT) + SUM(miss_ct) OVER ()) "
             "// (2 * SUM(miss_ct) OVER ()) AS DOUBLE) / 100")

MISS_PARETO_SQL = FACT_CTE_SQL + f"""
, m AS (SELECT analyte_code, shift, COUNT(*) AS miss_ct FROM f WHERE NOT hit GROUP BY 1, 2),
p AS (SELECT analyte_code, shift, miss_ct, {_MISS_PCT} AS pct_of_misses FROM m)
SELECT * FROM p ORDER BY pct_of_misses DESC, analyte_code, shift LIMIT 10
"""

MISS_PARETO_BY_SITE_SQL = FACT_CTE_SQL + f"""
, m AS (SELECT source_site, analyte_code, COUNT(*) AS miss_ct FROM f WHERE NOT hit GROUP BY 1, 2),
p AS (SELECT source_site, analyte_code, miss_ct, {_MISS_PCT} AS pct_of_misses FROM m)
SELECT * FROM p ORDER BY miss_ct DESC, source_site NULLS FIRST, analyte_code LIMIT 10
"""

CHECK_HIT_BAND_SQL = FACT_CTE_SQL + """
, m AS (SELECT analyte_code, COUNT(*) FILTER (WHERE hit) AS hits, COUNT(*) AS n FROM f GROUP BY 1)
SELECT analyte_code, CAST(hits AS DOUBLE) / n AS hit FROM m
WHERE hits * 100 < 80 * n OR hits * 100 > 99 * n ORDER BY analyte_code
"""

SLA_BY_HOUR_OF_DAY_SQL = FACT_CTE_SQL + f"""
SELECT CAST(((epoch_us(received_ts) % 86400000000 + 86400000000) % 86400000000) // 3600000000 AS INTEGER)
         AS receipt_hour,
       {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY receipt_hour ORDER BY receipt_hour
"""

SLA_BY_BENCH_SQL = FACT_CTE_SQL + f"""
SELECT bench, {_MEAN} AS avg_tat_min, {_PCT} AS sla_hit_pct, COUNT(*) AS n
FROM f GROUP BY bench ORDER BY sla_hit_pct DESC, bench NULLS LAST
"""


def _mean_of(total: str) -> str:
    """Mean minutes (1 decimal, half away from zero) of a microsecond sum over COUNT(*)."""
    return (f"CAST(sign({total}) * ((20 * abs({total}) + COUNT(*) * 60000000) "
            f"// (COUNT(*) * 120000000)) AS DOUBLE) / 10")


# Transport (collection to receipt) against in-lab time (receipt to verification).
TAT_STAGE_BREAKDOWN_SQL = FACT_CTE_SQL + f"""
, g AS (
  SELECT source_site, analyte_code, COUNT(*) AS n,
         {_mean_of("SUM(CAST(epoch_us(received_ts) - epoch_us(collected_ts) AS HUGEINT))")} AS avg_transport_min,
         {_mean_of("SUM(CAST(tat_us AS HUGEINT))")} AS avg_in_lab_min,
         SUM(CAST(epoch_us(received_ts) - epoch_us(collected_ts) AS HUGEINT)) AS tr,
         SUM(CAST(epoch_us(received_ts) - epoch_us(collected_ts) AS HUGEINT)) + SUM(CAST(tat_us AS HUGEINT)) AS tot
  FROM f GROUP BY source_site, analyte_code
)
SELECT source_site, analyte_code, n, avg_transport_min, avg_in_lab_min,
       CASE WHEN tot <> 0 THEN
         sign(tr) * sign(tot) * CAST((20000 * abs(tr) + abs(tot)) // (2 * abs(tot)) AS DOUBLE) / 100
       END AS transport_share_pct
FROM g ORDER BY source_site NULLS LAST, analyte_code
"""
