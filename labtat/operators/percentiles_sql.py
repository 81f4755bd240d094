"""Reference SQL (DuckDB) for the exact percentile operators.

Percentiles are read from each group's sorted list by rank and interpolated in
integers (100 x microseconds), the same definition the DataFrame code uses,
but through a sort of the whole group.
"""

from labtat.operators.sla_sql import FACT_CTE_SQL


def _sorted_lists(keys: str) -> str:
    return f""", g AS (
  SELECT {keys}, COUNT(*) AS n, list(tat_us ORDER BY tat_us) AS l FROM f GROUP BY {keys}
)"""


def _x100(p: int) -> str:
    """100 x the interpolated value at probability p/100 from list l of length n."""
    lo = f"(({p} * (n - 1)) // 100)"
    return (f"(CAST(l[{lo} + 1] AS HUGEINT) * 100 + ({p} * (n - 1) - {lo} * 100)"
            f" * (CAST(l[least({lo} + 2, n)] AS HUGEINT) - l[{lo} + 1]))")


def _min1(x: str) -> str:
    """100 x microseconds as minutes rounded half away from zero to 1 decimal."""
    return f"CAST(sign({x}) * ((20 * abs({x}) + 6000000000) // 12000000000) AS DOUBLE) / 10"


TAT_PERCENTILES_SQL = FACT_CTE_SQL + _sorted_lists("analyte_code, sla_min") + f"""
SELECT analyte_code, {_min1(_x100(50))} AS p50, {_min1(_x100(90))} AS p90, {_min1(_x100(95))} AS p95, sla_min
FROM g ORDER BY analyte_code
"""

TAT_PERCENTILES_BY_PRIORITY_SQL = FACT_CTE_SQL + _sorted_lists("analyte_code, priority, sla_min") + f"""
SELECT analyte_code, priority, {_min1(_x100(50))} AS p50, {_min1(_x100(90))} AS p90,
       {_min1(_x100(95))} AS p95, sla_min, n
FROM g ORDER BY analyte_code, priority NULLS FIRST
"""

TAT_PERCENTILES_BY_SITE_SQL = FACT_CTE_SQL + _sorted_lists("source_site") + f"""
SELECT source_site, {_min1(_x100(50))} AS p50, {_min1(_x100(90))} AS p90, {_min1(_x100(95))} AS p95, n
FROM g ORDER BY source_site NULLS FIRST
"""

TAT_PERCENTILES_BY_ANALYTE_SHIFT_SQL = FACT_CTE_SQL + _sorted_lists("analyte_code, shift, sla_min") + f"""
SELECT analyte_code, shift, {_min1(_x100(50))} AS p50, {_min1(_x100(90))} AS p90,
       {_min1(_x100(95))} AS p95, sla_min,
       {_min1(f"(CAST(sla_min AS HUGEINT) * 6000000000 - {_x100(95)})")} AS margin_p95
FROM g ORDER BY analyte_code, shift
"""

TAT_OUTLIERS_SQL = FACT_CTE_SQL + _sorted_lists("analyte_code") + f"""
, fe AS (SELECT analyte_code, {_x100(75)} * 100 + 300 * ({_x100(75)} - {_x100(25)}) AS fence FROM g)
SELECT f.result_id, f.analyte_code, CAST(f.tat_us AS DOUBLE) / 60000000 AS tat_min,
       CAST(fe.fence AS DOUBLE) / 600000000000 AS upper_fence
FROM f JOIN fe ON f.analyte_code = fe.analyte_code
WHERE CAST(f.tat_us AS HUGEINT) * 10000 > fe.fence
ORDER BY f.analyte_code, tat_min DESC, f.result_id
"""

# Calibration factors: the unrounded p95 in minutes, the band target for u = 0.5 and the
# factor target / p95 clamped to [0.70, 1.30]; a zero p95 takes the upper clamp.
P95_SCALE_FACTORS_SQL = FACT_CTE_SQL + _sorted_lists("analyte_code, sla_min") + f"""
, p AS (
  SELECT analyte_code, sla_min, CAST({_x100(95)} AS DOUBLE) / 6000000000 AS p95_min,
         CAST(sla_min AS DOUBLE) * 0.90 + CAST(sla_min AS DOUBLE) * (0.96 - 0.90) * 0.5 AS target_p95
  FROM g
)
SELECT analyte_code, sla_min, p95_min, target_p95,
       greatest(0.70, least(1.30, coalesce(target_p95 / nullif(p95_min, 0), 1.30))) AS scale_factor
FROM p
"""
