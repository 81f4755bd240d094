"""Reference SQL (DuckDB) for the schedule and expected-time operators."""

from labtat.operators.sla_sql import FACT_CTE_SQL

QC_SCHEDULE_SQL = """
WITH b AS (SELECT DISTINCT bench FROM analytes),
d AS (SELECT MIN(epoch_us(event_ts)) // 86400000000 AS d0, MAX(epoch_us(event_ts)) // 86400000000 AS d1
      FROM qc_events)
SELECT b.bench, make_timestamp((d0 + i) * 86400000000 + h * 3600000000) AS slot_ts
FROM b, d, range(0, d1 - d0 + 1) r(i), (VALUES (9), (15), (21)) hs(h)
WHERE d0 IS NOT NULL
ORDER BY bench, slot_ts
"""

QC_SCHEDULE_ADHERENCE_SQL = """
WITH b AS (SELECT DISTINCT bench FROM analytes),
d AS (SELECT MIN(epoch_us(event_ts)) // 86400000000 AS d0, MAX(epoch_us(event_ts)) // 86400000000 AS d1
      FROM qc_events),
s AS (SELECT b.bench, (d0 + i) * 86400000000 + h * 3600000000 AS slot_us
      FROM b, d, range(0, d1 - d0 + 1) r(i), (VALUES (9), (15), (21)) hs(h) WHERE d0 IS NOT NULL),
c AS (SELECT bench, slot_us, EXISTS (SELECT 1 FROM qc_events q WHERE q.bench = s.bench
        AND epoch_us(q.event_ts) >= slot_us AND epoch_us(q.event_ts) < slot_us + 3600000000) AS covered FROM s)
SELECT bench, COUNT(*) AS slots, COUNT(*) FILTER (WHERE NOT covered) AS missed_slots,
       CAST((20000 * CAST(COUNT(*) FILTER (WHERE NOT covered) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))
            AS DOUBLE) / 100 AS missed_pct
FROM c GROUP BY bench ORDER BY bench
"""

PSEUDONYMIZE_PATIENTS_SQL = """
SELECT specimen_id, sha1(patient_id || 'lab-salt-01') AS patient_key
FROM (SELECT DISTINCT specimen_id, patient_id FROM specimens)
ORDER BY specimen_id
"""

_EXPECTED_RECEIPT_CTE = """
WITH s AS (SELECT DISTINCT specimen_id, source_site, collected_ts, received_ts FROM specimens),
e AS (
  SELECT s.specimen_id, s.source_site, s.collected_ts, s.received_ts,
         CASE WHEN c.is_hospital THEN epoch_us(s.collected_ts) + CAST(c.courier_min AS BIGINT) * 60000000
              ELSE greatest(epoch_us(s.collected_ts) + CAST(c.courier_min AS BIGINT) * 60000000,
                            epoch_us(s.collected_ts) - ((epoch_us(s.collected_ts) % 86400000000) + 86400000000)
                              % 86400000000 + (18 * 60 + CAST(c.courier_min AS BIGINT)) * 60000000)
         END AS exp_us
  FROM s JOIN collection_sites c ON s.source_site = c.site
)
"""

EXPECTED_RECEIPT_SQL = _EXPECTED_RECEIPT_CTE + """
SELECT specimen_id, source_site, collected_ts, make_timestamp(exp_us) AS expected_received_ts
FROM e ORDER BY specimen_id
"""

RECEIPT_DELAY_VS_EXPECTED_SQL = _EXPECTED_RECEIPT_CTE + """
, g AS (SELECT source_site, COUNT(*) AS n,
               SUM(epoch_us(received_ts) - epoch_us(collected_ts)) AS t,
               SUM(exp_us - epoch_us(collected_ts)) AS x,
               COUNT(*) FILTER (WHERE epoch_us(received_ts) > exp_us) AS late
        FROM e GROUP BY source_site)
SELECT source_site, n,
       CAST(sign(t) * ((20 * abs(t) + n * 60000000) // (n * 120000000)) AS DOUBLE) / 10 AS avg_transit_min,
       CAST(sign(x) * ((20 * abs(x) + n * 60000000) // (n * 120000000)) AS DOUBLE) / 10
         AS avg_expected_transit_min,
       CAST((20000 * CAST(late AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS late_pct
FROM g ORDER BY source_site
"""

_PROCESSING_CTE = FACT_CTE_SQL + """
, p AS (
  SELECT f.*,
         (CASE WHEN analyte_code IN ('A1C', 'LIPID') THEN 0.40 + 0.10 * 0.5 ELSE 0.60 + 0.12 * 0.5 END)::DOUBLE
         * (CASE shift WHEN 'Night' THEN 0.90 WHEN 'Evening' THEN 0.95 ELSE 1.05 END)::DOUBLE
         * (CASE WHEN isodow(received_ts AT TIME ZONE 'UTC') IN (6, 7) THEN 1.03 ELSE 1.0 END)::DOUBLE
         * (CASE WHEN priority = 'STAT' THEN 0.50 ELSE 1.0 END)::DOUBLE AS proc_factor,
         CAST(CASE WHEN analyte_code IN ('A1C', 'LIPID')
              THEN (60 - ((epoch_us(received_ts) % 3600000000 + 3600000000) % 3600000000) // 60000000) % 60
              ELSE 0 END AS INTEGER) AS batch_wait_min
  FROM f
), x AS (
  SELECT p.*, CAST(sla_min AS DOUBLE) * proc_factor + batch_wait_min AS base_min,
         epoch_us(received_ts) + CAST(round((CAST(sla_min AS DOUBLE) * proc_factor + batch_wait_min)
           * 60000000) AS BIGINT) AS exp_us
  FROM p
)
"""

EXPECTED_PROCESSING_SQL = _PROCESSING_CTE + """
SELECT result_id, proc_factor, batch_wait_min, base_min, make_timestamp(exp_us) AS expected_verified_ts
FROM x ORDER BY result_id
"""

_HOLD_CTE = _PROCESSING_CTE + """
, h AS (
  SELECT x.*, EXISTS (SELECT 1 FROM qc_events q WHERE q.severity = 'fail' AND q.bench = x.bench
           AND epoch_us(q.event_ts) BETWEEN exp_us - 3600000000 AND exp_us) AS held
  FROM x
), hh AS (SELECT h.*, CASE WHEN held THEN exp_us + 3600000000 ELSE exp_us END AS held_us FROM h)
"""

APPLY_QC_HOLD_SQL = _HOLD_CTE + """
SELECT result_id, make_timestamp(exp_us) AS expected_verified_ts, held, make_timestamp(held_us) AS held_ts
FROM hh ORDER BY result_id
"""

TAT_VS_EXPECTED_SQL = _HOLD_CTE + """
, g AS (SELECT analyte_code, COUNT(*) AS n, SUM(tat_us) AS a, SUM(held_us - epoch_us(received_ts)) AS e,
               COUNT(*) FILTER (WHERE epoch_us(verified_ts) > held_us) AS later
        FROM hh GROUP BY analyte_code)
SELECT analyte_code, n,
       CAST(sign(a) * ((20 * abs(a) + n * 60000000) // (n * 120000000)) AS DOUBLE) / 10 AS avg_tat_min,
       CAST(sign(e) * ((20 * abs(e) + n * 60000000) // (n * 120000000)) AS DOUBLE) / 10 AS avg_expected_min,
       CAST((20000 * CAST(later AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS later_pct
FROM g ORDER BY analyte_code
"""

BACKFILL_REPORTED_TS_SQL = """
WITH s AS (SELECT DISTINCT * FROM specimens),
l AS (SELECT specimen_id, MAX(verified_ts) AS last_v FROM results GROUP BY specimen_id)
SELECT s.specimen_id, s.patient_id, s.collected_ts, s.received_ts, coalesce(l.last_v, s.reported_ts) AS reported_ts,
       s.source_site, s.priority, s.loaded_ts
FROM s LEFT JOIN l ON s.specimen_id = l.specimen_id ORDER BY s.specimen_id
"""
