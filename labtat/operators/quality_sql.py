"""Reference SQL (DuckDB) for the data-quality checks."""

CHECK_CLOCK_SKEW_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, collected_ts, received_ts, reported_ts FROM specimens)
SELECT CAST(SUM(CASE WHEN received_ts < collected_ts THEN 1 ELSE 0 END) AS BIGINT) AS bad_received,
       CAST(SUM(CASE WHEN reported_ts < received_ts THEN 1 ELSE 0 END) AS BIGINT) AS bad_reported
FROM s
"""

CHECK_NEGATIVE_TAT_SQL = """
WITH r AS (SELECT DISTINCT result_id, specimen_id, verified_ts FROM results),
s AS (SELECT DISTINCT specimen_id, received_ts FROM specimens)
SELECT COUNT(*) FILTER (WHERE r.verified_ts < s.received_ts) AS bad_rows
FROM r JOIN s ON r.specimen_id = s.specimen_id
"""

CHECK_ROW_RULES_SQL = """
SELECT 'analytes' AS table_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE analyte_code IS NULL
       OR analyte_name IS NULL OR bench IS NULL OR tat_target_minutes IS NULL) AS violations FROM analytes
UNION ALL SELECT 'analytes', 'bench_allowed', COUNT(*) FILTER (WHERE bench NOT IN ('chem','heme','coag')) FROM analytes
UNION ALL SELECT 'analytes', 'target_positive', COUNT(*) FILTER (WHERE tat_target_minutes <= 0) FROM analytes
UNION ALL SELECT 'specimens', 'not_null', COUNT(*) FILTER (WHERE specimen_id IS NULL OR patient_id IS NULL
       OR collected_ts IS NULL OR received_ts IS NULL OR reported_ts IS NULL OR source_site IS NULL
       OR priority IS NULL OR loaded_ts IS NULL) FROM specimens
UNION ALL SELECT 'specimens', 'priority_allowed', COUNT(*) FILTER (WHERE priority NOT IN ('STAT','ROUTINE')) FROM specimens
UNION ALL SELECT 'specimens', 'received_after_collected', COUNT(*) FILTER (WHERE received_ts < collected_ts) FROM specimens
UNION ALL SELECT 'specimens', 'reported_after_received', COUNT(*) FILTER (WHERE reported_ts < received_ts) FROM specimens
UNION ALL SELECT 'results', 'not_null', COUNT(*) FILTER (WHERE result_id IS NULL OR specimen_id IS NULL
       OR analyte_code IS NULL OR verified_ts IS NULL OR loaded_ts IS NULL) FROM results
UNION ALL SELECT 'results', 'flag_allowed', COUNT(*) FILTER (WHERE abnormal_flag NOT IN ('N','L','H')) FROM results
UNION ALL SELECT 'qc_events', 'not_null', COUNT(*) FILTER (WHERE qc_id IS NULL OR event_ts IS NULL
       OR bench IS NULL OR severity IS NULL) FROM qc_events
UNION ALL SELECT 'qc_events', 'bench_allowed', COUNT(*) FILTER (WHERE bench NOT IN ('chem','heme','coag')) FROM qc_events
UNION ALL SELECT 'qc_events', 'severity_allowed', COUNT(*) FILTER (WHERE severity NOT IN ('info','warn','fail')) FROM qc_events
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'analytes' AS table_name, COUNT(*) AS duplicate_keys
FROM (SELECT analyte_code FROM analytes GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'specimens', COUNT(*) FROM (SELECT specimen_id FROM specimens GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'results', COUNT(*) FROM (SELECT result_id FROM results GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'qc_events', COUNT(*) FROM (SELECT qc_id FROM qc_events GROUP BY 1 HAVING COUNT(*) > 1)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'results.specimen_id' AS relation, COUNT(*) AS orphans FROM results r
WHERE r.specimen_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM specimens s WHERE s.specimen_id = r.specimen_id)
UNION ALL
SELECT 'results.analyte_code', COUNT(*) FROM results r
WHERE r.analyte_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM analytes a WHERE a.analyte_code = r.analyte_code)
UNION ALL
SELECT 'qc_events.analyte_code', COUNT(*) FROM qc_events q
WHERE q.analyte_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM analytes a WHERE a.analyte_code = q.analyte_code)
"""

CHECK_REPEATED_ROWS_SQL = """
SELECT 'analytes' AS table_name, (SELECT COUNT(*) FROM analytes) AS stored_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM analytes)) AS distinct_rows
UNION ALL SELECT 'collection_sites', (SELECT COUNT(*) FROM collection_sites),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM collection_sites))
UNION ALL SELECT 'specimens', (SELECT COUNT(*) FROM specimens), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM specimens))
UNION ALL SELECT 'results', (SELECT COUNT(*) FROM results), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM results))
UNION ALL SELECT 'qc_events', (SELECT COUNT(*) FROM qc_events), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM qc_events))
"""
# The repeated_rows column is stored_rows - distinct_rows.
CHECK_REPEATED_ROWS_SQL = ("SELECT table_name, stored_rows, distinct_rows, stored_rows - distinct_rows "
                           "AS repeated_rows FROM (" + CHECK_REPEATED_ROWS_SQL + ")")

CHECK_STALE_REPORTS_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, received_ts, reported_ts FROM specimens),
l AS (SELECT specimen_id, MAX(verified_ts) AS last_v FROM (SELECT DISTINCT result_id, specimen_id, verified_ts
      FROM results) GROUP BY specimen_id)
SELECT COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE reported_ts < last_v) AS reported_before_last,
       COUNT(*) FILTER (WHERE reported_ts > last_v) AS reported_after_last,
       COUNT(*) FILTER (WHERE reported_ts = received_ts) AS reported_at_receipt
FROM s JOIN l ON s.specimen_id = l.specimen_id
"""

_VARIANT = """
SELECT '{t}' AS table_name, '{c}' AS column_name, v.value, v.rows,
       (SELECT MIN(allowed) FROM ({allowed}) al(allowed)
        WHERE lower(regexp_replace(allowed, '^\\s+|\\s+$', '', 'g'))
            = lower(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g'))) AS maps_to
FROM (SELECT {c} AS value, COUNT(*) AS rows FROM {t} WHERE {c} IS NOT NULL GROUP BY 1) v
WHERE v.value NOT IN (SELECT allowed FROM ({allowed}) al2(allowed) WHERE allowed IS NOT NULL)
"""

CODE_VARIANT_AUDIT_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _VARIANT.format(t="analytes", c="bench", allowed="VALUES ('chem'), ('heme'), ('coag')"),
    _VARIANT.format(t="qc_events", c="bench", allowed="VALUES ('chem'), ('heme'), ('coag')"),
    _VARIANT.format(t="specimens", c="priority", allowed="VALUES ('STAT'), ('ROUTINE')"),
    _VARIANT.format(t="results", c="abnormal_flag", allowed="VALUES ('N'), ('L'), ('H')"),
    _VARIANT.format(t="qc_events", c="severity", allowed="VALUES ('info'), ('warn'), ('fail')"),
    _VARIANT.format(t="specimens", c="source_site", allowed="SELECT site FROM collection_sites"),
    _VARIANT.format(t="results", c="analyte_code", allowed="SELECT analyte_code FROM analytes"),
    _VARIANT.format(t="qc_events", c="analyte_code", allowed="SELECT analyte_code FROM analytes"),
]) + ") ORDER BY table_name, column_name, value"

LATE_LOADS_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, received_ts AS ev, loaded_ts FROM specimens),
r AS (SELECT DISTINCT result_id, verified_ts AS ev, loaded_ts FROM results),
u AS (SELECT 'specimens' AS table_name, ev, loaded_ts FROM s UNION ALL SELECT 'results', ev, loaded_ts FROM r),
g AS (SELECT table_name, CAST(ev AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(*) AS rows,
             COUNT(*) FILTER (WHERE epoch_us(loaded_ts) - epoch_us(ev) > 3600000000) AS late_rows
      FROM u GROUP BY 1, 2)
SELECT table_name, event_date, rows, late_rows,
       CAST((20000 * CAST(late_rows AS HUGEINT) + rows) // (2 * rows) AS DOUBLE) / 100 AS late_pct
FROM g ORDER BY table_name, event_date
"""

