"""The pickup plan against every possible plan, and the research release against its rules."""

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from labtat.functions.time import US_PER_DAY
from labtat.operators import pickups, sla_sql
from labtat.plans import research, run
from labtat.sources.tables import load_tables
from tests.conftest import duck

# Expected receipts per site, offset and UTC hour of day.
LOADS_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, source_site, collected_ts AS c FROM specimens),
j AS (SELECT site, is_hospital, o, courier_min,
             CASE WHEN is_hospital THEN c ELSE greatest(c, date_trunc('day', c) + INTERVAL 18 HOUR + to_minutes(o)) END AS sent
      FROM s JOIN collection_sites ON source_site = site CROSS JOIN (SELECT unnest([-60, -30, 0, 30, 60]) AS o))
SELECT site, is_hospital, o, hour(sent + to_minutes(courier_min)) AS h, COUNT(*) FROM j GROUP BY ALL
"""


def test_no_plan_beats_the_search():
    rng = np.random.default_rng(3)
    for clinics in (0, 1, 3, 5):
        for _ in range(20):
            fixed, options = rng.integers(0, 9, 6), rng.integers(0, 9, (clinics, 3, 6))
            every = [int((fixed + sum(options[i, c] for i, c in enumerate(plan))).max())
                     for plan in itertools.product(range(3), repeat=clinics)]
            peak, plan = pickups.lowest_peak(fixed, options)
            assert peak == min(every) == (fixed + sum(options[i, c] for i, c in enumerate(plan))).max()


def test_stated_peaks_follow_from_the_plan(spark, sf001, odd):
    for folder in (sf001, odd):
        plan = {r["site"]: r for r in run.courier_stagger_plan(spark, folder).collect()}
        _, clinics = duck(folder, "SELECT site FROM collection_sites WHERE NOT is_hospital")
        assert sorted(plan) == sorted(c for c, in clinics)
        planned, current = defaultdict(int), defaultdict(int)
        for site, hospital, offset, hour, n in duck(folder, LOADS_SQL)[1]:
            planned[hour] += n * (offset == (0 if hospital else plan[site]["pickup_offset_min"]))
            current[hour] += n * (offset == 0)
        assert {(r["peak"], r["current_peak"]) for r in plan.values()} == {(max(planned.values()), max(current.values()))}
        assert max(planned.values()) <= max(current.values())


def test_release_keeps_its_rules(spark, odd, tmp_path):
    tables, out = load_tables(spark, odd), str(tmp_path / "out")
    got = research.research_release(tables, "made up for this test", out).collect()
    _, want = duck(odd, sla_sql.FACT_CTE_SQL + """
        , p AS (SELECT DISTINCT specimen_id, lower(trim(patient_id)) AS patient FROM specimens WHERE trim(patient_id) <> ''),
        g AS (SELECT source_site, priority, analyte_code, COUNT(DISTINCT patient) AS k FROM f JOIN p USING (specimen_id) GROUP BY ALL)
        SELECT patient, f.source_site, f.priority, f.analyte_code, shift, hit, epoch_us(date_trunc('hour', received_ts)), k,
               CAST(sign(tat_us) * ((abs(tat_us) + 30000000) // 60000000) AS BIGINT)
        FROM f JOIN p USING (specimen_id) JOIN g ON f.source_site IS NOT DISTINCT FROM g.source_site
          AND f.priority IS NOT DISTINCT FROM g.priority AND f.analyte_code = g.analyte_code""")
    mask = research.patient_mask("made up for this test").func
    patients = sorted({w[0] for w in want})
    keys = dict(zip(patients, mask(pd.Series(patients)).itertuples(index=False)))
    assert len({k.patient_key for k in keys.values()}) == len(patients)
    assert {k.weeks for k in keys.values()} <= set(range(1, 53))
    shown = lambda *row: tuple(str(v) for v in row)
    expected = sorted(shown(keys[p].patient_key, s, pr, a, sh, hit, hr - keys[p].weeks * 7 * US_PER_DAY, tat)
                      for p, s, pr, a, sh, hit, hr, k, tat in want if k >= 5)
    micros = lambda t: round(t.timestamp()) * 1_000_000
    assert sorted(shown(r["patient_key"], r["source_site"], r["priority"], r["analyte_code"], r["shift"], r["hit"],
                        micros(r["received_hr"]), r["tat_min"]) for r in got) == expected
    assert tuple(spark.read.parquet(f"{out}/report").first()) == (len(expected), len(want) - len(expected))


def test_other_secrets_give_other_keys(spark, odd, tmp_path):
    one, two = (research.patient_mask(s).func(pd.Series(["a", "b"])) for s in ("first", "second"))
    assert not set(one["patient_key"]) & set(two["patient_key"])
    with pytest.raises(ValueError):
        research.patient_mask("")
