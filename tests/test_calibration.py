"""Calibration against a plain round-by-round version on single results."""

import math
from collections import defaultdict

from labtat.operators import fact as fact_ops
from labtat.plans import run
from labtat.sources.tables import load_tables

US = 60_000_000


def _p95_x100(values):
    values = sorted(values)
    at, part = divmod(95 * (len(values) - 1), 100)
    return values[at] * 100 + part * (values[min(at + 1, len(values) - 1)] - values[at])


def _round_half_away(x):
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def _factor(values, target):
    p95 = _p95_x100(values) / (100 * US)
    return max(0.7, min(1.3, (target * 0.90 + target * (0.96 - 0.90) * 0.5) / p95)) if p95 else 1.3


def _tests(spark, folder):
    tests = defaultdict(list)
    for r in fact_ops.fact_from(load_tables(spark, folder)).select("analyte_code", "sla_min", "tat_us").collect():
        tests[r[0], r[1]].append(r[2])
    return tests


def test_repeated_calibration_equals_rescaling_every_result(spark, sf0001, odd):
    for folder in (sf0001, odd):
        tests, rounds = _tests(spark, folder), 0
        inside = lambda k: 90 * k[1] * US <= _p95_x100(tests[k]) <= 96 * k[1] * US
        while rounds < 10 and not all(map(inside, tests)):
            for key, values in tests.items():
                f = _factor(values, key[1])
                tests[key] = [_round_half_away(v * f) for v in values]
            rounds += 1
        got = {(r["analyte_code"], r["sla_min"]): r for r in run.calibrate_until_in_band(spark, folder).collect()}
        assert set(got) == set(tests)
        for key, row in got.items():
            assert row["rounds"] == rounds and row["in_band"] == inside(key)
            assert abs(row["p95_min"] - _p95_x100(tests[key]) / (100 * US)) <= 0.05 + 1e-9


def test_calibrated_results_move_by_their_tests_factor(spark, odd):
    t = load_tables(spark, odd)
    factors = {k[0]: _factor(v, k[1]) for k, v in _tests(spark, odd).items()}
    us = lambda df, c: {tuple(r) for r in df.selectExpr("result_id", "specimen_id", "analyte_code", f"unix_micros({c})").distinct().collect()}
    received = {r[0]: r[1] for r in t.specimens.selectExpr("specimen_id", "unix_micros(received_ts)").collect()}
    want = set()
    for rid, sid, code, at in us(t.results, "verified_ts"):
        moved = sid in received and code in factors
        want.add((rid, sid, code, received[sid] + _round_half_away((at - received[sid]) * factors[code]) if moved else at))
    assert us(run.calibrate_results(spark, odd), "verified_ts") == want
