"""Drift between two groups of rows against a plain Python version, with ties, nulls and empty groups."""

import math
import random

import pytest

from panelrisk.operators.drift import LEAST_SHARE, group_drift


def expected(base: list, other: list):
    """(share of nulls in ``base``, in ``other``, stability index)."""
    if not base or not other:
        return None, None, None
    known = sorted(v for v in base if v is not None)
    cuts = sorted({known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)}) if known else []

    def bins(values):
        return [-1 if v is None else sum(c < v for c in cuts) for v in values]

    a, b, psi = bins(base), bins(other), 0.0
    for i in range(-1, 10):
        p, q = (max(x.count(i) / len(x), LEAST_SHARE) for x in (a, b))
        psi += (q - p) * math.log(q / p)
    return a.count(-1) / len(a), b.count(-1) / len(b), psi


def check(spark, rows):
    df = spark.createDataFrame(rows, "known boolean, x double, y double, z double")
    got = {r["feature"]: r for r in group_drift(df, ["x", "y", "z"], "known").collect()}
    assert set(got) == {"x", "y", "z"}
    for i, name in enumerate("xyz", start=1):
        want = expected([r[i] for r in rows if r[0]], [r[i] for r in rows if not r[0]])
        for column, w in zip(("baseline_missing", "other_missing", "psi"), want):
            assert got[name][column] == (None if w is None else pytest.approx(w)), (name, column)


def test_matches_plain_python(spark):
    rng = random.Random(1)
    rows = []
    for i in range(203):
        known = i % 3 > 0
        x = None if rng.random() < 0.1 else rng.gauss(0 if known else 1, 1)
        rows.append((known, x, float(rng.randint(0, 4)), None if known else 1.0))
    check(spark, rows)


def test_few_rows_and_an_empty_group(spark):
    check(spark, [(True, 1.0, 2.0, None), (True, 1.0, None, None), (False, 1.0, 3.0, None)])
    check(spark, [(True, 1.0, 2.0, None), (True, 3.0, None, 1.0)])
