"""Screening jobs against DuckDB, and approximate jobs against exact answers within their bounds."""

import pytest

from panelrisk.plans import approximate as A
from panelrisk.plans import screening as J
from tests.conftest import assert_matches_sql, duck

CASES = [
    (J.label_correlation_ranking, J.LABEL_CORRELATION_RANKING_SQL),
    (J.univariate_auc_ranking, J.UNIVARIATE_AUC_RANKING_SQL),
    (J.class_density_top_features, J.CLASS_DENSITY_TOP_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r["feature"]: r["auc"] for r in J.univariate_auc_ranking(spark, sf001, k=100).collect()}
    approx = {r["feature"]: r["auc"] for r in A.approx_univariate_auc(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f, v in exact.items():
        assert abs(v - approx[f]) <= 0.01, f


def test_approx_distinct_close(spark, sf001):
    got = A.approx_distinct_customers_by_month(spark, sf001)
    sql = r"""select year(d)::int as year, month(d)::int as month, count(distinct customer_ID) as customers from (
      select customer_ID, case when regexp_full_match(regexp_replace(S_2, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
        then try_strptime(regexp_replace(S_2, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::date end as d from statements)
      where d is not null group by all"""
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(sql).fetchall()}
    approx = {(r["year"], r["month"]): r["customers"] for r in got.collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())


def _numeric_values(sf001) -> dict[str, list[float]]:
    from panelrisk.plans.common import SQL_NUMERIC_LONG

    rows = duck(sf001).execute(SQL_NUMERIC_LONG + " select feature, value from long where value is not null").fetchall()
    out: dict[str, list[float]] = {}
    for f, v in rows:
        out.setdefault(f, []).append(v)
    return out


def _rank_interval(values: list[float], v: float) -> tuple[int, int]:
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below + 1, upto


def test_approx_quantiles_rank_error(spark, sf001):
    values = _numeric_values(sf001)
    got = A.approx_feature_quantiles(spark, sf001).collect()
    assert len(got) == 9 * len(values)
    for r in got:
        col = values[r["feature"]]
        n = len(col)
        lo, hi = _rank_interval(col, r["value"])
        target = r["q"] * n
        assert r["value"] in col
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["feature"], r["q"])


def test_a_feature_without_values_has_a_null_auc(spark):
    rows = [(i % 2, float(i % 5), None) for i in range(40)]
    data = spark.createDataFrame(rows, "target int, full double, hollow double")
    for aucs in (J.univariate_aucs(data, ["full", "hollow"]), A.binned_aucs(data, ["full", "hollow"])):
        got = {r["feature"]: (r["auc"], r["strength"]) for r in aucs.collect()}
        assert got["hollow"] == (None, None) and abs(got["full"][0] - 0.5) < 0.2
