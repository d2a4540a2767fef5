"""Submission scoring against DuckDB, and hand-computed metric cases."""

import pytest

from panelrisk.operators.metrics import auc_from_counts, risk_scores
from panelrisk.plans import scoring as J
from tests.conftest import assert_matches_sql

CASES = [
    (J.submission_risk_score, J.SUBMISSION_RISK_SCORE_SQL),
    (J.top_risk_capture_customers, J.TOP_RISK_CAPTURE_CUSTOMERS_SQL),
    (J.risk_score_by_cohort, J.RISK_SCORE_BY_COHORT_SQL),
    (J.submission_leaderboard, J.SUBMISSION_LEADERBOARD_SQL),
    (J.class_balance, J.CLASS_BALANCE_SQL),
    (J.label_integrity_check, J.LABEL_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "labels,capture,gini,score",
    [
        ([1, 1, 0, 0, 0], 1.0, 1.0, 1.0),
        ([1, 0, 1, 0, 0], 0.5, 0.5194, 0.5097),
        ([0, 0, 0], None, None, None),
    ],
)
def test_metric_hand_cases(spark, labels, capture, gini, score):
    n = len(labels)
    df = spark.createDataFrame(
        [(str(i), t, float(n - i)) for i, t in enumerate(labels)], "customer_ID string, target int, prediction double"
    )
    row = risk_scores(df).collect()[0]
    for got, want in [(row["capture"], capture), (row["gini"], gini), (row["score"], score)]:
        assert (got is None and want is None) or abs(got - want) < 1e-4


def test_metric_ignores_partitioning(spark):
    rows = [(f"c{i:04d}", int(i % 3 == 0), float((i * 7919) % 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "customer_ID string, target int, prediction double")
    a = risk_scores(df.repartition(1)).collect()[0]["score"]
    b = risk_scores(df.repartition(13)).collect()[0]["score"]
    assert abs(a - b) < 1e-12


def test_auc_with_ties(spark):
    df = spark.createDataFrame(
        [("f", 1.0, 0, 1), ("f", 2.0, 1, 1), ("f", 3.0, 1, 0)], "feature string, value double, pos long, neg long"
    )
    assert auc_from_counts(df).collect()[0]["auc"] == pytest.approx(0.875)


def test_risk_evaluator_matches_function(spark):
    from panelrisk.modeling.evaluation import RiskScoreEvaluator

    df = spark.createDataFrame(
        [(str(i), t, float(5 - i)) for i, t in enumerate([1, 0, 1, 0, 0])], "customer_ID string, target int, margin double"
    )
    assert RiskScoreEvaluator().evaluate(df) == pytest.approx(0.5097, abs=1e-4)
    assert RiskScoreEvaluator().isLargerBetter()
