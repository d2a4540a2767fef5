"""Per-customer history features against DuckDB over the sf0.01 tables."""

import pytest

from panelrisk.plans import features as J
from tests.conftest import assert_matches_sql

CASES = [
    (J.customer_record_count, J.CUSTOMER_RECORD_COUNT_SQL),
    (J.customer_numeric_summary, J.CUSTOMER_NUMERIC_SUMMARY_SQL),
    (J.customer_last_values, J.CUSTOMER_LAST_VALUES_SQL),
    (J.customer_last_first_diff, J.CUSTOMER_LAST_FIRST_DIFF_SQL),
    (J.customer_recent_window_stats, J.CUSTOMER_RECENT_WINDOW_STATS_SQL),
    (J.customer_category_profile, J.CUSTOMER_CATEGORY_PROFILE_SQL),
    (J.history_rank_latest, J.HISTORY_RANK_LATEST_SQL),
    (J.period_rank_latest, J.PERIOD_RANK_LATEST_SQL),
    (J.latest_statements, J.LATEST_STATEMENTS_SQL),
    (J.customer_cohorts, J.CUSTOMER_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
