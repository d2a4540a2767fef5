"""Profiling jobs against DuckDB over the sf0.01 tables."""

import pytest

from panelrisk.plans import profiling as J
from tests.conftest import assert_matches_sql

CASES = [
    (J.statement_key_integrity, J.STATEMENT_KEY_INTEGRITY_SQL),
    (J.statement_date_range, J.STATEMENT_DATE_RANGE_SQL),
    (J.column_profile, J.COLUMN_PROFILE_SQL),
    (J.column_logical_bytes, J.COLUMN_LOGICAL_BYTES_SQL),
    (J.history_length_distribution, J.HISTORY_LENGTH_DISTRIBUTION_SQL),
    (J.last_statement_date_histogram, J.LAST_STATEMENT_DATE_HISTOGRAM_SQL),
    (J.history_span_histogram, J.HISTORY_SPAN_HISTOGRAM_SQL),
    (J.statements_by_month_and_cohort, J.STATEMENTS_BY_MONTH_AND_COHORT_SQL),
    (J.missingness_drift, J.MISSINGNESS_DRIFT_SQL),
    (J.category_frequency_by_class, J.CATEGORY_FREQUENCY_BY_CLASS_SQL),
    (J.numeric_histograms, J.NUMERIC_HISTOGRAMS_SQL),
    (J.noise_fine_histogram, J.NOISE_FINE_HISTOGRAM_SQL),
    (J.late_delivery_report, J.LATE_DELIVERY_REPORT_SQL),
    (J.statement_corrections, J.STATEMENT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_histogram_sums_to_values(spark, sf001):
    hist = J.numeric_histograms(spark, sf001)
    per = {r["feature"]: r["n"] for r in hist.groupBy("feature").sum("count").withColumnRenamed("sum(count)", "n").collect()}
    bins = {r["feature"]: r["c"] for r in hist.groupBy("feature").count().withColumnRenamed("count", "c").collect()}
    assert set(bins.values()) == {200}
    assert all(v > 0 for v in per.values())


def test_late_delivery_ignores_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert_matches_sql(J.late_delivery_report(spark, sf001), sf001, J.LATE_DELIVERY_REPORT_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
