"""Physical plan shapes of the feature jobs, and the CSV statement reader."""

import os
import tempfile

from panelrisk.plans import features as J
from panelrisk.sources.tables import read_statements, read_statements_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark, sf001):
    for job in (J.customer_numeric_summary, J.history_rank_latest, J.customer_category_profile):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_rows_are_cut_before_the_shuffle(spark, sf001):
    plan = _plan(J.customer_recent_window_stats(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(J.customer_cohorts(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_ID" in scan and "S_2" in scan and "P_2" not in scan


def test_csv_round_trip_is_exact(spark, sf001):
    original = read_statements(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="panelrisk-csv-"), "statements")
    (
        original.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(out)
    )
    back = read_statements_csv(spark, out)
    assert back.dtypes == original.dtypes
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
