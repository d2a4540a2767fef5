"""The gold job: the wide per-customer feature table from the silver statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.silver import build_silver
from panelrisk.plans.common import Inputs
from panelrisk.plans.incremental import build_gold


def gold_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries, last values, first/last differences, recent windows, history and month
    ranks and category profiles per customer, from the silver table built from the raw statements."""
    inp = Inputs(spark, base_dir)
    silver, _quarantine, _fit = build_silver(inp.statements, inp.roles, inp.codes)
    return build_gold(silver.checkpoint(), inp.roles)
