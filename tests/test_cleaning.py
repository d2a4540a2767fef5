"""Cleaning jobs against DuckDB over the sf0.01 tables, and hand-computed denoising cases."""

import datetime

import pytest
from pyspark.sql import functions as F


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(expr).collect()]


def test_round_half_even(spark):
    assert _one(spark, [0.25, 0.75, 1.25], F.bround(F.col("x").cast("float") * F.lit(2.0).cast("float"), 0)) == [0, 2, 2]
