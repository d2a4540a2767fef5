"""Scans: statements delivered as Arrow IPC files, and a capped full-precision column scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.plans.common import Inputs
from panelrisk.sources.arrow_ipc import read_arrow_ipc
from panelrisk.sources.tables import STATEMENTS_SCHEMA

PROFILE_COLUMNS = ("P_2", "B_19", "S_13")
PROFILE_ROW_CAP = 6_000_000


def read_statement_ipc(spark: SparkSession, folder: str) -> DataFrame:
    """Statements from Arrow IPC files with the declared statement schema."""
    return read_arrow_ipc(spark, folder, STATEMENTS_SCHEMA)


def capped_scan(df: DataFrame, columns: Sequence[str], cap: int) -> DataFrame:
    """The chosen columns of at most ``cap`` rows, values unchanged.

    The cap is the point of the scan: profiling needs a bounded sample of raw
    values, and the Parquet scan reads only the chosen columns. Spark gathers
    the capped rows into one partition, which the cap bounds (6,000,000 rows of
    a few doubles is about 150 MB).
    """
    return df.select(*columns).limit(cap)


def capped_column_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """P_2, B_19 and S_13 of up to 6,000,000 statement rows at full precision."""
    return capped_scan(Inputs(spark, base_dir).statements, PROFILE_COLUMNS, PROFILE_ROW_CAP)


CAPPED_COLUMN_SCAN_SQL = "select P_2, B_19, S_13 from statements limit 6000000"
