"""Statement validation: which raw rows are usable, and why the others are not.

A statement is valid when its date text is a real ``yyyy-MM-dd`` date. Rows
that share a ``row_seq`` are re-deliveries of one record and count once. The
silver build also requires a known ``D_63`` code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.columns import lookup, nan_to_null, normalise_code_text, parse_iso_date

DATE_COL = "statement_date"

REASON_BAD_DATE = "bad_date"
REASON_BAD_D63 = "bad_d63"
REASON_REPEAT = "repeat"
REASON_OK = "ok"


def with_statement_date(statements: DataFrame, date_text: str = "S_2") -> DataFrame:
    return statements.withColumn(DATE_COL, parse_iso_date(date_text))


def distinct_records(statements: DataFrame, key: str = "row_seq") -> DataFrame:
    """One row per record key.

    Rows with an equal key are exact copies, so de-duplicating the whole
    (already pruned) row is the same as keeping one row per key. It plans as a
    hash aggregate with map-side combining, with no sort, and its shuffle is
    keyed by the full row, so it spreads evenly even when one customer holds a
    large share of the rows.
    """
    if key not in statements.columns:
        raise ValueError(f"the record key {key} must be among the columns")
    return statements.distinct()


def dated_statements(statements: DataFrame, date_text: str = "S_2") -> DataFrame:
    """Rows with a real statement date, with ``statement_date`` added; repeated records kept."""
    return with_statement_date(statements, date_text).filter(F.col(DATE_COL).isNotNull())


def valid_statements(statements: DataFrame, date_text: str = "S_2") -> DataFrame:
    """Rows with a real statement date, each record once, with ``statement_date`` added.

    Project ``statements`` to the needed columns first: the de-duplication keeps
    every column it is given.
    """
    dated = with_statement_date(statements, date_text).filter(F.col(DATE_COL).isNotNull())
    return distinct_records(dated)


def nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in ``columns`` with one projection."""
    wanted = set(columns)
    return df.select(*[nan_to_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def failure_reason(codes: Mapping[str, Mapping[str, int]]) -> Column:
    """bad_date or bad_d63 for a row that fails a row-level check, else null."""
    d63 = lookup(normalise_code_text("D_63"), codes.get("D_63", {}))
    return F.when(parse_iso_date("S_2").isNull(), F.lit(REASON_BAD_DATE)).when(d63.isNull(), F.lit(REASON_BAD_D63))


def repeated_copies(rows: DataFrame) -> DataFrame:
    """The second and later copies of each record in ``rows``.

    Copies are equal rows, so grouping by the whole row counts them with a
    map-side combinable aggregate; each group gives back n - 1 equal rows.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counted.select(
        *rows.columns, F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("_copy")
    ).drop("_copy")


def quarantine_rows(statements: DataFrame, codes: Mapping[str, Mapping[str, int]], with_repeats: bool = False) -> DataFrame:
    """Raw rows failing validation, with ``reason``; optionally the repeated copies of valid records too."""
    reason = failure_reason(codes)
    failing = statements.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    if not with_repeats:
        return failing
    ok = statements.filter(reason.isNull())
    return failing.unionByName(repeated_copies(ok).withColumn("reason", F.lit(REASON_REPEAT)))


def validation_counts(statements: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Rows per validation reason, over every raw row, repeats included.

    Each row counts under its first failing check: bad_date, bad_d63, then
    repeat (a later copy of a record already seen); the rest are ok. Only
    aggregates are used: the repeats are the rows that pass the row checks
    minus their distinct records.
    """
    tagged = statements.select(failure_reason(codes).alias("reason"), "row_seq")
    failed = tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    per_record = (
        tagged.filter(F.col("reason").isNull())
        .groupBy("row_seq")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("ok"), F.sum(F.col("n") - 1).alias("repeat"))
    )
    passed = per_record.select(
        F.inline(
            F.array(
                F.struct(F.lit(REASON_REPEAT).alias("reason"), F.col("repeat").alias("rows")),
                F.struct(F.lit(REASON_OK).alias("reason"), F.col("ok").alias("rows")),
            )
        )
    ).filter(F.col("rows") > 0)
    return failed.unionByName(passed)
