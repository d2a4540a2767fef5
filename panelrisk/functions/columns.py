"""Scalar column expressions: text clean-up, strict date parsing, NaN handling,
32-bit float arithmetic and literal dictionary lookups."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_iso_date(c: str | Column) -> Column:
    """The date named by text that is exactly ``yyyy-MM-dd`` after stripping white space.

    Anything else, including impossible dates such as 2018-02-30, gives null.
    """
    text = strip_space(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def delivered_after_days(ingest_ts: str | Column, date: str | Column, days: int) -> Column:
    """True when the delivery instant is later than ``days`` days after midnight UTC of ``date``.

    Epoch seconds and epoch days do not depend on the session time zone.
    """
    return F.unix_seconds(col_(ingest_ts)) > (F.unix_date(col_(date)) + F.lit(days)) * F.lit(86400)


def delivery_delay_days(ingest_ts: str | Column, date: str | Column) -> Column:
    """Whole UTC days from ``date`` to the delivery instant."""
    return (F.floor(F.unix_seconds(col_(ingest_ts)) / F.lit(86400)) - F.unix_date(col_(date))).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, and null, pass through."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def as_float(c: str | Column) -> Column:
    return col_(c).cast("float")


def f32_lit(value: float) -> Column:
    return F.lit(value).cast("float")


def normalise_code_text(c: str | Column) -> Column:
    """Category text as compared with the code table: stripped and upper-cased."""
    return F.upper(strip_space(c))


def lookup(c: str | Column, mapping: Mapping[str, int], as_type: str = "tinyint") -> Column:
    """Literal dictionary lookup; unknown or null keys give null."""
    if not mapping:
        return F.lit(None).cast(as_type)
    pairs = chain.from_iterable((F.lit(k), F.lit(int(v))) for k, v in mapping.items())
    return F.try_element_at(F.create_map(*pairs), col_(c)).cast(as_type)


def sample_std(c: str | Column) -> Column:
    """Sample standard deviation, null for fewer than two values."""
    return F.stddev_samp(col_(c))


def zero_sum(c: str | Column) -> Column:
    """Sum that is 0, not null, when every value is null."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))
