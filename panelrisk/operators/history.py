"""Per-customer features of a statement history.

Input is a *panel*: one row per statement with the entity key, the statement
date, a unique tiebreak (``row_seq``) and measure columns. "Latest" means the
greatest (date, tiebreak). All features of one kind come out of a single
aggregate on the entity, so the hash exchange on the entity is paid once and
carries partial aggregates, never raw rows: a customer holding a third of all
rows is combined map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.columns import sample_std, zero_sum
from panelrisk.operators.prefix import running_totals


@dataclass(frozen=True)
class PanelSpec:
    entity: str = "customer_ID"
    time: str = "statement_date"
    tiebreak: str = "row_seq"

    def order_key(self) -> Column:
        return F.struct(F.col(self.time), F.col(self.tiebreak))


def record_counts(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    return panel.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("record_count"))


def summary_exprs(columns: Sequence[str]) -> list[Column]:
    out = []
    for c in columns:
        out += [
            F.avg(c).alias(f"{c}_mean"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
            sample_std(c).alias(f"{c}_std"),
            zero_sum(c).alias(f"{c}_sum"),
        ]
    return out


def last_row(columns: Sequence[str], spec: PanelSpec = PanelSpec()) -> Column:
    """Aggregate: date, tiebreak and ``columns`` of the latest statement, nulls kept.

    One maximum carries all columns, so the order key is compared and shuffled once, not
    once per column. Repeated records cannot change it.
    """
    return F.max(F.struct(spec.time, spec.tiebreak, *columns))


def first_row(columns: Sequence[str], spec: PanelSpec = PanelSpec()) -> Column:
    """Aggregate: date, tiebreak and ``columns`` of the earliest statement, nulls kept."""
    return F.min(F.struct(spec.time, spec.tiebreak, *columns))


def latest_rows(panel: DataFrame, columns: Sequence[str], spec: PanelSpec = PanelSpec()) -> DataFrame:
    """The latest statement of each entity; repeated records may be left in ``panel``."""
    return panel.groupBy(spec.entity).agg(last_row(columns, spec).alias("_last")).select(spec.entity, "_last.*")


def with_position(panel: DataFrame, spec: PanelSpec = PanelSpec(), max_position: int | None = None) -> DataFrame:
    """Add ``position``: 1 for the latest statement of each entity, 2 for the one before, ...

    With ``max_position`` the rows are cut to the latest N per entity. Spark then
    applies the limit before the exchange as well (a partial window group limit),
    so a hot entity sends at most N rows per input partition.
    """
    w = Window.partitionBy(spec.entity).orderBy(F.col(spec.time).desc(), F.col(spec.tiebreak).desc())
    out = panel.withColumn("position", F.row_number().over(w))
    if max_position is not None:
        out = out.filter(F.col("position") <= max_position)
    return out


def recent_window_stats(
    panel: DataFrame, columns: Sequence[str], sizes: Sequence[int] = (3, 6), spec: PanelSpec = PanelSpec()
) -> DataFrame:
    """Wide table of ``c_last{n}_mean c_last{n}_std c_last{n}_sum`` over the latest n rows."""
    recent = with_position(panel.select(spec.entity, spec.time, spec.tiebreak, *columns), spec, max(sizes))
    exprs = []
    for n in sizes:
        inside = F.col("position") <= n
        for c in columns:
            x = F.when(inside, F.col(c))
            exprs += [
                F.avg(x).alias(f"{c}_last{n}_mean"),
                F.stddev_samp(x).alias(f"{c}_last{n}_std"),
                F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{c}_last{n}_sum"),
            ]
    return recent.groupBy(spec.entity).agg(*exprs)


def history_ranks(
    panel: DataFrame,
    columns: Sequence[str],
    spec: PanelSpec = PanelSpec(),
    latest: DataFrame | None = None,
    shares: int = 1000,
) -> DataFrame:
    """``c_rank``: average-tie rank share of the latest value within the entity's own history.

    rank = (values below v + (values equal to v + 1) / 2) / non-null values; null if v is null.
    The latest values (``latest``: one row per entity, with its ``record_count``) are joined
    back to the rows. An entity with more than 1 / ``shares`` of all rows is spread over
    several join keys, one per such share, and its counts are added up afterwards. Fewer
    than ``shares`` entities can be that large, so their list is safe to broadcast.
    """
    if latest is None:
        latest = panel.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("record_count"), last_row(columns, spec).alias("_last"))
        latest = latest.select(spec.entity, "record_count", *[F.col(f"_last.{c}").alias(f"{c}_last") for c in columns])
    total = latest.agg(F.sum("record_count")).scalar()
    latest = latest.select(
        spec.entity,
        F.ceil(F.col("record_count") * shares / total).cast("int").alias("_parts"),
        *[F.col(f"{c}_last").alias(f"_v_{c}") for c in columns],
    )
    large = latest.where("_parts > 1").select(spec.entity, "_parts")
    part = F.pmod(F.xxhash64(spec.time, spec.tiebreak), F.coalesce("_parts", F.lit(1))).cast("int")
    rows = panel.join(F.broadcast(large), spec.entity, "left").select(spec.entity, part.alias("_part"), *columns)
    latest = latest.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    rows = rows.join(latest, [spec.entity, "_part"])
    exprs = []
    for c in columns:
        v = F.col(f"_v_{c}")
        below = F.count_if(F.col(c) < v)
        equal = F.count_if(F.col(c) == v)
        exprs.append(
            F.when(
                F.first(v, ignorenulls=True).isNotNull(),
                F.try_divide(below + (equal + F.lit(1)) / F.lit(2.0), F.count(c)),
            ).alias(f"{c}_rank")
        )
    return rows.groupBy(spec.entity).agg(*exprs)


def long_values(panel: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to (keep..., feature, value) rows as doubles."""
    return panel.select(
        *keep,
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
            )
        ),
    )


def period_ranks(
    panel: DataFrame,
    columns: Sequence[str],
    spec: PanelSpec = PanelSpec(),
    latest: DataFrame | None = None,
) -> DataFrame:
    """Long table (entity, feature, ym_rank): rank of each entity's latest value among
    all statements of the same calendar month, as an average-tie share.

    Month statements are first counted per (feature, month, value), which is
    aggregated map-side; exact counts of smaller values then come from global
    running totals, so no window ever holds a whole month of one feature.
    Months that hold nobody's latest statement are skipped. ``latest`` holds the latest
    statement of each entity to rank, by default of every entity in ``panel``.
    """
    period = F.trunc(F.col(spec.time), "month")
    if latest is None:
        latest = latest_rows(panel, columns, spec)
    queries = long_values(latest.withColumn("period", period), columns, [spec.entity, "period"])
    months = latest.select(period.alias("period")).distinct()
    month_rows = panel.withColumn("period", period).join(F.broadcast(months), "period", "left_semi")
    counts = (
        long_values(month_rows, columns, ["period"])
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "period", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cum = running_totals(counts, ["feature", "period"], [F.col("value")], ["n"])
    ranked = cum.select(
        "feature",
        "period",
        "value",
        ((F.col("cum_n") - F.col("n") + (F.col("n") + F.lit(1)) / F.lit(2.0)) / F.col("total_n")).alias("ym_rank"),
    )
    return queries.join(ranked, ["feature", "period", "value"], "left").select(
        spec.entity, "feature", "ym_rank"
    )


def category_profiles(
    panel: DataFrame, columns: Sequence[str], spec: PanelSpec = PanelSpec()
) -> DataFrame:
    """Long table (entity, feature, last, nunique, count) for categorical columns.

    Distinct values, null included as one value, are found by grouping on
    (entity, feature, value), which combines map-side; this avoids the row
    expansion of several ``count_distinct`` in one aggregate.
    """
    key = spec.order_key()
    long = long_values(panel, columns, [spec.entity, spec.time, spec.tiebreak])
    per_value = long.groupBy(spec.entity, "feature", "value").agg(
        F.max(key).alias("_latest"), F.count("value").alias("_nonnull")
    )
    return per_value.groupBy(spec.entity, "feature").agg(
        F.max_by("value", "_latest").alias("last"),
        F.count(F.lit(1)).alias("nunique"),
        F.sum("_nonnull").alias("count"),
    )
