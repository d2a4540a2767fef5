"""Exact running totals in a global order, without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row to one task, and a
window partitioned by a hot group does the same for that group. Here the rows
are range-partitioned on (group, order) by a global sort, so each slice holds
an even share of rows even when one group or one tied value is very large.
Each slice sums locally; a small table of per-(slice, group) totals gives the
offset each slice adds. The result is exact and independent of partitioning.

The sorted, slice-tagged rows are checkpointed once, because a re-evaluated
range partitioning may sample different bounds and so move slice edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.session import work_root

# Offsets tables up to this many rows are broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_OFFSET_ROWS = 200_000

_SLICE = "_slice"
_POS = "_pos"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sum_cols: Sequence[str],
    prefix: str = "cum_",
    slices: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group up to and including this row,
    and ``total_<c>`` = sum of ``c`` over the whole group.

    Group totals come from the small per-slice totals, so callers never need a
    second aggregate (and a second evaluation) of the input.

    ``order_cols`` must make the order total within a group (end it with a unique key),
    or rows tied on every order column get an arbitrary but consistent order.
    """
    spark = df.sparkSession
    work_root(spark)
    group_cols = list(group_cols)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols)
        .sortWithinPartitions(*[F.col(g) for g in group_cols], *order_cols)
        .withColumn(_SLICE, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    # Fresh column ids, so the checkpointed rows can be joined with plans built
    # from the same input without ambiguous references.
    ordered = ordered.select(*[F.col(c).alias(c) for c in ordered.columns])

    local = Window.partitionBy(_SLICE, *group_cols).orderBy(_POS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = ordered.select(
        "*", *[F.sum(c).over(local).alias(f"_local_{c}") for c in sum_cols]
    )

    slice_totals = ordered.groupBy(_SLICE, *group_cols).agg(
        *[F.sum(c).alias(f"_slice_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = slice_totals.select(
        _SLICE,
        *group_cols,
        *[F.coalesce(F.sum(f"_slice_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_slice_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
    )
    if offsets.count() <= MAX_BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    joined = with_local.join(offsets, [_SLICE, *group_cols], "inner")
    out_cols = [c for c in df.columns]
    return joined.select(
        *out_cols,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )
