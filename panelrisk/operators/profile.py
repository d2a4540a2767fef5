"""Profiling building blocks: equal-width histograms, correlation and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def equal_width_histogram(
    long: DataFrame, group_cols: Sequence[str], value: str, bins: int, count_name: str = "count"
) -> DataFrame:
    """All ``bins`` bins per group from the group's min to max, empty bins included.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins; the last bin
    also holds hi, and if lo = hi every value falls in bin 0. Values are binned
    and counted map-side; only the per-group bounds are shared, and their size
    is the number of groups, not of rows.
    """
    group_cols = list(group_cols)
    vals = long.filter(F.col(value).isNotNull() & ~F.isnan(value))
    bounds = vals.groupBy(*group_cols).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = (
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col(value) - F.col("_lo")) / width), F.lit(bins - 1)))
        .cast("int")
    )
    counts = (
        vals.join(F.broadcast(bounds), group_cols)
        .select(*group_cols, b.alias("bin"))
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    grid = bounds.select(
        *group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).alias(count_name),
        F.col("_lo").alias("group_min"),
        F.col("_hi").alias("group_max"),
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; null if either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def top_k(df: DataFrame, score: Column, name: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The k rows with the highest ``score`` (ties by ``name``, nulls last), ranked from 1.

    Meant for small tables such as one row per feature; the limit runs as a
    distributed top-k and the rank is numbered on at most k rows.
    """
    ordered = [score.desc_nulls_last(), F.col(name).asc()]
    top = df.orderBy(*ordered).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*ordered)).cast("int"))
