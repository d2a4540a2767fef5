"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """At most ``per_group`` rows of each group, chosen by a hash of ``key``.

    The choice depends only on the keys, so it repeats from run to run. Counts per
    group tell which share of the hashes leaves about twice the rows wanted; only
    these are sorted, so a group costs the same however large it is. Groups are few,
    as classes and languages are: their counts go to every task, and rows are thinned
    before any shuffle.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    counts = df.groupBy(group).agg(F.count("*").alias("_size"))
    near = df.join(F.broadcast(counts), group).withColumn("_place", place)
    near = near.where(F.col("_place") * F.col("_size") <= 2 * per_group)
    order = F.row_number().over(Window.partitionBy(group).orderBy("_place", key))
    return near.withColumn("_order", order).where(F.col("_order") <= per_group).select(df.columns)
