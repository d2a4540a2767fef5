"""Groups of rows that may be large: split into blocks for Python tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import shared_files


def in_blocks(rows: DataFrame, key: list[str], size: str, member: Column, block: int) -> DataFrame:
    """Spread each group over tasks so that each pair of its rows still meets in one.

    A group of up to ``block`` rows (its row count is in column ``size``) stays whole.
    A larger one is dealt into parts by the hash of ``member``, and each pair of parts
    forms a block, named by the columns ``part_a`` and ``part_b``; a row goes to every
    block of its part. So no task holds more than about twice ``block`` rows of a group.
    """
    parts = F.ceil(F.col(size) / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    rows = rows.withColumn("_parts", parts).withColumn("_own", own)
    others = F.transform(
        F.sequence(F.lit(0), F.col("_parts") - 1),
        lambda p: F.struct(F.least(p, F.col("_own")).alias("part_a"), F.greatest(p, F.col("_own")).alias("part_b")),
    )
    return rows.withColumn("_block", F.explode(others)).select("*", "_block.*").drop("_parts", "_own", "_block")


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str], rows: int = 4096) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of complete groups from batches sorted by ``key``, with the first row of each group."""
    waiting: list[pa.RecordBatch] = []

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[int]]:
        joined = pa.Table.from_batches(parts).combine_chunks()
        names = list(zip(*(joined.column(k).to_pylist() for k in key)))
        return joined, [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]

    n = 0
    for batch in batches:
        for at in range(0, len(batch), rows):
            waiting.append(batch.slice(at, rows))
            n += len(waiting[-1])
            if n >= rows:
                joined, starts = table(waiting)
                if len(starts) > 1:
                    yield joined.slice(0, starts[-1]), starts[:-1]
                rest = joined.slice(starts[-1])
                waiting, n = rest.to_batches(), 0
    if waiting:
        yield table(waiting)


def sorted_by(df: DataFrame, key: list[str], partitions: int | None = None) -> DataFrame:
    """Rows of a key together in one partition and next to each other."""
    dealt = df.repartition(partitions, *key) if partitions else df.repartition(*key)
    return dealt.sortWithinPartitions(*key)


def components(links: DataFrame, job: str) -> DataFrame:
    """The connected components of links ``a, b``: each linked node with its smallest reachable one.

    Alternates two steps (large star and small star) that hang the neighbours of a
    node on the smallest of them, until no link changes. The number of links never
    grows, and each round is a saved table.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.union(edges.select("b", "a"))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = edges.join(least, "a")
        if large:
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return hung.where("a <> b").distinct()

    edges = shared_files.saved(links.where("a <> b").select("a", "b").distinct(), job)
    mark = None
    while True:
        edges = shared_files.saved(star(star(edges, large=True), large=False), job)
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = new
