"""Ranked search of all documents for each item of a query set, in exact integer scores.

Only the terms of the items matter for a score, and how long the document is. Documents that
agree in both form a class, which is scored once; its members take the score in order of
their ids. Copies of a text therefore cost one score, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.shared_files import saved
from panelrisk.llm.texts import LOWER, Texts, column_pieces, hash_ranges

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Text of items that one pass over the documents answers; it bounds what tasks and the driver hold.
ITEM_BLOCK = 8 << 20

# Scores held at once, over all items of a block.
SCORES = 1 << 22


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, 64-bit hash, length) of every term; a term is known by hash and length."""
    starts, ends = texts.runs(IN_TERM[texts.data])
    return texts.owner(starts), hash_ranges(LOWER[texts.data], starts, ends), ends - starts


@dataclass
class Items:
    """A block of items: their terms, and the items that hold each term with its count there."""

    ids: list
    hashes: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        owner, hashes, lengths = terms_of(Texts.of(pa.array([text for _, text in rows], pa.string())))
        known, first, term = np.unique(hashes, return_index=True, return_inverse=True)
        pairs, counts = np.unique(term * len(rows) + owner, return_counts=True)
        offsets = np.searchsorted(pairs // max(len(rows), 1), np.arange(len(known) + 1))
        return cls([key for key, _ in rows], known, lengths[first], pairs % max(len(rows), 1), counts, offsets)

    def bags(self, texts: Texts) -> tuple[np.ndarray, list[bytes]]:
        """Per text: how many terms it has, and the numbers and counts of those that items hold."""
        owner, hashes, lengths = terms_of(texts)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = (self.hashes[at] == hashes) & (self.lengths[at] == lengths)
        pairs, counts = np.unique(owner[hit] * len(self.hashes) + at[hit], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self.hashes))
        term, count = (pairs % len(self.hashes)).astype("<u4"), counts.astype("<u4")
        bags = [term[a:b].tobytes() + count[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return np.bincount(owner, minlength=len(texts)), bags


class Best:
    """The classes with the highest scores for each item, ties in order of their first members."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.found = np.zeros((0, 4), np.int64)  # item, minus score, first member, number of the class
        self.members: dict[int, list] = {}

    def add(self, scores: np.ndarray, members: list[list]) -> None:
        row, item = np.nonzero(scores >= self.least)
        number = len(self.members) and max(self.members) + 1
        firsts = np.array([m[0] if m[0] is not None else np.iinfo(np.int64).max for m in members], np.int64)
        new = np.stack([item, -scores[row, item], firsts[row], number + row], axis=1)
        found = np.concatenate([self.found, new])
        found = found[np.lexsort(found.T[::-1])]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[place < self.top]
        last = found[place == self.top - 1]
        self.least[last[:, 0]] = -last[:, 1]
        held = dict(self.members) | {number + i: m for i, m in enumerate(members)}
        self.members = {k: held[k] for k in np.unique(self.found[:, 3]).tolist()}


def _classes(docs: DataFrame, items: Items, top: int) -> tuple[DataFrame, np.ndarray]:
    """One row per class (m, bag, members: its ``top`` smallest ids), and the weight of each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_pieces(batches, "text"):
            n, bags = items.bags(Texts.of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.hashes), np.int64)
        for batch in batches:
            bags = [np.frombuffer(bag, "<u4") for bag in batch.column("bag").to_pylist()]
            total += np.bincount(np.concatenate([bag[: len(bag) // 2] for bag in bags]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["term", "df"])

    bags = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary"), "term-counts")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(items.hashes), np.int64)
    # One row per term of the items.
    for term, df in bags.select("bag").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    length = F.expr(f"75 + (cast(n as decimal(18, 0)) * cast({25 * n_docs} as decimal(20, 0))) div {max(n_terms, 1)}")
    held = bags.where(F.length("bag") > 0).select("doc_id", length.alias("m"), "bag")
    same = ["class", "m", "bag"]
    held = held.withColumn("class", F.xxhash64("m", "bag"))
    # Each task passes on only the smallest ids of a class, so a large one costs no more than others.
    order = Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last())
    first = held.withColumn("k", F.row_number().over(order)).where(F.col("k") <= top)
    members = F.transform(F.array_sort(F.collect_list(F.struct("k", "doc_id"))), lambda x: x["doc_id"])
    return first.groupBy(*same).agg(members.alias("members")).select("m", "bag", "members"), weights


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    classes, weights = _classes(docs, items, top)
    n_items = len(items.ids)

    def score(bags: list[np.ndarray], m: np.ndarray) -> np.ndarray:
        sizes = np.array([len(bag) // 2 for bag in bags])
        term = np.concatenate([bag[: len(bag) // 2] for bag in bags]).astype(np.int64)
        tf = np.concatenate([bag[len(bag) // 2 :] for bag in bags]).astype(np.int64)
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, sizes)))
        start, holders = items.offsets[term], items.offsets[term + 1] - items.offsets[term]
        at = np.arange(holders.sum()) + np.repeat(start - (np.cumsum(holders) - holders), holders)
        place = np.repeat(np.repeat(np.arange(len(bags)) * n_items, sizes), holders) + items.holders[at]
        out = np.zeros(len(bags) * n_items, np.int64)
        np.add.at(out, place, np.repeat(gain, holders) * items.counts[at])
        return out.reshape(len(bags), n_items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(n_items, top), max(1, min(500, SCORES // n_items))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                bags = [np.frombuffer(bag, "<u4") for bag in part.column("bag").to_pylist()]
                best.add(score(bags, part.column("m").to_numpy()), part.column("members").to_pylist())
        found = best.found
        columns = [pa.array(found[:, 0]), pa.array(-found[:, 1]), pa.array([best.members[k] for k in found[:, 3].tolist()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", "members"])

    found = classes.mapInArrow(search, "item long, score long, members array<long>").select("item", "score", F.explode("members").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores for each item.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``queries`` has ``item_id`` and ``text``.
    Scores above 0 count; equal ones are ranked by id, documents without one last. A null
    text has no terms. Every row of ``docs`` is a document and every different row of
    ``queries`` an item, also where ids repeat. All documents are scored for all items, a
    block of items at a time.
    """
    spark, key = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")

    def answer(rows: list[tuple]) -> DataFrame:
        items = Items.of(rows)
        if not len(items.hashes):
            return found
        names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {key}")
        return _search_block(docs, items, top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    block, size = [], 0
    for item_id, text in queries.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size > ITEM_BLOCK:
            found, block, size = found.unionByName(answer(block)), [], 0
    return found.unionByName(answer(block)) if block else found
