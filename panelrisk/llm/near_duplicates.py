"""Near-duplicate documents: MinHash signatures, an inverted join on their coordinates, exact checks.

1. Each text becomes a set of word shingles and a signature of ``COORDINATES``
   minimum hashes. Texts with equal sets are one node from here on.
2. Nodes are posted under the coordinate-value pairs of a prefix of the signature.
   Two sets at the threshold miss each other on one coordinate with chance 0.2, so on
   all of an eight-coordinate prefix with chance 0.000003.
3. Within each posting list the whole signatures are compared and the equal
   coordinates counted. Pairs with enough of them are candidates. Candidates already
   connected are skipped: a list gives at most one link per member, never all pairs.
4. Connected candidates form families. Inside each family all pairs are compared on
   their full sets, so every link between different texts is found and confirmed.

Long lists and families are split into blocks that several tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import shared_files
from panelrisk.llm.groups import components, in_blocks, sorted_by, whole_groups
from panelrisk.llm.texts import LOWER, NOT_SPACE, Texts, column_pieces, hash_ranges, mixed, windows

COORDINATES, PREFIX = 64, 8
# At a similarity of 0.8 about 51 of 64 coordinates agree; fewer than 38 do with chance 0.00003.
LEAST_EQUAL = 38
BLOCK = 1024
SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, end to end, and where each set starts.

    Words are runs of non-space bytes with A-Z in lower case. A text with fewer than
    ``width`` words has one shingle, all its words; one without words has none.
    """
    lower, n = LOWER[texts.data], len(texts)
    starts, ends = texts.runs(NOT_SPACE[lower])
    hashes, owner = hash_ranges(lower, starts, ends), texts.owner(starts)
    at, grams = windows(hashes, owner, width)
    gram_owner = owner[at]
    edges = np.searchsorted(owner, np.arange(n + 1))
    short = [(i, mixed(hashes[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)).sum()) for i, a, b in zip(range(n), edges[:-1], edges[1:]) if 0 < b - a < width]
    if short:
        gram_owner = np.concatenate([gram_owner, np.array([i for i, _ in short])])
        grams = np.concatenate([grams, np.array([h for _, h in short], np.uint64)])
    order = np.lexsort((grams, gram_owner))
    grams, gram_owner = grams[order], gram_owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (gram_owner[1:] != gram_owner[:-1])
    return grams[new], np.searchsorted(gram_owner[new], np.arange(n + 1))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in column_pieces(batches, "text"):
            sets, edges = shingle_sets(Texts.of(piece.column("text")), width)
            sizes = np.diff(edges)
            filled = np.flatnonzero(sizes)
            keys, rows = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), COORDINATES), np.uint32)
            if len(filled):
                first = edges[:-1][filled]
                keys[filled, 0] = np.add.reduceat(mixed(sets), first)
                keys[filled, 1] = np.add.reduceat(mixed(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
                for k, seed in enumerate(SEEDS):
                    hashed = ((sets ^ seed) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(32)
                    rows[filled, k] = np.minimum.reduceat(hashed, first)
            columns = [piece.column("doc_id"), pa.array(sizes, pa.int64())]
            columns += [pa.array([r.tobytes() for r in table], pa.binary()) for table in (keys, rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n_shingles long, set_key binary, signature binary")


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as a symmetric boolean matrix, at most one per row."""
    n, links = len(linked), []
    unseen = np.ones(n, bool)
    for root in range(n):
        if not unseen[root]:
            continue
        unseen[root], front = False, [root]
        while front:
            node = front.pop()
            found = np.flatnonzero(linked[node] & unseen)
            unseen[found] = False
            links += [(node, int(k)) for k in found]
            front += found.tolist()
    return links


def _links(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes = table.column("node").combine_chunks()
    a, b = (pa.array([link[k] for link in links], pa.int64()) for k in (0, 1))
    return pa.RecordBatch.from_arrays([nodes.take(a), nodes.take(b)], ["a", "b"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a posting list whose signatures agree often enough."""
    for table, starts in whole_groups(batches, ["coordinate", "value", "part_a", "part_b"]):
        rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
        links = []
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            if b - a == 2:
                links += [(a, a + 1)] if (rows[a] == rows[a + 1]).sum() >= LEAST_EQUAL else []
            elif b - a > 2:
                equal = np.zeros((b - a, b - a), np.uint8)
                for column in rows[a:b].T:
                    equal += column[:, None] == column[None]
                links += [(a + x, a + y) for x, y in _forest(equal >= LEAST_EQUAL)]
        if links:
            yield _links(table, links)


def _confirmed(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["family", "part_a", "part_b"], 1024):
            sets, edges = shingle_sets(Texts.of(table.column("text").combine_chunks()), width)
            links = []
            for a, b in zip(starts, [*starts[1:], len(table)]):
                if b - a > 1:
                    shared = _shared(sets[edges[a] : edges[b]], np.diff(edges[a : b + 1]))
                    size = np.diff(edges[a : b + 1])
                    union = size[:, None] + size[None] - shared
                    links += [(a + x, a + y) for x, y in _forest(100 * shared >= percent * union)]
            if links:
                yield _links(table, links)

    return confirm


def _shared(shingles: np.ndarray, sizes: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of bounded slices of their incidence matrix."""
    n, row = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    if n == 2:
        common = len(np.intersect1d(shingles[: sizes[0]], shingles[sizes[0] :], assume_unique=True))
        return np.array([[sizes[0], common], [common, sizes[1]]])
    order = np.argsort(shingles, kind="stable")
    number = np.empty(len(order), np.int64)
    new = np.concatenate([[0], np.cumsum(shingles[order][1:] != shingles[order][:-1])])
    number[order] = new
    # Shingles of a single set add nothing to any intersection.
    often = np.bincount(number) > 1
    used = often[number]
    number, row = (np.cumsum(often) - 1)[number[used]], row[used]
    shared = np.zeros((n, n), np.float32)
    order = np.argsort(number, kind="stable")
    number, row = number[order], row[order]
    for first in range(0, int(often.sum()), columns):
        a, b = np.searchsorted(number, [first, first + columns])
        part = np.zeros((n, columns), np.float32)
        part[row[a:b], number[a:b] - first] = 1
        shared += part @ part.T
    shared = np.rint(shared).astype(np.int64)
    shared[np.arange(n), np.arange(n)] = sizes
    return shared


def group_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` of their union in common.

    Takes ``doc_id, text`` and returns a row per row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and
    ``kept`` (whether it is that one). Texts without words are linked with nothing, and
    so are rows without ``doc_id``, which are kept. Rows with the same id and the same
    shingles share their result.
    """
    signed = shared_files.saved(signatures(docs, width), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"))
    nodes = shared_files.saved(nodes, "shingle-sets")

    values = F.array(*[F.substring("signature", 4 * k + 1, 4) for k in range(PREFIX)])
    posted = nodes.select("node", F.posexplode(values).alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.count("*").alias("size")).where("size > 1")
    posted = posted.join(lists, ["coordinate", "value"]).join(nodes.select("node", "signature"), "node")
    posted = in_blocks(posted, ["coordinate", "value"], "size", F.col("node"), BLOCK)
    posted = sorted_by(posted, ["coordinate", "value", "part_a", "part_b"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = f"a {id_type}, b {id_type}"
    families = components(posted.mapInArrow(_candidates, links), "families")

    members = families.union(families.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = members.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "size")
    # Members grow with the corpus, so they are never broadcast, however few they seem.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id").withColumnRenamed("doc_id", "node")
    texts = in_blocks(texts, ["family"], "size", F.col("node"), BLOCK)
    texts = sorted_by(texts, ["family", "part_a", "part_b"])
    groups = components(texts.mapInArrow(_confirmed(width, percent), links), "near-duplicates")

    found = nodes.select("set_key", "node").join(groups, "node", "left")
    found = found.select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
    rows = rows.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
