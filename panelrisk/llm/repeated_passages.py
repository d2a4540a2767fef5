"""Remove passages that already occur earlier in the corpus, byte for byte.

Two copies of a passage share all their windows of ``length`` bytes. In each window the
32-byte gram with the smallest hash is its anchor, so equal windows have equal anchors,
and neighbouring windows mostly share one. Only anchors are compared across the corpus:

1. Each anchor is sent off with a hash of its context, the bytes its windows cover.
   Of equal contexts all but the first are repeats as a whole.
2. Where equal anchors have different contexts, a repeat starts or ends nearby. The
   first copies of these contexts are fetched and put into suffix arrays. There the
   previous smaller position with the same ``length`` bytes is an earlier match.
3. The windows found are merged into spans per document.

A document is told apart by its id and a hash of its text. Records travel in packed
blocks, dealt by the hash of an anchor or of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import shared_files
from panelrisk.llm.groups import sorted_by
from panelrisk.llm.texts import Texts, column_pieces, hash_ranges, mixed

GRAM = 32
PLACE_BITS = np.uint64(28)
# Text per anchor bucket, text whose anchors a task gathers before it sends them, and
# the number of different contexts from which an anchor's windows are dealt one by one.
BUCKET_BYTES, GATHER_BYTES, HOT_CONTEXTS = 8 << 20, 48 << 20, 20_000

DOCUMENT = [("doc", "i8"), ("text", "u8"), ("start", "u4")]
ANCHOR = np.dtype([("gram", "u8"), ("context", "u8"), *DOCUMENT, ("n", "u1")])
WINDOWS = np.dtype([*DOCUMENT, ("n", "u1"), ("gram", "u8"), ("fetch", "u1")])
BLOCKS = "bucket long, block binary"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams that are the anchor of some window, and the first and last start of these windows."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram, base, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < GRAM:
        gram = gram[:-width] * np.uint64(pow(base, width, 1 << 64)) + gram[width:]
        width *= 2
    gram = mixed(gram)
    least = (gram >> PLACE_BITS << PLACE_BITS) | np.arange(len(gram), dtype=np.uint64)
    width, span = 1, length - GRAM + 1
    while width < span:
        move = min(width, span - width)
        least = np.minimum(least[:-move], least[move:])
        width += move
    place = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(change[:n]) > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
    last[:-1] &= ~inside[1:] | (place[1:] != place[:-1])
    starts = np.flatnonzero(first)
    return gram[place[starts]], starts, np.flatnonzero(last)


def _deal(records: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One compressed block of records per bucket."""
    if len(records):
        order = np.argsort(bucket, kind="stable")
        records, bucket = records[order], bucket[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        pack = zstandard.ZstdCompressor(level=1).compress
        blocks = [pack(records[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]].astype(np.int64)), pa.array(blocks, pa.binary())], ["bucket", "block"])


def _received(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[np.ndarray]:
    """All records of one bucket after the other."""
    unpack, bucket, parts = zstandard.ZstdDecompressor().decompress, None, []
    for batch in batches:
        for key, block in zip(batch.column("bucket").to_pylist(), batch.column("block")):
            if key != bucket and parts:
                yield np.concatenate(parts)
                parts = []
            bucket = key
            parts.append(np.frombuffer(unpack(block.as_buffer()), kind))
    if parts:
        yield np.concatenate(parts)


def _same(records: np.ndarray, fields: list[str]) -> np.ndarray:
    """Whether each record agrees with the one before it."""
    same = np.ones(len(records), bool)
    same[:1] = False
    for field in fields:
        same[1:] &= records[field][1:] == records[field][:-1]
    return same


def _first(same: np.ndarray) -> np.ndarray:
    """Index of the first record of the run that each record belongs to."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _document_bucket(records: np.ndarray, buckets: int) -> np.ndarray:
    return mixed(records["doc"].astype(np.uint64) ^ records["text"]) % np.uint64(buckets)


def _suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of each suffix by its first ``width`` bytes (a power of two from 8), by doubling."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + len(data)]
    done = 8
    while True:
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        if done >= width:
            return rank
        follow = np.zeros(len(rank), np.uint64)
        follow[:-done] = rank[done:] + np.uint64(1)
        key, done = rank * np.uint64(len(rank) + 1) + follow, 2 * done


def _with_equals(rows: np.ndarray, used: np.ndarray, length: int) -> np.ndarray:
    """The ``used`` windows whose hash occurs more than once: all that have an equal, and hardly any other."""
    hashed, width = rows.astype(np.uint64) + np.uint64(1), 1
    while 2 * width <= length:
        hashed = hashed[:, :-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + hashed[:, width:]
        width *= 2
    row, at = np.nonzero(used)
    found = mixed(mixed(hashed[row, at]) + hashed[row, at + length - width])
    order = np.argsort(found)
    same = found[order][1:] == found[order][:-1]
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    out = np.zeros(used.shape, bool)
    out[row[again], at[again]] = True
    return out


def earlier_matches(rows: np.ndarray, used: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` bytes also start earlier.

    ``rows`` holds contexts in corpus order, ``used`` marks the windows to compare. In
    the suffix array of all rows, suffixes that agree on ``length`` bytes are neighbours,
    in order of position. So a suffix has a longest previous factor of at least
    ``length`` exactly if its previous smaller position in that order is a neighbour.
    Windows without an equal are left out before, as sorting suffixes takes most of the time.
    """
    found, used = np.zeros(used.shape, bool), _with_equals(rows, used, length)
    some = used.any(axis=1)
    if some.any():
        found[some] = _neighbours_match(rows[some], used[some], length)
    return found


def _neighbours_match(rows: np.ndarray, used: np.ndarray, length: int) -> np.ndarray:
    half = 1 << ((length - 1).bit_length() - 1)
    rank, at = _suffix_ranks(rows.ravel(), half), np.flatnonzero(used.ravel())
    head, tail = rank[at], rank[at + length - half]
    order = np.lexsort((tail, head))
    again = np.zeros(len(at), bool)
    again[order[1:]] = (head[order][1:] == head[order][:-1]) & (tail[order][1:] == tail[order][:-1])
    found = np.zeros(used.size, bool)
    found[at[again]] = True
    return found.reshape(used.shape)


def find_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Spans of bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id or further up in the same one. Takes
    whole-number ``doc_id`` and ``text``; a missing id counts as the smallest, rows with
    one id are ordered by a hash of their text, and rows equal in both are one document.
    Returns ``doc``, ``text_hash`` and ``spans`` of documents that have any.
    """
    context = 2 * length - GRAM
    fetched = np.dtype([*DOCUMENT, ("n", "u1"), ("bytes", "u1", context)])
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            records = np.concatenate(waiting)
            yield from _deal(records, records["gram"] % np.uint64(buckets))

        for piece in column_pieces(batches, "text"):
            texts = Texts.of(piece.column("text"))
            gram, starts, ends = anchors(texts.data, texts.offsets, length)
            owner = texts.owner(starts)
            records = np.empty(len(starts), ANCHOR)
            records["gram"], records["context"] = gram, hash_ranges(texts.data, starts, ends + length)
            records["doc"] = piece.column("doc").to_numpy()[owner]
            records["text"] = piece.column("text_hash").to_numpy().view(np.uint64)[owner]
            records["start"], records["n"] = starts - texts.offsets[owner], ends - starts + 1
            waiting.append(records)
            size += len(texts.data)
            if size >= GATHER_BYTES:
                yield from send()
                waiting, size = [], 0
        if waiting:
            yield from send()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _received(batches, ANCHOR):
            _, which, often = np.unique(records["gram"], return_inverse=True, return_counts=True)
            records = records[often[which] > 1]
            records = records[np.lexsort([records[f] for f in ("start", "text", "doc", "context", "gram")])]
            same_gram, same_context = _same(records, ["gram"]), _same(records, ["gram", "context"])
            first = _first(same_context)
            place = ["doc", "text", "start"]
            itself = np.logical_and.reduce([records[f] == records[f][first] for f in place])
            group = np.cumsum(~same_gram) - 1
            contexts = np.bincount(group, ~same_context)[group] if len(group) else group
            fetch = itself & (contexts > 1) & ~(same_context & _same(records, place))
            out = np.zeros(len(records), WINDOWS)
            for field in (*place, "n", "gram"):
                out[field] = records[field]
            out["fetch"] = np.where(fetch, 1 + (contexts > HOT_CONTEXTS), 0)
            out = out[~itself | fetch]
            yield from _deal(out, _document_bucket(out, buckets))

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _received(batches, WINDOWS):
            records = records[np.lexsort([records[f] for f in ("start", "text", "doc")])]
            heads = np.flatnonzero(~_same(records, ["doc", "text"]))
            for at in range(0, len(heads), 1000):
                some = heads[at : at + 1000].tolist()
                parts = [records[a:b] for a, b in zip(some, [*some[1:], heads[at + 1000] if at + 1000 < len(heads) else len(records)])]
                rows = [(p["doc"][0], p["text"][0].astype(np.int64), _merge(p[p["fetch"] == 0], length), p[p["fetch"] > 0].tobytes()) for p in parts]
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int64(), SPAN_LIST, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "text_hash", "spans", "fetch"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            yield from _deal(*(np.concatenate(x) for x in zip(*waiting)))

        for piece in column_pieces(batches, "text"):
            texts = Texts.of(piece.column("text"))
            for i, fetch in enumerate(piece.column("fetch").to_pylist()):
                asked = np.frombuffer(fetch, WINDOWS)
                hot = asked[asked["fetch"] == 2]
                each = np.repeat(hot, hot["n"])
                each["start"] += (np.arange(len(each)) - np.repeat(np.cumsum(hot["n"], dtype=np.int64) - hot["n"], hot["n"])).astype(np.uint32)
                each["n"] = 1
                asked = np.concatenate([asked[asked["fetch"] == 1], each])
                text = np.concatenate([texts.data[texts.offsets[i] : texts.offsets[i + 1]], np.zeros(context, np.uint8)])
                records = np.zeros(len(asked), fetched)
                for field in ("doc", "text", "start", "n"):
                    records[field] = asked[field]
                used = np.arange(context) < asked["n"][:, None].astype(np.int64) + length - 1
                records["bytes"] = text[asked["start"].astype(np.int64)[:, None] + np.arange(context)] * used
                # Windows of a very common anchor go by their own first and last bytes.
                edge = np.ascontiguousarray(np.concatenate([records["bytes"][:, :8], records["bytes"][:, length - 8 : length]], 1)).view("u8")
                key = np.where(asked["fetch"] == 2, mixed(edge[:, 0] ^ mixed(edge[:, 1])), asked["gram"])
                waiting.append((records, key % np.uint64(buckets)))
            if sum(len(x[0]) for x in waiting) * fetched.itemsize > GATHER_BYTES:
                yield from send()
                waiting = []
        if waiting:
            yield from send()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _received(batches, fetched):
            records = records[np.lexsort([records[f] for f in ("start", "text", "doc")])]
            records = records[~_same(records, ["doc", "text", "start"])]
            found = earlier_matches(records["bytes"], np.arange(context) < records["n"][:, None], length)
            row, move = np.nonzero(found)
            out = np.zeros(len(row), WINDOWS)
            for field in ("doc", "text", "start"):
                out[field] = records[field][row]
            out["start"] += move.astype(np.uint32)
            out["n"] = 1
            yield from _deal(out, _document_bucket(out, buckets))

    found_type = f"doc long, text_hash long, spans {SPANS}, fetch binary"
    rows = docs.select(doc, F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= length)
    dealt = sorted_by(rows.mapInArrow(collect, BLOCKS), ["bucket"], buckets).mapInArrow(compare, BLOCKS)
    whole = shared_files.saved(sorted_by(dealt, ["bucket"], buckets).mapInArrow(by_document, found_type), "repeated-contexts")
    asked = whole.where(F.octet_length("fetch") > 0).select("doc", "text_hash", "fetch")
    cut = rows.join(asked.hint("merge"), ["doc", "text_hash"]).mapInArrow(cut_out, BLOCKS)
    edges = sorted_by(sorted_by(cut, ["bucket"], buckets).mapInArrow(match, BLOCKS), ["bucket"], buckets).mapInArrow(by_document, found_type)
    spans = whole.drop("fetch").union(edges.drop("fetch")).groupBy("doc", "text_hash")
    return spans.agg(_union(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans")).where(F.size("spans") > 0)


SPANS = "array<struct<start: long, end: long>>"
SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merge(windows: np.ndarray, length: int) -> list[dict]:
    """Windows in order of their starts as maximal spans."""
    if not len(windows):
        return []
    starts = windows["start"].astype(np.int64)
    ends = np.maximum.accumulate(starts + windows["n"] + length - 1)
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([new[1:], [True]])
    return [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), ends[last].tolist())]


def _union(spans: Column) -> Column:
    """Ordered spans with those that touch or overlap joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(F.size(done) == 0, F.array(span)).when(span["start"] <= last["end"], joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast(SPANS), add)


def remove_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Every document without the spans of ``find_repeats``: ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` (binary).

    A cut may fall inside a character, so what is kept is given as bytes. Null texts are empty.
    """
    spans = find_repeats(docs, length=length)
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", text.alias("text"), doc.alias("doc"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(spans.hint("merge"), ["doc", "text_hash"], "left")
    raw = F.col("text").cast("binary")

    def keep(done: Column, span: Column) -> Column:
        part = F.substring(raw, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(done["out"], part).alias("out"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(raw, (done["at"] + 1).cast("int"), F.length(raw)))
    kept = F.when(F.size("spans") > 0, F.aggregate("spans", first, keep, rest)).otherwise(raw)
    found = F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    return rows.select("doc_id", F.length(raw).cast("long").alias("n_bytes"), found, kept.alias("kept"))
