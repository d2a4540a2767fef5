"""Token ids in binary files: blocks of ids as byte planes, each compressed on its own.

File layout: the compressed planes of block after block, then the chunk index (a
row of ``n_ids`` and four plane lengths per block, little-endian unsigned 64-bit),
then the number of blocks as one such integer. Plane ``k`` holds byte ``k`` of every
id of its block; ids of a small vocabulary leave the upper planes almost empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm import shared_files
from panelrisk.llm.texts import Texts, column_pieces
from panelrisk.llm.tokens import ENCODE_BYTES, tokenizer_file, word_encoder

BLOCK_IDS = 1 << 16
PLANES = 4
# Ids that one task reads back.
TASK_IDS = 16 << 20


class PlaneWriter:
    def __init__(self, stream, block_ids: int = BLOCK_IDS, level: int = 1):
        self.stream, self.block_ids = stream, block_ids
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.waiting, self.n_waiting, self.index = [], 0, []

    def write(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= self.block_ids:
            joined, at, size = b"".join(self.waiting), 0, 4 * self.block_ids
            while len(joined) - at >= size:
                self._block(joined[at : at + size])
                at += size
            self.waiting, self.n_waiting = [joined[at:]], (len(joined) - at) // 4

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T
        packed = [self.compress(plane.tobytes()) for plane in planes]
        self.index.append([len(ids) // 4, *map(len, packed)])
        self.stream.write(b"".join(packed))

    def close(self) -> None:
        if rest := b"".join(self.waiting):
            self._block(rest)
        self.stream.write(np.array(self.index, "<u8").tobytes() + np.array([len(self.index)], "<u8").tobytes())
        self.stream.close()


class PlaneReader:
    """Reads id ranges; the last block stays unpacked for the range that follows."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        stream.seek(size - 8)
        blocks = int(np.frombuffer(stream.read(8), "<u8")[0])
        row = 8 * (1 + PLANES)
        stream.seek(size - 8 - blocks * row)
        self.index = np.frombuffer(stream.read(blocks * row), "<u8").reshape(-1, 1 + PLANES).astype(np.int64)
        self.ids = np.concatenate([[0], np.cumsum(self.index[:, 0])])
        self.bytes = np.concatenate([[0], np.cumsum(self.index[:, 1:].sum(1))])
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.at, self.block = -1, b""

    def _load(self, k: int) -> bytes:
        if k != self.at:
            self.stream.seek(int(self.bytes[k]))
            packed, at, planes = self.stream.read(int(self.bytes[k + 1] - self.bytes[k])), 0, []
            for size in self.index[k, 1:]:
                planes.append(np.frombuffer(self.unpack(packed[at : at + size]), np.uint8))
                at += size
            self.at, self.block = k, np.stack(planes, 1).tobytes()
        return self.block

    def read(self, first: int, n: int) -> bytes:
        out, stop = [], first + n
        while first < stop:
            k = int(np.searchsorted(self.ids, first, "right")) - 1
            upto = min(stop, int(self.ids[k + 1]))
            out.append(self._load(k)[4 * (first - self.ids[k]) : 4 * (upto - self.ids[k])])
            first = upto
        return b"".join(out)


def write_tokens(docs: DataFrame, folder: str, *, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids in ascending ``doc_id`` order.

    Returns the saved document index: ``doc_id``, ``file``, ``first`` (its place in
    that file), ``n_tokens`` and ``start`` (ids of all documents before it). Each
    document ends with ``end_id``; a null text has only that. Null ids come first,
    rows with the same id follow each other by text. Files are numbered by range of
    ``doc_id``; those of failed attempts are in no index and so are never read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer or tokenizer_file())
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        name = writer = None
        first = 0
        for piece in column_pieces(batches, "text", ENCODE_BYTES):
            if writer is None:
                name, stream = shared_files.create(folder, ".planes")
                writer = PlaneWriter(stream)
            sizes = []
            for ids in encoder.documents(Texts.of(piece.column("text"))):
                ids += end
                writer.write(ids)
                sizes.append(len(ids) // 4)
            ends = first + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([part] * len(sizes), pa.int32()),
                    pa.array([name] * len(sizes)),
                    pa.array(ends - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["doc_id", "part", "file", "first", "n_tokens"],
            )
            first = int(ends[-1])
        if writer:
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    written = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, file string, first long, n_tokens long")
    index = shared_files.saved(written, "token-index")
    # One row per file, so the running total is small whatever the corpus size.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    starts = totals.select("part", before.alias("before"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The documents of an index with their ``ids`` (binary, little-endian unsigned 32-bit), read from the files."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = []
                for file, first, n in zip(*(part.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                    if file != name:
                        name, source = file, PlaneReader(shared_files.reader(folder, file))
                    ids.append(source.read(first, n))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("start"), part.column("n_tokens"), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    rows = index.select("doc_id", "file", "part", "first", "n_tokens", "start")
    rows = shared_files.in_file_order(rows, ["part", "first"], "n_tokens", TASK_IDS)
    id_type = index.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")
