"""Pack examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.texts import Texts, column_pieces
from panelrisk.llm.tokens import ENCODE_BYTES, tokenizer_file, word_encoder

COLUMNS = ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Packer:
    """Fills one sequence at a time from a pool of waiting examples.

    Of the examples that fit whole, the one whose demand (tokens, segments, tokens
    that bear loss) has the largest dot product with the room left goes in next.
    When none fits, an example is cut to fill the rest and its tail waits on. A
    sequence that ends short is split at powers of two, which need no padding.
    """

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 512):
        self.limits, self.sequence, self.pool = limits, first_sequence, pool
        self.keys: list[tuple] = []  # (doc_id, ids) of the waiting examples
        self.state = np.zeros((0, 3), np.int64)  # start, ids left, ids left without loss
        self.rows: list[tuple] = []

    def add(self, examples: list[tuple[object, bytes, int]]) -> None:
        for at in range(0, len(examples), self.pool):
            new = examples[at : at + self.pool]
            self.keys += [(key, ids) for key, ids, _ in new]
            self.state = np.concatenate([self.state, [(0, len(ids) // 4, free) for _, ids, free in new]])
            while len(self.keys) > self.pool:
                self._fill()

    def finish(self) -> None:
        while self.keys:
            self._fill()

    def _fill(self) -> None:
        whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        room, bin_, done = whole.copy(), [], np.zeros(len(self.keys), bool)
        left, free = self.state[:, 1], self.state[:, 2]
        while room.min() > 0 or (room[2] == 0 and room[0] > 0 and room[1] > 0):
            loss = left - free
            fits = ~done & (left <= room[0]) & (loss <= room[2])
            score = (left * room[0] / whole[0] ** 2 + room[1] / whole[1] ** 2 + loss * room[2] / whole[2] ** 2) * fits
            k = int(score.argmax())
            take = int(left[k])
            if not fits[k]:
                part = np.minimum(np.minimum(left, room[0]), free + room[2]) * ~done
                k = int(part.argmax())
                take = int(part[k])
                if not take:
                    break
            start, used_free = int(self.state[k, 0]), min(take, int(free[k]))
            bin_.append((k, start, take, take - used_free))
            self.state[k] += (take, -take, -used_free)
            done[k] = not left[k]
            room -= (take, 1, take - used_free)
        self._emit(bin_)
        if done.any():
            self.keys = [key for key, gone in zip(self.keys, done) if not gone]
            self.state = self.state[~done]

    def _emit(self, pieces: list[tuple[int, int, int, int]]) -> None:
        total, offset = sum(p[2] for p in pieces), 0
        size = 1 << (total.bit_length() - 1)
        for k, start, length, loss in pieces:
            key, ids = self.keys[k]
            while length:
                take = min(length, size - offset)
                # Ids without loss come first in every example, so a cut leaves them in front.
                with_loss = max(0, take - (length - loss))
                part = ids[4 * start : 4 * (start + take)]
                self.rows.append((key, start, take, with_loss, len(ids) // 4, self.sequence, offset, part))
                start, length, loss, offset = start + take, length - take, loss - with_loss, offset + take
                if offset == size:
                    total, offset, self.sequence = total - size, 0, self.sequence + 1
                    size = 1 << (total.bit_length() - 1) if total else 0

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack(
    docs: DataFrame,
    *,
    limits: Limits = Limits(),
    prompt: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences, one output row per piece.

    A document is the ids of ``prompt`` (if a column is named; they bear no loss),
    then those of ``text``, then ``end_id``. Null texts count as empty. Each id lies
    in exactly one piece. ``start`` is the piece's place in its document, ``offset``
    its place in the sequence, ``ids`` its ids as little-endian unsigned 32-bit
    integers. Every partition packs its own rows, so nothing is shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer or tokenizer_file()), np.array([end_id], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        id_field = None

        def table() -> Iterator[pa.RecordBatch]:
            rows = packer.take_rows()
            for at in range(0, len(rows), 1000):
                columns = list(zip(*rows[at : at + 1000]))
                types = [id_field, *[pa.int64()] * 6, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], COLUMNS)

        for piece in column_pieces(batches, "text", ENCODE_BYTES):
            id_field = piece.column("doc_id").type
            keys = piece.column("doc_id").to_pylist()
            heads, bodies = (encoder.documents(Texts.of(piece.column(c))) for c in ("prompt", "text"))
            packer.add([(key, head + body + end, len(head) // 4) for key, head, body in zip(keys, heads, bodies)])
            yield from table()
        packer.finish()
        if id_field is not None:
            yield from table()

    head = F.col(prompt) if prompt else F.lit(None).cast("string")
    rows = docs.select("doc_id", head.alias("prompt"), "text")
    return rows.mapInArrow(run, f"doc_id {id_type}, {', '.join(f'{c} long' for c in COLUMNS[1:-1])}, ids binary")
