"""Byte-pair encoding of texts with a table of ranked byte strings, and decoding.

A text is cut into words by a pattern. The bytes of a word are merged pair by pair, always
the leftmost pair whose joined bytes have the lowest rank, until no pair has one. Each word
is merged once for each task that meets it; documents take the ids of their words from a
table that grows with the task.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.texts import column_pieces

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The rank of two pieces that do not join.
NONE = 1 << 31


@dataclass(frozen=True)
class RankedBytes:
    """The byte strings of a vocabulary by rank, which is also their id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> RankedBytes:
        """Read a rank file: a line holds a byte string in base 64 and its rank."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word."""
        rank, parts = self.ranks.get, [word[i : i + 1] for i in range(len(word))]
        # The rank that each piece would have when joined with the next.
        joined = [rank(a + b, NONE) for a, b in pairwise(parts)]
        while joined and (least := min(joined)) < NONE:
            i = joined.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], NONE)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], NONE)
        return [self.ranks[part] for part in parts]

    def pieces(self) -> list[bytes]:
        """The bytes of each id."""
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            out[rank] = token
        return out


def merge_words(words: Column, vocabulary: RankedBytes) -> Column:
    """The ids of each word in an array of words, which are given as the ids of their bytes."""
    pieces = vocabulary.pieces()

    def merged(found):
        return found and [vocabulary.merge(b"".join(pieces[i] for i in word)) for word in found]

    return F.udf(merged, "array<array<bigint>>")(words)


class WordIds(dict):
    """The ids of each word that was asked for, as 32-bit integers."""

    def __init__(self, vocabulary: RankedBytes, pattern: str):
        super().__init__()
        self.find, self.vocabulary = regex.compile(pattern).findall, vocabulary

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        whole = self.vocabulary.ranks.get(raw)
        self[word] = ids = array("i", self.vocabulary.merge(raw) if whole is None else [whole]).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """The ids of all words of a text."""
        return b"".join(map(self.__getitem__, self.find(text)))


def encode(docs: DataFrame, vocabulary: RankedBytes, pattern: str = WORDS, max_words: int = 500_000) -> DataFrame:
    """(doc_id, ids) of each row of ``docs``; a null text counts as empty and has no ids.

    All rows count, also those that repeat an id or have none. Nothing is shuffled. A task
    holds up to ``max_words`` different words, and then starts its table anew.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary, pattern)
        for batch in column_pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                if len(words) > max_words:
                    words.clear()
                rows.append(words.of(text or ""))
            ends = np.cumsum([0, *map(len, rows)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id {key}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: RankedBytes) -> DataFrame:
    """The rows of ``encode`` with their bytes as ``decoded``: the pieces of all ids, joined."""
    pieces = pa.array(vocabulary.pieces(), pa.large_binary())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = part.column("ids")
                # The chosen pieces lie end to end in memory, so a text begins where its first piece does.
                chosen = pieces.take(ids.flatten())
                ends = np.frombuffer(chosen.buffers()[1], np.int64)[: len(chosen) + 1]
                rows = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))])
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends[rows]), chosen.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.binary())], [*part.schema.names, "decoded"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(join, f"doc_id {key}, ids array<int>, decoded binary")
