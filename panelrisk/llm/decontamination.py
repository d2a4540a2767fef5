"""Find and remove passages of test sets: an FM-index over each shard of the corpus."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import shared_files
from panelrisk.llm.texts import LOWER, Texts, by_slice, hash_ranges

# ASCII letters and digits and every byte of a non-ASCII character make up words.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SHARD_BYTES = 4 << 20
BLOCK_ITEMS = 10_000
END, GAP, FIRST_WORD = 0, 1, 2


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = LOWER[texts.data]
    starts, ends = texts.runs(WORD_BYTE[lower])
    return starts, ends, hash_ranges(lower, starts, ends)


class WordIndex:
    """FM-index of a sequence of word numbers that ends with one ``END``, the lowest number.

    The last column of the sorted rotations is kept as a wavelet matrix, whose bit
    counts give the number of times a word occurs before any row. Every ``sample``-th
    position of the sequence is stored; others are found by walking to the next one.
    """

    def __init__(self, sequence: np.ndarray, sample: int = 8):
        n, rank, width = len(sequence), sequence.astype(np.int64), 1
        while True:
            follow = np.zeros(n, np.int64)
            follow[:-width] = rank[width:] + 1
            pair = rank * (max(n, int(rank.max()) + 1) + 2) + follow
            order = np.argsort(pair, kind="stable")
            new = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == n - 1 or width >= n:
                break
        self.last = sequence[order - 1].astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(self.last))])
        self.place = np.where(order % sample == 0, order, -1)
        self.levels, column = [], self.last
        for bit in reversed(range(int(sequence.max()).bit_length())):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(1 - ones)])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row that starts with ``word`` plus the times it ends rows before ``row``."""
        origin = np.zeros_like(row)
        for bit, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            origin = np.where(one, zeros[-1] + origin - zeros[origin], zeros[origin])
        return self.before[word] + row - origin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase number, position). Rows of ``phrases`` are padded in front with -1."""
        alive = np.flatnonzero(phrases.max(1) < len(self.before) - 1)
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        for column in phrases.T[::-1]:
            word = column[alive]
            used = word >= 0
            low[used], high[used] = self.step(word[used], low[used]), self.step(word[used], high[used])
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        size = high - low
        phrase = np.repeat(alive, size)
        row = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        position, moved = self.place[row], np.zeros(len(row), np.int64)
        while (away := np.flatnonzero(position < 0)).size:
            row[away] = self.step(self.last[row[away]], row[away])
            moved[away] += 1
            position[away] = self.place[row[away]]
        return phrase, position + moved


class Phrases:
    """The windows of a block of test items, as rows of word numbers."""

    def __init__(self, items: list[str | None], column: pa.Array, window: int):
        texts = Texts.of(column)
        starts, _, hashes = words(texts)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        numbers, edges = numbers + FIRST_WORD, np.searchsorted(starts, texts.offsets)
        rows, owners = [], []
        for item, a, b in zip(items, edges[:-1], edges[1:]):
            for at in range(a, max(a, b - window) + (b > a)):
                row = numbers[at : min(at + window, b)]
                rows.append(np.concatenate([np.full(window - len(row), -1), row]))
                owners.append(item)
        table = np.array(rows, np.int64).reshape(-1, window)
        self.rows, which = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, [])
        self.length = (self.rows >= 0).sum(1)
        self.items: list[set[str]] = [set() for _ in self.rows]
        for k, item in zip(np.ravel(which).tolist(), owners):
            if item is not None:
                self.items[k].add(item)
        pairs = self.rows[:, :-1] * (1 << 32) + self.rows[:, 1:]
        self.pairs = np.unique(pairs[self.rows[:, :-1] >= 0])

    def occurrences(self, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, first word) of every occurrence in the words of a shard.

        Only stretches in which each two neighbours are neighbours in some phrase can
        hold one, so only those long enough are indexed.
        """
        if not len(self.rows) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == hashes, at + FIRST_WORD, END)
        pair = number[:-1] * (1 << 32) + number[1:]
        k = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
        joined = (self.pairs[k] == pair if len(self.pairs) else np.zeros(len(pair), bool)) & (owner[1:] == owner[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        size = np.diff(np.concatenate([first, [len(number)]]))
        kept = (size >= self.length.min()) & (number[first] != END)
        first, size = first[kept], size[kept]
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each stretch is followed by a gap, and the last gap by the end.
        total = np.cumsum(size + 1)
        word = np.arange(total[-1]) + np.repeat(first - total + size + 1, size + 1)
        sequence = number[np.minimum(word, len(number) - 1)]
        sequence[total - 1] = GAP
        phrase, position = WordIndex(np.concatenate([sequence, [END]])).search(self.rows)
        return phrase, word[position]


@lru_cache(maxsize=2)
def _phrases(file: str, window: int) -> Phrases:
    store, path = fs.FileSystem.from_uri(file)
    table = pq.read_table(path, filesystem=store)
    return Phrases(table.column("item_id").to_pylist(), table.column("text").combine_chunks(), window)


def find_leaks(text: Column | str, benchmark: DataFrame, *, window: int = 10, block_items: int = BLOCK_ITEMS) -> Column:
    """Where texts repeat ``window`` consecutive words of a test item (or all words of a shorter one).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. Gives a struct: ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (ids of the test items that occur), ``spans`` (the merged byte ranges of
    hit words) and ``cleaned`` (the text without them; null if nothing was hit). Null
    texts and items have no words. Items without an id are searched and cut out like all
    others, but cannot be listed in ``items``. The test set is written to the shared folder in
    files of ``block_items`` items, which tasks take one at a time.
    """
    folder = shared_files.new_folder(benchmark.sparkSession, "test-items")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items.write.option("maxRecordsPerFile", block_items).parquet(folder)
    files = benchmark.sparkSession.read.parquet(folder).inputFiles()

    def judge(part: pa.Array) -> pa.Array:
        texts = Texts.of(part)
        starts, ends, hashes = words(texts)
        owner = texts.owner(starts)
        change, found = np.zeros(len(starts) + 1, np.int64), [set() for _ in range(len(texts))]
        for file in files:
            phrases = _phrases(file, window)
            phrase, at = phrases.occurrences(hashes, owner)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.length[phrase], -1)
            for k, text in set(zip(phrase.tolist(), owner[at].tolist())):
                found[text] |= phrases.items[k]
        hit = np.cumsum(change[:-1]) > 0
        begins = hit & ~np.concatenate([[False], hit[:-1] & (owner[1:] == owner[:-1])])[: len(hit)]
        stops = hit & ~np.concatenate([hit[1:] & (owner[1:] == owner[:-1]), [False]])[: len(hit)]
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for text, a, b in zip(owner[begins].tolist(), starts[begins].tolist(), ends[stops].tolist()):
            base = int(texts.offsets[text])
            spans[text].append({"start": a - base, "end": b - base})
        cleaned: list[str | None] = [None] * len(texts)
        for i in np.flatnonzero([bool(s) for s in spans]).tolist():
            raw, kept, at = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes(), [], 0
            for span in spans[i]:
                kept.append(raw[at : span["start"]])
                at = span["end"]
            cleaned[i] = b"".join([*kept, raw[at:]]).decode()
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.bincount(owner, minlength=len(texts)), pa.int64()),
                pa.array(np.bincount(owner[hit], minlength=len(texts)), pa.int64()),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                pa.array(spans, span_type),
                pa.array(cleaned, pa.string()),
            ],
            ["n_words", "n_hit", "items", "spans", "cleaned"],
        )

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>, cleaned string")
    def leaks(column: pa.Array) -> pa.Array:
        return by_slice(column, judge, SHARD_BYTES)

    return leaks(text)
