"""Quality rules: plain limits plus boosted trees over statistics of each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from panelrisk.llm import boosting
from panelrisk.llm.sampling import hash_sample
from panelrisk.llm.texts import NOT_SPACE, Texts, by_slice, hash_ranges, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PUNCTUATION = np.isin(np.arange(256), list(b"!?;:()[]{}=_~^@/\\\"'"))
UPPER = np.isin(np.arange(256), range(65, 91))
DIGIT = np.isin(np.arange(256), range(48, 58))
REPEAT_WINDOW = 5

# What the trees see, and how the chance of being good may move with it: more
# symbols, repeated lines or repeated words can never make a document better.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_lines_per_line": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "punctuation_per_word": 0,
}


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes in each text."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owner[new], minlength=n)


def statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts per text and the feature matrix of the trees."""
    texts = Texts.of(column)
    data, n = texts.data, len(texts)
    in_word = NOT_SPACE[data]
    starts, ends = texts.runs(in_word)
    owner, hashes = texts.owner(starts), hash_ranges(data, starts, ends)
    n_words = np.bincount(owner, minlength=n)

    at, grams = windows(hashes, owner, REPEAT_WINDOW)
    keys = grams + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = np.zeros(len(hashes), bool)
    for k in range(REPEAT_WINDOW):
        repeated[at[twice] + k] = True

    line_starts, line_ends = texts.runs(data != 10)
    used = np.concatenate([[0], np.cumsum(in_word)])
    filled = used[line_ends] > used[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = texts.owner(line_starts)
    n_lines = np.bincount(line_owner, minlength=n)
    distinct_lines = _distinct(line_owner, hash_ranges(data, line_starts, line_ends), n)

    counts = {
        "n_words": n_words,
        "word_chars": texts.count(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[data]),
        "n_dup_lines": n_lines - distinct_lines,
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
    }
    words, chars = np.maximum(n_words, 1), np.maximum(counts["word_chars"], 1)
    features = [
        np.log1p(n_words),
        counts["word_chars"] / words,
        counts["n_symbols"] / words,
        counts["n_dup_lines"] / np.maximum(n_lines, 1),
        counts["n_repeat_words"] / words,
        _distinct(owner, hashes, n) / words,
        texts.count(UPPER[data]) / chars,
        texts.count(DIGIT[data]) / chars,
        texts.count(PUNCTUATION[data]) / words,
    ]
    return counts, np.stack(features, 1).astype(float)


@dataclass
class QualityModel:
    """Fitted trees and the log-odds of good quality from which a document is kept."""

    trees: boosting.BoostedTrees | None
    least_margin: float

    def verdict(self, features: np.ndarray) -> np.ndarray:
        if self.trees is None:
            return np.ones(len(features), bool)
        return self.trees.margin(features) >= self.least_margin


def fit_quality(docs: DataFrame, labels: DataFrame, *, per_class: int = 4000, keep_good: float = 0.995) -> QualityModel:
    """Learn from labelled documents what good ones look like.

    Uses at most ``per_class`` documents of each quality value. The margin is set
    on documents the trees did not see, so that ``keep_good`` of the good ones stay
    (at most 0: a document more likely good than bad always stays). Without both
    values among the labels the model keeps everything.
    """
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marks = hash_sample(marks, "quality", "doc_id", per_class)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(marks), "doc_id")
        .select("quality", _features("text").alias("features"))
        .collect()
    )
    y = np.array([r["quality"] for r in rows], float)
    if len(np.unique(y)) < 2:
        return QualityModel(None, 0.0)
    x = np.array([r["features"] for r in rows], float)
    order = np.lexsort(np.c_[x, y].T)
    held = np.zeros(len(y), bool)
    held[order[::4]] = True
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    trees = boosting.fit(x[~held], y[~held], monotone=list(FEATURES.values()), weight=balance[~held])
    good = trees.margin(x[held & (y == 1)])
    return QualityModel(trees, min(0.0, float(np.quantile(good, 1 - keep_good))) if len(good) else 0.0)


@F.arrow_udf(ArrayType(DoubleType()))
def _features(text: pa.Array) -> pa.Array:
    return by_slice(text, lambda part: pa.array(list(statistics(part)[1]), pa.list_(pa.float64())))


def judge_quality(text: Column | str, model: QualityModel, *, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """A struct with the counts of a text, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of their words in repeated five-word windows; they
    are never kept. The trees decide on the others. A null text counts as empty.
    """

    def judge(part: pa.Array) -> pa.Array:
        counts, features = statistics(part)
        failed = (counts["n_words"] < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        arrays = [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
        arrays += [pa.array(failed), pa.array(~failed & model.verdict(features))]
        return pa.StructArray.from_arrays(arrays, [*COUNTS, "base_failed", "kept"])

    @F.arrow_udf(", ".join([*(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean"]))
    def judged(column: pa.Array) -> pa.Array:
        return by_slice(column, judge)

    return judged(text)
