"""Language identification by error-correcting output codes over letter n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from panelrisk.llm.sampling import hash_sample
from panelrisk.llm.texts import Texts, by_slice

BUCKETS = 1 << 12
UNDETERMINED = "und"
# Texts whose count vectors are held at once.
ROWS = 256


def profile(column: pa.Array) -> np.ndarray:
    """Unit vectors of the square roots of hashed three-byte counts, in lower case."""
    texts = Texts.of(pc.utf8_lower(column))
    b = texts.data.astype(np.uint32)
    grams = np.zeros(len(b), np.uint32)
    if len(b) > 2:
        grams[:-2] = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        if end - start > 2:
            counts[i] = np.bincount(grams[start : end - 2], minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class: every way to split few classes, else a wide random code."""
    if classes <= 7:
        splits = range(1, 1 << max(classes - 1, 0))
        return np.array([[1 if c and split >> (c - 1) & 1 else -1 for split in splits] for c in range(classes)])
    draw, bits = np.random.default_rng(7), int(np.ceil(15 * np.log2(classes)))
    codes = [draw.choice([-1, 1], (classes, bits)) for _ in range(50)]
    return max(codes, key=lambda code: ((code[:, None] != code[None]).sum(2) + bits * np.eye(classes, dtype=int)).min())


def _loss(margin: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margin)


@dataclass
class LanguageModel:
    """One linear classifier per bit; ``trust`` weighs the bits of each language's codeword."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, profiles: np.ndarray) -> np.ndarray:
        """Chance of each language from its weighted loss against the predicted bits."""
        margin = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([_loss(margin * word) @ trust for word, trust in zip(self.code, self.trust)], 1)
        chance = np.exp(4 * (loss.min(1, keepdims=True) - loss))
        return chance / chance.sum(1, keepdims=True)


def fit_language(docs: DataFrame, *, per_language: int = 600, rounds: int = 150) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``, at most ``per_language`` of each language.

    Rows without text or language teach nothing. A quarter of the sample is held back
    to measure how far each bit can be trusted for each language.
    """
    chosen = hash_sample(docs.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "lang"), "lang", "doc_id", per_language)
    profiles = F.arrow_udf(_packed_profiles, BinaryType())
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = sorted(rows.where("text is not null").select("lang", "doc_id", profiles("text").alias("profile")).collect())
    languages = sorted({r["lang"] for r in rows})
    code = codewords(len(languages))
    if not rows or not code.size:
        empty = np.zeros((len(languages), 0))
        return LanguageModel(languages, empty, np.zeros((BUCKETS + 1, 0), np.float32), empty)
    x = np.frombuffer(b"".join(bytes(r["profile"]) for r in rows), np.float32).reshape(-1, BUCKETS)
    label = np.array([languages.index(r["lang"]) for r in rows])
    held = np.arange(len(rows)) % 4 == 3
    learn, target = x[~held], code[label[~held]].astype(np.float32)
    share = 1 / np.bincount(label[~held], minlength=len(languages))[label[~held]]
    share = (share / share.sum())[:, None].astype(np.float32)
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        margin = learn @ weights[:-1] + weights[-1]
        pull = share * target / (1 + np.exp(np.clip(margin * target, -30, 30)))
        slope = np.concatenate([learn.T @ pull, pull.sum(0, keepdims=True)]) - 1e-5 * weights
        speed = 0.9 * speed + 4 * slope
        weights += speed
    right = (x[held] @ weights[:-1] + weights[-1]) * code[label[held]] > 0
    hits = np.stack([right[label[held] == k].sum(0) for k in range(len(languages))])
    trust = (hits + 1) / (np.bincount(label[held], minlength=len(languages))[:, None] + 2)
    return LanguageModel(languages, code, weights, trust / trust.sum(1, keepdims=True))


def _packed_profiles(column: pa.Array) -> pa.Array:
    rows = [profile(column.slice(i, ROWS)) for i in range(0, len(column), ROWS)]
    return pa.array([row.tobytes() for part in rows for row in part], pa.binary())


def identify_language(text: Column | str, model: LanguageModel, *, least_lead: float = 0.2) -> Column:
    """A struct with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    ``ambiguous`` marks texts whose best language leads the next by less than
    ``least_lead``. Null texts, texts without a letter, and all texts if the model
    knows no language, are ``und`` with score 0.
    """

    def judge(part: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model.languages:
            chance = np.concatenate([model.decode(profile(part.slice(i, ROWS))) for i in range(0, len(part), ROWS)] or [np.zeros((0, 1))])
        else:
            known, chance = np.zeros(len(part), bool), np.ones((len(part), 1))
        names = np.array([*model.languages, UNDETERMINED], object)
        best = np.where(known, chance.argmax(1), len(model.languages))
        top = np.sort(chance, 1)[:, ::-1]
        lead = top[:, 0] - (top[:, 1] if top.shape[1] > 1 else 0)
        return pa.StructArray.from_arrays(
            [
                pa.array(names[best], pa.string()),
                pa.array(np.where(known, top[:, 0], 0.0), pa.float64()),
                pa.array(known & (lead < least_lead)),
            ],
            ["lang_pred", "score", "ambiguous"],
        )

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identified(column: pa.Array) -> pa.Array:
        return by_slice(column, judge)

    return identified(text)
