"""Ranked search against a plain Python version of the score."""

import math
import random
import re
from collections import Counter

from panelrisk.llm import lexical_search

DRAW = random.Random(8)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
POOL = ["Sun", "moon", "ÉTOILE", "sky42", "rain", "snow", "wind", "fog", "hail", "中文"]


def made_up(n: int) -> str:
    return "".join(DRAW.choice(POOL) + DRAW.choice([" ", ", ", "_", "\n"]) for _ in range(n))


def by_hand(docs: list, items: list, top: int) -> list[tuple]:
    terms = [TERM.findall((t or "").translate(LOWER)) for _, t in docs]
    n_docs, total = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(x for ts in terms for x in set(ts))
    out = []
    for item_id, text in set(items):
        scores = []
        for (doc_id, _), ts in zip(docs, terms):
            tf, m = Counter(ts), 75 + 25 * len(ts) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[x] + 1))) * (10**9 * tf[x] // (1000 * tf[x] + 12 * m))
                for x in TERM.findall((text or "").translate(LOWER))
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1)]
    return sorted(out, key=str)


def test_ranks_match_a_plain_score(spark, monkeypatch):
    copies = made_up(12)
    docs = [(i, made_up(DRAW.randrange(60))) for i in range(150)] + [(200 + i, copies) for i in range(40)]
    docs += [(300, None), (301, ""), (302, " \n"), (None, copies), (5, copies), (303, "sun " * 3000), (304, "other words only")]
    items = [(1, "sun moon Sun étoile"), (2, copies), (3, None), (4, "unknown"), (5, "中文 SKY42 fog"), (5, "中文 SKY42 fog"), (6, "!?"), (None, "hail")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, bag string, n int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = by_hand(docs, items, 20)
    for block in (lexical_search.ITEM_BLOCK, 10):
        monkeypatch.setattr(lexical_search, "ITEM_BLOCK", block)
        assert sorted(map(tuple, lexical_search.search(table, queries).collect()), key=str) == expected
    assert lexical_search.search(table.where("false"), queries).count() == 0
    assert lexical_search.search(table, queries.where("false")).count() == 0
