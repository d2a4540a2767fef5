"""Byte-pair encoding against a public tokenizer library, and back to the same bytes."""

import random

import tiktoken
from pyspark.sql import functions as F

from panelrisk.llm import byte_pairs
from panelrisk.llm.byte_pairs import WORDS, RankedBytes, merge_words

DRAW = random.Random(3)


def made_up(n: int) -> str:
    """Text of words, marks, digits, runs of white space and characters of several scripts."""
    parts = ["the", "don't", "WORDS", "niño", "über", "  ", "\n", "\n \n", " \t", "…", "'ll", "123", "中文字符", "日本", "😀", "ß", " ", "a" * 40, "==="]
    return "".join(DRAW.choice(parts) + DRAW.choice(["", " ", " ", chr(DRAW.randrange(32, 0x600))]) for _ in range(n))


TEXTS = [None, "", " ", "\n", " a", "a ", "a  b", "a \n b", "one two", "\x85x", "x" * 300, "   x", *[made_up(DRAW.randrange(60)) for _ in range(300)]]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    vocabulary = RankedBytes.load()
    expected = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 2), (0, "a repeated id", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    # A small table of words starts anew many times.
    for max_words in (500_000, 40):
        got = byte_pairs.decode(byte_pairs.encode(docs, vocabulary, max_words=max_words), vocabulary).collect()
        wanted = sorted((str(i), expected.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
        assert sorted((str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in got) == wanted
    assert byte_pairs.encode(docs.where("false"), vocabulary).count() == 0


def test_the_leftmost_pair_of_lowest_rank_merges_first(spark):
    # A made-up vocabulary in which ties and late low ranks occur.
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"aa", b"abc", b"ab", b"aaa", b"aaaa", b"aab"]
    vocabulary = RankedBytes({t: i for i, t in enumerate(tokens)})

    def by_hand(word: bytes) -> list[int]:
        parts = [bytes([b]) for b in word]
        while True:
            joined = [(vocabulary.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in vocabulary.ranks]
            if not joined:
                return [vocabulary.ranks[p] for p in parts]
            _, i = min(joined)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    words = ["".join(DRAW.choice("aabc") for _ in range(DRAW.randrange(1, 14))) for _ in range(400)]
    as_ids = [list(w.encode()) for w in words]
    got = spark.createDataFrame([(as_ids,)], "words array<array<bigint>>").select(merge_words(F.col("words"), vocabulary)).first()[0]
    assert got == [by_hand(w.encode()) for w in words]
