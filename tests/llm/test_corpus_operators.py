"""Corpus operators on small tables made up here, odd rows included, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelrisk.llm import boosting, near_duplicates, packing, repeated_passages, shared_files, token_store, warc
from panelrisk.llm.decontamination import find_leaks
from panelrisk.llm.language import fit_language, identify_language
from panelrisk.llm.personal_data import CandidateModel, find_personal_data, fit_candidates
from panelrisk.llm.quality import QualityModel, fit_quality, judge_quality
from panelrisk.llm.secret_scan import find_secrets, window_entropy
from panelrisk.llm.spans import listed, masked
from panelrisk.llm.tokens import tokenizer_file

DRAW = random.Random(5)
WORDS = ["alpha", "Beta,", "gamma", "délta", "épsilon.", "zeta", "eta", "theta", "iota!", "kappa"]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) + str(DRAW.randrange(40)) for _ in range(n))


PASSAGE, LONG = prose(60), prose(9000)
COPY = prose(200)
NEAR = COPY.split()
NEAR[100] = "changed"
TEXTS = [
    None, "", " \n\t ", "one", "one two", "One TWO", COPY, COPY, " ".join(NEAR), LONG,
    prose(30) + " " + PASSAGE + " " + prose(30), PASSAGE + "\n" + prose(20), "x" * 5000, "é" * 300,
    "same line\nsame line\n\nother # line <b>\n", "word " * 50, "中文 字符 😀", *[prose(DRAW.randrange(1, 60)) for _ in range(40)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with results, a repeated row and a row without id."""
    rows = [(i, t, "a", 1, False) for i, t in enumerate(TEXTS)]
    rows += [rows[6], (None, "no id here", "a", 1, True)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, kept boolean").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def ids_of(text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty):
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    rows = packing.pack(docs, limits=limits).collect()
    for i, text in enumerate(TEXTS):
        if i != 6:
            pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids_of(text), 2]
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert total & (total - 1) == 0 and total <= 256 and len(pieces) <= 4 and sum(r.loss_tokens for r in pieces) <= 200
    assert packing.pack(empty).count() == 0


def test_prompts_bear_no_loss(spark):
    chats = spark.createDataFrame([(1, "ask me this", "answer"), (2, None, "only")], "doc_id long, q string, text string")
    rows = {r.doc_id: r.loss_tokens for r in packing.pack(chats, prompt="q").groupBy("doc_id").agg(F.sum("loss_tokens").alias("loss_tokens")).collect()}
    assert rows == {1: len(ids_of("answer")) + 1, 2: len(ids_of("only")) + 1}


def test_token_files_round_trip(spark, docs, empty):
    folder = shared_files.new_folder(spark, "token-test")
    rows = token_store.read_tokens(token_store.write_tokens(docs, folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(TEXTS)), 6])]
    at = 0
    for r in rows:
        text = "no id here" if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, [*ids_of(text), 1])
        at += r.n_tokens
    assert token_store.read_tokens(token_store.write_tokens(empty, folder), folder).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.group_near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and len(set(group)) < len(group)
    for r in rows:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_large_families_are_split_and_still_complete(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base, rows = [f"w{i}" for i in range(80)], []
    for i in range(60):
        words = list(base)
        words[i] = "new"
        rows.append((i, " ".join(words)))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


@pytest.mark.parametrize("hot", [20_000, 0])
def test_repeats_match_every_window(docs, empty, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_CONTEXTS", hot)
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            window = raw[at : at + 100]
            gone[at : at + 100] |= window in seen
            seen.add(window)
        expected[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    rows = repeated_passages.remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r.kept == expected[r.doc_id] for r in rows if r.doc_id is not None)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_only_rows_with_equal_windows_are_sorted_by_suffix(monkeypatch):
    letters = np.random.default_rng(4)
    rows = letters.integers(97, 123, (60, 168)).astype(np.uint8)
    rows[40, 10:130] = rows[7, 5:125]
    used, seen, expected = np.ones((60, 168), bool), set(), np.zeros((60, 168), bool)
    used[:, 69:] = False
    for i, at in np.argwhere(used):
        window = rows[i, at : at + 100].tobytes()
        expected[i, at] = window in seen
        seen.add(window)
    sorted_bytes, ranks = [], repeated_passages._suffix_ranks
    monkeypatch.setattr(repeated_passages, "_suffix_ranks", lambda data, width: (sorted_bytes.append(len(data)), ranks(data, width))[1])
    assert (repeated_passages.earlier_matches(rows, used, 100) == expected).all() and expected.sum() == 21
    assert sorted_bytes == [2 * 168]


def test_leaks_are_cut_out(spark, docs, empty):
    items = [("a", PASSAGE), ("b", None), ("c", "one two"), ("d", "!!"), ("e", "nowhere to be seen in any of these texts at all")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    rows = docs.select("doc_id", find_leaks("text", tests, block_items=2).alias("found")).where("doc_id is not null").collect()
    hit = {r.doc_id: r.found for r in rows if r.found.n_hit}
    assert {k: f["items"] for k, f in hit.items()} == {4: ["c"], 5: ["c"], 10: ["a"], 11: ["a"]}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", PASSAGE.lower())
    assert hit[10].n_hit == len(words) and PASSAGE[:-1] not in hit[10].cleaned and hit[4].cleaned == ""
    assert docs.select(find_leaks("text", tests.where("false"))["n_hit"].alias("n")).agg(F.sum("n")).first()[0] == 0
    assert empty.select(find_leaks("text", tests)).count() == 0


def test_items_without_id_are_cut_out_too(spark, docs):
    tests = spark.createDataFrame([(None, PASSAGE), ("c", "one two"), (None, "one two"), (None, None)], "item_id string, text string")
    rows = docs.select("doc_id", find_leaks("text", tests).alias("found")).where("doc_id in (4, 10)").orderBy("doc_id").collect()
    assert [r.found["items"] for r in rows] == [["c"], []]
    assert rows[1].found.n_hit > 0 and PASSAGE[:-1] not in rows[1].found.cleaned


def test_quality_counts_and_rules(docs):
    rows = docs.where("doc_id is not null").select("doc_id", judge_quality("text", QualityModel(None, 0.0)).alias("q")).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r.q) == (*counts, failed, not failed)


def test_quality_trees_learn_and_keep_their_constraints(spark):
    rows = [(i, prose(60) if i % 2 else " ".join(w + "***" for w in prose(60).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table, table)
    kept = table.select("quality", judge_quality("text", model)["kept"].alias("kept")).collect()
    assert all(r.kept == bool(r.quality) for r in kept)
    x = np.random.default_rng(1).random((500, 2))
    trees = boosting.fit(x, (x[:, 0] + 0.5 * np.sin(9 * x[:, 0]) > 0.6).astype(float), monotone=[1, 0])
    line = trees.margin(np.c_[np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(line) >= -1e-12).all() and line[-1] > line[0]
    grid = spark.createDataFrame([(float(a), float(b)) for a, b in x[:50]], "a double, b double")
    assert np.allclose([r[0] for r in grid.select(trees.margin_column([F.col("a"), F.col("b")])).collect()], trees.margin(x[:50]))


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    texts = [
        None, "", "plain words", 'Password = "abcd1234" end', "token: short", "AKIAABCDEFGHIJKL23", "0123456789abcdef" * 2,
        "key é q7Zp2LxV9tBw4NfK8sRj3HdM", "EXAMPLE-q7Zp2LxV9tBw4NfK8sRj3HdM", "g" * 3000 + "1",
    ]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = find_secrets(F.col("text"))
    rows = [r[0] for r in table.orderBy("i").select(listed(found)).collect()]
    assert rows == ["", "", "", "assign:0:20", "", "access:0:18", "hex:0:32", "entropy:6:30", "", ""]
    clean = [r[0] for r in table.orderBy("i").select(masked(F.col("text"), found, "[x]")).collect()]
    assert clean[3] == '[x]" end' and clean[7] == "key é [x]" and clean[0] is None
    value = spark.createDataFrame([("ab" * 15,), ("abcdefghijklmnopqrst" + "a" * 30,)], "v string")
    assert np.allclose([r[0] for r in value.select(window_entropy(F.col("v"))).collect()], [1.0, np.log2(20)])


def test_random_keys_of_every_alphabet_are_secrets_and_words_are_not(spark):
    # Keys drawn at random for this test.
    draw, lower, upper = random.Random(11), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digits = "0123456789"
    alphabets = {"digits": digits, "hex": digits + "abcdef", "lower": lower + digits, "base 32": upper + "234567", "mixed": lower + upper + digits}
    keys = [(name, n, "".join(draw.choices(letters, k=n))) for name, letters in alphabets.items() for n in (20, 24) for _ in range(300)]
    keys += [("after a name", n, "key_" + key) for name, n, key in keys if name == "lower"]
    table = spark.createDataFrame(keys, "name string, n int, text string").repartition(4)
    found = table.groupBy("name", "n").agg(F.avg((F.size(find_secrets(F.col("text"))) > 0).cast("int")).alias("share")).collect()
    assert len(found) == 12 and all(r.share > 0.93 for r in found), found
    words = ["internationalization2024", "responsibilitiesofteachers2024", "INTERNATIONALSTANDARDS9001", "notes-from-the-meeting-of-10-may"]
    words += ["/usr/share/fonts/truetype2/readme", "testUserAccountSettings2", "2024-01-15-release-notes", "11111222221111122222"]
    ordinary = spark.createDataFrame([(w,) for w in words], "text string")
    assert [r.text for r in ordinary.where(F.size(find_secrets(F.col("text"))) > 0).collect()] == []


def test_personal_data_formats(spark, docs):
    # Contact data made up for this test; the card number is a public test number.
    texts = [None, "mail a.b@c.example.org, 10.0.0.1 or 300.1.1.1", "4111 1111 1111 1111 é +1 (555) 010-9999", "a@b @c.d 1.2.3", "1" * 3000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = find_personal_data(F.col("text"), CandidateModel(None, np.inf))
    rows = [r[0] for r in table.orderBy("i").select(listed(found["base"])).collect()]
    assert rows == ["", "email:5:22,ip:24:32", "card:0:19,phone:22:39", "", ""]
    assert fit_candidates(docs.where("false")).trees is None


def test_single_numbers_in_long_digit_runs_are_accepted(spark):
    # Contact data made up for this test; the card numbers are public test numbers.
    cards = ["4111111111111111", "5555555555554444", "4012 8888 8888 1881", "378282246310005"]
    texts = [f"words {card} and ann{i}@mail.example.org or +1 (555) 010-99{i + 10} there" for i, card in enumerate(cards * 10)]
    texts += [f"order {DRAW.randrange(10**15, 10**16)} sent to nobody@home" for _ in range(60)]
    pairs = {
        "é 4111111111111111 5555555555554444 é": "card:2:18,card:19:35",
        "+1 (555) 010-9999 4111111111111111": "phone:0:17,card:18:34",
        "in 2024 4012 8888 8888 1881 4111 1111 1111 1111.": "card:8:27,card:28:47",
        "4111111111111112 5555555555554445": "",
    }
    table = spark.createDataFrame(list(enumerate([*texts, *pairs])), "doc_id long, text string")
    found = find_personal_data(F.col("text"), fit_candidates(table))
    rows = table.where(F.col("doc_id") >= len(texts)).orderBy("doc_id").select(listed(found["base"]), listed(found["spans"])).collect()
    assert [r[0] for r in rows] == [""] * 4
    assert [r[1] for r in rows] == list(pairs.values())


def test_rare_examples_in_many_documents_are_learned(spark):
    # The card numbers are public test numbers.
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    rare = [r[0] for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(20).collect()]
    pair = F.when(F.col("doc_id").isin(rare), "cards 4111111111111111 5555555555554444").otherwise("order 1234567")
    table = ids.withColumn("text", pair)
    found = find_personal_data(F.col("text"), fit_candidates(table))["spans"]
    rows = table.where(F.col("doc_id").isin(rare)).select(listed(found)).distinct().collect()
    assert [r[0] for r in rows] == ["card:6:22,card:23:39"]


def test_archive_round_trip(spark):
    pages = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2", "<p>x</p>"), (3, None, None), (4, "u v", "é" * 90_000), (5, "http://a", ""), (5, "http://a", ""), (None, "n", "<p>x</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_files.new_folder(spark, "warc-test")
    index = warc.write_archive(table, folder)
    rows = warc.read_archive(index, folder).collect()
    refers = {1: 2, 3: 5}
    assert sorted(str(r.page_id) for r in rows) == sorted(str(p[0]) for p in pages)
    for r in rows:
        raw = next((html or "").encode() for page, _, html in pages if page == r.page_id)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(raw), digest, refers.get(r.page_id))
        assert r.payload == (None if r.page_id in refers else raw)
    assert warc.read_archive(index.where("page_id = 4"), folder).count() == 1
    assert warc.read_archive(warc.write_archive(table.where("false"), folder), folder).count() == 0


def test_language_on_held_out_texts(spark):
    sounds = {"aa": "ba do ri", "bb": "schu ptz eng", "cc": "éau oix que"}
    rows = [(i, " ".join(DRAW.choice(s.split()) + DRAW.choice(s.split()) for _ in range(30)), lang) for i, (lang, s) in enumerate(list(sounds.items()) * 60)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !!", "bb"), (902, "x", None)], "doc_id long, text string, lang string")
    model = fit_language(table.where("doc_id % 4 <> 2"))
    found = table.where("doc_id % 4 = 2 or doc_id >= 900").select("doc_id", "lang", identify_language("text", model).alias("f")).collect()
    assert all(r.f.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert all((r.f.lang_pred, r.f.score) == ("und", 0.0) for r in found if r.doc_id in (900, 901))
    nothing = fit_language(table.where("false"))
    assert {r[0] for r in table.select(identify_language("text", nothing)["lang_pred"]).collect()} == {"und"}
