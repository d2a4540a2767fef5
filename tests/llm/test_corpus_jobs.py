"""Corpus jobs and the pipeline on a small folder of tables, against plain Python over all rows.

All texts, contact data and credentials are made up for these tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelrisk.llm import queries
from panelrisk.llm.personal_data import known_formats
from panelrisk.llm.secret_scan import find_secrets
from panelrisk.llm.shared_files import new_folder
from panelrisk.llm.spans import listed, masked
from panelrisk.llm.tokens import tokenizer_file

DRAW = random.Random(8)
WORDS = [a + b for a in ("ba", "cé", "Di", "fo", "gu", "kla") for b in ("n", "rt", "lla", "s.", "m,", "x")]
SECRET = "password = hunter2hunter2"


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) + DRAW.choice(["", "", "7", "q"]) for _ in range(n))


ITEMS = [(1, prose(14)), (2, prose(4)), (3, None), (4, "?!"), (10, prose(30))]
COPY = prose(80)
TEXTS = [
    None, "", " \n", COPY, COPY, COPY.replace(COPY.split()[40], "other", 1), f"{prose(40)} {ITEMS[0][1]} {prose(40)}",
    f"{ITEMS[4][1]} {prose(50)}", ITEMS[1][1], f"{prose(30)} {SECRET} {prose(30)}", "123 !!", prose(6000), *[prose(DRAW.randrange(12, 90)) for _ in range(50)],
]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_folder(spark, "corpus-jobs-test")
    docs = [(i, t, DRAW.choice(["xa", "xb", None]), "s", len(t or "")) for i, t in enumerate(TEXTS)]
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/4", "")]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "labels": ([(i, int(i > 10), 0) for i in range(0, len(TEXTS), 2)], "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def token_ids(text: str | None, end: int) -> np.ndarray:
    return np.array([*Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_packed_sequences(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    for i, text in enumerate(TEXTS):
        ids, at = token_ids(text, 2), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_stored_tokens(spark, folder):
    at = 0
    for r, text in zip(queries.stored_tokens(spark, folder).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = token_ids(text, 1)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_near_duplicate_groups(spark, folder):
    rows = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        first = 3 if i in (3, 4, 5) else i
        assert tuple(rows[i])[:4] == (i, len(shingles), first, first == i)


def test_repeated_passages(spark, folder):
    rows, seen = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}, set()
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            gone[at : at + 100] |= raw[at : at + 100] in seen
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        assert tuple(rows[i])[:5] == (i, len(raw), int(gone.sum()), spans, sha(kept))


def test_test_set_leaks(spark, folder):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in ITEMS:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    rows, any_hit = {r.doc_id: r for r in queries.test_set_leaks(spark, folder).collect()}, 0
    for i, text in enumerate(TEXTS):
        words, hit, items = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= owners
        assert tuple(rows[i])[:6] == (i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
        any_hit += bool(hit)
    assert any_hit >= 3


def test_archived_pages(spark, folder):
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.archived_pages(spark, folder).collect()}
    assert rows == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None)}


def test_document_quality_and_language(spark, folder):
    quality = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(quality) == len(TEXTS) and all(quality[i].base_failed and not quality[i].kept for i in (0, 1, 2, 10))
    for r in queries.document_language(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in (["und"] if r.doc_id in (0, 1, 2, 10) else ["xa", "xb"])


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal_by_hand(text: str) -> str:
    digits, found = lambda m: re.sub("[^0-9]", "", m[0]), []
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for rank, (kind, pattern, holds) in enumerate(kinds):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if holds(m)]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def secrets_by_hand(text: str) -> str:
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_known_formats_match_a_plain_search(spark):
    parts = ["a@b.co", "x.y@", "@c", "é😀", " ", "-", ".", "+", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "300", "(", "+1 555 010 9999", "\n"]
    parts += ["password", "Token", "api_key", "=", ":", '"', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "deadbeef", "hunter2x", " words "]
    texts = ["".join(DRAW.choices(parts, k=DRAW.randrange(1, 40))) for _ in range(1500)]
    # More matches than fit into one block, or one block of blocks, of the running totals.
    texts += [" x".join(f"10.0.{k % 300}.{k % 7}" for k in range(n)) for n in (63, 64, 65, 5000)]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
    known = F.filter(find_secrets(F.col("text")), lambda s: s["kind"] != "entropy")
    for r in table.select("text", listed(F.array_sort(known_formats(F.col("text")))).alias("personal"), listed(known).alias("secrets")).collect():
        assert r.personal == personal_by_hand(r.text), r.text
        assert r.secrets == secrets_by_hand(r.text), r.text


def test_personal_data_and_secrets(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    secrets = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].base_sha256 == sha(personal_by_hand(text or "")) and secrets[i].base_sha256 == sha(secrets_by_hand(text or ""))
    assert secrets[9].n_assign == 1 and secrets[9].spans.startswith("assign:")


def test_masks_cover_overlapping_spans_once(spark):
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(0).alias("rank"), F.lit(b).alias("end"), F.lit("k").alias("kind")) for a, b in [(0, 2), (3, 6), (5, 8)]])
    assert spark.range(1).select(masked(F.lit("é2345678 rest"), spans, "#")).first()[0] == "#3# rest"
