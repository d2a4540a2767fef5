"""Token ids equal those of the tokenizer for any text, and samples are thinned before a shuffle."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelrisk.llm.sampling import hash_sample
from panelrisk.llm.texts import Texts
from panelrisk.llm.tokens import WordEncoder, tokenizer_file

DRAW = random.Random(11)


def any_text() -> str:
    """Made-up text of letters, marks, white space and characters of many scripts."""
    ranges = [(0x20, 0x7F), (0x20, 0x7F), (0x9, 0xE), (0xA0, 0x800), (0x800, 0xD800), (0xE000, 0x30000)]
    return "".join(chr(DRAW.randrange(*DRAW.choice(ranges))) for _ in range(DRAW.randrange(30)))


def test_cached_words_give_the_ids_of_the_tokenizer():
    texts = [any_text() for _ in range(5000)]
    texts += ["a <|endoftext|>b", "<|startoftext|>", "MECLİSİ. x", "ΑΣ. ΑΣ", "", "can't. CAN'T!"]
    plain, cached = Tokenizer.from_file(tokenizer_file()), WordEncoder(tokenizer_file())
    for text, ids in zip(texts, cached.documents(Texts.of(pa.array(texts)))):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_samples_are_thinned_before_the_shuffle(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') as kind")
    sample = hash_sample(rows, "kind", "id", 15)
    assert {r["kind"]: r["count"] for r in sample.groupBy("kind").count().collect()} == {"rare": 15, "common": 15}
    plan = sample._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
