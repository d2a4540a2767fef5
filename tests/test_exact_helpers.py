"""The exact distributed helpers against brute force on random inputs with ties and a hot group."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from panelrisk.operators.metrics import auc_from_counts
from panelrisk.operators.prefix import running_totals


def _rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rng.random() < 0.4 else f"g{rng.randint(0, 6)}"
        out.append((group, float(rng.randint(0, 40)), i, rng.randint(0, 3)))
    return out


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 5), (3, 11)])
def test_running_totals_match_brute_force(spark, seed, parts):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, v double, k int, w int").repartition(parts)
    got = {
        r["k"]: (r["cum_w"], r["total_w"])
        for r in running_totals(df, ["g"], [F.col("v").desc(), F.col("k")], ["w"], slices=7).collect()
    }
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        total, acc = sum(r[3] for r in members), 0
        for r in members:
            acc += r[3]
            assert got[r[2]] == (acc, total)


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(5)
    pts = [(float(rng.randint(0, 9)), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pts, "value double, y int")
    counts = df.groupBy(F.lit("f").alias("feature"), "value").agg(
        F.sum("y").cast("long").alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    pos = [v for v, y in pts if y == 1]
    neg = [v for v, y in pts if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc_from_counts(counts).collect()[0]["auc"] == pytest.approx(want)
