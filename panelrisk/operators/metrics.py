"""The default-risk metric: mean of the 4% weighted capture rate and the
normalised weighted Gini, with negatives weighted 20.

Rows are ordered by score descending, then key ascending. ``cw`` is the
cumulative weight share including the row. With P positives and N negatives:

* capture = positives with cw <= 0.04, divided by P
* gini = sum over rows of (cumulative positives / P - cw) * weight, divided by
  the largest value it can take, w*N*(P + w*N - w + 1) / (2*(P + w*N))
* score = (capture + gini) / 2, null when P or N is 0.

The cumulative sums are exact global running totals per group (see
:mod:`panelrisk.operators.prefix`), so a group of any size is spread over
many tasks instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.prefix import running_totals

NEGATIVE_WEIGHT = 20
CAPTURE_SHARE = 0.04


def cumulative_weights(
    scored: DataFrame,
    group_cols: Sequence[str],
    label: str = "target",
    score: str = "prediction",
    key: str = "customer_ID",
    negative_weight: int = NEGATIVE_WEIGHT,
) -> DataFrame:
    """Rows with ``position``, ``weight``, ``cum_pos`` and ``cw`` plus group totals P, N."""
    group_cols = list(group_cols)
    base = scored.select(
        *group_cols,
        key,
        score,
        label,
        F.when(F.col(label) == 0, F.lit(negative_weight)).otherwise(F.lit(1)).cast("long").alias("weight"),
        F.col(label).cast("long").alias("pos"),
        F.lit(1).cast("long").alias("one"),
    )
    cum = running_totals(base, group_cols, [F.col(score).desc(), F.col(key).asc()], ["weight", "pos", "one"])
    return cum.select(
        *group_cols,
        key,
        score,
        label,
        "weight",
        F.col("cum_one").alias("position"),
        "cum_pos",
        (F.col("cum_weight") / F.col("total_weight")).alias("cw"),
        F.col("total_pos").alias("P"),
        (F.col("total_one") - F.col("total_pos")).alias("N"),
        F.col("total_one").alias("customers"),
    )


def risk_scores(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "target",
    score: str = "prediction",
    key: str = "customer_ID",
    negative_weight: int = NEGATIVE_WEIGHT,
    capture_share: float = CAPTURE_SHARE,
) -> DataFrame:
    """One row per group: customers, capture, gini, score."""
    group_cols = list(group_cols)
    if not group_cols:
        scored = scored.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    cw = cumulative_weights(scored, group_cols, label, score, key, negative_weight)
    w = float(negative_weight)
    P = F.first("P").cast("double")
    N = F.first("N").cast("double")
    capture = F.try_divide(F.sum(F.when(F.col("cw") <= capture_share, F.col("pos_")).otherwise(0)), P)
    gini_sum = F.sum((F.try_divide(F.col("cum_pos"), F.col("P")) - F.col("cw")) * F.col("weight"))
    gini_max = F.try_divide(w * N * (P + w * N - w + 1), 2 * (P + w * N))
    ok = (P > 0) & (N > 0)
    out = (
        cw.withColumn("pos_", F.col(label).cast("long"))
        .groupBy(*group_cols)
        .agg(
            F.first("customers").alias("customers"),
            F.when(ok, capture).alias("capture"),
            F.when(ok, F.try_divide(gini_sum, gini_max)).alias("gini"),
        )
        .withColumn("score", (F.col("capture") + F.col("gini")) / 2)
    )
    return out.drop("_all") if "_all" in group_cols else out


def auc_from_counts(counts: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """Exact AUC per group from class counts per (group, value): columns ``pos`` and ``neg``.

    AUC = sum over values of pos * (negatives below + negatives equal / 2) / (P * N),
    the probability that a random positive outranks a random negative, ties
    counting one half. Null when a class is empty.
    """
    cum = running_totals(counts, [group], [F.col(value)], ["neg"])
    return cum.groupBy(group).agg(
        F.try_divide(
            F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)),
            F.sum("pos") * F.sum("neg"),
        ).alias("auc")
    )
