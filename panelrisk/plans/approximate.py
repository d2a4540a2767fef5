"""Approximate statistics for very large tables: mergeable sketches that
aggregate map-side in one pass, with their error bounds stated per job."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators.history import long_values
from panelrisk.operators.metrics import auc_from_counts
from panelrisk.operators.validate import with_statement_date
from panelrisk.plans.common import Inputs
from panelrisk.plans.screening import auc_of_all, latest_labelled_features

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]

# Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of every numeric column (rank error well under 1% of the count)."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    long = long_values(inp.panel(cols).select(*cols), cols, []).filter(F.col("value").isNotNull())
    per = long.groupBy("feature").agg(
        F.percentile_approx("value", DECILES, QUANTILE_ACCURACY).alias("values")
    )
    return per.select(
        "feature",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("values").alias("value"))),
    )


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per statement month (relative error about ``rsd``)."""
    inp = Inputs(spark, base_dir)
    dated = with_statement_date(inp.statements.select("customer_ID", "S_2")).filter(
        F.col("statement_date").isNotNull()
    )
    return dated.groupBy(
        F.year("statement_date").alias("year"), F.month("statement_date").alias("month")
    ).agg(F.approx_count_distinct("customer_ID", rsd).alias("customers"))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = QUANTILE_ACCURACY) -> dict[str, float | None]:
    """Approximate median of each column from one aggregate; one value per column reaches the driver."""
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric values of each valid record with nulls filled by an approximate column median."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    panel = inp.panel(cols).select("row_seq", *cols)
    medians = approx_medians(panel, cols)
    filled = panel.select(
        "row_seq",
        *[
            (F.coalesce(F.col(c), F.lit(medians[c])) if medians[c] is not None else F.col(c)).alias(c)
            for c in cols
        ],
    )
    return long_values(filled, cols, ["row_seq"])


def binned_aucs(features: DataFrame, cols: list[str], buckets: int = 1000, label: str = "target") -> DataFrame:
    """Univariate AUC per column from counts in ~``buckets`` quantile bins.

    Bin edges come from one multi-column quantile sketch; Spark ML's Bucketizer
    bins all columns in one projection by binary search. Pairs that share a bin
    count one half, so the error is bounded by the share of such pairs. A column
    without any value has a null AUC.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = features.stat.approxQuantile(cols, probs, 1.0 / (4 * buckets))
    splits = {c: [float("-inf"), *sorted(set(e)), float("inf")] for c, e in zip(cols, edges) if e}
    filled = list(splits)
    binned = features.select(label, *filled)
    if filled:
        binned = Bucketizer(
            splitsArray=list(splits.values()), inputCols=filled, outputCols=[f"{c}__bin" for c in filled], handleInvalid="keep"
        ).transform(binned)
    long = long_values(binned.select(label, *[F.col(f"{c}__bin").alias(c) for c in filled]), filled, [label])
    counts = long.groupBy("feature", "value").agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    return auc_of_all(cols, auc_from_counts(counts))


def approx_univariate_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate univariate AUC of every numeric feature (within about 0.01 of exact)."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    features = latest_labelled_features(inp, cols)
    medians = approx_medians(features, cols)
    filled = features.select(
        "target",
        *[(F.coalesce(F.col(c), F.lit(medians[c])) if medians[c] is not None else F.col(c)).alias(c) for c in cols],
    )
    return binned_aucs(filled, cols)


