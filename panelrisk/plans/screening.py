"""Feature screening against the default label: correlation, univariate AUC and
per-class densities of each labelled customer's latest statement values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.operators.denoise import exact_medians
from panelrisk.operators.history import latest_rows, long_values
from panelrisk.operators.metrics import auc_from_counts
from panelrisk.operators.profile import equal_width_histogram, pearson, top_k
from panelrisk.plans.common import SQL_NUMERIC_LONG, Inputs


def latest_labelled_features(inp: Inputs, cols: list[str]) -> DataFrame:
    """One row per labelled customer: target and the latest valid statement's value of ``cols``."""
    latest = latest_rows(inp.panel(cols, repeats=True), cols).select("customer_ID", *cols)
    labels = inp.labels.filter(F.col("target").isNotNull()).select("customer_ID", "target")
    return latest.join(labels, "customer_ID")


def correlations(features: DataFrame, cols: list[str], label: str = "target") -> DataFrame:
    """(feature, abs_corr) for every column, in one aggregate."""
    wide = features.agg(*[F.abs(pearson(F.col(c), F.col(label).cast("double"))).alias(c) for c in cols])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("abs_corr")) for c in cols]))
    )


def label_correlation_ranking(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top features by absolute Pearson correlation with the default label."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    corr = correlations(latest_labelled_features(inp, cols), cols)
    return top_k(corr, F.col("abs_corr"), "feature", k)


_SQL_LATEST_LABELLED = SQL_NUMERIC_LONG + """,
latest as (
  select l.customer_ID, feature, value, d.target from (
    select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
    from long) l join default_labels d using (customer_ID) where pos = 1 and d.target is not null
)"""

_SQL_CORR = """,
corr as (
  select feature, abs(covar_samp(value, target) / nullif(stddev_samp(value) * stddev_samp(target::double), 0)) as abs_corr
  from (select feature, value, case when value is not null then target::double end as target from latest)
  group by feature
)"""

LABEL_CORRELATION_RANKING_SQL = _SQL_LATEST_LABELLED + _SQL_CORR + """
select feature, abs_corr, (row_number() over (order by abs_corr desc nulls last, feature))::int as rank
from corr qualify rank <= 20"""


def univariate_aucs(features: DataFrame, cols: list[str], label: str = "target") -> DataFrame:
    """(feature, auc, strength) with nulls filled by the feature's exact median.

    A feature without any value has a null AUC.
    """
    long = long_values(features.select(label, *cols), cols, [label])
    medians = exact_medians(long)
    # One row per feature column: a broadcast bounded by the table width.
    filled = long.join(F.broadcast(medians), "feature").select(
        "feature", label, F.coalesce("value", "median").alias("value")
    )
    counts = filled.groupBy("feature", "value").agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    return auc_of_all(cols, auc_from_counts(counts))


def auc_of_all(cols: list[str], aucs: DataFrame) -> DataFrame:
    """(feature, auc, strength) of every column in ``cols``, null where ``aucs`` has no row."""
    features = aucs.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return features.join(aucs, "feature", "left").select("feature", "auc", F.abs(F.col("auc") - 0.5).alias("strength"))


def univariate_auc_ranking(spark: SparkSession, base_dir: str, k: int = 21) -> DataFrame:
    """Top features by distance of their univariate AUC from 0.5 (median-filled)."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    aucs = univariate_aucs(latest_labelled_features(inp, cols), cols)
    return top_k(aucs, F.col("strength"), "feature", k).select("feature", "auc", "strength", "rank")


UNIVARIATE_AUC_RANKING_SQL = _SQL_LATEST_LABELLED + """,
med as (select feature, median(value) as m from latest group by feature),
filled as (select feature, coalesce(value, m) as value, target from latest join med using (feature)),
c as (select feature, value, sum(target) as pos, count(*) filter (where target = 0) as neg
      from filled where value is not null group by all),
cc as (select *, sum(neg) over (partition by feature order by value rows unbounded preceding) as cum_neg from c),
a as (select feature, sum(pos * (cum_neg - neg + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) as auc
      from cc group by feature)
select feature, auc, abs(auc - 0.5) as strength,
       (row_number() over (order by abs(auc - 0.5) desc nulls last, feature))::int as rank
from (select distinct feature from latest) left join a using (feature) qualify rank <= 21"""


def class_density_top_features(spark: SparkSession, base_dir: str, k: int = 20, bins: int = 50) -> DataFrame:
    """Per-class density histograms (50 bins over each class's own range) of the k most correlated features."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    features = latest_labelled_features(inp, cols)
    top = top_k(correlations(features, cols), F.col("abs_corr"), "feature", k).select("feature")
    long = long_values(features.select("target", *cols), cols, ["target"]).filter(F.col("value").isNotNull())
    # At most k rows.
    chosen = long.join(F.broadcast(top), "feature", "left_semi")
    hist = equal_width_histogram(chosen, ["feature", "target"], "value", bins)
    # The class size comes from the small per-bin table, not from row-level data.
    n = F.sum("count").over(Window.partitionBy("feature", "target"))
    width = (F.col("group_max") - F.col("group_min")) / F.lit(float(bins))
    return hist.select(
        "feature",
        F.col("target").cast("tinyint").alias("target"),
        "bin",
        "lower",
        F.when(width > 0, F.col("count") / (n * width)).alias("density"),
    )


CLASS_DENSITY_TOP_FEATURES_SQL = _SQL_LATEST_LABELLED + _SQL_CORR + """,
top as (select feature from corr order by abs_corr desc nulls last, feature limit 20),
vals as (select feature, target, value from latest where value is not null and feature in (select feature from top)),
b as (select feature, target, min(value) as lo, max(value) as hi, (max(value) - min(value)) / 50.0 as w,
             count(*) as n from vals group by all),
c as (select feature, target, case when b.hi = b.lo then 0 else least(floor((value - b.lo) / b.w), 49) end::int as bin,
             count(*) as cnt from vals join b using (feature, target) group by all),
g as (select feature, target, lo, w, n, unnest(range(0, 50))::int as bin from b)
select feature, target::tinyint as target, g.bin, lo + g.bin * w as lower,
       case when w > 0 then coalesce(c.cnt, 0) / (n * w) end as density
from g left join c using (feature, target, bin)"""
