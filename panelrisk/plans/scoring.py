"""Judging prediction files: the default-risk score of each submission, its
top-risk customers, per-cohort scores and a leaderboard; plus label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.operators.metrics import CAPTURE_SHARE, cumulative_weights, risk_scores
from panelrisk.operators.validate import with_statement_date
from panelrisk.plans.common import SQL_VALID_STATEMENTS, Inputs
from panelrisk.sources.tables import read_submissions


def labelled_predictions(submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per (submission, labelled customer) with a prediction: the latest received row.

    Re-sent rows carry the same prediction, so the latest one is found with a
    map-side combinable ``max_by`` rather than a window.
    """
    latest = (
        submissions.filter(F.col("prediction").isNotNull())
        .groupBy("submission_id", "customer_ID")
        .agg(F.max_by("prediction", "received_ts").alias("prediction"))
    )
    return latest.join(labels.select("customer_ID", "target"), "customer_ID", "inner")


def submission_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-risk score of each submission over its labelled customers."""
    inp = Inputs(spark, base_dir)
    scored = labelled_predictions(read_submissions(spark, base_dir), inp.labels)
    return risk_scores(scored, ["submission_id"]).select("submission_id", "customers", "capture", "gini", "score")


_SQL_LATEST_PREDICTIONS = """
with latest as (
  select submission_id, customer_ID, arg_max(prediction, received_ts) as prediction
  from submissions where prediction is not null group by submission_id, customer_ID
),
scored as (
  select l.*, d.target, case when d.target = 0 then 20 else 1 end as weight
  from latest l join default_labels d using (customer_ID)
)"""

_SQL_RISK_BY = """,
cum as (
  select *,
    sum(weight) over (partition by {g} order by prediction desc, customer_ID rows unbounded preceding)
      / sum(weight) over (partition by {g}) as cw,
    sum(target) over (partition by {g} order by prediction desc, customer_ID rows unbounded preceding) as cum_pos,
    sum(target) over (partition by {g}) as P,
    count(*) filter (where target = 0) over (partition by {g}) as N
  from {src}
),
agg as (
  select {g}, count(*) as customers, max(P)::double as P, max(N)::double as N,
         sum(case when cw <= 0.04 then target else 0 end) as cap_pos,
         sum((cum_pos / nullif(P, 0) - cw) * weight) as gini_sum
  from cum group by {g}
),
risk as (
select {g}, customers,
  case when P > 0 and N > 0 then cap_pos / P end as capture,
  case when P > 0 and N > 0 then gini_sum / (20 * N * (P + 20 * N - 20 + 1) / (2 * (P + 20 * N))) end as gini,
  (case when P > 0 and N > 0 then cap_pos / P end
   + case when P > 0 and N > 0 then gini_sum / (20 * N * (P + 20 * N - 20 + 1) / (2 * (P + 20 * N))) end) / 2 as score
from agg)"""

SUBMISSION_RISK_SCORE_SQL = (
    _SQL_LATEST_PREDICTIONS + _SQL_RISK_BY.format(g="submission_id", src="scored") + "\nselect * from risk"
)


def top_risk_capture_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission, the highest-scored labelled customers making up the top 4% of weight."""
    inp = Inputs(spark, base_dir)
    scored = labelled_predictions(read_submissions(spark, base_dir), inp.labels)
    cw = cumulative_weights(scored, ["submission_id"])
    return cw.filter(F.col("cw") <= CAPTURE_SHARE).select(
        "submission_id", "customer_ID", "position", "prediction", F.col("target").cast("tinyint"), "cw"
    )


TOP_RISK_CAPTURE_CUSTOMERS_SQL = _SQL_LATEST_PREDICTIONS + """
select * from (
  select submission_id, customer_ID,
    row_number() over (partition by submission_id order by prediction desc, customer_ID) as position,
    prediction, target,
    sum(weight) over (partition by submission_id order by prediction desc, customer_ID rows unbounded preceding)
      / sum(weight) over (partition by submission_id) as cw
  from scored) where cw <= 0.04"""


def risk_score_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-risk score per submission and cohort (year and month of the customer's last statement)."""
    inp = Inputs(spark, base_dir)
    scored = labelled_predictions(read_submissions(spark, base_dir), inp.labels)
    cohorts = (
        with_statement_date(inp.statements.select("customer_ID", "S_2"))
        .groupBy("customer_ID")
        .agg(F.max("statement_date").alias("last_date"))
        .filter(F.col("last_date").isNotNull())
        .select("customer_ID", F.year("last_date").alias("cohort_year"), F.month("last_date").alias("cohort_month"))
    )
    return risk_scores(scored.join(cohorts, "customer_ID"), ["submission_id", "cohort_year", "cohort_month"]).select(
        "submission_id", "cohort_year", "cohort_month", "customers", "capture", "gini", "score"
    )


RISK_SCORE_BY_COHORT_SQL = (
    SQL_VALID_STATEMENTS
    + ","
    + _SQL_LATEST_PREDICTIONS.replace("with latest as", "latest as")
    + """,
cohorts as (
  select customer_ID, year(max(statement_date))::int as cohort_year, month(max(statement_date))::int as cohort_month
  from valid group by customer_ID
),
scored_c as (select s.*, c.cohort_year, c.cohort_month from scored s join cohorts c using (customer_ID))"""
    + _SQL_RISK_BY.format(g="submission_id, cohort_year, cohort_month", src="scored_c")
    + "\nselect * from risk"
)


def submission_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions ranked by default-risk score (ties share the better place, null scores last)."""
    inp = Inputs(spark, base_dir)
    subs = read_submissions(spark, base_dir)
    scores = risk_scores(labelled_predictions(subs, inp.labels), ["submission_id"])
    unmatched = (
        subs.join(inp.labels.select("customer_ID"), "customer_ID", "left_anti")
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("unmatched"))
    )
    board = (
        subs.select("submission_id").distinct()
        .join(scores.select("submission_id", "score"), "submission_id", "left")
        .join(unmatched, "submission_id", "left")
        .select("submission_id", "score", F.coalesce("unmatched", F.lit(0)).alias("unmatched"))
    )
    # One row per submission: this window orders a handful of rows, not row-level data.
    place = F.rank().over(Window.orderBy(F.col("score").desc_nulls_last()))
    return board.select("submission_id", "score", "unmatched", place.cast("int").alias("place"))


SUBMISSION_LEADERBOARD_SQL = (
    _SQL_LATEST_PREDICTIONS
    + _SQL_RISK_BY.format(g="submission_id", src="scored")
    + """,
ids as (select distinct submission_id from submissions),
um as (select submission_id, count(*) as unmatched from submissions
       where customer_ID not in (select customer_ID from default_labels) group by submission_id)
select i.submission_id, risk.score, coalesce(um.unmatched, 0) as unmatched,
       (rank() over (order by risk.score desc nulls last))::int as place
from ids i left join risk using (submission_id) left join um using (submission_id)"""
)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per label, raw share and share after weighting negatives by 20."""
    labels = Inputs(spark, base_dir).labels.filter(F.col("target").isNotNull())
    per = labels.groupBy("target").agg(F.count(F.lit(1)).alias("customers"))
    weight = F.when(F.col("target") == 0, F.lit(20)).otherwise(F.lit(1))
    # At most a few label values: the totals window spans a tiny table.
    everything = Window.partitionBy()
    return per.select(
        "target",
        "customers",
        (F.col("customers") / F.sum("customers").over(everything)).alias("share"),
        weight.alias("weight"),
        (F.col("customers") * weight / F.sum(F.col("customers") * weight).over(everything)).alias("weighted_share"),
    )


CLASS_BALANCE_SQL = """
with per as (select target, count(*) as customers from default_labels where target is not null group by target)
select target, customers, customers / sum(customers) over () as share,
       case when target = 0 then 20 else 1 end as weight,
       customers * (case when target = 0 then 20 else 1 end)
         / sum(customers * (case when target = 0 then 20 else 1 end)) over () as weighted_share
from per"""


def label_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows, null cells, repeated customer keys and targets other than 0 and 1."""
    labels = Inputs(spark, base_dir).labels
    per_key = labels.groupBy("customer_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("target").isNull()).alias("null_targets"),
        F.count_if(F.col("target").isNotNull() & ~F.col("target").isin(0, 1)).alias("bad"),
    )
    key_null = F.col("customer_ID").isNull()
    return per_key.agg(
        F.sum("n").alias("rows"),
        (F.sum("null_targets") + F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0))).alias("null_cells"),
        F.count_if(~key_null & (F.col("n") > 1)).alias("repeated_keys"),
        F.sum("bad").alias("bad_targets"),
    )


LABEL_INTEGRITY_CHECK_SQL = """
select count(*) as rows,
       count(*) filter (where customer_ID is null) + count(*) filter (where target is null) as null_cells,
       (select count(*) from (select customer_ID from default_labels where customer_ID is not null
                              group by customer_ID having count(*) > 1)) as repeated_keys,
       count(*) filter (where target is not null and target not in (0, 1)) as bad_targets
from default_labels"""
