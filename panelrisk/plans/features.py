"""Per-customer history features over the raw statement extract.

Each job validates the statements (real date, one row per record), then
computes one family of features per customer. Outputs are long tables keyed
by (customer_ID, feature) so that every column role can be listed the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.columns import lookup, nan_to_null, normalise_code_text
from panelrisk.operators import history as H
from panelrisk.operators.validate import valid_statements, with_statement_date
from panelrisk.plans.common import SQL_NUMERIC_LONG, SQL_VALID_STATEMENTS, Inputs, to_long


def customer_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of valid statements per customer, several on one date included."""
    inp = Inputs(spark, base_dir)
    return H.record_counts(inp.panel([]))


CUSTOMER_RECORD_COUNT_SQL = SQL_VALID_STATEMENTS + """
select customer_ID, count(*) as record_count from valid group by customer_ID"""


def customer_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, min, max, sample std and sum (0 when all null) per customer and numeric column."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    wide = inp.panel(cols).groupBy("customer_ID").agg(*H.summary_exprs(cols))
    return to_long(
        wide, ["customer_ID"], cols, {"mean": "mean", "min": "min", "max": "max", "std": "std", "sum": "sum"}
    )


CUSTOMER_NUMERIC_SUMMARY_SQL = SQL_NUMERIC_LONG + """
select customer_ID, feature, avg(value) as mean, min(value) as min, max(value) as max,
       stddev_samp(value) as std, coalesce(sum(value), 0) as sum
from long group by customer_ID, feature"""


def customer_last_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of each numeric column in the customer's latest statement, null kept."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    latest = H.latest_rows(inp.panel(cols, repeats=True), cols)
    return H.long_values(latest, cols, ["customer_ID"]).withColumnRenamed("value", "last")


CUSTOMER_LAST_VALUES_SQL = SQL_NUMERIC_LONG + """
select customer_ID, feature, value as last from (
  select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
  from long) where pos = 1"""


def customer_last_first_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest minus earliest value per customer and numeric column, in double precision."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    ends = inp.panel(cols, repeats=True).groupBy("customer_ID").agg(H.last_row(cols).alias("last"), H.first_row(cols).alias("first"))
    wide = ends.select("customer_ID", *[(F.col(f"last.{c}") - F.col(f"first.{c}")).alias(f"{c}_diff") for c in cols])
    return to_long(wide, ["customer_ID"], cols, {"diff": "diff"})


CUSTOMER_LAST_FIRST_DIFF_SQL = SQL_NUMERIC_LONG + """
select customer_ID, feature,
       max(case when pos_desc = 1 then value end) - max(case when pos_asc = 1 then value end) as diff
from (select *,
        row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos_desc,
        row_number() over (partition by customer_ID, feature order by statement_date, row_seq) as pos_asc
      from long)
group by customer_ID, feature"""


def customer_recent_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample std and sum over each customer's last 3 and last 6 statements."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    wide = H.recent_window_stats(inp.panel(cols), cols, (3, 6))
    return wide.select(
        "customer_ID",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(n).alias("n"),
                        *[F.col(f"{c}_last{n}_{s}").cast("double").alias(s) for s in ("mean", "std", "sum")],
                    )
                    for n in (3, 6)
                    for c in cols
                ]
            )
        ),
    )


CUSTOMER_RECENT_WINDOW_STATS_SQL = SQL_NUMERIC_LONG + """
select customer_ID, feature, n, avg(value) as mean, stddev_samp(value) as std, coalesce(sum(value), 0) as sum
from (select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
      from long) r
join (select 3 as n union all select 6) sizes on r.pos <= sizes.n
group by customer_ID, feature, n"""


def _category_panel(inp: Inputs) -> tuple[DataFrame, list[str]]:
    """Valid statements with categorical columns as doubles; text codes through the code table."""
    cats = inp.roles.categorical
    codes = inp.codes
    valid = valid_statements(inp.statements.select("customer_ID", "S_2", "row_seq", *cats))
    exprs = []
    for c in cats:
        if c in codes:
            exprs.append(lookup(normalise_code_text(c), codes[c]).cast("double").alias(c))
        else:
            exprs.append(nan_to_null(c).alias(c))
    return valid.select("customer_ID", "statement_date", "row_seq", *exprs), cats


def customer_category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value, distinct values (null counted once) and non-null count per categorical column."""
    panel, cats = _category_panel(Inputs(spark, base_dir))
    return H.category_profiles(panel, cats)


CUSTOMER_CATEGORY_PROFILE_SQL = SQL_VALID_STATEMENTS + r""",
coded as (
  select customer_ID, statement_date, row_seq,
    (select code from category_codes k where k.column_name = 'D_63'
       and k.raw_value = upper(regexp_replace(v.D_63, '^\s+|\s+$', '', 'g')))::double as D_63,
    (select code from category_codes k where k.column_name = 'D_64'
       and k.raw_value = upper(regexp_replace(v.D_64, '^\s+|\s+$', '', 'g')))::double as D_64,
    B_30, B_38, D_114, D_117, D_120, D_126, D_66, D_68
  from valid v
),
long as (
  select customer_ID, statement_date, row_seq, feature, case when isnan(value) then null else value end as value
  from coded unpivot include nulls (value for feature in (D_63, D_64, B_30, B_38, D_114, D_117, D_120, D_126, D_66, D_68))
  where feature in (select column_name from column_roles where role = 'categorical')
)
select customer_ID, feature,
       max(case when pos = 1 then value end) as last,
       count(distinct coalesce(value::varchar, '<null>')) as nunique,
       count(value) as count
from (select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
      from long)
group by customer_ID, feature"""


def history_rank_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-tie rank share of each customer's latest value within their own history."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    wide = H.history_ranks(inp.panel(cols), cols)
    return to_long(wide, ["customer_ID"], cols, {"rank": "rank"})


HISTORY_RANK_LATEST_SQL = SQL_NUMERIC_LONG + """,
latest as (
  select customer_ID, feature, value as v from (
    select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
    from long) where pos = 1
)
select l.customer_ID, l.feature,
  case when l.v is null then null else
    (count(*) filter (where h.value < l.v) + (count(*) filter (where h.value = l.v) + 1) / 2.0) / count(h.value) end as rank
from latest l join long h on h.customer_ID = l.customer_ID and h.feature = l.feature
group by l.customer_ID, l.feature, l.v"""


def period_rank_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-tie rank share of each customer's latest value among all statements of its month."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    return H.period_ranks(inp.panel(cols), cols, latest=H.latest_rows(inp.panel(cols, repeats=True), cols))


PERIOD_RANK_LATEST_SQL = SQL_NUMERIC_LONG + """,
tagged as (select *, date_trunc('month', statement_date) as period from long),
latest as (
  select customer_ID, feature, period, value as v from (
    select *, row_number() over (partition by customer_ID, feature order by statement_date desc, row_seq desc) as pos
    from tagged) where pos = 1
),
counts as (
  select feature, period, value, count(*) as n from tagged where value is not null group by all
),
ranked as (
  select feature, period, value,
    (sum(n) over (partition by feature, period order by value rows between unbounded preceding and current row) - n
     + (n + 1) / 2.0) / sum(n) over (partition by feature, period) as ym_rank
  from counts
)
select l.customer_ID, l.feature, r.ym_rank
from latest l left join ranked r on r.feature = l.feature and r.period = l.period and r.value = l.v"""


def latest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's latest 1, 3 and 6 valid statements with their position (1 = latest)."""
    inp = Inputs(spark, base_dir)
    recent = H.with_position(inp.panel([]), H.PanelSpec(), 6)
    return (
        recent.withColumn("n", F.explode(F.array(F.lit(1), F.lit(3), F.lit(6))))
        .filter(F.col("position") <= F.col("n"))
        .select("n", "row_seq", "customer_ID", "statement_date", F.col("position").cast("int").alias("position"))
    )


LATEST_STATEMENTS_SQL = SQL_VALID_STATEMENTS + """
select n, row_seq, customer_ID, statement_date, pos::int as position from (
  select *, row_number() over (partition by customer_ID order by statement_date desc, row_seq desc) as pos from valid
) r join (select 1 as n union all select 3 union all select 6) sizes on r.pos <= sizes.n"""


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last statement date, the cohort (year and month of the last) and the span in days."""
    inp = Inputs(spark, base_dir)
    dated = with_statement_date(inp.statements.select("customer_ID", "S_2")).filter(
        F.col("statement_date").isNotNull()
    )
    per = dated.groupBy("customer_ID").agg(
        F.min("statement_date").alias("first_date"), F.max("statement_date").alias("last_date")
    )
    return per.select(
        "customer_ID",
        "first_date",
        "last_date",
        F.year("last_date").alias("cohort_year"),
        F.month("last_date").alias("cohort_month"),
        F.datediff("last_date", "first_date").alias("span_days"),
    )


CUSTOMER_COHORTS_SQL = SQL_VALID_STATEMENTS + """
select customer_ID, min(statement_date) as first_date, max(statement_date) as last_date,
       year(max(statement_date))::int as cohort_year, month(max(statement_date))::int as cohort_month,
       (max(statement_date) - min(statement_date))::int as span_days
from valid group by customer_ID"""
