"""Profiling jobs: integrity, shape, date coverage, history lengths, cohorts,
missingness drift, category frequencies and histograms of the raw statements.

Each returns the table behind a chart, never the chart itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec as S
from panelrisk.functions.columns import (
    delivered_after_days,
    delivery_delay_days,
    lookup,
    nan_to_null,
    normalise_code_text,
)
from panelrisk.operators.history import long_values
from panelrisk.operators.profile import equal_width_histogram
from panelrisk.operators.validate import valid_statements, with_statement_date
from panelrisk.plans.common import SQL_NUMERIC_LONG, SQL_VALID_STATEMENTS, Inputs, SQL_MEASURE_LIST
from panelrisk.sources.tables import STATEMENTS_SCHEMA


def with_dataset(per_customer: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``dataset``: 'train' for customers in the label table, else 'test'."""
    known = labels.select("customer_ID").distinct().withColumn("_labelled", F.lit(True))
    return per_customer.join(known, "customer_ID", "left").select(
        *per_customer.columns,
        F.when(F.col("_labelled"), F.lit("train")).otherwise(F.lit("test")).alias("dataset"),
    )


_SQL_DATASET = "case when customer_ID in (select customer_ID from default_labels) then 'train' else 'test' end"


def statement_key_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct records, repeats, customers, shared (customer, date) pairs and missing dates."""
    st = Inputs(spark, base_dir).statements
    # Rows with an equal row_seq are copies, so they share customer and date text:
    # distinct records per (customer, date) add up to the distinct records overall.
    per_pair = st.groupBy("customer_ID", "S_2").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("row_seq").alias("records")
    )
    return per_pair.agg(
        F.sum("n").alias("rows"),
        F.sum("records").alias("distinct_rows"),
        (F.sum("n") - F.sum("records")).alias("repeated_rows"),
        F.count_distinct("customer_ID").alias("customers"),
        F.count_if(F.col("S_2").isNotNull() & (F.col("records") > 1)).alias("shared_dates"),
        F.coalesce(F.sum(F.when(F.col("S_2").isNull(), F.col("n"))), F.lit(0)).alias("null_dates"),
    )


STATEMENT_KEY_INTEGRITY_SQL = """
select count(*) as rows, count(distinct row_seq) as distinct_rows, count(*) - count(distinct row_seq) as repeated_rows,
       count(distinct customer_ID) as customers,
       (select count(*) from (select customer_ID, S_2 from statements where S_2 is not null
                              group by all having count(distinct row_seq) > 1)) as shared_dates,
       count(*) filter (where S_2 is null) as null_dates
from statements"""


def statement_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last valid statement date, any missing date, and row count, for train and test."""
    inp = Inputs(spark, base_dir)
    # Summed per customer first, so the join with the labels sees one row per customer.
    per_customer = with_statement_date(inp.statements.select("customer_ID", "S_2")).groupBy("customer_ID").agg(
        F.min("statement_date").alias("first"),
        F.max("statement_date").alias("last"),
        F.bool_or(F.col("statement_date").isNull()).alias("missing"),
        F.count(F.lit(1)).alias("n"),
    )
    return with_dataset(per_customer, inp.labels).groupBy("dataset").agg(
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.bool_or("missing").alias("has_missing"),
        F.sum("n").alias("rows"),
    )


STATEMENT_DATE_RANGE_SQL = SQL_VALID_STATEMENTS + f"""
select {_SQL_DATASET} as dataset, min(statement_date) as min_date, max(statement_date) as max_date,
       bool_or(statement_date is null) as has_missing, count(*) as rows
from dated group by dataset"""


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table shape, and per column its type, position and non-null count (NaN counts as a value)."""
    st = Inputs(spark, base_dir).statements
    cols = st.dtypes
    wide = st.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c, _ in cols])
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(t).alias("data_type"),
                        F.lit(i + 1).alias("position"),
                        F.col(c).alias("non_null"),
                        F.col("_rows").alias("rows"),
                    )
                    for i, (c, t) in enumerate(cols)
                ]
            )
        )
    )


COLUMN_PROFILE_SQL = "\nunion all\n".join(
    f"select '{f.name}' as column_name, '{f.dataType.simpleString()}' as data_type, {i + 1} as position, "
    f"count({f.name}) as non_null, count(*) as rows from statements"
    for i, f in enumerate(STATEMENTS_SCHEMA.fields)
)


def column_logical_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-memory size per column: rows times type width, UTF-8 bytes for strings; plus a TOTAL row."""
    st = Inputs(spark, base_dir).statements
    widths = {"double": 8, "bigint": 8, "timestamp": 8, "int": 4, "float": 4, "smallint": 2, "tinyint": 1,
              "boolean": 1, "date": 4}
    exprs = []
    for c, t in st.dtypes:
        if t == "string":
            exprs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint").alias(c))
        else:
            exprs.append((F.count(F.lit(1)) * F.lit(widths[t])).cast("bigint").alias(c))
    wide = st.agg(*exprs)
    names = [c for c, _ in st.dtypes]
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return wide.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bytes")) for c in names],
                F.struct(F.lit("TOTAL").alias("column_name"), total.alias("bytes")),
            )
        )
    )


COLUMN_LOGICAL_BYTES_SQL = f"""
with per as (
  select 'customer_ID' as column_name, coalesce(sum(octet_length(customer_ID::blob)), 0)::bigint as bytes from statements
  union all select 'S_2', coalesce(sum(octet_length(S_2::blob)), 0)::bigint from statements
  union all select 'D_63', coalesce(sum(octet_length(D_63::blob)), 0)::bigint from statements
  union all select 'D_64', coalesce(sum(octet_length(D_64::blob)), 0)::bigint from statements
  {" ".join(f"union all select '{c}', (count(*) * 8)::bigint from statements" for c in SQL_MEASURE_LIST.split(", "))}
  union all select 'B_31', (count(*) * 8)::bigint from statements
  union all select 'row_seq', (count(*) * 8)::bigint from statements
  union all select 'ingest_ts', (count(*) * 8)::bigint from statements
)
select * from per union all select 'TOTAL', sum(bytes)::bigint from per"""


def _customer_dates(inp: Inputs) -> DataFrame:
    dated = with_statement_date(inp.statements.select("customer_ID", "S_2")).filter(
        F.col("statement_date").isNotNull()
    )
    return dated.groupBy("customer_ID").agg(
        F.min("statement_date").alias("first_date"), F.max("statement_date").alias("last_date")
    )


def history_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers by number of valid statements, for train and test."""
    inp = Inputs(spark, base_dir)
    counts = inp.panel([]).groupBy("customer_ID").agg(F.count(F.lit(1)).alias("statements"))
    per = with_dataset(counts, inp.labels).groupBy("dataset", "statements").agg(
        F.count(F.lit(1)).alias("customers")
    )
    totals = per.groupBy("dataset").agg(F.sum("customers").alias("_all"))
    return per.join(F.broadcast(totals), "dataset").select(
        "dataset", "statements", "customers", (F.lit(100.0) * F.col("customers") / F.col("_all")).alias("percent")
    )


HISTORY_LENGTH_DISTRIBUTION_SQL = SQL_VALID_STATEMENTS + f"""
, per as (
  select dataset, statements, count(*) as customers from (
    select customer_ID, {_SQL_DATASET} as dataset, count(*) as statements from valid group by customer_ID)
  group by all
)
select dataset, statements, customers, 100.0 * customers / sum(customers) over (partition by dataset) as percent
from per"""


def last_statement_date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per last statement date, for train and test."""
    inp = Inputs(spark, base_dir)
    return (
        with_dataset(_customer_dates(inp), inp.labels)
        .groupBy("dataset", "last_date")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


LAST_STATEMENT_DATE_HISTOGRAM_SQL = SQL_VALID_STATEMENTS + f"""
select dataset, last_date, count(*) as customers from (
  select customer_ID, {_SQL_DATASET} as dataset, max(statement_date) as last_date from dated
  where statement_date is not null group by customer_ID)
group by all"""


def history_span_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """400-bin histogram of days from first to last statement, for train and test."""
    inp = Inputs(spark, base_dir)
    spans = with_dataset(_customer_dates(inp), inp.labels).select(
        "dataset", F.datediff("last_date", "first_date").cast("double").alias("span")
    )
    hist = equal_width_histogram(spans, ["dataset"], "span", 400, "customers")
    return hist.select("dataset", "bin", "lower", "upper", "customers")


def _sql_histogram(src: str, group: str, value: str, bins: int, count_name: str) -> str:
    """DuckDB: equal-width histogram of ``value`` per ``group`` over CTE ``src``, all bins."""
    return f""",
b as (select {group}, min({value}) as lo, max({value}) as hi, (max({value}) - min({value})) / {bins}.0 as w
      from {src} group by {group}),
c as (select {group}, case when b.hi = b.lo then 0 else least(floor(({value} - b.lo) / b.w), {bins - 1}) end::int as bin,
             count(*) as n
      from {src} join b using ({group}) group by all),
g as (select {group}, lo, w, unnest(range(0, {bins}))::int as bin from b)
select {group}, g.bin, lo + g.bin * w as lower, lo + (g.bin + 1) * w as upper, coalesce(c.n, 0) as {count_name}
from g left join c using ({group}, bin)"""


HISTORY_SPAN_HISTOGRAM_SQL = SQL_VALID_STATEMENTS + f""",
spans as (
  select {_SQL_DATASET} as dataset, (max(statement_date) - min(statement_date))::double as span
  from dated where statement_date is not null group by customer_ID
)""" + _sql_histogram("spans", "dataset", "span", 400, "customers")


def _by_month_and_cohort(valid: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Counts per calendar month and cohort, the month in which the customer's history ends.

    Statements are counted per customer and month first. The window that finds the last
    month then holds one row per month of a customer, however many statements there are.
    """
    monthly = valid.groupBy("customer_ID", F.trunc("statement_date", "month").alias("_month")).agg(
        *[n.alias(c) for c, n in counts.items()]
    )
    cohort = F.max("_month").over(Window.partitionBy("customer_ID"))
    return (
        monthly.withColumn("_cohort", cohort)
        .groupBy(
            F.year("_month").alias("year"), F.month("_month").alias("month"),
            F.year("_cohort").alias("cohort_year"), F.month("_cohort").alias("cohort_month"),
        )
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def statements_by_month_and_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid statements per calendar month, split by the month in which the customer's history ends."""
    return _by_month_and_cohort(Inputs(spark, base_dir).panel([]), {"statements": F.count(F.lit(1))})


_SQL_COHORTS = """,
cohorts as (select customer_ID, year(max(statement_date))::int as cohort_year,
                   month(max(statement_date))::int as cohort_month from valid group by customer_ID)"""

STATEMENTS_BY_MONTH_AND_COHORT_SQL = SQL_VALID_STATEMENTS + _SQL_COHORTS + """
select year(statement_date)::int as year, month(statement_date)::int as month, cohort_year, cohort_month,
       count(*) as statements
from valid join cohorts using (customer_ID) group by all"""


def missingness_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-missing values per column, calendar month and customer cohort (NaN is missing)."""
    inp = Inputs(spark, base_dir)
    roles = inp.roles
    cols = [r.name for r in roles.roles if r.name not in ("customer_ID", "S_2")]
    valid = valid_statements(inp.statements)
    types = dict(valid.dtypes)
    present = [
        (F.col(c).isNotNull() & ~F.isnan(c)) if types[c] in ("double", "float") else F.col(c).isNotNull()
        for c in cols
    ]
    wide = _by_month_and_cohort(
        valid, {"statements": F.count(F.lit(1))} | {c: F.count_if(p) for c, p in zip(cols, present)}
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"), F.col("year"), F.col("month"), F.col("cohort_year"),
                        F.col("cohort_month"), F.col("statements"), F.col(c).alias("non_null"),
                    )
                    for c in cols
                ]
            )
        )
    )


MISSINGNESS_DRIFT_SQL = SQL_VALID_STATEMENTS + _SQL_COHORTS + f""",
l as (
  select year(statement_date)::int as year, month(statement_date)::int as month, cohort_year, cohort_month,
         feature, value
  from (select statement_date, customer_ID, D_63, D_64,
               {", ".join(f"case when isnan({c}) then null else {c}::varchar end as {c}" for c in SQL_MEASURE_LIST.split(", "))},
               B_31::varchar as B_31 from valid) v
  join cohorts using (customer_ID)
  unpivot include nulls (value for feature in (D_63, D_64, {SQL_MEASURE_LIST}, B_31))
)
select feature, year, month, cohort_year, cohort_month, count(*) as statements, count(value) as non_null
from l where feature in (select column_name from column_roles) group by all"""


def category_frequency_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each category value (null included) within each label class."""
    inp = Inputs(spark, base_dir)
    roles, codes = inp.roles, inp.codes
    cols = roles.names(S.ROLE_CATEGORICAL, S.ROLE_BINARY)
    exprs = [
        (lookup(normalise_code_text(c), codes[c]).cast("double") if c in codes else nan_to_null(c).cast("double")).alias(c)
        for c in cols
    ]
    labelled = valid_statements(inp.statements.select("customer_ID", "S_2", "row_seq", *cols)).join(
        inp.labels.filter(F.col("target").isNotNull()).select("customer_ID", "target"), "customer_ID"
    )
    long = long_values(labelled.select("target", *exprs), cols, ["target"])
    per = long.groupBy("feature", "target", "value").agg(F.count(F.lit(1)).alias("statements"))
    class_totals = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(F.broadcast(class_totals), "target").select(
        "feature", "target", "value", "statements", (F.col("statements") / F.col("_n")).alias("share")
    )


CATEGORY_FREQUENCY_BY_CLASS_SQL = SQL_VALID_STATEMENTS + r""",
lab as (select v.*, d.target from valid v join default_labels d using (customer_ID) where d.target is not null),
coded as (
  select target,
    (select code from category_codes k where k.column_name = 'D_63'
       and k.raw_value = upper(regexp_replace(lab.D_63, '^\s+|\s+$', '', 'g')))::double as D_63,
    (select code from category_codes k where k.column_name = 'D_64'
       and k.raw_value = upper(regexp_replace(lab.D_64, '^\s+|\s+$', '', 'g')))::double as D_64,
    B_30, B_38, D_114, D_117, D_120, D_126, D_66, D_68, B_31::double as B_31
  from lab
),
l as (
  select target, feature, case when isnan(value) then null else value end as value
  from coded unpivot include nulls (value for feature in (D_63, D_64, B_30, B_38, D_114, D_117, D_120, D_126, D_66, D_68, B_31))
  where feature in (select column_name from column_roles where role in ('categorical', 'binary'))
),
per as (select feature, target, value, count(*) as statements from l group by all)
select feature, target, value, statements,
       statements / (select count(*) from lab where lab.target = per.target) as share
from per"""


def numeric_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """200-bin equal-width histogram of every numeric column from its minimum to its maximum."""
    inp = Inputs(spark, base_dir)
    cols = inp.roles.numeric
    long = long_values(inp.panel(cols).select(*cols), cols, [])
    return equal_width_histogram(long, ["feature"], "value", 200).select("feature", "bin", "lower", "upper", "count")


NUMERIC_HISTOGRAMS_SQL = SQL_NUMERIC_LONG + ", vals as (select feature, value from long where value is not null)" + (
    _sql_histogram("vals", "feature", "value", 200, "count")
)


def noise_fine_histogram(spark: SparkSession, base_dir: str, column: str = "B_19") -> DataFrame:
    """Counts in steps of 0.001 over the eleven ranges [r/10, r/10 + 0.1], r = 0..10.

    A value on a shared edge counts in both ranges; the last bin of a range holds its right edge.
    """
    inp = Inputs(spark, base_dir)
    x = F.col(column)
    vals = inp.panel([column]).select(x.alias("x")).filter(F.col("x").isNotNull())
    r0 = F.floor(F.col("x") * 10).cast("int")
    cand = vals.select("x", F.explode(F.array(r0 - 1, r0)).alias("range_index"))
    lo = F.col("range_index") / F.lit(10.0)
    inside = (F.col("range_index").between(0, 10)) & (F.col("x") >= lo) & (F.col("x") <= lo + F.lit(0.1))
    j = F.least(F.floor((F.col("x") - lo) * 1000), F.lit(99)).cast("int")
    counts = cand.filter(inside).groupBy("range_index", j.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = vals.sparkSession.range(11).select(F.col("id").cast("int").alias("range_index")).select(
        "range_index", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("bin")
    )
    return grid.join(counts, ["range_index", "bin"], "left").select(
        "range_index",
        "bin",
        (F.col("range_index") / F.lit(10.0) + F.col("bin") / F.lit(1000.0)).alias("lower"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


NOISE_FINE_HISTOGRAM_SQL = SQL_VALID_STATEMENTS + """,
vals as (select B_19 as x from valid where B_19 is not null and not isnan(B_19)),
cand as (select x, r as range_index from vals, (select unnest([floor(x * 10)::int - 1, floor(x * 10)::int]) as r)),
inr as (select range_index, least(floor((x - range_index / 10.0) * 1000), 99)::int as bin from cand
        where range_index between 0 and 10 and x >= range_index / 10.0 and x <= range_index / 10.0 + 0.1),
c as (select range_index, bin, count(*) as n from inr group by all),
g as (select r::int as range_index, b::int as bin from range(0, 11) t(r), range(0, 100) u(b))
select g.range_index, g.bin, g.range_index / 10.0 + g.bin / 1000.0 as lower, coalesce(c.n, 0) as count
from g left join c using (range_index, bin)"""


def late_delivery_report(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Per statement month: valid records, those delivered more than 30 days after the
    statement date, their share, and the longest delay in days."""
    inp = Inputs(spark, base_dir)
    valid = valid_statements(inp.statements.select("customer_ID", "S_2", "row_seq", "ingest_ts"))
    delay = delivery_delay_days("ingest_ts", "statement_date")
    late = delivered_after_days("ingest_ts", "statement_date", late_days)
    return (
        valid.groupBy(F.year("statement_date").alias("year"), F.month("statement_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("statements"), F.count_if(late).alias("late"), F.max(delay).alias("max_delay_days"))
        .withColumn("late_share", F.col("late") / F.col("statements"))
        .select("year", "month", "statements", "late", "late_share", "max_delay_days")
    )


LATE_DELIVERY_REPORT_SQL = SQL_VALID_STATEMENTS + """
select year(statement_date)::int as year, month(statement_date)::int as month, count(*) as statements,
       count(*) filter (where epoch(ingest_ts) > epoch(statement_date::timestamp) + 30 * 86400) as late,
       count(*) filter (where epoch(ingest_ts) > epoch(statement_date::timestamp) + 30 * 86400) / count(*) as late_share,
       max(floor(epoch(ingest_ts) / 86400) - epoch(statement_date::timestamp) / 86400)::int as max_delay_days
from valid group by all"""


def statement_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-dates delivered as several distinct records: how many, the seconds between
    their first and last delivery, and the record in force (latest delivery, then greatest row_seq)."""
    inp = Inputs(spark, base_dir)
    valid = valid_statements(inp.statements.select("customer_ID", "S_2", "row_seq", "ingest_ts"))
    per = valid.groupBy("customer_ID", "statement_date").agg(
        F.count(F.lit(1)).alias("records"),
        (F.unix_seconds(F.max("ingest_ts")) - F.unix_seconds(F.min("ingest_ts"))).alias("delivery_gap_seconds"),
        F.max_by("row_seq", F.struct("ingest_ts", "row_seq")).alias("current_row_seq"),
    )
    return per.filter(F.col("records") > 1)


STATEMENT_CORRECTIONS_SQL = SQL_VALID_STATEMENTS + """
select customer_ID, statement_date, count(*) as records,
       (epoch(max(ingest_ts)) - epoch(min(ingest_ts)))::bigint as delivery_gap_seconds,
       arg_max(row_seq, (ingest_ts, row_seq)) as current_row_seq
from valid group by all having count(*) > 1"""
