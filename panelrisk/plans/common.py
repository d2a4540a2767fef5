"""Loading helpers shared by the jobs, and SQL fragments for DuckDB cross-checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators.validate import dated_statements, nan_as_null, valid_statements
from panelrisk.sources.tables import STATEMENT_MEASURES, read_labels, read_statements, read_table
from panelrisk.spec import ColumnRoles, load_codes, load_roles


@dataclass
class Inputs:
    spark: SparkSession
    base_dir: str

    @property
    def statements(self) -> DataFrame:
        return read_statements(self.spark, self.base_dir)

    @property
    def labels(self) -> DataFrame:
        return read_labels(self.spark, self.base_dir)

    @cached_property
    def roles(self) -> ColumnRoles:
        return load_roles(read_table(self.spark, self.base_dir, "column_roles"))

    @cached_property
    def codes(self) -> dict[str, dict[str, int]]:
        return load_codes(read_table(self.spark, self.base_dir, "category_codes"))

    def panel(self, columns: list[str], repeats: bool = False) -> DataFrame:
        """Valid statements with NaN as null in ``columns``, one per record.

        With ``repeats`` the copies of a record stay, which saves a shuffle where they
        cannot change the result, as with latest values.
        """
        raw = self.statements.select("customer_ID", "S_2", "row_seq", *columns)
        valid = (dated_statements if repeats else valid_statements)(raw).select("customer_ID", "statement_date", "row_seq", *columns)
        return nan_as_null(valid, [c for c in columns if c in STATEMENT_MEASURES])


def to_long(df: DataFrame, keys: list[str], columns: list[str], stats: dict[str, str]) -> DataFrame:
    """Unpivot a wide per-key table: ``stats`` maps output column to the suffix of ``c_<suffix>``."""
    return df.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        *[F.col(f"{c}_{suffix}").cast("double").alias(out) for out, suffix in stats.items()],
                    )
                    for c in columns
                ]
            )
        ),
    )


# Measure columns as a SQL list, in delivery order.
SQL_MEASURE_LIST = ", ".join(STATEMENT_MEASURES)

# DuckDB: valid statements (a real yyyy-MM-dd date after stripping white space),
# one row per row_seq, as CTE ``valid`` with ``statement_date`` added.
SQL_VALID_STATEMENTS = r"""
with dated as (
  select *, case when regexp_full_match(regexp_replace(S_2, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
                 then try_strptime(regexp_replace(S_2, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::date end as statement_date
  from statements
),
valid as (
  select * exclude (copy_no) from (
    select *, row_number() over (partition by row_seq order by ingest_ts) as copy_no
    from dated where statement_date is not null) where copy_no = 1
)"""

# DuckDB: CTE ``long`` of (customer_ID, statement_date, row_seq, feature, value)
# for every role-``numeric`` measure of the valid statements, NaN as null.
SQL_NUMERIC_LONG = (
    SQL_VALID_STATEMENTS
    + f""",
long as (
  select customer_ID, statement_date, row_seq, feature,
         case when isnan(value) then null else value end as value
  from (select customer_ID, statement_date, row_seq, {SQL_MEASURE_LIST} from valid)
  unpivot include nulls (value for feature in ({SQL_MEASURE_LIST}))
  where feature in (select column_name from column_roles where role = 'numeric')
)"""
)
