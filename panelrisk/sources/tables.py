"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema so that a drifting file cannot change
column types, and so that the Parquet scan prunes to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Measure columns of the statement extract, in delivery order.
STATEMENT_MEASURES = [
    "P_2", "D_39", "B_1", "B_2", "R_1", "S_3", "D_41", "B_4", "D_44", "D_48",
    "B_9", "R_2", "D_59", "B_19", "S_13", "S_8", "S_11", "S_15", "B_29", "B_30",
    "B_38", "D_114", "D_117", "D_120", "D_126", "D_66", "D_68", "D_87", "D_88", "B_39",
]

STATEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_ID", T.StringType(), False),
        T.StructField("S_2", T.StringType()),
        T.StructField("D_63", T.StringType()),
        T.StructField("D_64", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in STATEMENT_MEASURES]
    + [
        T.StructField("B_31", T.LongType()),
        T.StructField("row_seq", T.LongType(), False),
        T.StructField("ingest_ts", T.TimestampType(), False),
    ]
)

LABELS_SCHEMA = T.StructType(
    [T.StructField("customer_ID", T.StringType(), False), T.StructField("target", T.ByteType(), False)]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), False),
        T.StructField("customer_ID", T.StringType(), False),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("received_ts", T.TimestampType(), False),
    ]
)

COLUMN_ROLES_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("levels_per_unit", T.IntegerType()),
        T.StructField("level_offset", T.DoubleType()),
        T.StructField("anchors", T.ArrayType(T.DoubleType())),
    ]
)

CATEGORY_CODES_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("raw_value", T.StringType(), False),
        T.StructField("code", T.ByteType(), False),
    ]
)

SCHEMAS = {
    "statements": STATEMENTS_SCHEMA,
    "later_statements": STATEMENTS_SCHEMA,
    "default_labels": LABELS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "column_roles": COLUMN_ROLES_SCHEMA,
    "category_codes": CATEGORY_CODES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (if it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statements")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "default_labels")


def read_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "submissions")


def read_statements_csv(spark: SparkSession, path: str) -> DataFrame:
    """Statements delivered as CSV with a header, typed by the declared schema (no inference).

    White space around values is kept: padded dates and codes are data to validate.
    """
    csv_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "ingest_ts" else f.dataType, f.nullable)
            for f in STATEMENTS_SCHEMA.fields
        ]
    )
    from pyspark.sql import functions as F

    raw = (
        spark.read.schema(csv_schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.withColumn("ingest_ts", F.to_timestamp("ingest_ts"))


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was committed there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
