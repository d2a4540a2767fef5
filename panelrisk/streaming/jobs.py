"""Streaming jobs.

Sources are folders of Parquet files delivered over time, read with a declared
schema in delivery order. Every job keeps its progress and state in a
checkpoint folder, so stopping and restarting neither loses nor repeats rows;
late rows (statement date long before delivery) are never dropped, since no
job discards state by watermark. De-duplication of re-delivered records keeps
the record keys seen so far as streaming state (use the RocksDB state store
provider for large key sets).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.functions.columns import (
    delivered_after_days,
    lookup,
    nan_to_null,
    normalise_code_text,
    parse_iso_date,
)
from panelrisk.operators.denoise import SnapZeroOneModel
from panelrisk.operators.metrics import risk_scores
from panelrisk.operators.silver import REASON_OUT_OF_RANGE, SilverFit, out_of_range, silver_columns
from panelrisk.sources.tables import STATEMENTS_SCHEMA, SUBMISSIONS_SCHEMA
from panelrisk.spec import ROLE_ORDINAL, ColumnRoles
from panelrisk.streaming import update_log

LATE_DAYS = 30


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_silver_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    roles: ColumnRoles,
    codes: Mapping[str, Mapping[str, int]],
    snap: SnapZeroOneModel,
    files_per_trigger: int | None = None,
) -> None:
    """Append newly delivered valid records, in silver form, to ``target_dir/statements``.

    Valid means a real statement date, a known D_63 code and values that the silver columns can hold. Other rows go to
    ``target_dir/quarantine`` with their reason. Re-delivered records are dropped by
    streaming de-duplication on ``row_seq``. ``snap`` was fitted before the stream starts.
    Ordinal levels are stored as ``bigint``, so a later, larger level fits too. Runs until
    the files present at start are processed.
    """
    raw = read_stream(spark, source_dir, STATEMENTS_SCHEMA, files_per_trigger)
    dated = raw.withColumn("statement_date", parse_iso_date("S_2"))
    known = lookup(normalise_code_text("D_63"), codes.get("D_63", {})).isNotNull()
    fit = SilverFit(snap, dict.fromkeys(roles.names(ROLE_ORDINAL), "bigint"))
    lost = out_of_range(roles, codes, fit)
    reason = F.when(F.col("statement_date").isNull(), "bad_date").when(~known, "bad_d63").when(lost, REASON_OUT_OF_RANGE)
    projection = silver_columns(roles, codes, fit)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one pass through the de-duplication state.
        batch.persist()
        try:
            good = batch.where("reason is null").select(*projection)
            update_log.write_batch(good, batch_id, f"{target_dir}/statements")
            bad = batch.where("reason is not null").drop("statement_date")
            update_log.write_batch(bad, batch_id, f"{target_dir}/quarantine")
        finally:
            batch.unpersist()

    q = (
        dated.withColumn("reason", reason).dropDuplicates(["row_seq"])
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_silver(spark: SparkSession, target_dir: str, widths: Mapping[str, str] | None = None) -> DataFrame:
    """The streamed silver table. ``widths`` names narrower integer types for its ordinal
    columns; a level that does not fit its type is an error, never a null."""
    table = spark.read.parquet(f"{target_dir}/statements").drop("batch_id")
    fits = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}
    narrow = {
        c: F.when(~F.col(c).between(-fits[t], fits[t] - 1), F.raise_error(F.lit(f"{c} holds levels beyond {t}")))
        .otherwise(F.col(c)).cast(t)
        for c, t in (widths or {}).items()
    }
    return table.withColumns(narrow) if narrow else table


def run_customer_state_stream(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> None:
    """Per customer: valid record count and the latest statement (date, row_seq, P_2), kept current."""
    raw = read_stream(spark, source_dir, STATEMENTS_SCHEMA, files_per_trigger)
    valid = (
        raw.withColumn("statement_date", parse_iso_date("S_2"))
        .filter(F.col("statement_date").isNotNull())
        .dropDuplicates(["row_seq"])
    )
    state = valid.groupBy("customer_ID").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.max(F.struct("statement_date", "row_seq", nan_to_null("P_2").alias("P_2"))).alias("latest"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_log.write_batch(batch, batch_id, log_dir)

    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def customer_state(spark: SparkSession, log_dir: str) -> DataFrame:
    cur = update_log.current(spark, log_dir, ["customer_ID"])
    return cur.select(
        "customer_ID",
        "record_count",
        F.col("latest.statement_date").alias("last_date"),
        F.col("latest.row_seq").alias("last_row_seq"),
        F.col("latest.P_2").alias("last_P_2"),
    )


def run_monthly_counts_stream(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> None:
    """Per (statement month, customer): distinct valid records and late ones, kept current.

    Late rows update months already reported: the state of every month stays
    open, and each micro-batch emits the (month, customer) cells it changed.
    """
    raw = read_stream(spark, source_dir, STATEMENTS_SCHEMA, files_per_trigger)
    valid = (
        raw.withColumn("statement_date", parse_iso_date("S_2"))
        .filter(F.col("statement_date").isNotNull())
        .dropDuplicates(["row_seq"])
    )
    late = delivered_after_days("ingest_ts", "statement_date", LATE_DAYS)
    cells = valid.groupBy(
        F.year("statement_date").alias("year"), F.month("statement_date").alias("month"), "customer_ID"
    ).agg(F.count(F.lit(1)).alias("statements"), F.count_if(late).alias("late"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_log.write_batch(batch, batch_id, log_dir)

    q = (
        cells.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def monthly_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    cur = update_log.current(spark, log_dir, ["year", "month", "customer_ID"])
    return cur.groupBy("year", "month").agg(
        F.sum("statements").alias("statements"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("late").alias("late"),
    )


def run_submission_scores_stream(
    spark: SparkSession, source_dir: str, labels: DataFrame, work_dir: str, checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> None:
    """Keep each submission's default-risk score current as prediction rows arrive.

    The latest prediction per (submission, customer) is streaming state; each
    micro-batch appends the changed predictions to a log and re-scores the
    submissions it touched over their current predictions (the metric needs
    the whole ordered submission, so it cannot be updated row by row).
    """
    raw = read_stream(spark, source_dir, SUBMISSIONS_SCHEMA, files_per_trigger)
    latest = raw.filter(F.col("prediction").isNotNull()).groupBy("submission_id", "customer_ID").agg(
        F.max(F.struct("received_ts", "prediction")).alias("latest")
    )
    pred_log = f"{work_dir}/predictions"
    score_log = f"{work_dir}/scores"

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("submission_id", "customer_ID", F.col("latest.prediction").alias("prediction"))
        update_log.write_batch(changed, batch_id, pred_log)
        # Read back from the log: using the batch again would repeat its stateful work.
        touched = spark.read.parquet(pred_log).where(F.col("batch_id") == batch_id).select("submission_id").distinct()
        preds = update_log.current(spark, pred_log, ["submission_id", "customer_ID"], only=touched)
        preds = preds.join(labels, "customer_ID")
        scores = risk_scores(preds, ["submission_id"]).select("submission_id", "customers", "capture", "gini", "score")
        update_log.write_batch(scores, batch_id, score_log)

    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def submission_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    return update_log.current(spark, f"{work_dir}/scores", ["submission_id"])
