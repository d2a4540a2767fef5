"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, what the stage before kept, and the folder of the tables
(labels, test sets). Its result is written before the next stage starts, so a stage runs
once and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.decontamination import find_leaks
from panelrisk.llm.near_duplicates import group_near_duplicates
from panelrisk.llm.packing import pack
from panelrisk.llm.quality import fit_quality, judge_quality
from panelrisk.llm.queries import table
from panelrisk.llm.secret_scan import find_secrets
from panelrisk.llm.shared_files import saved
from panelrisk.llm.spans import let, masked


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The same columns with another text, and its length where the table has one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, empty ones included."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(judge_quality("text", model)["kept"])


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that repeat its id stay with it."""
    dropped = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the test sets out of the texts."""
    leaks = find_leaks("text", table(spark, folder, "benchmark"))["cleaned"]
    return _with_text(docs, F.coalesce(leaks, "text"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    text = F.col("text")
    return _with_text(docs, let(find_secrets(text), lambda spans: masked(text, spans, "[secret]")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
