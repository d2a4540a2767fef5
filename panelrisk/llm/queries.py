"""Jobs over the corpus tables: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import byte_pairs, shared_files
from panelrisk.llm.decontamination import find_leaks
from panelrisk.llm.language import fit_language, identify_language
from panelrisk.llm.lexical_search import search
from panelrisk.llm.near_duplicates import group_near_duplicates
from panelrisk.llm.packing import pack
from panelrisk.llm.personal_data import KINDS as PERSONAL_KINDS
from panelrisk.llm.personal_data import find_personal_data, fit_candidates
from panelrisk.llm.quality import fit_quality, judge_quality
from panelrisk.llm.repeated_passages import remove_repeats
from panelrisk.llm.secret_scan import KINDS as SECRET_KINDS
from panelrisk.llm.secret_scan import find_secrets
from panelrisk.llm.spans import count_kind, listed
from panelrisk.llm.token_store import read_tokens, write_tokens
from panelrisk.llm.warc import read_archive, write_archive


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack(table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates, linked where four-word shingle sets agree by 80%."""
    return group_near_duplicates(table(spark, folder, "documents"), width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes covered by 100-byte strings that occur earlier, and a digest of the rest."""
    rest = remove_repeats(table(spark, folder, "documents"))
    return rest.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def test_set_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words that repeat ten-word windows of test items, and which items these are."""
    found = find_leaks("text", table(spark, folder, "benchmark"))
    rows = table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return rows.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts behind the quality rules and whether the document is kept."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", judge_quality("text", model).alias("judged")).select("doc_id", "judged.*")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", find_personal_data(F.col("text"), fit_candidates(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("found.base"), kind).alias(f"n_{kind}") for kind in PERSONAL_KINDS],
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"),
        listed(F.col("found.spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each known format it holds, and where all secrets are."""
    found = table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in SECRET_KINDS[:3]],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, pages with equal content once, and report what the files hold."""
    archive = shared_files.new_folder(spark, "warc")
    records = read_archive(write_archive(table(spark, folder, "pages"), archive), archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw a fixed quarter of the ids."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), identify_language("text", model).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids to byte-plane files, read them back and give their checksums."""
    store = shared_files.new_folder(spark, "tokens")
    index = write_tokens(table(spark, folder, "documents"), store)
    return read_tokens(index, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: checksums of its byte-pair ids and of the bytes that they decode to."""
    vocabulary = byte_pairs.RankedBytes.load()
    rows = byte_pairs.decode(byte_pairs.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each test item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
