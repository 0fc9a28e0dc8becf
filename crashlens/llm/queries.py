"""One ready-to-run function per corpus operator: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontamination, exact_dedup, fill_middle, language_model, licenses, manifest, ngram_join, page_text, quality, secrets, subword, web_archive
from crashlens.llm.common import table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in the benchmark."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), decontamination.item_digest().alias("items_sha256"), "contaminated", "longest_match"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones."""
    scored = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("row.doc_id", "held_out", "score", "predicted")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal documents that each document belongs to, and which one stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents")).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.page_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document, by pattern and by compression."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secrets.joined("spans", secrets.KINDS[:3])
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), secrets.joined("spans").alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The subword pieces of each document, and the text that they give back."""
    return subword.decode_pieces(subword.encode_texts(table(spark, folder, "documents")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return language_model.score_texts(table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives, then found through the index and read back."""
    pages = table(spark, folder, "pages")
    index = web_archive.build_index(web_archive.write_archives(pages))
    records = web_archive.read_records(web_archive.find_captures(pages, index, id_col="page_id"))
    id_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type).alias("refers_to")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, checked against a delivery in which half of them may have lost their line ends."""
    docs = table(spark, folder, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    digest = lambda text: manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("stored"), digest(altered).alias("delivered"))
    proved = manifest.build_manifest(rows, "source", "doc_id", "stored").withColumn("folded_root", manifest.folded("row.delivered"))
    return proved.select(
        "row.doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle training texts of the documents, and the texts that they give back."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "row.doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )
