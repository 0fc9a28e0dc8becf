"""From raw documents to training pieces, stage by stage.

Each stage takes the session, the rows that the stage before it kept, and the folder of
tables.  All but the last return documents with their columns unchanged; the last returns
subword pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.common import stage, table
from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.exact_dedup import drop_copies
from crashlens.llm.ngram_join import drop_near_duplicates
from crashlens.llm.quality import drop_poor
from crashlens.llm.subword import encode_texts


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_poor(docs, table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("n-gram Jaccard join", keep_dissimilar),
    ("benchmark decontamination", keep_uncontaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
