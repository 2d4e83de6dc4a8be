"""Documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; :func:`run` writes every
stage's result as Parquet and reads it again as the next one's documents.  All stages but
the last return the columns of documents: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, mixing, packing, quality, simhash
from ledgerline.llm.common import kept_result, table
from ledgerline.sources.workspace import shared_dir


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail."""
    return quality.cleaned_documents(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the known languages, with the language found."""
    found = (kept_result(language.identify_languages(docs)).filter("kept")
             .select(F.col("id").alias("doc_id"), "language").distinct())
    return docs.join(found, "doc_id").select("doc_id", "text", F.col("language").alias("lang"), "source", "n_chars")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once if it was delivered repeatedly."""
    copies = simhash.near_duplicates(docs).filter("id != component").select(F.col("id").alias("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select("doc_id", "text", "lang", "source", "n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mix takes from each document; one taken twice comes twice."""
    return mixing.mixed_documents(docs, mixing.WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: token ids of each piece of each document, and where they lie.

    A document that the mix takes twice has pieces with copy 1 and 2, or of other lengths.
    """
    return packing.packed_tokens(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", clean_lines),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
