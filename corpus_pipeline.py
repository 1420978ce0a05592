"""A training corpus from raw documents, in five stages.

Low-quality documents and those without a known language are dropped, one document of each group of near
duplicates stays, credentials are replaced, and what remains is packed into training sequences. Each stage is
written as Parquet below the session's shared folder before the next one reads it, so a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.llm.jobs import language_model, quality_model, vocabulary, with_checksum
from plateflow.llm.languages import keep_known
from plateflow.llm.packing import pack_documents
from plateflow.llm.quality import keep_good
from plateflow.llm.secrets import redact_secrets
from plateflow.llm.simhash import keep_one_per_group
from plateflow.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, quality_model(spark, folder))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_known(docs, language_model(spark, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(spark, docs, shingle=3, distance=3)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return redact_secrets(docs, length="n_chars", path="source")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return with_checksum(pack_documents(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality", good_documents),
    ("languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
