"""Ready-made jobs over a folder of tables: each takes ``(spark, folder)`` and returns its full result.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Vocabulary files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.decontaminate import find_passages
from plateflow.llm.fill_in_middle import fill_in_middle, restored
from plateflow.llm.languages import LanguageModel, fit_languages, identify_languages
from plateflow.llm.lexical_search import build_index, search
from plateflow.llm.licenses import scan_licenses
from plateflow.llm.main_text import extract_main_text
from plateflow.llm.packing import pack_documents
from plateflow.llm.pieces import encode_pieces
from plateflow.llm.quality import QualityModel, fit_quality, score_quality
from plateflow.llm.secrets import scan_secrets
from plateflow.llm.simhash import group_near_duplicates
from plateflow.llm.sketches import compare_with_edits
from plateflow.llm.topk import exact_top_k
from plateflow.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, key: str = "doc_id") -> Column:
    """The part of a document, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Learned from two thirds of the labelled documents."""
    return fit_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(3) != 1)


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Learned from three quarters of the documents with a language."""
    return fit_languages(table(spark, folder, "documents"), fold(4) != 2)


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places and labels of the plain phrases, and all labels found."""
    found = F.col("detections")
    phrases = F.filter(found, lambda d: d["phrase"])
    labels = lambda some: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(some, lambda d: d["label"]))))
    starts = F.transform(phrases, lambda d: d["first_word"])
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    return with_checksum(pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json")))


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_secrets(table(spark, folder, "documents"))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, by exact inner product."""
    vectors = table(spark, folder, "embeddings")
    return exact_top_k(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    scored = score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, its share of the words, all languages in the mixture, and the share of words in any of them."""
    found = identify_languages(table(spark, folder, "documents"), language_model(spark, folder))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages", "known")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document: three-word shingles, three bits at most."""
    groups = group_near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to, and the source byte at which each piece ends."""
    coded = encode_pieces(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), F.col("ends").alias("piece_ends"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(spark, table(spark, folder, "documents"))


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the test items, and a digest of the items they come from."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("tests").cast("long").alias("n_items"),
                        F.sha2(F.array_join("tests", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the written and of the restored text."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each test item best, from an index written to the shared folder."""
    target = fresh_dir(spark, "search-index")
    build_index(table(spark, folder, "documents")).write.parquet(target)
    return search(spark.read.parquet(target), table(spark, folder, "benchmark"), k=10)
