"""Corpus reports over a folder of tables ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.llm import (byte_bpe, fingerprints, main_text, minhash, mixing, near_duplicates, phrases, quality_model, repeated_passages,
                          repetition, toxicity, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Documents kept apart from fitting: a fixed share by the CRC-32 of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it changes when its last quarter does."""
    return fingerprints.edited_fingerprints(table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier document has."""
    cleaned = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "n_sentences", "n_removed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones that are not held out."""
    docs, out = table(spark, folder, "documents"), held_out(5, 0)
    labels = table(spark, folder, "labels").where(~out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones that are not held out."""
    docs, out = table(spark, folder, "documents"), held_out(4, 2)
    labels = table(spark, folder, "labels").where(~out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the bytes they decode to."""
    docs, path = table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path()
    coded = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    judged = repetition.quality_rules(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "covered", "longest_repeat")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words hold together, the firmest 2,000."""
    return phrases.collocations(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector on the eight leading components, scaled to unit variance, one row per component."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def shingle_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by common runs of four words."""
    return minhash.minhash_duplicates(table(spark, folder, "documents"), size=4, percent=80)
