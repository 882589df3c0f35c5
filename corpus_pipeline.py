"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, folder) and gives the documents it keeps, with
the columns it was given; the last gives token ids. ``run`` applies them in
order and writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.llm.byte_bpe import encode
from ictaflow.llm.mixing import mixed_documents
from ictaflow.llm.near_duplicates import drop_near_duplicates
from ictaflow.llm.repeated_passages import remove_repeated_passages
from ictaflow.llm.repetition import keep_good_documents
from ictaflow.session import fresh_dir, ship_package


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, and update ``n_chars``."""
    cleaned = remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for it."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by their token ids."""
    coded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [("quality rules", quality), ("near-duplicate removal", near_dedup), ("passage removal", passage_dedup),
          ("source mixing", mix), ("tokenization", tokenize)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    ship_package(spark)
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
