"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and is stored before
the next one reads it:

1. drop documents that the quality classifier rejects,
2. drop lines that repeat across documents,
3. keep one document of each group of near-duplicates,
4. drop documents that hold benchmark passages,
5. pack what is left into sequences of 4096 tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.decontamination import drop_contaminated
from royalty_mart.llm.lines import drop_repeated_lines
from royalty_mart.llm.packing import pack_documents
from royalty_mart.llm.quality import keep_good
from royalty_mart.llm.simhash import drop_near_duplicates
from royalty_mart.llm.text import table
from royalty_mart.session import require_checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that consist of repeated lines alone go; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs, keep_emptied=False).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each stored in the shared checkpoint folder."""
    folder = f"{require_checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
