"""From raw documents to packed training sequences.

STAGES names the steps in order. Each takes (spark, docs, source_dir), works on everything
the step before kept, and returns a DataFrame; all but the last return the columns of the
documents. `run` applies them to a folder's documents, writing each result as Parquet to the
session's shared checkpoint folder and reading it back for the next step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, lines, packing, quality, simhash
from ledgerline.llm.jobs import table, trusted_documents


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.keep_good(docs, trusted_documents(spark, source_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return lines.keep_new_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return decontamination.keep_clean(docs, table(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], size=1024, end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents. Results of the steps stay in the checkpoint folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
