"""The text operators applied to the tables of a folder.

Each job takes (spark, source_dir), where source_dir holds documents, pages, benchmark and
labels as `<table>.parquet`, and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, html_text, lines, packing, phrases, pseudonyms, quality, repeats, simhash, token_counts


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes seen earlier are cut out."""
    found = repeats.remove_repeats(table(spark, source_dir, "documents"), 100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), shingle=4, radius=4)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of each tokenised document in training sequences of 1024 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], size=1024, end_id=2)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark test items."""
    return decontamination.leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_main_text(table(spark, source_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms. Without a key a new secret one
    is drawn, so nobody can undo them and the pseudonyms of separate runs are not linked."""
    return pseudonyms.pseudonymise(table(spark, source_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats but for one word at most."""
    return lines.drop_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures and quality verdict of each document."""
    return quality.judge_quality(table(spark, source_dir, "documents"), trusted_documents(spark, source_dir))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two or three words per language."""
    return phrases.phrases(table(spark, source_dir, "documents"), least=10, absorbed_percent=50, top=2000)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(table(spark, source_dir, "documents"), vocabulary, limit=2048)
