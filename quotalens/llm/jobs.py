"""The corpus operators applied to a folder of tables: (spark, data_dir) -> DataFrame.

The folder holds documents.parquet and, where a job needs them, pages.parquet,
labels.parquet and benchmark.parquet. Every job works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotalens.llm import (decontamination, fingerprints, language_model, line_dedup, mixing, near_copies, pages, quality, secrets,
                           token_tables, tokenizer_alignment, toxicity)
from quotalens.llm.storage import fresh_path, store
from quotalens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def write_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token table of the documents and read its digest back."""
    path = fresh_path(spark, "tokens")
    token_tables.write_token_table(docs, path, tokenizer_file())
    return token_tables.token_digest(token_tables.read_token_table(spark, path))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document starts in the stored token table, its length and checksum."""
    return write_tokens(spark, _table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints, and how near each document is to an edited version and to its successor."""
    return fingerprints.fingerprint_digest(fingerprints.fingerprint_documents(_table(spark, data_dir, "documents")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely credentials in each document."""
    return secrets.secret_digest(secrets.find_secrets(_table(spark, data_dir, "documents")))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a model of the corpus."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be of good quality."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_copies.link_near_copies(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with changed numbers, names or units."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens line up between two vocabularies, and how usual its links are in the corpus."""
    index = tokenizer_alignment.link_index(_table(spark, data_dir, "documents"), tokenizer_file(), piece_model_file())
    return tokenizer_alignment.document_links(index, store(tokenizer_alignment.pair_counts(index), "token-pairs"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten documents or more have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.line_bitmaps(docs, min_docs=10, keep_first=False))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
