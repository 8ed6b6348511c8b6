"""The corpus operators over the tables of a data folder.

Each function takes (spark, data folder), applies one operator to a whole
table with its usual parameters, and returns its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumpulse.llm import (
    archive,
    near_duplicates,
    packing,
    pages,
    personal,
    quality,
    repeated_passages,
    secret_scan,
    subword_sampling,
    top_products,
)
from forumpulse.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return top_products.top_products(_table(spark, data_dir, "embeddings"), "id % 20 = 0")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal.scan_personal_data(_table(spark, data_dir, "documents")).drop("masked", "carried")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_text(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records read back from archives written of all web pages."""
    path = work_path(spark, "archives")
    archive.write_archives(_table(spark, data_dir, "pages"), path)
    return archive.read_archives(spark, path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures and verdict of each document."""
    return quality.judge_documents(_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_scan.scan_secrets(_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of each document into subword pieces."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword_sampling.sample_pieces(_table(spark, data_dir, "documents"), model_file)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates, by pairs of words, to which each document belongs."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without passages of earlier documents."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
