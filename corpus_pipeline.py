"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns the documents
that the next one works on, with the same columns; the last returns where each
piece of text lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.near_duplicates import near_duplicates
from forumpulse.llm.packing import pack_documents
from forumpulse.llm.personal import scan_personal_data
from forumpulse.llm.quality import judge_documents
from forumpulse.llm.repeated_passages import remove_repeats
from forumpulse.session import work_path


def _only(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id, which may be null, is among those of ``kept``."""
    ids = kept.where("kept").select(F.col("doc_id").alias("_kept_id"))
    return documents.join(ids, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def _others(documents: DataFrame):
    """All columns but id, text and length as one string, to go along with a text that is rewritten."""
    return F.to_json(F.struct(F.lit(1).alias("_"), *(c for c in documents.columns if c not in ("doc_id", "text", "n_chars"))))


def _rewritten(documents: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """``rows`` (doc_id, the new text, carried) with the columns of ``documents``."""
    others = [f for f in documents.schema if f.name not in ("doc_id", "text", "n_chars")]
    schema = "_ INT" + "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in others)
    values = {f.name: F.col("_others")[f.name] for f in others} | {
        "doc_id": F.col("doc_id"), "text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.withColumn("_others", F.from_json("carried", schema)).select(
        *(values[name].alias(name) for name in documents.columns))


def drop_poor_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by themselves and by their host."""
    return _only(documents, judge_documents(documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat an id, one; all rows without id."""
    single = _only(documents, near_duplicates(documents)).withColumn(
        "_row", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    return single.dropDuplicates(["doc_id", "_row"]).drop("_row")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds too."""
    rows = remove_repeats(documents, with_text=True, carried=_others(documents))
    return _rewritten(documents, rows, "kept_text")


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by the name of its kind."""
    return _rewritten(documents, scan_personal_data(documents, carried=_others(documents)), "masked")


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(documents, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each result is stored before the next stage reads it."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"stage_{number}")
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
