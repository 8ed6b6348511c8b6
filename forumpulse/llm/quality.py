"""Quality rules for documents and their hosts.

Each document is measured and judged by rules of its own.  Failures are then
counted per host, each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to the data, and documents of hosts that mostly
publish failing text are rejected with them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach
from forumpulse.llm.rows import map_rows
from forumpulse.session import checkpoint_root

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 40
MAX_HOST_RATE = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated three-word windows)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    repeated_lines, seen = 0, set()
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += bool(line.strip(WHITE_SPACE))
        else:
            seen.add(line)
    repeated_words, covered = 0, 0
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) < len(windows):
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated_words += start + 3 - max(start, covered)
                covered = start + 3
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            repeated_lines, repeated_words)


def _measured(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, host, text in rows:
        yield doc_id, host, *measure(text)


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source") -> DataFrame:
    """One row per document: its measures, its own verdict, its host's shrunk failure rate and ``kept``.

    A document fails by itself with fewer than 50 words, with more than half
    of its words in repeated windows (``base_failed``), or with more than 40
    symbols per 100 words.  It is kept if it passes and its host's failure
    rate stays below one half.  A null text counts as empty and fails; null
    hosts form one host; repeated rows are judged one by one; other columns
    are ignored; an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"),
                            F.col(text_column).alias("text"))
    measured = map_rows(rows, _measured, f"doc_id long, host string, {MEASURES}").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ).withColumn(
        "failed", F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))
    ).checkpoint()
    judged = attach(measured, host_rates(measured), "host")
    return judged.withColumn("kept", ~F.col("failed") & (F.col("host_rate") < MAX_HOST_RATE))


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, host_rate): failures over documents, shrunk by a beta prior.

    The prior's mean is the failure rate of all documents; its weight, in
    documents, comes from how far the hosts' rates spread beyond what chance
    explains (method of moments), held between 1 and 1,000.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    mean = F.sum("bad") / F.sum("n")
    prior = hosts.agg(
        mean.alias("mean"),
        (F.sum(F.col("bad") * F.col("bad") / F.col("n")) / F.sum("n") - mean * mean).alias("spread"),
        (F.count("*") / F.sum("n")).alias("per_document"),
    ).select(
        "mean",
        (F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("per_document")).alias("excess"),
    ).select(
        "mean",
        F.when(F.col("excess") > 0, F.least(F.lit(1000.0), F.greatest(
            F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("excess") - 1))).otherwise(1000.0).alias("weight"),
    )
    rate = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", rate.alias("host_rate"))  # the prior is one row
