"""A sentiment model that learns from all words and word pairs of the labelled texts.

Words and pairs of neighbouring words are hashed into a fixed number of
cells, so the model's size doesn't depend on the texts.  A cell's weight is the
log odds of it in positive and negative texts; cells whose shares differ no more
than chance explains have none, so that everyday words don't drown the telling
ones.  The weights come from counts alone, which are the same in whatever order
the rows arrive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.functions.text import kept_normals, tokens

CELLS = 1 << 18
STANDARD_ERRORS = 0.0, 1.0, 2.0, 3.0, 4.0  # how far shares must differ; tried in training
LABELS = "positive", "negative"


def cells(text: Column, pairs: bool) -> Column:
    """The distinct cells of a text's lower-cased words and, with ``pairs``, of its neighbouring words."""
    words = F.transform(kept_normals(tokens(text)), F.lower)
    if pairs:
        following = F.slice(words, F.lit(2), F.size(words))
        words = F.concat(words, F.zip_with(words, following, lambda word, after: F.concat_ws(" ", word, after)))
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(CELLS)).cast("int")))


@dataclass(frozen=True)
class CellModel:
    """Log odds by cell; ``pairs`` says whether word pairs count."""

    prior: float
    weights: np.ndarray
    pairs: bool

    @cached_property
    def _score(self):
        weights, prior = self.weights, self.prior

        @F.pandas_udf("double")
        def score(found: pd.Series) -> pd.Series:
            return pd.Series([prior + float(weights[np.sort(cell)].sum()) for cell in found], dtype="float64")

        return score

    def label(self, rows: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``sentiment`` and ``confidence``; a text that speaks for neither label counts as positive."""
        scored = rows.withColumn("_score", self._score(cells(F.col(text_column), self.pairs)))
        return scored.withColumns({
            "sentiment": F.when(F.col("_score") < 0, "negative").otherwise("positive"),
            "confidence": 1 / (1 + F.exp(-F.abs("_score")))}).drop("_score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row."""
        spark.createDataFrame([(self.prior, self.weights.tolist(), self.pairs)],
                              "prior double, weights array<double>, pairs boolean").write.parquet(path)


def load(spark: SparkSession, path: str) -> CellModel:
    prior, weights, pairs = spark.read.parquet(path).first()
    return CellModel(prior, np.array(weights), pairs)


def fit(rows: DataFrame, least: float, pairs: bool) -> CellModel:
    """Fit on rows of (text, label): one aggregation, of which at most ``CELLS`` narrow rows reach the driver."""
    return _fitted(_counts(rows, pairs), least, pairs)


def _counts(rows: DataFrame, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    """(texts by label, texts by label and cell)."""
    labels = [F.count_if(F.col("label") == label) for label in LABELS]
    texts = np.array(rows.agg(*labels).first(), np.float64)
    found = rows.select("label", F.explode(cells(F.col("text"), pairs)).alias("cell")).groupBy("cell").agg(*labels).toPandas()
    table = np.zeros((2, CELLS))
    table[:, found["cell"].to_numpy(np.int64)] = found.iloc[:, 1:].to_numpy(np.float64).T
    return texts, table


def _fitted(counts: tuple[np.ndarray, np.ndarray], least: float, pairs: bool) -> CellModel:
    """Weigh the cells whose shares in positive and negative texts differ by ``least`` standard errors or more."""
    texts, table = counts
    positive, negative = (table + 1) / (texts[:, None] + 2)
    share = (table.sum(axis=0) + 2) / (texts.sum() + 4)
    error = np.sqrt(share * (1 - share) * (1 / (texts + 2)).sum())
    telling = table.any(axis=0) & (np.abs(positive - negative) >= least * error)
    weights = np.where(telling, np.log(positive / negative), 0.0)
    return CellModel(float(np.log((texts[0] + 1) / (texts[1] + 1))), weights, pairs)


def train(rows: DataFrame, folds: int = 5) -> CellModel:
    """Fit with the settings that label most of a held-out part of ``rows`` (sample_id, text, label) right."""
    rows = stored(rows)
    held = F.pmod(F.xxhash64("sample_id"), F.lit(folds)) == 0
    right = {}
    for pairs in (False, True):
        counts = _counts(rows.where(~held), pairs)
        for least in STANDARD_ERRORS:
            labelled = _fitted(counts, least, pairs).label(rows.where(held))
            right[pairs, least] = labelled.where("sentiment = label").count()
    pairs, least = max(right, key=right.get)
    return fit(rows, least, pairs)
