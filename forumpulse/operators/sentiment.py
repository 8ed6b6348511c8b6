"""Word-weight (naive Bayes) sentiment model: fit, score, evaluate.

The model follows the enhanced naive Bayes idea of Narayanan, Arora and
Bhatia (2013), reduced to feature selection by mutual information and
log-odds weights over a text's distinct lower-cased normal tokens.

Fitting is a distributed ``groupBy`` over the training posts' features;
only the ``k`` selected features (a bound fixed by the caller) reach the
driver, and scoring ships them inside the plan, so scoring is a narrow
per-row pass without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import features, tokens

DEFAULT_K = 32


def training_rows(training: DataFrame) -> DataFrame:
    """Labelled rows: non-null text and a label that trims/lower-cases to positive or negative."""
    label = F.lower(F.trim(F.col("sentiment")))
    return (training.filter(F.col("text").isNotNull() & label.isin("positive", "negative"))
                    .select("sample_id", "text", label.alias("label")))


def _xlogx_term(n_xy: Column, n_x: Column, n_y: Column, n: Column) -> Column:
    """One cell of the mutual information sum; an empty cell contributes 0."""
    return F.when(n_xy > 0, (n_xy / n) * F.log((n_xy * n) / (n_x * n_y))).otherwise(F.lit(0.0))


def feature_table(rows: DataFrame, n_pos: int, n_neg: int) -> DataFrame:
    """Per feature in two or more rows: df_pos, df_neg, mutual information and weight."""
    feats = rows.select("label", F.explode(features(tokens(F.col("text")))).alias("feature"))
    counts = (feats.groupBy("feature")
                   .agg(F.count_if(F.col("label") == "positive").alias("df_pos"),
                        F.count_if(F.col("label") == "negative").alias("df_neg"))
                   .filter(F.col("df_pos") + F.col("df_neg") >= 2))
    weighed = with_weights(counts.withColumns({"n_pos": F.lit(n_pos).cast("bigint"), "n_neg": F.lit(n_neg).cast("bigint")}))
    return weighed.select("feature", "mi", "df_pos", "df_neg", "n_pos", "n_neg", "weight")


def with_weights(counts: DataFrame) -> DataFrame:
    """Add ``mi`` (mutual information with the label) and ``weight`` (log odds) to rows with df_pos, df_neg, n_pos and n_neg."""
    dp, dn, npos, nneg = (F.col(c).cast("double") for c in ("df_pos", "df_neg", "n_pos", "n_neg"))
    n, present = npos + nneg, dp + dn
    absent = n - present
    mi = (_xlogx_term(dp, present, npos, n) + _xlogx_term(dn, present, nneg, n)
          + _xlogx_term(npos - dp, absent, npos, n) + _xlogx_term(nneg - dn, absent, nneg, n))
    weight = F.log((dp + 1) / (npos + 2)) - F.log((dn + 1) / (nneg + 2))
    return counts.withColumns({"mi": F.round(mi, 9), "weight": weight})


def label_counts(rows: DataFrame) -> tuple[int, int]:
    """(n_pos, n_neg) of the training rows: one global aggregate row."""
    r = rows.agg(F.count_if(F.col("label") == "positive").alias("p"),
                 F.count_if(F.col("label") == "negative").alias("n")).first()
    return int(r["p"]), int(r["n"])


def select_features(rows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The fitted model as a table: the top ``k`` features by mutual information."""
    n_pos, n_neg = label_counts(rows)
    table = feature_table(rows, n_pos, n_neg)
    return table.orderBy(F.col("mi").desc(), F.col("feature").asc()).limit(k)


@dataclass(frozen=True)
class SentimentModel:
    prior: float | None
    weights: tuple[tuple[str, float], ...]


def fit(training: DataFrame, k: int = DEFAULT_K) -> SentimentModel:
    """Fit on a sentiment training table (rows are filtered by ``training_rows``)."""
    rows = training_rows(training)
    n_pos, n_neg = label_counts(rows)
    prior = math.log(n_pos / n_neg) if n_pos > 0 and n_neg > 0 else None
    table = feature_table(rows, n_pos, n_neg).orderBy(F.col("mi").desc(), F.col("feature").asc()).limit(k)
    weights = tuple((r["feature"], float(r["weight"])) for r in table.collect())
    return SentimentModel(prior, weights)


def score_column(model: SentimentModel, feature_array: Column) -> Column:
    """Score of a feature array: the prior plus the weights of selected features present."""
    if model.prior is None:
        return F.lit(None).cast("double")
    if not model.weights:
        return F.round(F.lit(model.prior), 9)
    keys = F.array(*[F.lit(f) for f, _ in model.weights])
    lookup = F.create_map(*[x for f, w in model.weights for x in (F.lit(f), F.lit(w))])
    present = F.array_intersect(feature_array, keys)
    total = F.aggregate(present, F.lit(0.0), lambda acc, f: acc + lookup[f])
    return F.round(F.lit(model.prior) + total, 9)


def label_columns(score: Column, has_features: Column) -> tuple[Column, Column]:
    """(sentiment, confidence) from a score; no features or a zero score is na at 0.5."""
    na = (~has_features) | score.isNull() | (score == 0)
    sentiment = F.when(na, F.lit("na")).when(score > 0, F.lit("positive")).otherwise(F.lit("negative"))
    confidence = F.when(na, F.lit(0.5)).otherwise(1.0 / (1.0 + F.exp(-F.abs(score))))
    return sentiment, confidence


def with_sentiment(df: DataFrame, model: SentimentModel, feature_col: str = "_feat") -> DataFrame:
    """Add ``_score``, ``sentiment`` and ``confidence`` from a feature array column."""
    out = df.withColumn("_score", score_column(model, F.col(feature_col)))
    sentiment, confidence = label_columns(F.col("_score"), F.size(F.col(feature_col)) > 0)
    return out.withColumn("sentiment", sentiment).withColumn("confidence", confidence)


def post_sentiment(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """kind, post_id, score, sentiment, confidence for every post with text."""
    feats = posts.filter(F.col("text").isNotNull()).withColumn("_feat", features(tokens(F.col("text"))))
    return with_sentiment(feats, model).select("kind", "post_id", F.col("_score").alias("score"), "sentiment", "confidence")


def held_out(training: DataFrame, k: int = DEFAULT_K, folds: int = 5) -> tuple[SentimentModel, DataFrame]:
    """A model that hasn't seen the rows with sample_id % folds == 0, and (label, score, predicted) of these rows."""
    rows = training_rows(training)
    is_test = (F.col("sample_id") % folds) == 0
    train = rows.filter(~is_test)
    model = fit(train.select("sample_id", "text", F.col("label").alias("sentiment")), k)
    test = rows.filter(is_test).withColumn("_feat", features(tokens(F.col("text"))))
    return model, with_sentiment(test, model).select("label", F.col("_score").alias("score"), F.col("sentiment").alias("predicted"))


def calibrate(scored: DataFrame) -> list[tuple[float, float]]:
    """(absolute score, share of right labels from there on): the best fit that never falls, by isotonic regression.

    ``scored`` is as from ``held_out``; rows labelled na don't count.  The
    steps are few: one or two per level of the fitted function.
    """
    size = F.abs("score").alias("size")
    right = (F.col("label") == F.col("predicted")).cast("double")
    levels = scored.where("predicted <> 'na'").groupBy(size).agg(F.avg(right).alias("right"), F.count("*").cast("double").alias("weight"))
    if levels.isEmpty():
        return []
    fitted = IsotonicRegression(featuresCol="size", labelCol="right", weightCol="weight").fit(levels)
    return list(zip(fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()))


def calibrated(score: Column, sentiment: Column, steps: list[tuple[float, float]]) -> Column:
    """How likely a post's label is right: the last step not above its score, or the first; 0.5 for na."""
    if not steps:
        return F.when(sentiment == "na", 0.5)
    table = F.array(*(F.struct(F.lit(size).alias("size"), F.lit(share).alias("share")) for size, share in steps))
    reached = F.filter(table, lambda step: step["size"] <= F.abs(score))
    share = F.coalesce(F.array_max(F.transform(reached, lambda step: step["share"])), F.lit(steps[0][1]))
    return F.when(sentiment == "na", 0.5).otherwise(share)


def evaluate(training: DataFrame, k: int = DEFAULT_K, folds: int = 5) -> DataFrame:
    """Held-out precision and recall per label: rows with sample_id % folds == 0 are the test set."""
    return label_quality(held_out(training, k, folds)[1])


def label_quality(scored: DataFrame) -> DataFrame:
    """Support, predicted, correct, precision and recall of both labels, from rows of (label, predicted)."""
    labels = scored.sparkSession.createDataFrame([("positive",), ("negative",)], "label string")
    support = scored.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
    predicted = scored.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    correct = (scored.filter(F.col("label") == F.col("predicted")).groupBy("label")
                     .agg(F.count(F.lit(1)).alias("correct")))
    out = labels.join(support, "label", "left").join(predicted, "label", "left").join(correct, "label", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select("label", F.coalesce("support", zero).alias("support"),
                     F.coalesce("predicted", zero).alias("predicted"), F.coalesce("correct", zero).alias("correct"))
    return out.select("*",
                      F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
                      F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"))
