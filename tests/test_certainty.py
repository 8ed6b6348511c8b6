"""How far reported numbers can be trusted: ranges of averages, calibrated confidences, estimated authors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumpulse.operators import sentiment
from forumpulse.operators.ranges import sentiment_ranges
from forumpulse.plans import posts
from forumpulse.plans.watchlist import report_ranges, watchlist_report
from forumpulse.sources.tables import Tables

KEYS = ["kind", "subreddit", "named_entities", "entity_type"]


def test_ranges_hold_the_middle_of_resampled_averages(spark):
    draw = np.random.default_rng(1)
    groups = {f"g{n}": [(draw.choice(["positive", "negative", "na"]), float(draw.choice([0.6, 0.75, 0.9]))) for _ in range(n)]
              for n in (1, 25, 400)}
    groups["same"] = [("positive", 0.8)] * 30
    rows = spark.createDataFrame([("C", name, None, "B-ORG", *row) for name, own in groups.items() for row in own],
                                 "kind string, subreddit string, named_entities string, entity_type string, sentiment string, confidence double")
    found = {row.subreddit: row for row in sentiment_ranges(rows, KEYS).collect()}
    again = sentiment_ranges(rows.orderBy(F.rand(3)).repartition(5), KEYS)
    assert {row.subreddit: row for row in again.collect()} == found
    for name, own in groups.items():
        row, values = found[name], np.array([c if s == "positive" else 0.0 for s, c in own])
        assert row.posts == len(own) and row.positive_confidence_avg == pytest.approx(values.mean())
        assert row.positive_low <= row.positive_confidence_avg <= row.positive_high
        if len(own) >= 20:
            means = draw.choice(values, (20_000, len(own))).mean(axis=1)
            one, four, ninety_six, ninety_nine = np.quantile(means, [0.01, 0.04, 0.96, 0.99])
            assert one - 1e-9 <= row.positive_low <= four + 1e-9 and ninety_six - 1e-9 <= row.positive_high <= ninety_nine + 1e-9


def test_ranges_go_with_the_report(spark, small_dir):
    averages = ["positive_confidence_avg", "negative_confidence_avg"]
    report, ranges = watchlist_report(spark, small_dir).collect(), report_ranges(spark, small_dir).collect()
    assert {tuple(row[k] for k in KEYS): [round(row[a], 9) for a in averages] for row in report} == {
        tuple(row[k] for k in KEYS): [round(row[a], 9) for a in averages] for row in ranges}


def test_calibration_is_the_best_fit_that_never_falls(spark):
    draw = np.random.default_rng(7)
    sizes = draw.choice([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5], 300)
    rows = [("positive" if draw.random() < 0.5 + s / 10 else "negative", float(s), "positive") for s in sizes] + [("positive", 0.0, "na")]
    steps = sentiment.calibrate(spark.createDataFrame(rows, "label string, score double, predicted string"))
    levels = sorted(set(sizes))
    right = [np.array([label == "positive" for label, size, _ in rows if size == level], float) for level in levels]
    best = [max(min(np.concatenate(right[a:b + 1]).mean() for b in range(i, len(levels))) for a in range(i + 1)) for i in range(len(levels))]
    asked = spark.createDataFrame([(-float(s) - 0.1, "negative") for s in levels] + [(0.1, "positive"), (0.0, "na")], "score double, sentiment string")
    got = [row[0] for row in asked.select(sentiment.calibrated(F.col("score"), F.col("sentiment"), steps)).collect()]
    assert got == pytest.approx([*best, best[0], 0.5])
    assert asked.select(sentiment.calibrated(F.col("score"), F.col("sentiment"), [])).collect()[0][0] is None


def test_calibrated_confidences_are_nearer_to_the_truth(spark, medium_dir):
    """On rows that neither the model nor the calibration has seen."""
    training = Tables(spark, medium_dir).sentiment_training
    unseen = F.col("sample_id") % 3 == 0
    model, scored = sentiment.held_out(training.where(~unseen))
    steps = sentiment.calibrate(scored)
    rows = sentiment.training_rows(training.where(unseen)).withColumn("_feat", sentiment.features(sentiment.tokens(F.col("text"))))
    rows = sentiment.with_sentiment(rows, model).where("sentiment <> 'na'")
    right = (F.col("label") == F.col("sentiment")).cast("double")
    share = sentiment.calibrated(F.col("_score"), F.col("sentiment"), steps)
    gap = rows.agg(F.abs(F.avg("confidence") - F.avg(right)), F.abs(F.avg(share) - F.avg(right))).first()
    assert gap[1] < max(gap[0], 0.05)
    whole = posts.calibrated_sentiment(spark, medium_dir)
    assert whole.where("calibrated IS NULL OR calibrated < 0 OR calibrated > 1").isEmpty()
