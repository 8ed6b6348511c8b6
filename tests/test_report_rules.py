"""Counting rules of the sentiment report on hand-annotated posts (no model involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forumpulse.operators.report import finished_annotation_units, sentiment_aggregate, sentiment_report

ANNOTATED = [
    # Made-up posts with hand-written annotations, for the counting rules only.
    # post, subreddit, tags, chunks, sentiment, confidence
    (1, "stocks", ["B-ORG", "O", "B-PER"], ["Acme", "Ada"], "positive", 0.8),
    (2, "stocks", ["B-ORG", "O", "B-ORG"], ["Acme", "Acme"], "negative", 0.6),
    (3, "stocks", ["B-ORG", "O"], ["acme"], "positive", 0.9),
    (4, "stocks", ["O", "O"], [], "positive", 0.7),
    (5, "stocks", ["B-ORG", "O"], ["Acme"], "na", 0.5),
    (6, "news", ["B-ORG", "O", "B-LOC", "I-LOC"], ["Acme", "New York"], "positive", 0.75),
    (7, "news", ["B-ORG", "I-ORG"], ["Acme Labs"], "negative", 0.9),
]

EXPECTED = {
    ("news", "Acme", "B-LOC"): (1, 0.75, 0, 0.0),
    ("news", "Acme", "B-ORG"): (1, 0.75, 0, 0.0),
    ("news", "Acme", "I-LOC"): (1, 0.75, 0, 0.0),
    ("stocks", "Acme", "B-ORG"): (1, 0.266667, 1, 0.2),
    ("stocks", "Acme", "B-PER"): (1, 0.8, 0, 0.0),
}


def test_report_counting_rules(spark):
    df = spark.createDataFrame(
        [("S", "Acme", p, s, tags, chunks, sent, conf) for p, s, tags, chunks, sent, conf in ANNOTATED],
        "kind string, search_term string, post_id long, subreddit string, tags array<string>, "
        "chunks array<string>, sentiment string, confidence double")
    load_ts = dt.datetime(2026, 3, 15, 1, 2, 3)
    out = sentiment_report(df, ["kind", "subreddit"], load_ts).collect()
    got = {(r.subreddit, r.named_entities, r.entity_type):
           (r.positive_count, round(r.positive_confidence_avg, 6), r.negative_count,
            round(r.negative_confidence_avg, 6)) for r in out}
    assert got == EXPECTED
    assert {r.load_ts for r in out} == {load_ts}
    assert all(r.positive_confidence_avg + r.negative_confidence_avg <= 1 + 1e-9 for r in out)


def test_report_term_is_verbatim(spark):
    df = spark.createDataFrame([("S", " Acme ", 1, "a", ["B-ORG"], ["Acme"], "positive", 0.9)],
                               "kind string, search_term string, post_id long, subreddit string, "
                               "tags array<string>, chunks array<string>, sentiment string, confidence double")
    assert sentiment_report(df, ["kind", "subreddit"], None).count() == 0


def test_finished_annotations_unnest_every_combination(spark):
    rows = [(["B-ORG", "O", "B-PER"], ["positive", "negative"],
             [("confidence", "0.8"), ("sentence", "0"), ("confidence", "bad")])]
    df = spark.createDataFrame(rows, "finished_ner array<string>, finished_result_sentiment array<string>, "
                                     "finished_result_sentiment_metadata array<struct<_1:string,_2:string>>")
    units = finished_annotation_units(df)
    assert units.count() == 2 * 2 * 3
    agg = sentiment_aggregate(units.withColumn("k", F.lit(1)), ["k", "entity_type"]).collect()
    by_type = {r.entity_type: r for r in agg}
    assert by_type["B-ORG"].positive_count == 3
    # positive units: 0.8, 0.0 and a null (left out); negatives count as 0
    assert round(by_type["B-ORG"].positive_confidence_avg, 6) == round(0.8 / 5, 6)


def test_finished_layout_feeds_the_same_counts(spark):
    from forumpulse.operators.report import finish_annotations

    df = spark.createDataFrame(
        [("S", "Acme", p, s, tags, chunks, sent, conf) for p, s, tags, chunks, sent, conf in ANNOTATED],
        "kind string, search_term string, post_id long, subreddit string, tags array<string>, "
        "chunks array<string>, sentiment string, confidence double")
    finished = finish_annotations(df).filter(F.array_contains("finished_ner_converter", F.col("search_term")))
    units = finished_annotation_units(finished).withColumn("named_entities", F.col("search_term"))
    out = sentiment_aggregate(units, ["subreddit", "named_entities", "entity_type"]).collect()
    got = {(r.subreddit, r.named_entities, r.entity_type):
           (r.positive_count, round(r.positive_confidence_avg, 6), r.negative_count,
            round(r.negative_confidence_avg, 6)) for r in out}
    assert got == EXPECTED
