"""Estimates stay within their promised error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumpulse.operators import posts as post_ops
from forumpulse.plans import entities
from forumpulse.sources.tables import Tables


def test_distinct_authors_within_five_percent(spark, medium_dir):
    est = {(r.subreddit, r.day): r.authors_estimate
           for r in entities.approx_distinct_authors(spark, medium_dir).collect()}
    t = Tables(spark, medium_dir)
    posts = post_ops.current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit", "author", "created_ts"])
    valid = F.when(post_ops.valid_author(F.col("author")), F.col("author"))
    exact = {(r.subreddit, r.day): r.n for r in posts.groupBy("subreddit", F.to_date("created_ts").alias("day"))
             .agg(F.count_distinct(valid).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_confidence_quantiles_within_rank_error(spark, medium_dir):
    t = Tables(spark, medium_dir)
    posts = post_ops.current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit"])
    values = (t.nlp_annotations.select("kind", "post_id", F.explode("finished_result_sentiment_metadata").alias("m"))
              .filter(F.col("m._1") == "confidence")
              .select("kind", "post_id", F.col("m._2").try_cast("double").alias("v")).filter("v is not null")
              .join(posts, ["kind", "post_id"]))
    by_sub = {}
    for r in values.collect():
        by_sub.setdefault(r.subreddit, []).append(r.v)
    for r in entities.approx_confidence_quantiles(spark, medium_dir).collect():
        vals = sorted(by_sub[r.subreddit])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
