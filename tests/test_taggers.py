"""Taggers against marked names, names that the gazetteer lacks, and learned topics."""

from __future__ import annotations

import datetime as dt

import numpy as np

from forumpulse.operators import topic_model
from forumpulse.operators.linear_tagger import LinearTagger
from forumpulse.plans.entities import gazetteer_gaps
from forumpulse.plans.taggers import evaluate_taggers
from forumpulse.plans.topics import discussion_topics

POST = "_id long, sub_id long, parent_id long, subreddit string, author string, body string, score int, created_ts timestamp, retrieved_ts timestamp"
SUBMISSION = ("sub_id long, subreddit string, author string, title string, selftext string, flair string, score int, "
              "created_ts timestamp, retrieved_ts timestamp")


def _write_posts(spark, folder, texts):
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(i, 1, None, sub, "x", text, 1, now, now) for i, (sub, text) in enumerate(texts)], "comment" + POST) \
        .write.parquet(f"{folder}/comments.parquet")
    spark.createDataFrame([], SUBMISSION).write.parquet(f"{folder}/submissions.parquet")


def test_linear_tagger_takes_the_first_of_equal_tags():
    tagger = LinearTagger({"O": (0.0, [1.0, None]), "B-PER": (0.0, [0.0, 2.0]), "I-PER": (None, None)})
    assert tagger(["a", "b", "c"], np.array([[1, 0], [0, 1], [0, np.nan]])) == ["O", "B-PER", "B-PER"]
    assert tagger([], np.zeros((0, 2))) == []


def test_predictions_are_right_when_offsets_and_label_agree(spark):
    samples = spark.createDataFrame(
        [(1, "Ann Lee, met Bo", [(0, 6, "PER"), (0, 6, "PER"), (13, 14, "ORG"), (0, None, "PER"), None]),
         (2, "lee ann", []), (3, "", None)], "sample_id long, text string, spans array<struct<begin int, end int, label string>>")
    vectors = spark.createDataFrame([("ann", [1.0])], "word string, vector array<float>")

    def names(tokens, vectors):
        return [{"Ann": "B-PER", "Lee": "I-PER", "Bo": "I-PER", "lee": "I-LOC", "ann": "I-PER"}.get(t, "O") for t in tokens]

    rows = evaluate_taggers(samples, vectors, {"names": names, "none": lambda tokens, _: ["O"] * len(tokens)}).collect()
    got = {(row.tagger, row.label): tuple(row)[2:] for row in rows}
    assert len(got) == 8
    assert got["names", "PER"] == (1, 3, 1, 1 / 3, 1.0)
    assert got["names", "LOC"] == (0, 1, 0, 0.0, None)
    assert got["none", "ORG"] == (1, 0, 0, None, 0.0)


def test_names_missing_from_the_gazetteer(spark, scratch):
    _write_posts(spark, scratch, [("a", "t"), ("a", "t"), ("b", "t"), ("b", "t")])
    found = [["Acme", "acme", "Bo's", "!"], ["acme", "Bo's", "Bos", "!"], ["acme", "acme", "!"], ["New"]]
    rows = [("C", i, names) for i, names in enumerate(found)] + [("C", 3, ["New"]), ("C", 99, ["New"])]
    spark.createDataFrame(rows, "kind string, post_id long, finished_ner_converter array<string>").selectExpr(
        "post_id", "kind", "array('O') AS finished_ner", "finished_ner_converter", "array('na') AS finished_result_sentiment",
        "array(struct('a' AS _1, 'b' AS _2)) AS finished_result_sentiment_metadata").write.parquet(f"{scratch}/nlp_annotations.parquet")
    spark.createDataFrame([(" Acme.", "ORG"), ("Bo’s", "PER"), ("Bo’s", "ORG")], "phrase string, label string") \
        .write.parquet(f"{scratch}/gazetteer.parquet")
    assert [tuple(row) for row in gazetteer_gaps(spark, scratch).collect()] == [("acme", 3, 2)]
    assert {row.entity for row in gazetteer_gaps(spark, scratch, min_posts=1).collect()} == {"acme", "New"}


def test_topics_separate_communities_with_different_words(spark, scratch):
    garden = ["roses tulips compost", "compost shovel roses", "tulips shovel compost", "roses shovel tulips"]
    space = ["rocket orbit launch", "launch booster orbit", "rocket booster launch", "orbit booster rocket"]
    other = [("misc", f"word{'abcdefghijklmnopqrstuvwxyz'[i % 26] * 3} the and") for i in range(60)]
    _write_posts(spark, scratch, [("garden", text) for text in garden * 3] + [("space", text) for text in space * 3] + other)
    rows = discussion_topics(spark, scratch, topics=2, words_per_topic=4, rounds=60).where("rank = 1").collect()
    best = {row.subreddit: row for row in rows}
    assert best["garden"].posts == 12 and best["garden"].topic != best["space"].topic
    assert "the" not in best["garden"].words


def test_words_beyond_the_vocabulary_count_for_topics(spark, scratch):
    posts = [("big", "roses tulips")] * 6 + [("small", "rocket orbit")] * 4 + [("misc", "the and")] * 30
    _write_posts(spark, scratch, posts)
    rows = discussion_topics(spark, scratch, topics=2, vocabulary=2, rounds=5).collect()
    assert {(row.subreddit, row.posts) for row in rows} == {("big", 6), ("small", 4)}
    assert all(set(row.words) == {"roses", "tulips"} for row in rows)


def test_topic_weights_equal_those_of_a_plain_loop(spark):
    posts = [([0, 1], [1.0, 2.0]), ([2], [1.0]), ([1, 2], [3.0, 1.0]), ([0, 1, 2], [1.0, 1.0, 1.0])] * 5
    frame = spark.createDataFrame(posts, "terms array<int>, amounts array<double>").repartition(3)
    totals = np.random.default_rng(4).random((3, 2))
    for _ in range(2):
        weights, totals = topic_model.word_weights(totals), np.zeros((3, 2))
        for terms, amounts in posts:
            of_post = np.zeros(2)
            for _ in range(topic_model.PASSES):
                parts = [weights[term] * (of_post + 25) for term in terms]
                parts = [amount * part / part.sum() for amount, part in zip(amounts, parts)]
                of_post = sum(parts)
            for term, part in zip(terms, parts):
                totals[term] += part
    got = topic_model.fit_topics(frame, words=3, topics=2, rounds=2, seed=4)
    assert np.allclose(got, topic_model.word_weights(totals), rtol=1e-4)


def test_no_posts_give_no_topics(spark, scratch):
    _write_posts(spark, scratch, [])
    assert discussion_topics(spark, scratch).count() == 0
