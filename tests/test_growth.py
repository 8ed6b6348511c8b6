"""Jobs whose memory and shuffles must not grow faster than their input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from forumpulse.functions.running import running_sums
from forumpulse.operators.annotate import post_tokens
from forumpulse.plans import posts as post_plans
from forumpulse.plans.payloads import matches_until
from forumpulse.plans.posts import word_counts
from forumpulse.plans.taggers import evaluate_taggers
from forumpulse.sources import merged


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_running_sums_of_each_row(spark):
    rows = spark.createDataFrame([(1, [3, 1, 2]), (2, []), (3, None), (4, [5])], "id long, numbers array<int>").coalesce(1)
    assert rows.select("id", running_sums(rows.numbers).alias("sums")).collect() == [
        Row(id=1, sums=[3, 4, 6]), Row(id=2, sums=[]), Row(id=3, sums=[]), Row(id=4, sums=[5])]


def test_token_offsets_need_no_sort_of_token_rows(spark):
    posts = spark.createDataFrame([("C", 1, "  Hi, 😀 you"), ("C", 2, ""), ("S", 1, None)], "kind string, post_id long, text string")
    tokens = post_tokens(posts)
    assert "Window" not in _plan(tokens)
    assert [(r.pos, r.token, r.begin, r.end) for r in tokens.orderBy("pos").collect()] == [
        (0, "Hi", 2, 3), (1, ",", 4, 4), (2, "😀", 6, 6), (3, "you", 8, 10)]


def test_tagger_scores_join_no_rows_per_token(spark):
    samples = spark.createDataFrame([(1, "Ann met Bo", [(0, 2, "PER")])],
                                    "sample_id long, text string, spans array<struct<begin int, end int, label string>>")
    vectors = spark.createDataFrame([("met", [1.0])], "word string, vector array<float>")
    scores = evaluate_taggers(samples, vectors, {"all": lambda tokens, vectors: ["B-PER"] * len(tokens)})
    assert _plan(scores).count("Join") == 1  # only of the totals with the list of labels
    assert [(r.support, r.predicted, r.correct) for r in scores.where("label = 'PER'").collect()] == [(1, 3, 1)]


def test_vocabulary_is_summed_up_by_word_alone(spark):
    posts = spark.createDataFrame([("C", 1, "b a B"), ("S", 1, "a, 1"), ("C", 2, "b"), ("C", 3, None)], "kind string, post_id long, text string")
    counts = word_counts(posts)
    assert _plan(counts).count("Aggregate") == 1
    assert sorted((r.token, r.occurrences, r.posts) for r in counts.collect()) == [("a", 2, 2), ("b", 3, 2)]


def test_merged_rows_are_dealt_out_once(spark, scratch, monkeypatch):
    frame, dealt = type(spark.range(1)), []
    deal = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda self, *by: dealt.append(by) or deal(self, *by))
    for text in ("old", "new"):
        batch = spark.createDataFrame([("C", 1, text), ("C", 2_000_001, text)], "kind string, post_id long, text string")
        merged.merge_batch(batch, scratch + "/table", "kind string, post_id long, text string", "post_id",
                           lambda rows: rows.groupBy("kind", "post_id").agg(F.min("text").alias("text")), keyed=True)
    assert dealt == [("post_id",)] * 2
    rows = merged.current_rows(spark, scratch + "/table", "kind string, post_id long, text string")
    assert sorted(map(tuple, rows.collect())) == [("C", 1, "new"), ("C", 2_000_001, "new")]


def test_token_vectors_are_dealt_by_text_length_with_equal_words_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(post_plans, "TEXT_PER_TASK", 100)
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    posts = [(i, "s", "the cat The dog the", ts, ts) for i in range(40)]
    for table, key, text in (("submissions", "sub_id", "title"), ("comments", "comment_id", "body")):
        spark.createDataFrame(posts, f"{key} long, subreddit string, {text} string, created_ts timestamp, retrieved_ts timestamp") \
            .write.parquet(f"{scratch}/{table}.parquet")
    spark.createDataFrame([("the", [1.0, 2.0]), ("dog", [3.0, 4.0])], "word string, vector array<float>") \
        .write.parquet(f"{scratch}/word_vectors.parquet")
    rows = post_plans.token_vectors(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 400 and len({r.task for r in rows}) > 8
    assert {(r.token, tuple(r.vector), r.known) for r in rows} == {
        ("the", (1.0, 2.0), True), ("The", (1.0, 2.0), True), ("dog", (3.0, 4.0), True), ("cat", (0.0, 0.0), False)}
    words = [(r.task, r.token.lower()) for r in rows]
    assert sum(a != b for a, b in zip(words, words[1:])) + 1 == len(set(words))


def test_matches_of_many_windows_are_counted_without_pairing_them(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    matches = spark.createDataFrame([("a", at(1, 5)), ("a", at(1, 5)), ("a", at(1, 9)), ("a", at(3, 0)), ("b", at(1, 1)), (None, at(1, 1))],
                                    "term string, ts timestamp")
    times = [(1, "a", at(1, 4)), (2, "a", at(1, 5)), (3, "a", at(2, 0)), (4, "a", at(3, 0)), (5, "b", at(9, 0)), (6, "c", at(9, 0)),
             (7, None, at(9, 0)), (8, "a", None), (2, "a", at(1, 5))]
    until = matches_until(matches, spark.createDataFrame(times, "id long, term string, ts timestamp"), ["term"])
    assert sorted((r.id, r.until) for r in until.collect()) == [(1, 0), (2, 2), (2, 2), (3, 3), (4, 4), (5, 1), (6, 0)]
    assert _plan(until).count("Join") == 1  # only of each day with the totals of the days before
