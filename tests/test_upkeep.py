"""Gaps between downloads, deletions, rising phrases, and what the trained sentiment model learns."""

from __future__ import annotations

import pytest

from forumpulse.operators import naive_bayes
from forumpulse.plans import deletions, payloads, sentiment

from .test_expected_rows import COMMENTS, SUBMISSIONS, day, forum, found

PAYLOADS = "payload_id", "kind", "search_term", "subreddit", "fetched_ts", "payload"


def utc_naive(number: float):
    return day(number).replace(tzinfo=None)


def test_download_gaps(spark, forum):
    full = '{"data":[' + ",".join(['{"title":"x"}'] * 500) + "]}"
    responses = [("a", 1, '{"data":[]}'), ("A ", 1.5, '{"data":[]}'), ("a", 4, '{"data":[{"title":"x"}]}'), ("a", 6, full),
                 ("b", 3, "not json"), ("b", 5, "{}"), ("c", 2, '{"data":[]}'), ("c", 3, '{"data":[]}')]
    rows = [(n, "S", term, "sub", day(at), payload) for n, (term, at, payload) in enumerate(responses)]
    gaps = {("a", 1.5, 3), ("a", 4, 6), ("b", 2, 5)}
    expected = {("S", term, "sub", utc_naive(start), utc_naive(end)) for term, start, end in gaps}
    assert found(payloads.download_gaps(spark, forum(search_payloads=(PAYLOADS, rows)))) == expected


def test_deleted_fields_are_withheld_in_every_version(spark, forum, tmp_path):
    folder = forum(
        submissions=(("sub_id", "author", "title", "selftext", "retrieved_ts"), [
            (1, "ann", "kept", "secret", day(1)), (1, "ann", "edited", "secret", day(2)), (1, "ann", "edited", " [removed] ", day(3)),
            (2, "[deleted]", "back again", None, day(1)), (2, "bob", "back again", None, day(2)),
            (3, "[deleted]", "[Deleted]", None, day(1))]),
        comments=(("comment_id", "author", "body", "retrieved_ts"), [
            (1, "cy", "my name", day(1)), (1, "cy", "my name", day(1)), (1, "[deleted]", "[deleted]", day(2)),
            (2, "di", "[removed]", day(1))]),
        nlp_annotations=(("kind", "post_id", "finished_ner"), [
            ("C", 1, ["O"]), ("C", 1, ["O"]), ("C", 2, ["O"]), ("S", 1, ["O"]), ("S", 2, ["O"])]))
    out = str(tmp_path / "cleaned")
    changes = deletions.deletions_apply(spark, folder, out)
    assert found(changes) == {("S", 1, 2, 0), ("C", 1, 1, 2), ("C", 2, 0, 1)}
    cleaned = spark.read.parquet(f"{out}/submissions.parquet")
    assert found(cleaned.where("sub_id = 1"), "author", "title", "selftext", "retrieved_ts") == {
        ("ann", title, " [removed] ", utc_naive(at)) for title, at in (("kept", 1), ("edited", 2), ("edited", 3))}
    assert spark.read.parquet(f"{out}/comments.parquet").count() == 4
    assert found(spark.read.parquet(f"{out}/nlp_annotations.parquet"), "kind", "post_id") == {("S", 1), ("S", 2)}
    assert deletions.deletions_apply(spark, out).isEmpty()


def test_words_that_drive_sentiment_leave_out_the_name(spark, forum):
    posts = [(n, "s", "u", "Acme is great" if n < 5 else "Acme is slow", 1, day(2), day(3)) for n in range(10)]
    notes = [("S", n, ["Acme"], ["positive" if n < 5 else "negative"]) for n in range(10)]
    folder = forum(submissions=(SUBMISSIONS, posts),
                   nlp_annotations=(("kind", "post_id", "finished_ner_converter", "finished_result_sentiment"), notes))
    rows = sentiment.sentiment_drivers(spark, folder)
    assert found(rows, "entity", "rank", "word", "mi", "df_pos", "df_neg") == {
        ("Acme", 1, "great", 0.693147181, 5, 0), ("Acme", 2, "slow", 0.693147181, 0, 5), ("Acme", 3, "is", 0.0, 5, 5)}


@pytest.mark.parametrize("labels", [("positive", "negative"), ("negative",), ()])
def test_trained_sentiment_labels_every_row_and_can_be_loaded(spark, forum, tmp_path, labels):
    texts = {"positive": "what a great plan", "negative": "not a good plan"}
    rows = [(n, texts[labels[n % len(labels)]], labels[n % len(labels)]) for n in range(100 if labels else 0)]
    folder = forum(sentiment_training=(("sample_id", "text", "sentiment"), rows),
                   submissions=(SUBMISSIONS, [(1, "s", "u", "Great!", 1, day(2), day(3)), (2, "s", "u", None, 1, day(2), day(3))]))
    out = str(tmp_path / "model")
    result = sentiment.sentiment_model_train(spark, folder, out).where("model = 'trained'").collect()
    assert sum(r.support for r in result) == sum(r.predicted for r in result) == sum(r.correct for r in result) == len(rows) // 5
    assert spark.read.parquet(f"{out}/posts").count() == 1
    again = naive_bayes.load(spark, f"{out}/model").label(spark.createDataFrame([("a great plan",), ("",)], "text string"))
    assert [r.sentiment for r in again.collect()][0] == ("negative" if labels == ("negative",) else "positive")
