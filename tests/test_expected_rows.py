"""Jobs on a few made-up posts, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forumpulse import schemas
from forumpulse.plans import activity, entities, posts, watchlist

SUBMISSIONS = "sub_id", "subreddit", "author", "title", "score", "created_ts", "retrieved_ts"
COMMENTS = "comment_id", "sub_id", "parent_id", "subreddit", "author", "body", "score", "created_ts", "retrieved_ts"
DATES = "created_ts", "retrieved_ts", "fetched_ts"


def day(number: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=number - 1)


@pytest.fixture()
def forum(spark, scratch):
    """Writes tables of (column names, rows); the other columns are null, tables not named are empty."""

    def write(**tables) -> str:
        for name, schema in schemas.TABLES.items():
            columns, rows = tables.get(name, ((), ()))
            filled = [tuple(dict(zip(columns, row)).get(field.name) for field in schema) for row in rows]
            spark.createDataFrame(filled, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def found(frame, *columns) -> set[tuple]:
    rows = [tuple(row) for row in (frame.select(*columns) if columns else frame).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_rejected_posts_and_their_reasons(spark, forum):
    folder = forum(
        submissions=(SUBMISSIONS, [(1, "a", "u", "fine", 1, day(3), day(4)), (2, "a", "u", " \t", 1, day(5), day(4)),
                                   (3, "a", "u", None, 1, day(3), day(4)), (3, "a", "u", "mended", 1, day(3), day(5))]),
        comments=(COMMENTS, [(10, 1, None, "a", "u", " [removed] ", 1, day(3), day(4)), (11, 9, None, "a", "u", "[Removed]", 1, day(3), day(4)),
                             (12, 1, 10, "a", "u", None, 1, day(2), day(4)), (13, 1, 10, "a", "u", "ok", 1, day(3), day(4))]))
    assert found(posts.posts_rejects(spark, folder), "kind", "post_id", "reason") == {
        ("S", 2, "blank_text"), ("S", 2, "created_after_retrieval"), ("C", 10, "removed_text"), ("C", 11, "orphan"),
        ("C", 12, "null_text"), ("C", 12, "early_reply")}


def _annotated(marks):
    """Comments from (day, entities, labels), with their annotations."""
    comments = [(n, 1, None, "a", "u", "text", 1, day(d), day(20)) for n, (d, _, _) in enumerate(marks)]
    annotations = [(n, "C", names, labels) for n, (_, names, labels) in enumerate(marks)]
    return {"comments": (COMMENTS, comments),
            "nlp_annotations": (("post_id", "kind", "finished_ner_converter", "finished_result_sentiment"), annotations)}


def test_rolling_week_of_an_entity(spark, forum):
    folder = forum(**_annotated([(1.5, ["Acme", "Acme"], ["positive"]), (3, ["Acme"], ["negative"]), (3.2, ["Acme"], ["positive", "negative"])]))
    rows = {row.day.day: (row.posts, row.positive, row.negative, row.positive_share)
            for row in entities.entity_sentiment_rolling(spark, folder).collect()}
    first, both, later = (1, 1, 0, 1.0), (3, 1, 1, 0.5), (2, 0, 1, 0.0)
    assert rows == {1: first, 2: first, **dict.fromkeys(range(3, 8), both), 8: later, 9: later, **dict.fromkeys(range(10, 15), (0, 0, 0, None))}


def test_mood_shift_between_the_weeks(spark, forum):
    first = [(7.99, ["Acme", "Bolt"], ["positive"])] * 4 + [(1, ["Acme"], ["negative"])]
    second = [(8, ["Acme", "Bolt"], ["negative"])] * 4 + [(14.99, ["Acme", "Bolt"], ["positive"])]
    folder = forum(**_annotated([*first, *second, (15, ["Acme"], ["positive"]), (2, ["Bolt"], ["na"])]))
    (row,) = entities.sentiment_shift(spark, folder).collect()  # Bolt has only four posts with a mood in the first week
    assert (row.entity, row.subreddit) == ("Acme", "a")
    assert (row.share_a, row.share_b, row["shift"]) == pytest.approx((0.8, 0.2, -0.6))


def test_first_replies(spark, forum):
    folder = forum(
        submissions=(SUBMISSIONS, [(1, "a", "u", "t", 1, day(3), day(4)), (2, "a", "u", "t", 1, day(3), day(4))]),
        comments=(COMMENTS, [(10, 1, None, "a", "v", "x", 1, day(4), day(5)), (11, 1, 10, "a", "w", "x", 1, day(3.5), day(5))]))
    rows = {row.sub_id: (row.comments, row.latency_seconds) for row in activity.reply_latency(spark, folder).collect()}
    assert rows[1] == (2, 43_200)


def test_report_of_a_stored_response(spark, forum):
    data = [{"subreddit": "a", "body": "Acme is great"}, {"subreddit": "a", "body": "awful Acme"}, {"subreddit": "a", "body": "acme is great"},
            {"subreddit": "b", "body": "great great Acme with Bolt"}, {"subreddit": "b", "title": "Acme is great"}]
    folder = forum(
        search_payloads=(("payload_id", "kind", "search_term", "subreddit", "fetched_ts", "payload"),
                         [(7, "C", "Acme", "a", day(3), json.dumps({"data": data})), (8, "C", "Bolt", "a", day(3), '{"data": []}')]),
        gazetteer=(("phrase", "label"), [("Acme", "ORG"), ("Bolt", "PER")]),
        sentiment_training=(("sample_id", "text", "sentiment"),
                            [(n, "it is great", "positive") for n in range(20)] + [(n, "it is awful", "negative") for n in range(20, 40)]))
    assert found(watchlist.payload_report(spark, folder), "payload_id", "kind", "subreddit", "named_entities", "entity_type",
                 "positive_count", "negative_count") == {
        (7, "C", "a", "Acme", "B-ORG", 1, 1), (7, "C", "b", "Acme", "B-ORG", 1, 0), (7, "C", "b", "Acme", "B-PER", 1, 0)}
