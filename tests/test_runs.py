"""Jobs that build on earlier runs: refreshed annotations, report history and changed searches."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.posts import post_versions
from forumpulse.plans import history
from forumpulse.plans.annotations import refresh_annotations
from forumpulse.plans.posts import post_annotations
from forumpulse.plans.watchlist import watchlist_report
from forumpulse.sources.sinks import append_report_json
from forumpulse.sources.tables import Tables

from .conftest import rows_of

UTC = dt.timezone.utc


def _posts(spark, rows):
    """Rows of (id, subreddit, text, retrieval day)."""
    rows = [("C", number, sub, text, dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, day, tzinfo=UTC))
            for number, sub, text, day in rows]
    return spark.createDataFrame(rows, "kind string, post_id long, subreddit string, text string, created_ts timestamp, "
                                       "retrieved_ts timestamp")


def test_only_new_and_edited_posts_are_annotated_again(spark, small_dir, scratch):
    training = Tables(spark, small_dir).sentiment_training
    names = spark.createDataFrame([("Acme", "ORG")], "phrase string, label string")
    first = _posts(spark, [(1, "a", "Acme", 2), (2, "a", "Acme", 2), (3, "a", "Acme", 2), (4, "a", "Acme", 5), (5, "a", None, 2)])
    fetch = _posts(spark, [(1, "b", "Acme", 3), (2, "a", "acme", 3), (3, "a", None, 3), (4, "a", "old", 3), (5, "a", "now", 3),
                           (6, "a", "Acme!", 3), (6, "a", "Acme!", 3)])

    def refresh(rows):
        out = refresh_annotations(scratch, rows, names, training)
        return {row.post_id: (row.subreddit, row.chunks, row.refreshed) for row in out.collect()}

    assert refresh(first) == {number: ("a", ["Acme"], True) for number in (1, 2, 3, 4)}
    want = {1: ("b", ["Acme"], False), 2: ("a", [], True), 4: ("a", ["Acme"], False), 5: ("a", [], True),
            6: ("a", ["Acme"], True)}
    assert refresh(fetch) == want
    assert refresh(fetch) == {number: (sub, chunks, False) for number, (sub, chunks, _) in want.items()}


def test_a_version_left_unfinished_is_not_read(spark, small_dir, scratch):
    training = Tables(spark, small_dir).sentiment_training
    names = spark.createDataFrame([("Acme", "ORG")], "phrase string, label string")
    refresh_annotations(scratch, _posts(spark, [(1, "a", "Acme", 2), (2, "a", "Acme", 2)]), names, training)
    (Path(scratch) / "version=2").mkdir()  # as an interrupted write leaves it
    out = refresh_annotations(scratch, _posts(spark, [(3, "a", "Acme", 3)]), names, training)
    assert {row.post_id: row.refreshed for row in out.collect()} == {1: False, 2: False, 3: True}
    again = refresh_annotations(scratch, _posts(spark, [(3, "a", "Acme", 3)]), names, training)
    assert {row.post_id for row in again.collect()} == {1, 2, 3}


def test_refreshed_table_equals_annotating_everything(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    versions = post_versions(t.submissions, t.comments)
    early = F.col("retrieved_ts") < F.lit(dt.datetime(2026, 3, 8, tzinfo=UTC))
    refresh_annotations(scratch, versions.where(early), t.gazetteer, t.sentiment_training)
    got = refresh_annotations(scratch, versions.where(~early), t.gazetteer, t.sentiment_training)
    want = post_annotations(spark, small_dir)
    assert 0 < got.where("refreshed").count() < got.count()
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


def test_history_keeps_the_last_run_of_each_day(spark, scratch):
    def rows(*runs):
        return spark.createDataFrame(
            [(kind, "a", term, "B-ORG", count, 0.5, 0, 0.0, dt.datetime(2026, 3, day, hour, tzinfo=UTC))
             for kind, term, count, day, hour in runs],
            "kind string, subreddit string, named_entities string, entity_type string, positive_count long, "
            "positive_confidence_avg double, negative_count long, negative_confidence_avg double, load_ts timestamp")

    path = f"{scratch}/report"
    first = rows(("C", "x", 1, 2, 0), ("S", "y", 2, 2, 0))
    for run in (first, first, rows(("C", "x", 3, 3, 0), ("S", "y", 4, 3, 0)), rows(("C", "X", 5, 3, 23))):
        append_report_json(run, path)
    got = history.report_history(spark, path, f"{scratch}/history").collect()
    assert sorted((row.run_day.day, row.kind, row.named_entities, row.positive_count) for row in got) == [
        (2, "C", "x", 1), (2, "S", "y", 2), (3, "C", "X", 5)]


def test_searches_change_with_their_hits(spark):
    def hits(*rows):
        return spark.createDataFrame([("C", *row) for row in rows],
                                     "kind string, search_term string, subreddit string, post_id long, text_sha256 string")

    before = hits(("same", "a", 1, "t"), ("edited", "a", 1, "t"), ("gone", "a", 1, "t"), ("more", "a", 1, "t"))
    now = hits(("same", "a", 1, "t"), ("edited", "a", 1, "u"), ("more", "a", 1, "t"), ("more", "a", 2, "t"), ("new", "b", 1, "t"))
    changed = history.changed_searches(now, before)
    assert sorted(row.search_term for row in changed.collect()) == ["edited", "gone", "more", "new"]


@pytest.mark.parametrize("hours", [1, 12])
def test_previous_report_with_the_changes_is_the_present_report(spark, medium_dir, scratch, hours):
    t = Tables(spark, medium_dir)
    versions = post_versions(t.submissions, t.comments)
    earlier = dt.datetime(2026, 3, 15, tzinfo=UTC) - dt.timedelta(hours=hours)
    known = versions.where(F.col("retrieved_ts") <= F.lit(earlier))
    nothing = f"{scratch}/nothing"
    history.store_hits(history.search_hits(t, known.limit(0), earlier), nothing)
    previous = history.report_delta(t, known, nothing, f"{scratch}/previous", earlier).where("entity_type IS NOT NULL")
    delta = history.report_delta(t, versions, f"{scratch}/previous", f"{scratch}/hits")
    searches = ["kind", "subreddit", "named_entities"]
    merged = previous.join(delta, searches, "left_anti").unionByName(delta.where("entity_type IS NOT NULL")).drop("load_ts")
    present = watchlist_report(spark, medium_dir).drop("load_ts")
    assert rows_of(merged.select(*present.columns).toPandas()) == rows_of(present.toPandas())
