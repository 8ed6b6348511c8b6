"""Search window, cap and the current-version rule."""

from __future__ import annotations

import datetime as dt

from forumpulse.operators import search
from forumpulse.operators.search import match_terms, search_coverage, search_matches, watchlist_hits

AS_OF = dt.datetime(2026, 3, 15)
DAY = dt.timedelta(days=1)


def _versions(spark, rows):
    return spark.createDataFrame(rows, "kind string, post_id long, subreddit string, text string, "
                                       "created_ts timestamp, retrieved_ts timestamp")


def test_window_bounds_and_current_version(spark):
    searches = spark.createDataFrame([("C", "acme", "s")], "kind string, search_term string, subreddit string")
    # Made-up post versions around the window edges.
    rows = [
        ("C", 1, "s", "ACME's plan", AS_OF - DAY, AS_OF),             # exactly 24h old: out
        ("C", 2, "s", "acme", AS_OF, AS_OF),                          # at as_of: in
        ("C", 3, "s", "Acmeville", AS_OF - DAY / 2, AS_OF),           # not a whole word
        ("C", 4, "s", "acme", AS_OF - DAY / 2, AS_OF),                # old version matches ...
        ("C", 4, "s", "[deleted]", AS_OF - DAY / 2, AS_OF + DAY),     # ... current one does not
        ("C", 5, "s", "nothing", AS_OF - DAY / 2, AS_OF),             # old version does not match ...
        ("C", 5, "s", "Acme!", AS_OF - DAY / 2, AS_OF + DAY),         # ... current one does
        ("C", 5, "s", "Acme!", AS_OF - DAY / 2, AS_OF + DAY),         # exact copy
        ("S", 6, "s", "acme", AS_OF, AS_OF),                          # other kind
        ("C", 7, "S", "acme", AS_OF, AS_OF),                          # subreddit case differs
    ]
    hits = watchlist_hits(searches, _versions(spark, rows), AS_OF)
    assert sorted(r.post_id for r in hits.collect()) == [2, 5]


def test_cap_keeps_newest(spark):
    searches = spark.createDataFrame([("C", "acme", "s")], "kind string, search_term string, subreddit string")
    ts = AS_OF - DAY / 2
    rows = [("C", i, "s", "acme", ts, ts) for i in range(1, 6)] + [("C", 9, "s", "acme", ts - DAY / 4, ts)]
    hits = watchlist_hits(searches, _versions(spark, rows), AS_OF, cap=2)
    assert sorted(r.post_id for r in hits.collect()) == [4, 5]
    cov = search_coverage(searches, search_matches(searches, _versions(spark, rows), AS_OF), cap=2).first()
    assert (cov.matches, cov.kept, cov.capped) == (6, 2, True)


def test_terms_without_letters_match_nothing(spark):
    searches = spark.createDataFrame([("C", "!!", "s"), ("C", "   ", "s")],
                                     "kind string, search_term string, subreddit string")
    rows = [("C", 1, "s", "!! wow !!", AS_OF, AS_OF), ("C", 2, "s", "", AS_OF, AS_OF)]
    assert watchlist_hits(searches, _versions(spark, rows), AS_OF).count() == 0


def test_terms_match_whole_words_once_per_post(spark):
    posts = spark.createDataFrame(
        [("C", 1, "Acme's big ACME, acme!"), ("S", 2, "big acmes"), ("C", 3, "the big-acme s"), ("C", 4, None), ("C", 5, "!"),
         ("S", 6, "acme")], "kind string, post_id long, text string")
    terms = [("C", "acme"), ("C", "big acme"), ("C", "Acme s"), ("S", "acme"), ("C", "?"), ("C", "acme s big acme acme acme")]
    terms = spark.createDataFrame(terms, "kind string, search_term string")
    got = sorted((r.post_id, r.search_term) for r in match_terms(posts, terms, kind_col="kind").collect())
    assert got == [(1, "Acme s"), (1, "acme"), (1, "big acme"), (3, "Acme s"), (3, "acme"), (3, "big acme"), (6, "acme")]


def test_long_term_lists_do_not_grow_the_plan(spark):
    posts = spark.createDataFrame([(1, "see term 59999 and term 7")], "post_id long, text string")
    few, many = (spark.range(n).selectExpr("concat('term ', id) AS search_term") for n in (10, 60_000))
    plans = [match_terms(posts, terms)._jdf.queryExecution().optimizedPlan().toString() for terms in (few, many)]
    assert abs(len(plans[0]) - len(plans[1])) < 100
    assert sorted(r.search_term for r in match_terms(posts, many).collect()) == ["term 59999", "term 7"]


def test_following_words_are_compared_only_where_a_term_begins(spark, monkeypatch):
    posts = spark.createDataFrame([(1, "New York, new york city"), (2, "a new city; York"), (3, "new")], "post_id long, text string")
    terms = spark.createDataFrame([("new york",), ("New York City",), ("york",), ("city york new",)], "search_term string")
    expected = [(1, "New York City"), (1, "new york"), (1, "york"), (2, "york")]
    found = match_terms(posts, terms)
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.post_id, r.search_term) for r in found.collect()) == expected
    monkeypatch.setattr(search, "MAX_BROADCAST_TERMS", 2)  # a list too long to send to every task
    assert sorted((r.post_id, r.search_term) for r in match_terms(posts, terms).collect()) == expected
