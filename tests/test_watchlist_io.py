"""The search lists survive a CSV round trip verbatim."""

from __future__ import annotations

from forumpulse.operators.search import clean_watchlist
from forumpulse.sources.sinks import read_watchlist_lists, write_watchlist_csv

# Made-up watchlist rows, including incomplete and repeated ones.
ROWS = [
    ("S", " Acme ", "stocks"), ("S", "A, B", "stocks"), ("S", "007", "news"), ("C", 'say "hi"', "Ångvik"),
    ("C", "Acme", None), ("C", "", "x"), ("S", "007", "news"), ("C", "Café Lumière", "x"),
]


def test_watchlist_round_trip(spark, scratch):
    watchlist = spark.createDataFrame(ROWS, "kind string, search_term string, subreddit string")
    cleaned = clean_watchlist(watchlist)
    write_watchlist_csv(cleaned, scratch)
    back = read_watchlist_lists(spark, scratch)
    assert sorted(back.collect()) == sorted(cleaned.collect())
    assert back.count() == 5
    write_watchlist_csv(cleaned.filter("kind = 'S'"), scratch)
    assert read_watchlist_lists(spark, scratch).count() == 3
