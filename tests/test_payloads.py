"""Parsing of raw search and count responses, including broken ones."""

from __future__ import annotations

import datetime as dt

from forumpulse.sources.payloads import count_buckets, payload_misses, search_payload_posts

TS = dt.datetime(2026, 3, 10)

# Made-up service responses, several of them deliberately broken.
PAYLOADS = [
    (1, "S", '{"data":[{"subreddit":"a","title":"x","extra":1}]}'),
    (2, "C", '{"data":[{"subreddit":"a","body":"x\\ny"}]}'),
    (3, "S", '{"data":[]}'),
    (4, "S", '{"error":"no title"}'),
    (5, "S", '{"data":[{"subreddit":"a"}]}'),
    (6, "S", '{"data":[{"subreddit":"a","title":"x"},{"subr'),
    (7, "S", '{"data":"oops"}'),
    (8, "C", '{\n  "data": [\n    {"subreddit": "b", "body": "same"},\n    {"subreddit": "b", "body": "same"}\n  ]\n}'),
    (9, "C", '{"data":[{"subreddit":"b","body":"   "}]}'),
]


def _payloads(spark):
    return spark.createDataFrame([(i, k, "Acme", "a", TS, p) for i, k, p in PAYLOADS],
                                 "payload_id long, kind string, search_term string, subreddit string, "
                                 "fetched_ts timestamp, payload string")


def test_search_payload_posts(spark):
    rows = sorted((r.payload_id, r.position, r.subreddit, r.text) for r in search_payload_posts(_payloads(spark)).collect())
    assert rows == [(1, 0, "a", "x"), (2, 0, "a", "x\ny"), (8, 0, "b", "same"), (8, 1, "b", "same")]


def test_payload_misses_reasons(spark):
    got = {r.payload_id: r.reason for r in payload_misses(_payloads(spark)).collect()}
    assert got == {3: "empty", 4: "no_data", 5: "no_text", 6: "malformed", 7: "malformed", 9: "no_text"}


def test_count_buckets(spark):
    df = spark.createDataFrame(
        [(1, "C", " Acme ", "day", "7d", TS, '{"aggs":{"subreddit":[{"key":"a","doc_count":3,"bg_count":9}]}}'),
         (2, "S", "x", None, "24h", TS, '{"aggs":{"subreddit":[]}}'),
         (3, "S", "x", None, "24h", TS, '{"error":"x"}'),
         (4, "S", "x", None, "24h", TS, '{"aggs":{"subreddit":[{"key":"a","doc')],
        "payload_id long, kind string, search_term string, frequency string, time_frame string, "
        "fetched_ts timestamp, payload string")
    rows = [(r.kind, r.subreddit, r.mention_count, r.search_term, r.frequency, r.time_frame)
            for r in count_buckets(df).collect()]
    assert rows == [("C", "a", 3, "acme", "day", "7d")]


def test_payload_files_drop_malformed_documents(spark, scratch):
    from forumpulse.sources.payloads import read_count_payload_files, read_search_payload_files

    docs = {
        "a.json": '{"data": [{"subreddit": "a", "title": "x", "extra": 1},\n {"subreddit": "b", "title": "y"}]}',
        "b.json": '{"data": [{"subreddit": "a", "title": "x"}, {"subr',
        "c.json": '{"data": []}',
    }
    for name, text in docs.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in read_search_payload_files(spark, scratch, "S").collect())
    assert rows == [("a", "x"), ("b", "y")]
    counts_dir = f"{scratch}/counts"
    import os

    os.makedirs(counts_dir)
    with open(f"{counts_dir}/c.json", "w", encoding="utf-8") as fh:
        fh.write('{"aggs": {"subreddit": [{"key": "a", "doc_count": 3, "bg_count": 9}]}, "data": []}')
    assert [tuple(r) for r in read_count_payload_files(spark, counts_dir).collect()] == [("a", 3)]
    import pytest

    with pytest.raises(ValueError):
        read_search_payload_files(spark, scratch, "X")


def test_previous_in_series_across_days(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from forumpulse.plans.payloads import previous_in_series

    rnd = random.Random(5)
    rows = [("s1" if i % 3 else "s2", dt.datetime(2026, 3, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 6)), i,
             rnd.randrange(0, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "series string, ts timestamp, id long, v long")
    got = previous_in_series(df, ["series"], ["ts", "id"], "v", F.to_date("ts"))
    w = Window.partitionBy("series").orderBy("ts", "id")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(got.select("series", "id", "prev_v").collect()) == sorted(want.select("series", "id", "prev_v").collect())
