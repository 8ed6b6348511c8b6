"""Reports from folders of downloaded responses, and the fields that callers add."""

from __future__ import annotations

import os

import pytest

from forumpulse.plans import watchlist
from forumpulse.plans.annotations import payload_annotations
from forumpulse.plans.payloads import counts_files_report
from forumpulse.plans.watchlist import payload_files_report, payload_report
from forumpulse.sources.tables import Tables

from .conftest import rows_of


def _files(folder: str, texts: dict[int, str]) -> str:
    for number, text in texts.items():
        os.makedirs(f"{folder}/payload_id={number}")
        with open(f"{folder}/payload_id={number}/response.json", "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_count_files_give_one_row_per_bucket(spark, scratch):
    # Made-up responses: one over several lines, one with gaps, then an empty, a cut and a wrong one.
    files = _files(f"{scratch}/in", {
        1: '{"aggs": {"subreddit": [\n {"key": "a", "doc_count": 3, "bg_count": 9},\n {"key": "a", "doc_count": 1}]}}\n',
        2: '{"aggs": {"subreddit": [{"doc_count": 2, "bg_count": "7"}, {"key": "b", "bg_count": 1.5}]}, "data": []}',
        3: "", 4: '{"aggs": {"subreddit": [{"key": "c"', 5: '{"aggs": {"subreddit": [null]}}'})
    log = spark.createDataFrame([(n, "SC"[n % 2], " Acme ", None, "7d") for n in range(1, 7)],
                                "payload_id long, kind string, search_term string, frequency string, time_frame string")
    report = counts_files_report(files, log, f"{scratch}/out")
    assert report.columns == ["payload_id", "kind", "subreddit", "mention_count", "bg_count", "search_term",
                              "frequency", "time_frame", "load_ts"]
    got = sorted((tuple(row)[:6] for row in report.collect()), key=str)
    assert got == [(1, "C", "a", 1, None, "acme"), (1, "C", "a", 3, 9, "acme"),
                   (2, "S", "b", None, None, "acme"), (2, "S", None, 2, None, "acme")]
    assert "comment_count" in spark.read.json(f"{scratch}/out/comments").columns


def test_search_files_report_equals_the_report_from_the_table(spark, medium_dir, scratch):
    t = Tables(spark, medium_dir)
    files = _files(f"{scratch}/in", {row.payload_id: row.payload for row in t.search_payloads.collect()})
    log = t.search_payloads.select("payload_id", "kind", "search_term")
    got = payload_files_report(files, log, t.gazetteer, t.sentiment_training, f"{scratch}/out").drop("load_ts")
    want = payload_report(spark, medium_dir).drop("load_ts")
    assert got.columns == want.columns and want.count() > 0
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())
    misses = {row.reason for row in spark.read.json(f"{scratch}/out/misses").collect()}
    assert "malformed" in misses


def test_downloaded_files_are_opened_once(spark, small_dir, scratch, monkeypatch):
    t, read = Tables(spark, small_dir), []
    files = _files(f"{scratch}/in", {1: '{"data": [{"subreddit": "a", "body": "Acme"}]}', 2: ""})  # made-up responses
    for step in ("payload_misses", "report_on_payloads"):
        def noted(downloads, *rest, run=getattr(watchlist, step)):
            read.extend(downloads.inputFiles())
            return run(downloads, *rest)
        monkeypatch.setattr(watchlist, step, noted)
    log = spark.createDataFrame([(1, "C", "acme"), (2, "C", "acme")], "payload_id long, kind string, search_term string")
    payload_files_report(files, log, t.gazetteer, t.sentiment_training, f"{scratch}/out")
    assert read and not [path for path in read if "payload_id=" in path]


@pytest.fixture()
def response_dir(spark, small_dir, scratch):
    """A data folder with one made-up response; the lookup tables are those of the small data set."""
    payload = ('{"data": [{"subreddit": "a", "body": " Hi\\nAcme ", "score": -4, "flair": "x"}, {"body": "b", "score": "4"},'
               ' {"body": "b", "score": 1.5}, {"body": " "}, {"body": "b"}]}')
    spark.createDataFrame([(7, "C", "t", "a", None, payload)],
                          "payload_id long, kind string, search_term string, subreddit string, fetched_ts timestamp, "
                          "payload string").write.parquet(f"{scratch}/search_payloads.parquet")
    spark.createDataFrame([("Acme", "ORG")], "phrase string, label string").write.parquet(f"{scratch}/gazetteer.parquet")
    Tables(spark, small_dir).sentiment_training.write.parquet(f"{scratch}/sentiment_training.parquet")
    return scratch


def test_downloaded_posts_keep_their_document_and_fields(spark, response_dir):
    rows = payload_annotations(spark, response_dir).orderBy("position").collect()
    assert [(row.position, row.score) for row in rows] == [(0, -4), (1, None), (2, None), (4, None)]
    assert tuple(rows[0].document) == (0, 8, " Hi\nAcme ")
    assert (rows[0].tags, rows[0].chunks, rows[1].chunks) == (["O", "B-ORG"], ["Acme"], [])
    more = payload_annotations(spark, response_dir, {"flair": "string", "score": "double"}).orderBy("position").collect()
    assert [(row.flair, row.score) for row in more][:3:2] == [("x", -4.0), (None, 1.5)]
