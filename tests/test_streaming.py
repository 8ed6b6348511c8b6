"""Streams give the batch result whatever the batch boundaries, and resume without repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forumpulse import schemas
from forumpulse.sources.merged import current_rows, merge_batch, newest_steps
from forumpulse.streaming import jobs

T0 = dt.datetime(2026, 3, 14, 10, 0, 0)
H = dt.timedelta(hours=1)

# Made-up comment rows: refetches, an exact copy, a late refetch, versions arriving out of order.
ROWS = [
    (1, 10, None, "s", "u1", "Acme is great", 5, T0, T0 + H),
    (1, 10, None, "s", "u1", "Acme is great", 7, T0, T0 + 2 * H),
    (1, 10, None, "s", "u1", "Acme is great", 7, T0, T0 + 2 * H),
    (2, 10, 1, "s", "u2", "nothing here", 1, T0, T0 + 10 * H),
    (2, 10, 1, "s", "u2", "acme again", 2, T0, T0 + 3 * H),
    (3, 11, None, "t", "u3", "ACME!", 1, T0, T0 + 7 * H),
    (4, 11, None, "t", None, None, 0, T0, T0 + H),
]


def _land(spark, folder, rows, files, prefix="part"):
    """Write ``rows`` into ``files`` parquet folders, in order, under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(rows) // files))
    for i in range(0, len(rows), size):
        part = spark.createDataFrame(rows[i:i + size], schemas.COMMENTS)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{prefix}{i:04d}")


def _watchlist(spark):
    return spark.createDataFrame([("C", "Acme", "s"), ("C", "acme", "t"), ("S", "Acme", "s")],
                                 "kind string, search_term string, subreddit string")


def test_dedupe_independent_of_batches_and_restart(spark, scratch):
    results = []
    for files in (1, 3, 7):
        land = f"{scratch}/land{files}"
        _land(spark, land, ROWS, files)
        out = f"{scratch}/out{files}"
        jobs.dedupe_comments(spark, f"{land}/*", out, base_path=land, max_files_per_trigger=1)
        jobs.dedupe_comments(spark, f"{land}/*", out, base_path=land, max_files_per_trigger=1)
        results.append(sorted(jobs.current_comments(spark, out).select("comment_id", "score", "body").collect()))
    assert results[0] == results[1] == results[2]
    assert [(r.comment_id, r.score) for r in results[0]] == [(1, 7), (2, 1), (3, 1), (4, 0)]


def test_hits_and_counts_resume_without_repeats(spark, scratch):
    land = f"{scratch}/land"
    _land(spark, land, ROWS[:4], 2)
    out_hits, out_counts = f"{scratch}/hits", f"{scratch}/counts"
    jobs.watch_comments(spark, f"{land}/*", _watchlist(spark), out_hits, base_path=land)
    jobs.count_terms(spark, f"{land}/*", _watchlist(spark), out_counts, base_path=land)
    _land(spark, land, ROWS[4:], 2, prefix="more")
    jobs.watch_comments(spark, f"{land}/*", _watchlist(spark), out_hits, base_path=land)
    jobs.count_terms(spark, f"{land}/*", _watchlist(spark), out_counts, base_path=land)
    hits = sorted((r.search_term, r.comment_id, r.first_retrieved_ts) for r in jobs.watched_hits(spark, out_hits).collect())
    assert hits == [("Acme", 1, T0 + H), ("Acme", 2, T0 + 3 * H), ("acme", 3, T0 + 7 * H)]
    counts = sorted((r.search_term, r.subreddit, r.mentions) for r in jobs.term_mention_counts(spark, out_counts).collect())
    assert counts == [("acme", "s", 2), ("acme", "t", 1)]


def test_newest_hits_follow_edits_whatever_the_batches(spark, scratch):
    far = 3_000_000  # in another range of ids
    rows = [(i, 1, None, "s", "u", "acme", 1, T0 + i * H, T0 + 50 * H) for i in (1, 2, 3, 4)]
    rows += [(4, 1, None, "s", "u", "[deleted]", 1, T0 + 4 * H, T0 + 60 * H), (3, 1, None, "s", "u", "old acme", 1, T0 + 3 * H, T0 + 40 * H),
             (far, 1, None, "s", "u", "Acme!", 1, T0 + 9 * H, T0 + 50 * H), (far, 1, None, "s", "u", None, 1, T0 + 9 * H, T0 + 60 * H),
             (5, 1, None, "s", "u", "nothing", 1, T0, T0 + 50 * H), (5, 1, None, "s", "u", "acme now", 1, T0, T0 + 60 * H),
             (6, 1, None, "elsewhere", "u", "acme", 1, T0 + 9 * H, T0 + 50 * H), (7, 11, None, "t", "u", "ACME!", 1, T0, T0 + 7 * H)]

    def hits(cap, batches):
        land, out = f"{scratch}/land{cap}{len(batches)}", f"{scratch}/out{cap}{len(batches)}"
        for number, batch in enumerate(batches):  # each batch is a run of its own, resumed from the checkpoint
            _land(spark, land, batch, 2, prefix=f"run{number}")
            jobs.keep_newest_hits(spark, f"{land}/*", _watchlist(spark), out, cap, base_path=land, max_files_per_trigger=1)
        return sorted((r.search_term, r.comment_id, r.retrieved_ts) for r in jobs.newest_hits(spark, out, cap).collect())

    want = [("Acme", 2, T0 + 50 * H), ("Acme", 3, T0 + 50 * H), ("acme", 7, T0 + 7 * H)]
    assert hits(2, [rows]) == hits(2, [rows[:4], rows[4:7], rows[7:]]) == hits(2, [rows[::-1][:5], rows[::-1][5:]]) == want
    assert [row[1] for row in hits(9, [rows])] == [1, 2, 3, 5, 7]


def test_alerts_ignore_late_rows_and_fire_once(spark, scratch):
    rows = [(100 + i, 1, None, "s", f"u{i}", "acme", 1, T0, T0 + H) for i in range(3)]
    rows += [(200, 1, None, "s", "late", "acme", 1, T0, T0 + 7 * H)]
    land = f"{scratch}/land"
    _land(spark, land, rows[:2], 1)
    out = f"{scratch}/alerts"
    jobs.alert_terms(spark, f"{land}/*", _watchlist(spark), out, threshold=2, base_path=land)
    _land(spark, land, rows[2:], 1, prefix="more")
    jobs.alert_terms(spark, f"{land}/*", _watchlist(spark), out, threshold=2, base_path=land)
    alerts = jobs.term_alerts(spark, out).collect()
    assert [(r.search_term, r.window_start, r.mentions) for r in alerts] == [("acme", T0, 3)]
    events = spark.read.parquet(f"{out}/events").select("search_term", "window_start").collect()
    assert len(events) == 1


def test_payload_stream_matches_batch(spark, scratch):
    from forumpulse.sources.payloads import search_payload_posts

    ts = dt.datetime(2026, 3, 10)
    rows = [(i, "C", "Acme", "s", ts, f'{{"data":[{{"subreddit":"s","body":"post {i}"}}]}}') for i in range(6)]
    rows.append((99, "C", "Acme", "s", ts, '{"data":[{"subr'))
    land = f"{scratch}/land"
    os.makedirs(land)
    for i in range(0, len(rows), 2):
        spark.createDataFrame(rows[i:i + 2], schemas.SEARCH_PAYLOADS).coalesce(1) \
            .write.parquet(f"{land}/p{i}")
    out = f"{scratch}/out"
    jobs.ingest_payloads(spark, f"{land}/*", out, base_path=land, max_files_per_trigger=1)
    jobs.ingest_payloads(spark, f"{land}/*", out, base_path=land, max_files_per_trigger=1)
    batch = search_payload_posts(spark.createDataFrame(rows, schemas.SEARCH_PAYLOADS))
    assert sorted(jobs.ingested_payload_posts(spark, out).collect()) == sorted(batch.collect())
    assert [r.payload_id for r in jobs.quarantined_payloads(spark, out).collect()] == [99]


def test_hourly_entities_over_batches_and_a_restart(spark, scratch):
    rows = [(1, ["Acme", "Acme", "Bolt"], ["positive"]), (2, ["Acme"], ["negative"]), (3, ["Acme"], ["positive", "negative"]), (4, [], ["positive"])]
    annotations = spark.createDataFrame(
        [("C", i, ["B-ORG"], names, labels, []) for i, names, labels in rows],
        "kind string, post_id long, finished_ner array<string>, finished_ner_converter array<string>, "
        "finished_result_sentiment array<string>, finished_result_sentiment_metadata array<struct<_1:string,_2:string>>")
    land, out = f"{scratch}/land", f"{scratch}/out"
    for part in (ROWS[:4], ROWS[4:]):  # comment 2 first comes too late, then on time; comment 3 is always late
        _land(spark, land, part, 2, prefix=f"part{len(part)}")
        jobs.entity_sentiment_hourly(spark, f"{land}/*", annotations, out, base_path=land, max_files_per_trigger=1)
    found = sorted(tuple(row) for row in jobs.hourly_entity_sentiment(spark, out).collect())
    assert found == [("Acme", T0, 2, 1, 1), ("Bolt", T0, 1, 1, 0)]


def test_a_merge_writes_only_what_its_batch_touches_and_can_be_repeated(spark, scratch):
    schema = "id long, n long"

    def merge(rows, step):
        merge_batch(spark.createDataFrame(rows, schema), scratch, schema, "id",
                    lambda r: r.groupBy("id").agg(F.max("n").alias("n")), step)
        return {tuple(row) for row in current_rows(spark, scratch, schema).collect()}

    assert merge([(1, 1), (2, 5), (5_000_000, 1), (None, 1)], 0) == {(1, 1), (2, 5), (5_000_000, 1), (None, 1)}
    want = {(1, 3), (2, 5), (3, 1), (5_000_000, 1), (None, 1)}
    assert merge([(1, 3), (2, 4), (3, 1)], 1) == merge([(1, 3), (2, 4), (3, 1)], 1) == want
    assert newest_steps(spark, scratch) == {-1: 0, 0: 1, 5: 0}
    assert merge([], 2) == want
