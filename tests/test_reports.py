"""Report jobs (with their sinks) against reference SQL, ignoring the run's load timestamp."""

from __future__ import annotations

import pytest

from forumpulse.plans import sql, watchlist
from forumpulse.plans.resume import RunStopped

from .conftest import rows_of, run_duckdb


def test_payload_report_keeps_payloads_apart(spark, medium_dir):
    out = watchlist.payload_report(spark, medium_dir)
    keys = out.select("payload_id", "subreddit", "named_entities", "entity_type")
    assert keys.count() == keys.distinct().count()
    stored = run_duckdb(medium_dir, "SELECT payload_id, search_term FROM search_payloads")
    terms_by_payload = dict(zip(stored.payload_id, stored.search_term))
    for r in out.collect():
        assert r.named_entities == terms_by_payload[r.payload_id]


def test_resume_writes_each_search_once(spark, medium_dir, scratch):
    full = watchlist.watchlist_report(spark, medium_dir, out_path=f"{scratch}/full")
    with pytest.raises(RunStopped):
        watchlist.watchlist_report_resume(spark, medium_dir, run_id="r1", out_path=f"{scratch}/run", stop_after=3)
    resumed = watchlist.watchlist_report_resume(spark, medium_dir, run_id="r1", out_path=f"{scratch}/run")
    again = watchlist.watchlist_report_resume(spark, medium_dir, run_id="r1", out_path=f"{scratch}/run")
    cols = [c for c in full.columns if c != "load_ts"]
    want = rows_of(full.toPandas(), cols)
    assert rows_of(resumed.toPandas(), cols) == want
    assert rows_of(again.toPandas(), cols) == want
    assert set(resumed.select("run_id").distinct().toPandas().run_id) == {"r1"}


def test_report_sink_appends(spark, small_dir, scratch):
    from forumpulse.sources.sinks import read_report_json

    first = watchlist.watchlist_report(spark, small_dir, out_path=scratch).count()
    second = watchlist.watchlist_report(spark, small_dir, out_path=scratch).count()
    assert first == second
    stored = read_report_json(spark, f"{scratch}/report")
    assert stored.count() == 2 * first
    assert stored.select("load_ts").distinct().count() == 2


def test_stream_report_equals_batch_report(spark, small_dir, scratch):
    from forumpulse.streaming.plans import stream_watchlist_report

    batch = watchlist.watchlist_report(spark, small_dir, out_path=f"{scratch}/batch")
    live = stream_watchlist_report(spark, small_dir, out_path=f"{scratch}/live")
    again = stream_watchlist_report(spark, small_dir, out_path=f"{scratch}/live")
    cols = [c for c in batch.columns if c != "load_ts"]
    want = rows_of(batch.toPandas(), cols)
    assert len(want) > 0
    assert rows_of(live.toPandas(), cols) == want
    assert rows_of(again.toPandas(), cols) == want
