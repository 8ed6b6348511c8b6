"""Inputs and settings that must not change results silently: time zones, damaged JSON, missing and damaged tables."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.annotate import build_gazetteer, with_mentions, with_tokens
from forumpulse.operators.components import connected_components
from forumpulse.plans.payloads import SERIES, previous_in_series
from forumpulse.plans.resume import run_report_buckets
from forumpulse.session import work_path
from forumpulse.sources import payloads
from forumpulse.sources.tables import read_or_empty

ZONE_SCRIPT = """
import datetime as dt
from forumpulse.operators.report import load_stamp, run_timestamp
from forumpulse.operators.search import as_of_literal
from forumpulse.session import build_session
spark = build_session("local[1]")
one = load_stamp(spark.range(1), run_timestamp()).select(
    as_of_literal(None).cast("string"), as_of_literal("2026-03-01 12:00:00").cast("string"),
    as_of_literal(dt.datetime(2026, 3, 2)).cast("string"), "load_ts").selectExpr("*", "abs(unix_micros(load_ts) - unix_micros(now())) < 6e8")
print("ROW", *one.drop("load_ts").first(), sep="|")
"""


def test_times_do_not_depend_on_the_machines_zone():
    run = subprocess.run([sys.executable, "-c", ZONE_SCRIPT], env=os.environ | {"TZ": "America/New_York"}, cwd=os.getcwd(),
                         capture_output=True, text=True, timeout=120)
    assert "ROW|2026-03-15 00:00:00|2026-03-01 12:00:00|2026-03-02 00:00:00|True" in run.stdout, run.stderr[-2000:]


# Deliberately damaged payloads, made up for the test.
@pytest.mark.parametrize(("payload", "malformed"), [
    ('{"data": [{"subreddit": "a", "title": "x"}]}', False), ('{"data": []}', False), ('{"error": "none"}', False),
    ("{'data': []}", True), ('{"data": []} junk', True), ('{"data": []}]} junk', True), ('{"data": []}]}', True),
    ('{"data": []}],"end":""}', True), ('{"data": [null]}', True), ('{"data": NaN}', True),
    ('{"data": [{"subreddit": "a"', True), ('{"data": "oops"}', True), ("", True), (None, True),
])
def test_search_payloads_are_strict_json(spark, payload, malformed):
    frame = spark.createDataFrame([(1, payload)], "payload_id long, payload string")
    assert payloads.parse_search_payloads(frame).first().malformed is malformed


@pytest.mark.parametrize(("payload", "malformed"), [
    ('{"aggs": {"subreddit": [{"key": "a", "doc_count": 3}]}}', False), ('{"aggs": {"subreddit": [null]}}', True),
    ("{'aggs': {'subreddit': []}}", True), ('{"aggs": {"subreddit": []}} x', True),
])
def test_count_payloads_are_strict_json(spark, payload, malformed):
    frame = spark.createDataFrame([(1, payload)], "payload_id long, payload string")
    assert payloads.parse_count_payloads(frame).first().malformed is malformed


def test_a_series_without_key_keeps_its_rows(spark):
    rows = [("S", "t", "1d", None, day, day) for day in (1, 2, 3)]
    frame = spark.createDataFrame(rows, "kind string, search_term string, time_frame string, subreddit string, day int, n int")
    found = previous_in_series(frame, SERIES, ["day"], "n", F.col("day")).orderBy("day").collect()
    assert [(r.n, r.prev_n) for r in found] == [(1, None), (2, 1), (3, 2)]


def test_nested_phrases_give_equal_entities_for_shipped_and_joined_gazetteers(spark):
    names = spark.createDataFrame([(p, "ORG") for p in ("Alpha Beta Gamma", "Alpha", "Beta", "Gamma")], "phrase string, label string")
    posts = with_tokens(spark.createDataFrame([(1, "see Alpha Beta Gamma now")], "post_id long, text string"))
    tags = [with_mentions(posts, build_gazetteer(names, max_rows=limit), ["post_id"]).first().tags for limit in (10, 2)]
    assert tags[0] == tags[1] == ["O", "B-ORG", "I-ORG", "I-ORG", "O"]


def test_only_a_missing_table_counts_as_empty(spark):
    path = work_path(spark, "rows")
    assert read_or_empty(spark, path, "a int").count() == 0
    spark.createDataFrame([("not parquet",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_or_empty(spark, path, "a int").collect()


def test_a_restart_with_other_settings_is_refused(spark):
    rows = spark.createDataFrame([("S", f"s{i}", "x") for i in range(9)], "kind string, subreddit string, named_entities string")
    path = work_path(spark, "run")
    with pytest.raises(RuntimeError, match="stopped"):
        run_report_buckets(spark, rows, path, "run", buckets=4, stop_after=1)
    with pytest.raises(ValueError, match="4 buckets"):
        run_report_buckets(spark, rows, path, "run", buckets=3)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(chain.union(spark.createDataFrame([(9000, 9001)], "src long, dst long")))
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 3001), (9000, 2)}
