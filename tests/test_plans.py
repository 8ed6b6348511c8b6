"""Plan shape of the report path, and properties of the one-plan report."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumpulse.operators import annotate, search
from forumpulse.operators.posts import current_posts, post_versions
from forumpulse.operators.report import annotate_posts, sentiment_report
from forumpulse.operators.sentiment import fit
from forumpulse.plans import watchlist
from forumpulse.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian(spark, small_dir):
    report, misses = watchlist.build_watchlist_report(spark, small_dir)
    for df in (report, misses, watchlist.watchlist_hits(spark, small_dir)):
        plan = _plan(df)
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert banned not in plan


def test_one_plan_report_equals_union_of_single_searches(spark, small_dir):
    t = Tables(spark, small_dir)
    versions = post_versions(t.submissions, t.comments).select(
        "kind", "post_id", "subreddit", "text", "created_ts", "retrieved_ts")
    searches = search.clean_watchlist(t.watchlist)
    gaz, model = annotate.build_gazetteer(t.gazetteer), fit(t.sentiment_training)

    def report_for(s):
        hits = search.watchlist_hits(s, versions, extra_columns=("text",))
        return sentiment_report(annotate_posts(hits, gaz, model), ["kind", "subreddit"], None).drop("load_ts")

    whole = sorted(report_for(searches).collect())
    keys = [r for r in searches.collect()]
    hit_keys = {(r.kind, r.subreddit, r.named_entities) for r in whole}
    chosen = [k for k in keys if (k.kind, k.subreddit, k.search_term) in hit_keys][:3]
    assert chosen
    parts = []
    for k in chosen:
        one = spark.createDataFrame([k], searches.schema)
        parts.extend(report_for(one).collect())
    subset = sorted(r for r in whole if (r.kind, r.subreddit, r.named_entities)
                    in {(k.kind, k.subreddit, k.search_term) for k in chosen})
    assert sorted(parts) == subset


def test_annotation_properties(spark, small_dir):
    t = Tables(spark, small_dir)
    posts = current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit", "text"])
    gaz, model = annotate.build_gazetteer(t.gazetteer), fit(t.sentiment_training)
    a = annotate_posts(posts, gaz, model)
    b = annotate_posts(posts.repartition(7, "subreddit"), gaz, model)
    cols = ["kind", "post_id", "tags", "chunks", "sentiment", "confidence"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    tok = annotate.with_tokens(posts.filter(F.col("text").isNotNull()))
    tagged = annotate.with_mentions(tok, gaz)
    assert tagged.filter(F.size("tags") != F.size("_kn")).count() == 0
    assert a.filter(~F.col("sentiment").isin("positive", "negative", "na")).count() == 0
