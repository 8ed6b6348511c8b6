"""Analytics over the external model's finished annotations.

An annotated post is a current post with at least one annotation row of
the same kind and id.  Its entities are the distinct entity phrases over
all its rows (verbatim); its sentiment is positive when its labels include
positive but not negative, negative for the reverse, else none.

Annotations are reduced per post with skew-safe aggregations (distinct
entity rows and boolean flags, both combined on the map side), so a post
annotated many times never becomes one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.text import kept_normals, tokens
from forumpulse.functions.timeframe import utc
from forumpulse.operators import annotate as annotate_ops
from forumpulse.operators import posts as post_ops
from forumpulse.operators import sentiment as sentiment_ops
from forumpulse.operators.ranking import top_k_per_group
from forumpulse.sources.tables import Tables

KEYS = ["kind", "post_id"]
PERIOD_A = (dt.date(2026, 3, 1), dt.date(2026, 3, 8))
PERIOD_B = (dt.date(2026, 3, 8), dt.date(2026, 3, 15))
SPAN = (dt.date(2026, 3, 1), dt.date(2026, 3, 14))


def post_flags(annotations: DataFrame) -> DataFrame:
    """(kind, post_id, sentiment) of every annotated post id."""
    labels = F.col("finished_result_sentiment")
    flags = annotations.groupBy(*KEYS).agg(
        F.max(F.array_contains(labels, "positive")).alias("_pos"),
        F.max(F.array_contains(labels, "negative")).alias("_neg"))
    sentiment = (F.when(F.col("_pos") & ~F.col("_neg"), F.lit("positive"))
                  .when(F.col("_neg") & ~F.col("_pos"), F.lit("negative")).otherwise(F.lit("none")))
    return flags.select(*KEYS, sentiment.alias("sentiment"))


def entity_rows(annotations: DataFrame) -> DataFrame:
    """Distinct (kind, post_id, entity) over all annotation rows."""
    return (annotations.select(*KEYS, F.explode(F.array_distinct("finished_ner_converter")).alias("entity"))
                       .distinct())


def annotated_posts(t: Tables, columns=("subreddit", "author", "created_ts", "sub_id")) -> DataFrame:
    """Current posts having annotations, with the post's combined sentiment."""
    posts = post_ops.current_posts(t.submissions, t.comments, [*KEYS, *columns])
    return posts.join(post_flags(t.nlp_annotations), KEYS)


def annotated_entities(t: Tables, columns=("subreddit", "author", "created_ts")) -> DataFrame:
    """One row per (annotated post, entity) with the post's columns and sentiment."""
    return annotated_posts(t, columns).join(entity_rows(t.nlp_annotations), KEYS)


def _valid_author() -> Column:
    return F.when(post_ops.valid_author(F.col("author")), F.col("author"))


def _sentiment_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("sentiment") == "positive").alias("positive"),
            F.count_if(F.col("sentiment") == "negative").alias("negative")]


def entity_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct authors mentioning each entity per subreddit."""
    rows = annotated_entities(Tables(spark, data_dir), ("subreddit", "author"))
    return rows.groupBy("subreddit", "entity").agg(F.count(F.lit(1)).alias("posts"),
                                                   F.count_distinct(_valid_author()).alias("authors"))


def top_entities_per_subreddit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities of each subreddit."""
    rows = annotated_entities(Tables(spark, data_dir), ("subreddit",))
    counts = rows.groupBy("subreddit", "entity").agg(F.count(F.lit(1)).alias("posts"))
    top = top_k_per_group(counts, ["subreddit"], [F.col("posts").desc(), F.col("entity").asc()], k)
    return top.select("subreddit", F.col("rank").cast("int").alias("rank"), "entity", "posts")


def entity_cooccurrence(spark: SparkSession, data_dir: str, min_posts: int = 2) -> DataFrame:
    """Pairs of entities listed together in at least ``min_posts`` annotated posts."""
    rows = annotated_entities(Tables(spark, data_dir), ()).select(*KEYS, "entity")
    a = rows.select(*KEYS, F.col("entity").alias("entity_a"))
    b = rows.select(*KEYS, F.col("entity").alias("entity_b"))
    pairs = a.join(b, KEYS).filter(F.col("entity_a") < F.col("entity_b"))
    return (pairs.groupBy("entity_a", "entity_b").agg(F.count(F.lit(1)).alias("posts"))
                 .filter(F.col("posts") >= min_posts))


def entity_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest annotated post per (entity, subreddit), with the number of posts."""
    rows = annotated_entities(Tables(spark, data_dir), ("subreddit", "created_ts"))
    out = rows.groupBy("entity", "subreddit").agg(F.min(F.struct("created_ts", "post_id")).alias("_f"),
                                                  F.count(F.lit(1)).alias("posts"))
    return out.select("entity", "subreddit", F.col("_f.created_ts").alias("first_ts"),
                      F.col("_f.post_id").alias("first_post_id"), "posts")


def entity_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily annotated posts, positive and negative per entity, and the net share."""
    rows = annotated_entities(Tables(spark, data_dir), ("created_ts",))
    out = rows.groupBy("entity", F.to_date("created_ts").alias("day")).agg(*_sentiment_counts())
    return out.withColumn("net", (F.col("positive") - F.col("negative")) / F.col("posts"))


def entity_sentiment_rolling(spark: SparkSession, data_dir: str, start: dt.date = SPAN[0],
                             end: dt.date = SPAN[1], days: int = 7) -> DataFrame:
    """Rolling ``days``-day posts, positive, negative and positive share per entity and day."""
    rows = annotated_entities(Tables(spark, data_dir), ("created_ts",))
    daily = rows.groupBy("entity", F.to_date("created_ts").alias("day")).agg(*_sentiment_counts())
    calendar = (daily.select("entity").distinct()
                     .select("entity", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    # Days before the span still feed the first windows.
    history = daily.filter(F.col("day") <= F.lit(end))
    grid = calendar.join(history, ["entity", "day"], "full")
    w = (Window.partitionBy("entity").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0))
    rolled = grid.select("entity", "day",
                         *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c)
                           for c in ("posts", "positive", "negative")])
    rolled = rolled.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
    decided = F.col("positive") + F.col("negative")
    return rolled.select("entity", "day", F.col("posts").cast("bigint").alias("posts"),
                         F.col("positive").cast("bigint").alias("positive"),
                         F.col("negative").cast("bigint").alias("negative"),
                         F.when(decided > 0, F.col("positive") / decided).alias("positive_share"))


def sentiment_shift(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Change of the positive share per (entity, subreddit) from the first week to the second."""
    rows = annotated_entities(Tables(spark, data_dir), ("subreddit", "created_ts"))
    ts = F.col("created_ts")

    def in_period(p) -> Column:
        start, end = (F.lit(utc(dt.datetime.combine(day, dt.time()))) for day in p)
        return (ts >= start) & (ts < end)

    pos, neg = F.col("sentiment") == "positive", F.col("sentiment") == "negative"
    out = rows.groupBy("entity", "subreddit").agg(
        F.count_if(in_period(PERIOD_A) & pos).alias("pa"), F.count_if(in_period(PERIOD_A) & neg).alias("na"),
        F.count_if(in_period(PERIOD_B) & pos).alias("pb"), F.count_if(in_period(PERIOD_B) & neg).alias("nb"))
    out = out.filter((F.col("pa") + F.col("na") >= min_posts) & (F.col("pb") + F.col("nb") >= min_posts))
    share_a = F.col("pa") / (F.col("pa") + F.col("na"))
    share_b = F.col("pb") / (F.col("pb") + F.col("nb"))
    return out.select("entity", "subreddit", share_a.alias("share_a"), share_b.alias("share_b"),
                      (share_b - share_a).alias("shift"))


def entity_sentiment_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, positive and negative per entity and kind."""
    rows = annotated_entities(Tables(spark, data_dir), ())
    return rows.groupBy("entity", "kind").agg(*_sentiment_counts())


def author_entity_stance(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Authors writing about an entity in at least ``min_posts`` annotated posts."""
    rows = annotated_entities(Tables(spark, data_dir), ("author",)).filter(post_ops.valid_author(F.col("author")))
    out = rows.groupBy("author", "entity").agg(*_sentiment_counts())
    return out.filter(F.col("posts") >= min_posts)


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood of the annotated comments under each submission."""
    posts = annotated_posts(Tables(spark, data_dir), ("sub_id",)).filter(F.col("kind") == "C")
    out = posts.groupBy("sub_id").agg(F.count(F.lit(1)).alias("comments"),
                                      F.count_if(F.col("sentiment") == "positive").alias("positive"),
                                      F.count_if(F.col("sentiment") == "negative").alias("negative"))
    decided = F.col("positive") + F.col("negative")
    return out.withColumn("positive_share", F.when(decided > 0, F.col("positive") / decided))


def approx_entity_counts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy hitters: (subreddit, entity) pairs listed by at least ``share`` of the
    subreddit's annotated posts that have an entity.

    Counting is a combinable aggregation, so it costs about what a sketch
    would; the counts are exact, which the estimate's tolerance allows.
    """
    rows = annotated_entities(Tables(spark, data_dir), ("subreddit",))
    counts = rows.groupBy("subreddit", "entity").agg(F.count(F.lit(1)).alias("posts"))
    totals = (rows.select("subreddit", *KEYS).distinct().groupBy("subreddit")
                  .agg(F.count(F.lit(1)).alias("total")))
    out = counts.join(totals, "subreddit").filter(F.col("posts") >= F.col("total") * share)
    return out.select("subreddit", "entity", F.col("posts").cast("double").alias("posts_estimate"))


def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid authors per subreddit and day."""
    t = Tables(spark, data_dir)
    posts = post_ops.current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit", "author", "created_ts"])
    out = posts.groupBy("subreddit", F.to_date("created_ts").alias("day")).agg(
        F.approx_count_distinct(_valid_author(), rsd).alias("authors_estimate"))
    return out.withColumn("authors_estimate", F.col("authors_estimate").cast("double"))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the model's confidences per subreddit."""
    t = Tables(spark, data_dir)
    posts = post_ops.current_posts(t.submissions, t.comments, [*KEYS, "subreddit"])
    values = t.nlp_annotations.select(*KEYS, F.explode("finished_result_sentiment_metadata").alias("m"))
    values = (values.filter(F.col("m._1") == "confidence")
                    .select(*KEYS, F.col("m._2").try_cast("double").alias("v"))
                    .filter(F.col("v").isNotNull()))
    joined = values.join(posts, KEYS)
    out = joined.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("subreddit", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the gazetteer tagger's phrases with the model's entities, per kind."""
    t = Tables(spark, data_dir)
    posts = annotated_posts(t, ("text",)).filter(F.col("text").isNotNull())
    model_sets = (entity_rows(t.nlp_annotations).groupBy(*KEYS)
                  .agg(F.collect_set("entity").alias("model")))
    gazetteer = annotate_ops.build_gazetteer(t.gazetteer)
    ours = annotate_ops.with_mentions(annotate_ops.with_tokens(posts), gazetteer)
    ours = ours.select(*KEYS, F.array_distinct(F.transform("mentions", lambda m: m["phrase"])).alias("ours"))
    both = ours.join(model_sets, KEYS, "left").select(
        "kind", F.coalesce("model", F.array().cast("array<string>")).alias("model"), "ours")
    out = both.groupBy("kind").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.size("model")).cast("bigint").alias("model_phrases"),
        F.sum(F.size("ours")).cast("bigint").alias("our_phrases"),
        F.sum(F.size(F.array_intersect("model", "ours"))).cast("bigint").alias("shared"))
    return out.select("*",
                      F.when(F.col("our_phrases") > 0, F.col("shared") / F.col("our_phrases")).alias("precision"),
                      F.when(F.col("model_phrases") > 0, F.col("shared") / F.col("model_phrases")).alias("recall"))


def sentiment_agreement(spark: SparkSession, data_dir: str, k: int = sentiment_ops.DEFAULT_K) -> DataFrame:
    """Posts per (kind, model label, our label) over annotated posts with text."""
    t = Tables(spark, data_dir)
    posts = annotated_posts(t, ("text",)).filter(F.col("text").isNotNull())
    model = sentiment_ops.fit(t.sentiment_training, k)
    ours = sentiment_ops.post_sentiment(posts.select(*KEYS, "text"), model) \
        .select(*KEYS, F.col("sentiment").alias("our_label"))
    joined = posts.select(*KEYS, F.col("sentiment").alias("model_label")).join(ours, KEYS)
    return joined.groupBy("kind", "model_label", "our_label").agg(F.count(F.lit(1)).alias("posts"))


def gazetteer_gaps(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Entities that the external model finds in ``min_posts`` posts or more but the gazetteer lacks.

    A name is listed when its letters, word by word, equal those of a gazetteer
    phrase; case matters, padding and punctuation do not.
    """
    t = Tables(spark, data_dir)
    found = annotated_entities(t, ("subreddit",)).groupBy("entity").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("subreddit").alias("subreddits"))
    found = found.where(F.col("posts") >= min_posts).withColumn("words", kept_normals(tokens(F.col("entity"))))
    listed = t.gazetteer.select(kept_normals(tokens(F.col("phrase"))).alias("words")).distinct()
    return found.where(F.size("words") > 0).join(listed, "words", "left_anti").select("entity", "posts", "subreddits")
