"""What makes posts positive or negative: words per entity, and a model that learns from every word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle
from forumpulse.functions.joins import attach, stored
from forumpulse.functions.text import features, tokens
from forumpulse.operators import naive_bayes
from forumpulse.operators import posts as post_ops
from forumpulse.operators import sentiment as sentiment_ops
from forumpulse.operators.ranking import top_k_per_group
from forumpulse.plans.entities import KEYS, annotated_posts, entity_rows
from forumpulse.session import work_path
from forumpulse.sources.tables import Tables


def sentiment_drivers(spark: SparkSession, data_dir: str, k: int = 10, min_posts: int = 5) -> DataFrame:
    """The ``k`` words of each entity that tell its positive posts from its negative ones.

    Each entity with ``min_posts`` posts of both kinds has its words weighed
    among its own posts.  The entity's own name is left out.
    """
    t = Tables(spark, data_dir)
    posts = annotated_posts(t, ("text",)).where("text IS NOT NULL AND sentiment <> 'none'")
    posts = posts.select(*KEYS, "sentiment", features(tokens(F.col("text"))).alias("words"))
    listed = stored(settle(posts, ["words"]).join(entity_rows(t.nlp_annotations), KEYS))
    positive, negative = (F.count_if(F.col("sentiment") == label) for label in ("positive", "negative"))
    entities = listed.groupBy("entity").agg(positive.alias("n_pos"), negative.alias("n_neg")).where(
        (F.col("n_pos") >= min_posts) & (F.col("n_neg") >= min_posts))

    others = F.array_except("words", features(tokens(F.col("entity"))))
    words = listed.select("entity", "sentiment", F.explode(others).alias("word")).groupBy("entity", "word").agg(
        positive.alias("df_pos"), negative.alias("df_neg")).where("df_pos + df_neg >= 2")
    weighed = sentiment_ops.with_weights(attach(words, entities, "entity", how="inner"))
    top = top_k_per_group(weighed, ["entity"], [F.desc("mi"), F.asc("word")], k)
    return top.select("entity", "rank", "word", "mi", "df_pos", "df_neg", "weight")


def sentiment_model_train(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Train a sentiment model on every word and word pair, and compare it with the word weights on held-out rows.

    Writes the model to ``<out>/model`` for later runs, and its label and
    confidence for every current post with text to ``<out>/posts``.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or work_path(spark, "sentiment_model")
    rows = stored(sentiment_ops.training_rows(t.sentiment_training))
    is_test = F.col("sample_id") % 5 == 0
    model = naive_bayes.train(rows.where(~is_test))
    model.save(spark, f"{out_path}/model")
    posts = post_ops.current_posts(t.submissions, t.comments, [*KEYS, "text"]).where("text IS NOT NULL")
    model.label(posts).select(*KEYS, "sentiment", "confidence").write.parquet(f"{out_path}/posts")

    trained = model.label(rows.where(is_test)).select("label", F.col("sentiment").alias("predicted"))
    columns = "label", "support", "predicted", "correct", "precision", "recall"
    return sentiment_ops.label_quality(trained).select(F.lit("trained").alias("model"), *columns).union(
        sentiment_ops.evaluate(t.sentiment_training).select(F.lit("word_weights"), *columns))
