"""What each community talks about, learned from its posts without a watchlist."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.functions.text import kept_normals, tokens
from forumpulse.operators.posts import current_posts, is_removed_text
from forumpulse.operators.topic_model import fit_topics, with_topics
from forumpulse.sources.tables import Tables


def _with_terms(frame: DataFrame, counts: str) -> DataFrame:
    """``frame`` with the sparse vector ``counts`` as two arrays: the numbers of its words and how often each comes."""
    entries = F.unwrap_udt(counts)
    return frame.withColumns({"terms": entries["indices"], "amounts": entries["values"]}).drop(counts)


def discussion_topics(spark: SparkSession, data_dir: str, topics: int = 20, words_per_topic: int = 10,
                      vocabulary: int = 50_000, rounds: int = 20, seed: int = 1) -> DataFrame:
    """Each subreddit's share of every topic, with the topic's leading words.

    One topic model (latent Dirichlet allocation) is learned from the words of
    all current posts, so topics can be compared between communities.  Words
    of fewer than three letters, English function words, and words in fewer than
    three posts or in more than a fifth of them say nothing about a topic and are
    left out.  ``vocabulary`` bounds the size of the model: that many of the most
    frequent other words count one by one, and the rest share as many further
    features by hash, which have no name to lead a topic.  Every round learns
    from all posts.  A subreddit's share is the mean over its posts that
    have such words; ``rank`` orders its topics by it.
    """
    t = Tables(spark, data_dir)
    posts = current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit", "text"])
    words = F.filter(F.transform(kept_normals(tokens(F.col("text"))), F.lower), lambda w: F.length(w) >= 3)
    posts = posts.where(F.col("text").isNotNull() & ~is_removed_text(F.col("text"))).select(
        "kind", "post_id", "subreddit", words.alias("all_words"))
    posts = stored(StopWordsRemover(inputCol="all_words", outputCol="words").transform(posts).drop("all_words"))
    telling = stored(posts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                     .agg(F.count("word").alias("posts")).where(F.col("posts").between(3, posts.count() / 5)))
    frequent = telling.orderBy(F.col("posts").desc(), "word").limit(vocabulary).collect()
    names = [row["word"] for row in frequent]
    if not names:
        return spark.createDataFrame([], "subreddit string, topic int, rank int, share double, posts bigint, words array<string>")

    counter = CountVectorizerModel.from_vocabulary(names, inputCol="words", outputCol="counts")
    counted, size = _with_terms(counter.transform(posts), "counts"), len(names)
    if len(names) == vocabulary:
        last = frequent[-1]
        rest = telling.where((F.col("posts") < last["posts"]) | (F.col("posts") == last["posts"]) & (F.col("word") > last["word"]))
        others = (posts.select("kind", "post_id", F.explode("words").alias("word")).join(rest, "word")
                  .groupBy("kind", "post_id").agg(F.collect_list("word").alias("others")))
        hashed = HashingTF(numFeatures=vocabulary, inputCol="others", outputCol="hashed").transform(others)
        hashed = _with_terms(hashed, "hashed").select(
            "kind", "post_id", F.transform("terms", lambda i: i + vocabulary).alias("more_terms"), F.col("amounts").alias("more_amounts"))
        counted, size = counted.join(hashed, ["kind", "post_id"], "left"), 2 * vocabulary
        for column in ("terms", "amounts"):
            more = F.coalesce(f"more_{column}", F.slice(column, 1, 0))
            counted = counted.withColumn(column, F.concat(column, more))
    counted = stored(counted.where(F.size("terms") > 0).select("subreddit", "terms", "amounts"))
    weights = fit_topics(counted, size, topics, rounds, seed)
    leading = [(topic, [names[i] for i in np.argsort(-own[:len(names)], kind="stable")[:words_per_topic]])
               for topic, own in enumerate(weights.T)]

    means = F.array(*(F.avg(F.get("mix", F.lit(topic))) for topic in range(topics)))
    shares = (with_topics(counted, weights).groupBy("subreddit").agg(F.count("*").alias("posts"), means.alias("means"))
              .select("subreddit", "posts", F.posexplode("means").alias("topic", "share")))
    order = Window.partitionBy("subreddit").orderBy(F.col("share").desc(), "topic")
    return (shares.withColumn("rank", F.row_number().over(order))
            .join(spark.createDataFrame(leading, "topic int, words array<string>"), "topic")
            .select("subreddit", "topic", "rank", "share", "posts", "words"))
