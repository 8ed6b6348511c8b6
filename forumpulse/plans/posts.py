"""Post-level jobs: the posts table, validation, tokens, vectors, tagging and sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle
from forumpulse.functions.lookup import fits_broadcast
from forumpulse.functions.text import fold_core, has_letter, has_word_char, is_blank, tokens
from forumpulse.operators import annotate as annotate_ops
from forumpulse.operators import posts as post_ops
from forumpulse.operators import sentiment as sentiment_ops
from forumpulse.operators.ranking import global_index
from forumpulse.operators.report import annotate_posts
from forumpulse.operators.similarity import near_duplicate_pairs
from forumpulse.session import work_path
from forumpulse.sources.merged import current_rows, merge_batch
from forumpulse.sources.search_index import index_entries, update_index
from forumpulse.sources.tables import Tables

POSTS_TABLE_COLUMNS = ["kind", "post_id", "sub_id", "parent_id", "subreddit", "author", "text", "score",
                       "created_ts", "retrieved_ts", "versions"]


def _current(t: Tables, columns) -> DataFrame:
    return post_ops.current_posts(t.submissions, t.comments, columns)


def posts_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current version of every post with its version count, written partitioned by kind and day."""
    t = Tables(spark, data_dir)
    posts = post_ops.posts_table(t.submissions, t.comments).select(*POSTS_TABLE_COLUMNS)
    out_path = out_path or work_path(spark, "posts")
    post_ops.write_posts_table(posts, out_path)
    return spark.read.parquet(out_path).select(*POSTS_TABLE_COLUMNS)


def search_index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Where each word stands in every current post: the contents of the search index that this job writes or updates."""
    t = Tables(spark, data_dir)
    index_path = index_path or work_path(spark, "search_index")
    update_index(index_path, post_ops.post_versions(t.submissions, t.comments))
    return index_entries(spark, index_path)


def posts_rejects(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine rows of current posts failing validation, written as a table."""
    t = Tables(spark, data_dir)
    posts = _current(t, ["kind", "post_id", "sub_id", "text", "created_ts", "retrieved_ts"])
    subs = post_ops.current_posts(t.submissions, None, ["kind", "post_id", "created_ts"]) \
        .select(F.col("post_id").alias("sub_id"), "created_ts")
    rejects = post_ops.post_rejects(posts, subs)
    out_path = out_path or work_path(spark, "posts_rejects")
    rejects.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def removal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deleted or removed posts per kind, subreddit and UTC day."""
    t = Tables(spark, data_dir)
    return post_ops.removal_rates(_current(t, ["kind", "post_id", "subreddit", "text", "created_ts"]))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every current post: pos, token, normal and code-point offsets."""
    t = Tables(spark, data_dir)
    return annotate_ops.post_tokens(_current(t, ["kind", "post_id", "text"]))


def _raw_tokens(posts: DataFrame) -> DataFrame:
    """(kind, post_id, [subreddit,] pos, token) without offsets."""
    keep = [c for c in ("kind", "post_id", "subreddit") if c in posts.columns]
    return (posts.filter(F.col("text").isNotNull())
                 .select(*keep, F.posexplode_outer(tokens(F.col("text"))).alias("pos", "token"))
                 .filter(F.col("pos").isNotNull())
                 .withColumn("pos", F.col("pos").cast("int")))


def _vectors(t: Tables) -> tuple[DataFrame, int]:
    vectors = t.word_vectors
    dim = vectors.agg(F.max(F.size("vector")).alias("d")).first()["d"] or 0
    return vectors, int(dim)


# Characters of text whose tokens one task writes with their vectors.
TEXT_PER_TASK = 4_000_000


def token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw token with the vector of its lower-cased form, zeros when unknown.

    The rows take many times the room of the texts, so the posts are dealt out by the
    length of their texts.  Within a task equal words stand together: stored files then
    hold each vector in little room, and are written faster.
    """
    t = Tables(spark, data_dir)
    vectors, dim = _vectors(t)
    length = post_ops.post_versions(t.submissions, t.comments).agg(F.sum(F.length("text"))).first()[0] or 0
    posts = _current(t, ["kind", "post_id", "text"]).repartition(length // TEXT_PER_TASK + 1, "kind", "post_id")
    toks = _raw_tokens(posts).withColumn("word", F.lower("token"))
    joined = toks.join(F.broadcast(vectors) if fits_broadcast(vectors) else vectors, "word", "left")
    joined = joined.withColumn("_order", F.xxhash64("word")).sortWithinPartitions("_order")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return joined.select("kind", "post_id", "pos", "token",
                         F.coalesce(F.col("vector"), zeros).alias("vector"),
                         F.col("vector").isNotNull().alias("known"))


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each subreddit's word tokens that have a word vector."""
    t = Tables(spark, data_dir)
    vectors = t.word_vectors.select("word", F.lit(True).alias("_known"))
    toks = (_raw_tokens(_current(t, ["kind", "post_id", "subreddit", "text"]))
            .filter(has_word_char(F.col("token"))).withColumn("word", F.lower("token")))
    joined = toks.join(vectors, "word", "left")
    out = joined.groupBy("subreddit").agg(F.count(F.lit(1)).alias("tokens"),
                                          F.count_if(F.col("_known").isNotNull()).alias("known"))
    return out.withColumn("coverage", F.col("known") / F.col("tokens"))


def word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token with a letter, and how many posts hold it.

    Each post's tokens are sorted within its row, where the first of equal
    ones counts the post; so tokens are summed up before they are shuffled.
    """
    words = F.sort_array(F.transform(F.filter(tokens(F.col("text")), has_letter), F.lower))
    rows = settle(posts.filter(F.col("text").isNotNull()).select(words.alias("_words")), ["_words"])

    def counted(word: Column, at: Column) -> Column:
        return F.struct(word.alias("token"), (~word.eqNullSafe(F.get("_words", at - 1))).alias("first"))

    return (rows.select(F.inline_outer(F.transform("_words", counted))).where(F.col("token").isNotNull())
                .groupBy("token").agg(F.count("token").alias("occurrences"), F.count_if("first").alias("posts")))


def vocabulary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus vocabulary (lower-cased tokens with a letter) ranked by frequency."""
    vocab = word_counts(_current(Tables(spark, data_dir), ["kind", "post_id", "text"]))
    ranked = global_index(vocab, [F.col("occurrences").desc(), F.col("token").asc()])
    return ranked.select("token", "occurrences", "posts", "rank")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surviving gazetteer match in every current post."""
    t = Tables(spark, data_dir)
    model = annotate_ops.build_gazetteer(t.gazetteer)
    return annotate_ops.entity_mentions(_current(t, ["kind", "post_id", "text"]), model)


def sentiment_model_fit(spark: SparkSession, data_dir: str, k: int = sentiment_ops.DEFAULT_K) -> DataFrame:
    """The fitted word-weight model: selected features with their weights."""
    t = Tables(spark, data_dir)
    return sentiment_ops.select_features(sentiment_ops.training_rows(t.sentiment_training), k)


def post_sentiment(spark: SparkSession, data_dir: str, k: int = sentiment_ops.DEFAULT_K) -> DataFrame:
    """Sentiment label and confidence of every current post with text."""
    t = Tables(spark, data_dir)
    model = sentiment_ops.fit(t.sentiment_training, k)
    return sentiment_ops.post_sentiment(_current(t, ["kind", "post_id", "text"]), model)


def sentiment_model_eval(spark: SparkSession, data_dir: str, k: int = sentiment_ops.DEFAULT_K) -> DataFrame:
    """Held-out support, precision and recall per label."""
    return sentiment_ops.evaluate(Tables(spark, data_dir).sentiment_training, k)


def calibrated_sentiment(spark: SparkSession, data_dir: str, k: int = sentiment_ops.DEFAULT_K) -> DataFrame:
    """Each post's sentiment with the share of held-out labels that proved right at its confidence."""
    t = Tables(spark, data_dir)
    model, scored = sentiment_ops.held_out(t.sentiment_training, k)
    steps = sentiment_ops.calibrate(scored)
    posts = sentiment_ops.post_sentiment(_current(t, ["kind", "post_id", "text"]), model)
    return posts.select("kind", "post_id", "sentiment", "confidence",
                        sentiment_ops.calibrated(F.col("score"), F.col("sentiment"), steps).alias("calibrated"))


def post_annotations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Tags, chunks, sentiment and confidence of every current post, written as a table."""
    t = Tables(spark, data_dir)
    posts = _current(t, ["kind", "post_id", "subreddit", "created_ts", "text"])
    annotated = annotate_posts(posts, annotate_ops.build_gazetteer(t.gazetteer),
                               sentiment_ops.fit(t.sentiment_training))
    cols = ["kind", "post_id", "subreddit", "created_ts", "tags", "chunks", "sentiment", "confidence"]
    out_path = out_path or work_path(spark, "post_annotations")
    annotated.select(*cols).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select(*cols)


def near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of current posts with nearly the same wording (shingle Jaccard >= threshold)."""
    t = Tables(spark, data_dir)
    return near_duplicate_pairs(_current(t, ["kind", "post_id", "text"]), threshold)


def duplicate_texts(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Texts posted again and again, compared after search folding."""
    t = Tables(spark, data_dir)
    posts = _current(t, ["kind", "post_id", "subreddit", "author", "text", "created_ts"])
    text = F.col("text")
    usable = posts.filter(text.isNotNull() & ~is_blank(text) & ~post_ops.is_removed_text(text))
    keyed = usable.withColumn("text_key", fold_core(text)).filter(F.col("text_key") != "")
    author = F.when(post_ops.valid_author(F.col("author")), F.col("author"))
    out = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("posts"),
                                        F.count_distinct(author).alias("authors"),
                                        F.count_distinct("subreddit").alias("subreddits"),
                                        F.min("created_ts").alias("first_ts"))
    return out.filter(F.col("posts") >= min_posts)


POSTS_DDL = ("kind string, post_id bigint, sub_id bigint, parent_id bigint, subreddit string, author string, text string, "
             "score int, created_ts timestamp, retrieved_ts timestamp")


def upsert_posts(table_path: str, batch: DataFrame) -> DataFrame:
    """Merge fetched post rows into the stored posts table; returns all its posts.

    The newest row per (kind, post_id) stays, new posts are added, and merging
    a batch again changes nothing.  Only the id ranges that the batch touches
    are written anew.
    """
    keys = ["kind", "post_id"]
    others = [c for c in post_ops.POST_COLUMNS if c not in keys]
    merge_batch(batch, table_path, POSTS_DDL, "post_id", lambda rows: post_ops.latest_versions(rows, keys, others),
                keyed=True)
    return current_rows(batch.sparkSession, table_path, POSTS_DDL)


def entity_tag_model(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Entity tags and phrases of every current post from a model over token word vectors.

    ``model`` is a callable (kept tokens, vectors) -> tags; by default a
    baseline that marks capitalised words without a vector as names.
    """
    from forumpulse.operators.vectors import tag_with_vector_model

    t = Tables(spark, data_dir)
    return tag_with_vector_model(_current(t, ["kind", "post_id", "text"]), t.word_vectors, model)
