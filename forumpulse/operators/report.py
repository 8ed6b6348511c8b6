"""The sentiment report: counts and confidence averages per entity and tag.

Counting rules (kept exactly, because they define the published numbers):

* A post counts for a search only if one of its entity phrases equals the
  search term exactly as written (case and padding matter); a phrase
  mentioned twice counts once.
* The post then gives one row per distinct tag other than ``O`` found
  anywhere in the post, not only on the matched entity.
* Confidence averages divide by all rows of the group, with rows of other
  labels counted as 0, so ``na`` rows only enlarge the denominators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle
from forumpulse.functions.timeframe import utc
from forumpulse.operators.annotate import GazetteerModel, with_mentions, with_tokens
from forumpulse.operators.sentiment import SentimentModel, with_sentiment

REPORT_VALUES = ["positive_count", "positive_confidence_avg", "negative_count", "negative_confidence_avg"]


def run_timestamp() -> dt.datetime:
    """One load timestamp for a whole run (UTC), in whole milliseconds so it
    survives the JSON sinks unchanged and identifies the run's rows there."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def load_stamp(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``load_ts``: the given run timestamp, or the query's current timestamp."""
    value = F.lit(utc(load_ts)).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return df.withColumn("load_ts", value)


def annotate_posts(posts: DataFrame, gazetteer: GazetteerModel, sentiment: SentimentModel,
                   text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Add ``tags``, ``chunks``, ``mentions``, ``sentiment`` and ``confidence`` to each post.

    One narrow pass: tokens, gazetteer matches and sentiment are computed
    inside each row; working columns are dropped at the end.
    """
    tok = with_tokens(posts.filter(F.col(text_col).isNotNull()), text_col)
    tagged = with_mentions(tok, gazetteer, keys)
    tagged = tagged.withColumn("chunks", F.transform("mentions", lambda m: m["phrase"]))
    tagged = tagged.withColumn("_feat", F.array_distinct(F.transform("_kn", F.lower)))
    scored = with_sentiment(tagged, sentiment)
    scored = scored.drop("_tok", "_gap", "_nrm", "_kp", "_kn", "_present", "_cand", "_surv", "_feat", "_score")
    return settle(scored, ["mentions", "tags", "chunks", "sentiment", "confidence"])


def entity_types(tags: Column) -> Column:
    """Distinct tags other than O of a post (every tag in the post, not only the entity's)."""
    return F.array_except(tags, F.array(F.lit("O")))


def report_rows(annotated: DataFrame, term_col: str = "search_term") -> DataFrame:
    """Rows (..., named_entities, entity_type, sentiment, confidence) of posts whose
    chunks contain the term verbatim; one per distinct non-O tag."""
    hit = annotated.filter(F.array_contains(F.col("chunks"), F.col(term_col)))
    return (hit.withColumn("named_entities", F.col(term_col))
               .withColumn("entity_type", F.explode(entity_types(F.col("tags")))))


def sentiment_aggregate(rows: DataFrame, keys: list[str], label_col: str = "sentiment",
                        confidence_col: str = "confidence") -> DataFrame:
    """positive/negative counts and zero-filled confidence averages per group."""
    label, conf = F.col(label_col), F.col(confidence_col)

    def avg_for(value: str) -> Column:
        return F.avg(F.when(label == value, conf).otherwise(F.lit(0.0)))

    return rows.groupBy(*keys).agg(
        F.count_if(label == "positive").alias("positive_count"),
        avg_for("positive").alias("positive_confidence_avg"),
        F.count_if(label == "negative").alias("negative_count"),
        avg_for("negative").alias("negative_confidence_avg"))


def sentiment_report(annotated: DataFrame, keys: list[str], load_ts: dt.datetime | None,
                     term_col: str = "search_term") -> DataFrame:
    """The report for annotated search hits (one row per keys + named_entities + entity_type)."""
    rows = report_rows(annotated, term_col)
    out = sentiment_aggregate(rows, [*keys, "named_entities", "entity_type"])
    return load_stamp(out, load_ts)


def finished_annotation_units(annotations: DataFrame) -> DataFrame:
    """Units of finished annotations: every combination of a distinct non-O tag,
    a sentiment label and a metadata value read as a double (invalid is null)."""
    conf = F.transform("finished_result_sentiment_metadata", lambda m: m["_2"].try_cast("double"))
    return (annotations
            .withColumn("entity_type", F.explode(entity_types(F.col("finished_ner"))))
            .withColumn("sentiment", F.explode("finished_result_sentiment"))
            .withColumn("confidence", F.explode(conf)))


def report_all_entities(annotated: DataFrame, keys: list[str], load_ts: dt.datetime | None) -> DataFrame:
    """Report rows for every distinct chunk of every post (not only watchlist terms)."""
    rows = (annotated.withColumn("named_entities", F.explode(F.array_distinct("chunks")))
                     .withColumn("entity_type", F.explode(entity_types(F.col("tags")))))
    return load_stamp(sentiment_aggregate(rows, [*keys, "named_entities", "entity_type"]), load_ts)



def finish_annotations(annotated: DataFrame) -> DataFrame:
    """Our annotations in the finished layout of an external model's output.

    ``finished_ner`` (one tag per kept token), ``finished_ner_converter``
    (entity phrases), ``finished_result_sentiment`` (one label) and
    ``finished_result_sentiment_metadata`` ((``confidence``, value) pairs),
    so both annotators feed the same report code.
    """
    meta = F.array(F.struct(F.lit("confidence").alias("_1"), F.col("confidence").cast("string").alias("_2")))
    return (annotated.withColumn("finished_ner", F.col("tags"))
                     .withColumn("finished_ner_converter", F.col("chunks"))
                     .withColumn("finished_result_sentiment", F.array(F.col("sentiment")))
                     .withColumn("finished_result_sentiment_metadata", meta)
                     .drop("tags", "chunks", "mentions", "sentiment", "confidence"))
