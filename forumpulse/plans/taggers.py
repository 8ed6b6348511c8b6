"""Training entity taggers, and how well they do against names that people marked by hand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.lookup import collect_bounded
from forumpulse.operators.annotate import GazetteerModel, build_gazetteer, token_span, with_mentions, with_token_ends, with_tokens
from forumpulse.operators.linear_tagger import LinearTagger
from forumpulse.operators.posts import current_posts
from forumpulse.operators.trained_tagger import find_names, train, write_tagger
from forumpulse.operators.vectors import VectorModel, spans_of_vector_model
from forumpulse.session import work_path
from forumpulse.sources.tables import Tables

LABELS = ["PER", "ORG", "LOC", "MISC"]
SPAN = ["sample_id", "begin", "end", "label"]


def linear_taggers(tag_models: DataFrame) -> dict[str, VectorModel]:
    """The taggers of a table that holds one linear model per tagger and tag."""
    taggers: dict[str, dict] = {}
    for row in collect_bounded(tag_models, what="table of taggers"):
        taggers.setdefault(row["tagger"], {})[row["tag"]] = (row["bias"], row["weights"])
    return {name: LinearTagger(tags) for name, tags in taggers.items()}


def predicted_spans(samples: DataFrame, word_vectors: DataFrame, model: VectorModel) -> DataFrame:
    """(sample_id, begin, end, label) of each name that ``model`` finds; offsets in code points, end included.

    A name starts at ``B-X``, or at ``I-X`` after a tag of another type, and
    takes in the ``I-X`` tags that follow.
    """
    posts = samples.select("sample_id", "text")
    return spans_of_vector_model(posts, word_vectors, model, keys=["sample_id"])


def score_spans(samples: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """Support, predictions, precision and recall of each tagger and label.

    ``samples`` has sample_id, text and the marked ``spans``, ``found`` the
    spans that each tagger finds.  A prediction is right when its offsets and
    label equal those of a marked span.
    """
    spark = samples.sparkSession
    grid = spark.createDataFrame([(name, label) for name in found for label in LABELS], "tagger string, label string")
    marked = samples.select("sample_id", F.inline("spans")).dropna().select(
        F.explode(F.array(*map(F.lit, found)).cast("array<string>")).alias("tagger"), *SPAN, F.lit(0).alias("found"), F.lit(1).alias("marked"))
    rows = [spans.select(F.lit(name).alias("tagger"), *SPAN, F.lit(1).alias("found"), F.lit(0).alias("marked"))
            for name, spans in found.items()]
    spans = reduce(DataFrame.unionByName, rows, marked).groupBy("tagger", *SPAN).agg(
        F.sum("found").alias("found"), F.max("marked").alias("marked"))
    counts = spans.groupBy("tagger", "label").agg(F.sum("marked").cast("long").alias("support"), F.sum("found").alias("predicted"),
                                                  F.sum(F.col("found") * F.col("marked")).alias("correct"))
    rows = grid.join(counts, ["tagger", "label"], "left").fillna(0)
    return rows.select("tagger", "label", "support", "predicted", "correct",
                       F.try_divide("correct", "predicted").alias("precision"),
                       F.try_divide("correct", "support").alias("recall"))


def evaluate_taggers(samples: DataFrame, word_vectors: DataFrame, taggers: dict[str, VectorModel]) -> DataFrame:
    """``score_spans`` of taggers over word vectors."""
    return score_spans(samples, {name: predicted_spans(samples, word_vectors, model) for name, model in taggers.items()})


def gazetteer_spans(samples: DataFrame, gazetteer: GazetteerModel) -> DataFrame:
    """(sample_id, begin, end, label) of each name that the gazetteer finds."""
    texts = with_tokens(samples.where(F.col("text").isNotNull()).select("sample_id", "text"))
    tagged = with_token_ends(with_mentions(texts, gazetteer, ["sample_id"]))
    names = F.transform("mentions", lambda m: F.struct(*token_span(m["start_pos"], m["end_pos"]), m["label"].alias("label")))
    return tagged.select("sample_id", F.inline_outer(names)).where(F.col("begin").isNotNull())


def entity_tagger_train(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        names_path: str | None = None) -> DataFrame:
    """Train the tagger on hand-marked texts and compare it with the gazetteer on every fifth, which it hasn't seen.

    The trained tagger is stored in ``model_path``, and the names that it
    finds in all current posts in ``names_path``.
    """
    t = Tables(spark, data_dir)
    model_path, names_path = model_path or work_path(spark, "tagger"), names_path or work_path(spark, "names")
    gazetteer, held_out = build_gazetteer(t.gazetteer), F.col("sample_id") % 5 == 0
    weights = train(t.entity_spans.where(~held_out), gazetteer)
    write_tagger(spark, weights, model_path)
    posts = current_posts(t.submissions, t.comments, ["kind", "post_id", "text"])
    find_names(posts, weights, gazetteer, ["kind", "post_id"]).write.parquet(names_path)
    samples = t.entity_spans.where(held_out)
    return score_spans(samples, {"trained": find_names(samples, weights, gazetteer, ["sample_id"]),
                                 "gazetteer": gazetteer_spans(samples, gazetteer)})


def entity_tag_model_eval(spark: SparkSession, data_dir: str, taggers: dict[str, VectorModel] | None = None) -> DataFrame:
    """Precision and recall of the stored taggers, or of any others given, per label."""
    t = Tables(spark, data_dir)
    return evaluate_taggers(t.entity_spans, t.word_vectors, linear_taggers(t.tag_models) if taggers is None else taggers)
