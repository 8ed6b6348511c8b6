"""Entity tagging with a user-supplied model over token word vectors.

This is the hook for a trained tagger: the model sees, for each post, its
kept tokens (tokens with a normal form, as the tagger of the reports sees
them) aligned by raw position with the word vectors of their lower-cased
raw tokens, and returns one ``B-X`` / ``I-X`` / ``O`` tag per kept token.
Tokenising stays in the JVM; only the kept tokens of each post cross to
Python, in Arrow batches.  The word-vector table goes to the Python workers
once as a broadcast variable after a size check, or, above the limit, is
joined to the tokens in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumpulse.functions.barrier import settle
from forumpulse.functions.lookup import LookupTooLarge, collect_bounded
from forumpulse.operators.annotate import _phrase, token_span, with_token_ends, with_tokens

VectorModel = Callable[[Sequence[str], np.ndarray], Sequence[str]]

MAX_VOCABULARY = 300_000


class UnknownProperNounTagger:
    """A vector-aware baseline: a capitalised word without a word vector is a name.

    Common words have vectors; unseen capitalised words (new product or
    company names) do not.  Consecutive such words form one ``MISC``
    entity.  Replace it with a trained model for real tagging.
    """

    label = "MISC"

    def __call__(self, tokens: Sequence[str], vectors: np.ndarray) -> list[str]:
        known = np.abs(vectors).sum(axis=1) > 0 if len(tokens) else np.zeros(0, dtype=bool)
        tags, inside = [], False
        for token, has_vector in zip(tokens, known):
            name = (not has_vector) and token[:1].isupper()
            tags.append(("I-" if inside else "B-") + self.label if name else "O")
            inside = name
        return tags


def chunk_spans(tags: Sequence[str]) -> list[tuple[int, int]]:
    """(first, last) kept-token index of each entity: a chunk starts at ``B-X`` or at an
    ``I-X`` whose type differs from the previous token's, and runs over following ``I-X``."""
    spans: list[tuple[int, int]] = []
    prev_type = None
    for i, tag in enumerate(tags):
        kind, _, etype = tag.partition("-")
        if kind == "B" or (kind == "I" and etype != prev_type):
            spans.append((i, i))
        elif kind == "I":
            spans[-1] = (spans[-1][0], i)
        prev_type = etype if kind in ("B", "I") else None
    return spans


def _model_udf(model: VectorModel, shared=None):
    """Pandas UDF applying ``model`` to (kept tokens, vectors) of each post.

    With ``shared`` (a broadcast of the vector table) the vectors are looked
    up in Python; without it the second argument carries each token's vector.
    """
    result_type = T.StructType([T.StructField("tags", T.ArrayType(T.StringType())),
                                T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType())))])

    def run(tokens: list[str], vectors: np.ndarray, tags_out: list, spans_out: list) -> None:
        tags = list(model(tokens, vectors))
        tags_out.append(tags)
        spans_out.append([[a, b] for a, b in chunk_spans(tags)])

    if shared is not None:
        @F.pandas_udf(result_type)
        def apply_shared(kept_tokens: pd.Series) -> pd.DataFrame:
            table, width = shared.value
            zeros = np.zeros(width, dtype=np.float32)
            tags_out, spans_out = [], []
            for toks in kept_tokens:
                toks = list(toks) if toks is not None else []
                vectors = np.stack([table.get(t.lower(), zeros) for t in toks]) if toks else np.zeros((0, width))
                run(toks, vectors, tags_out, spans_out)
            return pd.DataFrame({"tags": tags_out, "spans": spans_out})

        return apply_shared

    @F.pandas_udf(result_type)
    def apply_joined(kept_tokens: pd.Series, kept_vectors: pd.Series) -> pd.DataFrame:
        tags_out, spans_out = [], []
        for toks, vecs in zip(kept_tokens, kept_vectors):
            toks = list(toks) if toks is not None else []
            vectors = np.stack([np.asarray(v, dtype=np.float32) for v in vecs]) if toks else np.zeros((0, 0))
            run(toks, vectors, tags_out, spans_out)
        return pd.DataFrame({"tags": tags_out, "spans": spans_out})

    return apply_joined


def _with_model_tags(posts: DataFrame, word_vectors: DataFrame, model: VectorModel | None, max_vocabulary: int,
                     keys: list[str]) -> DataFrame:
    """Tokenized posts with ``_m``: the model's tags, and the first and last kept token of each entity."""
    model = model or UnknownProperNounTagger()
    # Ship this module's code with the function, so Python workers need not
    # have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tokenized = with_tokens(posts.filter(F.col("text").isNotNull()))
    tokenized = tokenized.withColumn("_kraw", F.transform("_kp", lambda i: F.col("_tok")[i]))
    vectors = word_vectors.select("word", "vector")
    try:
        rows = collect_bounded(vectors, max_vocabulary, what="word vector table")
    except LookupTooLarge:
        rows = None
    if rows is not None:
        dim = max((len(r["vector"]) for r in rows), default=0)
        vocab = {r["word"]: np.asarray(r["vector"], dtype=np.float32) for r in rows}
        shared = posts.sparkSession.sparkContext.broadcast((vocab, dim))
        return tokenized.withColumn("_m", _model_udf(model, shared)(F.col("_kraw")))
    dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    words = (tokenized.select(*keys, F.posexplode_outer("_kraw").alias("i", "w"))
                      .filter(F.col("i").isNotNull()).withColumn("word", F.lower("w")))
    found = words.join(vectors, "word", "left").select(
        *keys, F.struct("i", F.coalesce("vector", zeros).alias("v")).alias("iv"))
    per_post = found.groupBy(*keys).agg(F.array_sort(F.collect_list("iv")).alias("_iv"))
    joined = tokenized.join(per_post, keys, "left").withColumn(
        "_kvec", F.coalesce(F.transform("_iv", lambda x: x["v"]), F.array().cast("array<array<float>>")))
    return joined.withColumn("_m", _model_udf(model)(F.col("_kraw"), F.col("_kvec")))


def tag_with_vector_model(posts: DataFrame, word_vectors: DataFrame, model: VectorModel | None = None,
                          max_vocabulary: int = MAX_VOCABULARY, keys: Sequence[str] = ("kind", "post_id")) -> DataFrame:
    """kind, post_id, tags (per kept token) and chunks (entity phrases) from ``model``.

    A vector table up to ``max_vocabulary`` words goes to the Python workers
    once as a broadcast variable.  A larger one stays a table: each post's
    kept tokens are joined to it, gathered back per post (``keys``) and
    handed to the model with their vectors.
    """
    tagged = _with_model_tags(posts, word_vectors, model, max_vocabulary, list(keys))
    chunks = F.transform(F.col("_m.spans"),
                         lambda sp: _phrase(F.col("_kp")[sp[0]], F.col("_kp")[sp[1]]))
    return tagged.select(*keys, F.col("_m.tags").alias("tags"), chunks.alias("chunks"))


def spans_of_vector_model(posts: DataFrame, word_vectors: DataFrame, model: VectorModel | None = None,
                          max_vocabulary: int = MAX_VOCABULARY, keys: Sequence[str] = ("kind", "post_id")) -> DataFrame:
    """``keys``, begin, end (code points, included) and label of each entity that ``model`` finds.

    The places are worked out inside each post's row, without joining its tokens to its tags.
    """
    tagged = settle(_with_model_tags(posts, word_vectors, model, max_vocabulary, list(keys)), ["_m"])

    def entity(span: Column) -> Column:
        label = F.substring_index(F.get("_m.tags", span[0]), "-", -1)
        return F.struct(*token_span(F.get("_kp", span[0]), F.get("_kp", span[1])), label.alias("label"))

    found = with_token_ends(tagged).select(*keys, F.inline_outer(F.transform("_m.spans", entity)))
    return found.where(F.col("begin").isNotNull())
