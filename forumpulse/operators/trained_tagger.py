"""An entity tagger learned from texts whose names people marked: a structured perceptron.

Each word's tag depends on the word, its shape, its neighbours, what the
gazetteer says and the tag before it; the best sequence of tags is found with
Viterbi's algorithm.  Training runs in rounds: every shard of the samples goes
through one round from the same weights, and the mean of their changes makes
the next weights.  All weights are whole numbers, so the result does not depend
on the order in which shards finish.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.operators.annotate import GazetteerModel, with_mentions, with_tokens

# Ship the functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELS = ["PER", "ORG", "LOC", "MISC"]
TAGS = ["O", *(f"{part}-{label}" for label in LABELS for part in "BI")]
BUCKETS = 2 ** 17  # rows of weights that the features are hashed to
MARGIN = 2 ** 20  # what a score of one is in whole numbers, fine enough for the mean over many shards
MOST = MARGIN // 20  # how far one text may move a weight, as some marks are wrong
ROUNDS = 6
SHARD_SAMPLES = 500
FORBIDDEN = -2 ** 40

POSSESSIVE = re.compile("['’][sS]?$")
SPANS = "begin int, end int, label string, phrase string"


def shape(word: str) -> str:
    """The kinds of characters in a word, runs shortened: ``KX-9`` gives ``X-9``."""
    kinds = ("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    return re.sub(r"(.)\1+", r"\1", "".join(kinds))


def feature_rows(words: Sequence[str], listed: Sequence[str]) -> np.ndarray:
    """The weight rows of each word's features; ``listed`` holds the gazetteer's tags."""
    lower, shapes = [word.lower() for word in words], [shape(word) for word in words]
    around = lambda values, i: values[i] if 0 <= i < len(values) else "-"
    rows = []
    for i, word in enumerate(lower):
        form, name = shapes[i], listed[i]
        features = (
            "", f"word {word}", f"shape {form}", f"begin {word[:3]}", f"end {word[-3:]}", f"written {words[i]}",
            f"before {around(lower, i - 1)}", f"after {around(lower, i + 1)}", f"pair {around(lower, i - 1)} {word}",
            f"next {word} {around(lower, i + 1)}", f"shapes {around(shapes, i - 1)} {form} {around(shapes, i + 1)}",
            f"list {name}", f"lists {around(listed, i - 1)} {name} {around(listed, i + 1)}")
        rows.append([crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS for feature in features])
    return np.array(rows, dtype=np.int64).reshape(len(words), -1)


def blank_weights() -> np.ndarray:
    """Weights of (feature, tag), then of (tag before, tag); the last row stands for the start of a text."""
    return np.zeros((BUCKETS + len(TAGS) + 1, len(TAGS)), dtype=np.int64)


def _may_follow() -> np.ndarray:
    """0 where a tag may follow another, else a prohibitive score: an ``I-`` continues its own label only."""
    rules = np.zeros((len(TAGS) + 1, len(TAGS)), dtype=np.int64)
    for before, after in np.ndindex(rules.shape):
        if TAGS[after].startswith("I-") and (before == len(TAGS) or TAGS[before][2:] != TAGS[after][2:]):
            rules[before, after] = FORBIDDEN
    return rules


MAY_FOLLOW = _may_follow()


def best_tags(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The best sequence of tags, as indexes into ``TAGS``; of equal ones the first."""
    scores = weights[features].sum(axis=1)
    steps = weights[BUCKETS:] + MAY_FOLLOW
    best, origins = steps[-1] + scores[0], []
    for score in scores[1:]:
        totals = best[:, None] + steps[:-1]
        origins.append(totals.argmax(axis=0))
        best = totals.max(axis=0) + score
    tags = [int(best.argmax())]
    for origin in reversed(origins):
        tags.append(int(origin[tags[-1]]))
    return np.array(tags[::-1])


def batch_scores(weights: np.ndarray, words: Sequence[str], word: np.ndarray, lists: Sequence[str], listed: np.ndarray,
                 sizes: np.ndarray) -> np.ndarray:
    """The scores of each word's tags in many texts at once: the summed weights of its ``feature_rows``.

    ``word`` and ``listed`` are places in ``words`` and ``lists``, text after
    text; ``sizes`` are the texts' lengths.  What depends on the same words or
    shapes is hashed and added up once.
    """
    def hashed(features: Iterable[str]) -> np.ndarray:
        return weights[np.fromiter((crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in features), dtype=np.int64)]

    def numbered(values: Iterable[str]) -> tuple[list[str], np.ndarray]:
        numbers: dict[str, int] = {}
        found = np.array([numbers.setdefault(value, len(numbers)) for value in values])
        return list(numbers), found

    at = np.arange(len(word)) + 2 * np.repeat(np.arange(len(sizes)), sizes) + 1  # with a border on both sides of each text

    def bordered(values: np.ndarray, border: int) -> np.ndarray:
        out = np.full(len(word) + 2 * len(sizes), border)
        out[at] = values
        return out

    def combined(values: np.ndarray, count: int, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The distinct runs of ``length`` values, and which of them begins at each place."""
        keys = np.zeros(len(values) - length + 1, dtype=np.int64)
        for place in range(length):
            keys = keys * count + values[place:len(keys) + place]
        distinct, where = np.unique(keys, return_inverse=True)
        return [distinct // count ** (length - 1 - place) % count for place in range(length)], where

    words, lists = [*words, "-"], [*lists, "-"]
    lower, lower_of = numbered(w.lower() for w in words)
    shapes, shape_of = numbered(map(shape, words))
    own = (hashed([""]) + hashed(f"word {w}" for w in lower)[lower_of] + hashed(f"shape {s}" for s in shapes)[shape_of]
           + hashed(f"begin {w[:3]}" for w in lower)[lower_of] + hashed(f"end {w[-3:]}" for w in lower)[lower_of]
           + hashed(f"written {w}" for w in words))
    scores = own[word] + hashed(f"list {name}" for name in lists)[listed]

    row = bordered(lower_of[word], lower_of[-1])
    scores += hashed(f"before {w}" for w in lower)[row[at - 1]] + hashed(f"after {w}" for w in lower)[row[at + 1]]
    (first, second), where = combined(row, len(lower), 2)
    pairs = [f"{lower[a]} {lower[b]}" for a, b in zip(first.tolist(), second.tolist())]
    scores += hashed(f"pair {pair}" for pair in pairs)[where[at - 1]] + hashed(f"next {pair}" for pair in pairs)[where[at]]
    for kind, names, values in (("shapes", shapes, bordered(shape_of[word], shape_of[-1])), ("lists", lists, bordered(listed, len(lists) - 1))):
        runs, where = combined(values, len(names), 3)
        scores += hashed(f"{kind} {names[a]} {names[b]} {names[c]}" for a, b, c in zip(*(run.tolist() for run in runs)))[where[at - 1]]
    return scores


def batch_tags(weights: np.ndarray, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``best_tags`` of many texts at once, text after text; all texts advance by one word at a time."""
    steps = weights[BUCKETS:] + MAY_FOLLOW
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with a word at each place
    tags, origins = np.zeros(len(scores), dtype=np.int64), np.zeros(scores.shape, dtype=np.int8)
    if not len(active):
        return tags
    best = steps[-1] + scores[starts[:active[0]]]
    for place, count in enumerate(active[1:].tolist(), 1):
        rows, totals = starts[:count] + place, best[:count, :, None] + steps[:-1]
        origins[rows] = totals.argmax(axis=1)
        best[:count] = totals.max(axis=1) + scores[rows]
    tags[(starts + lengths - 1)[:active[0]]] = best.argmax(axis=1)
    for place in range(len(active) - 1, 0, -1):
        rows = starts[:active[place]] + place
        tags[rows - 1] = origins[rows, tags[rows]]
    return tags


def correct(weights: np.ndarray, features: np.ndarray, gold: np.ndarray) -> None:
    """Move the weights of a wrongly tagged text just as far as the marked tags need to win by one per wrong tag.

    So a long text, with many corrections at once, doesn't outweigh the others.
    """
    found = best_tags(weights, features)
    wrong = int((found != gold).sum())
    if not wrong:
        return
    places = [np.concatenate([(features * len(TAGS) + tags[:, None]).ravel(),
                              (BUCKETS + np.append(len(TAGS), tags[:-1])) * len(TAGS) + tags]) for tags in (gold, found)]
    cells, where = np.unique(np.concatenate(places), return_inverse=True)
    change = np.bincount(where[:len(places[0])], minlength=len(cells)) - np.bincount(where[len(places[0]):], minlength=len(cells))
    behind = -int((weights.reshape(-1)[cells] * change).sum())
    weights.reshape(-1)[cells] += change * min(MOST, (wrong * MARGIN + behind) // int((change ** 2).sum()))


def marked_tags(begins: Sequence[int], spans: Iterable) -> np.ndarray:
    """The tags of words that begin at ``begins``, from marked (begin, end, label); of overlapping spans the first counts."""
    tags = np.zeros(len(begins), dtype=np.int64)
    whole = {(s["begin"], s["end"], s["label"]) for s in spans if s and None not in (s["begin"], s["end"], s["label"])}
    for begin, end, label in sorted(span for span in whole if span[2] in LABELS):
        inside = [i for i, at in enumerate(begins) if begin <= at <= end]
        if inside and not tags[inside].any():
            tags[inside] = TAGS.index(f"I-{label}")
            tags[inside[0]] = TAGS.index(f"B-{label}")
    return tags


def _words(tokens: Sequence[str], gaps: Sequence[str], kept: Sequence[int]) -> tuple[list[str], list[int]]:
    """The words that are tagged, without a possessive ending, and where they begin in the text."""
    ends = np.cumsum([len(gap) + len(token) for gap, token in zip(gaps, tokens)])
    return [POSSESSIVE.sub("", tokens[i]) for i in kept], [int(ends[i]) - len(tokens[i]) for i in kept]


def _tokenized(texts: DataFrame, gazetteer: GazetteerModel, keys: list[str], *others: str) -> DataFrame:
    tagged = with_mentions(with_tokens(texts.where(F.col("text").isNotNull())), gazetteer, keys)
    return tagged.select(*keys, *others, F.col("_tok").alias("tokens"), F.col("_gap").alias("gaps"),
                         F.col("_kp").alias("kept"), F.col("tags").alias("listed"))


def _lessons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The features and the marked tags of each sample, worked out once for all rounds."""
    for batch in batches:
        words = [_words(row.tokens, row.gaps, row.kept) for row in batch.itertuples()]
        yield pd.DataFrame({
            "sample_id": batch["sample_id"],
            "features": [feature_rows(own, listed).ravel() for (own, _), listed in zip(words, batch["listed"])],
            "gold": [marked_tags(begins, () if spans is None else spans) for (_, begins), spans in zip(words, batch["spans"])]})


def train(samples: DataFrame, gazetteer: GazetteerModel, rounds: int = ROUNDS) -> np.ndarray:
    """Weights learned from all ``samples`` (sample_id, text and marked ``spans``)."""
    spark = samples.sparkSession
    lessons = _tokenized(samples, gazetteer, ["sample_id"], "spans").where(F.size("kept") > 0).mapInPandas(
        _lessons, "sample_id long, features array<long>, gold array<long>")
    shards = 1 + samples.count() // SHARD_SAMPLES
    lessons = stored(lessons.withColumn("shard", F.pmod(F.xxhash64("sample_id"), F.lit(shards))))
    weights, total = blank_weights(), blank_weights()
    for number in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def one_round(shard: pd.DataFrame) -> pd.DataFrame:
            own = start.value.copy()
            order = [crc32(f"{number} {sample}".encode()) for sample in shard["sample_id"]]
            for row in shard.assign(order=order).sort_values(["order", "sample_id"]).itertuples():
                correct(own, row.features.reshape(len(row.gold), -1), row.gold)
            features, tags = np.nonzero(own != start.value)
            return pd.DataFrame({"feature": features, "tag": tags, "change": (own - start.value)[features, tags]})

        changes = lessons.groupBy("shard").applyInPandas(one_round, "feature long, tag long, change long")
        mean = changes.groupBy("feature", "tag").agg(F.sum("change").alias("change")).toPandas()  # at most one per weight
        weights = weights.copy()
        weights[mean["feature"], mean["tag"]] += mean["change"].to_numpy() // shards
        total += weights
        start.unpersist()
    return total


def write_tagger(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Store a trained tagger, so that later runs can use it."""
    used = np.flatnonzero(weights.any(axis=1))
    spark.createDataFrame(pd.DataFrame({"feature": used, "weights": weights[used].tolist()}), "feature long, weights array<long>") \
        .coalesce(1).write.parquet(path)


def read_tagger(spark: SparkSession, path: str) -> np.ndarray:
    weights = blank_weights()
    for row in spark.read.parquet(path).toLocalIterator():
        weights[row["feature"]] = row["weights"]
    return weights


def find_names(texts: DataFrame, weights: np.ndarray, gazetteer: GazetteerModel, keys: list[str]) -> DataFrame:
    """One row per name found in ``text``: ``keys``, begin, end (code points, included), label and the name as written.

    Names don't overlap.  A possessive ending is not part of a name.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(weights)
    rows = with_mentions(with_tokens(texts.where(F.col("text").isNotNull())), gazetteer, keys)
    rows = rows.select(*keys, "text", F.col("_tok").alias("tokens"), F.col("_gap").alias("gaps"), F.col("_kp").alias("kept"), "tags")
    schema = ", ".join(f"{name} {kind}" for name, kind in texts.select(*keys).dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in ("tokens", "gaps", "kept", "tags")}
            sizes = column["kept"].value_lengths().to_numpy()
            tokens, text_of = column["tokens"].flatten(), np.repeat(np.arange(len(sizes)), sizes)
            counts = column["tokens"].value_lengths().to_numpy()
            kept = column["kept"].flatten().to_numpy() + (np.cumsum(counts) - counts)[text_of]
            lengths = pc.utf8_length(tokens).to_numpy()
            ends = np.cumsum(lengths + pc.utf8_length(column["gaps"].flatten()).to_numpy(), dtype=np.int64)
            before = np.concatenate([[0], ends])[np.cumsum(counts) - counts]
            begins = (ends - lengths)[kept] - before[text_of]

            written, listed = tokens.take(pa.array(kept)).dictionary_encode(), column["tags"].flatten().dictionary_encode()
            words = [POSSESSIVE.sub("", word) for word in written.dictionary.to_pylist()]
            word = written.indices.to_numpy()
            scores = batch_scores(shipped.value, words, word, listed.dictionary.to_pylist(), listed.indices.to_numpy(), sizes)
            tags = batch_tags(shipped.value, scores, sizes)

            begin_tag = np.array([tag.startswith("B-") for tag in TAGS])[tags]
            inside = np.array([tag.startswith("I-") for tag in TAGS])[tags]
            first = np.flatnonzero(begin_tag)
            outside = np.append(np.flatnonzero(~inside), len(tags))
            last = outside[np.searchsorted(outside, first, side="right")] - 1  # an I- tag never begins a text
            begin, end = begins[first], begins[last] + np.array([len(w) for w in words], dtype=np.int64)[word[last]] - 1
            own = pa.array(text_of[first])
            phrases = [text[a:b + 1] for text, a, b in zip(batch.column("text").take(own).to_pylist(), begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(key).take(own) for key in keys), pa.array(begin, pa.int32()), pa.array(end, pa.int32()),
                 pa.array([TAGS[tag][2:] for tag in tags[first].tolist()], pa.string()), pa.array(phrases, pa.string())],
                names=[*keys, "begin", "end", "label", "phrase"])

    return rows.mapInArrow(run, f"{schema}, {SPANS}")
