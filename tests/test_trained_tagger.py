"""The tagger learned from marked texts, which are made up here."""

from __future__ import annotations

from itertools import product

import numpy as np

from forumpulse.operators import trained_tagger as tagger
from forumpulse.operators.annotate import build_gazetteer
from forumpulse.plans.taggers import gazetteer_spans

SAMPLES = "sample_id long, text string, spans array<struct<begin int, end int, label string>>"


def test_best_tags_are_the_best_of_all_allowed_sequences():
    draw, weights = np.random.default_rng(4), tagger.blank_weights()
    tags = range(len(tagger.TAGS))
    for _ in range(5):
        features = draw.integers(0, tagger.BUCKETS, (4, 3))
        weights[features] = draw.integers(-50, 50, (4, 3, len(tags)))
        weights[tagger.BUCKETS:] = draw.integers(-50, 50, (len(tags) + 1, len(tags)))

        def score(sequence):
            names = ["O", *(tagger.TAGS[tag] for tag in sequence)]
            if any(now.startswith("I-") and before[2:] != now[2:] for before, now in zip(names, names[1:])):
                return -np.inf
            steps = zip((len(tags), *sequence), sequence)
            return sum(weights[features[i], tag].sum() for i, tag in enumerate(sequence)) + sum(weights[tagger.BUCKETS + a, b] for a, b in steps)

        found = tuple(int(tag) for tag in tagger.best_tags(weights, features))
        assert score(found) == max(map(score, product(tags, repeat=4)))


def test_texts_tagged_together_get_their_best_tags():
    draw, weights = np.random.default_rng(5), tagger.blank_weights()
    weights[:] = draw.integers(-99, 99, weights.shape)
    texts, lists = [["Ann", "met", "X-9", "-"], [], ["Ann"], ["met", "Ann", "Ann", "É", "met", "x"]], ["O", "B-PER", "I-PER"]
    words, sizes = sorted({word for text in texts for word in text}), np.array([len(text) for text in texts])
    listed = [draw.integers(0, len(lists), size) for size in sizes]
    scores = tagger.batch_scores(weights, words, np.array([words.index(word) for text in texts for word in text]), lists,
                                 np.concatenate(listed), sizes)
    alone = [tagger.best_tags(weights, tagger.feature_rows(text, [lists[i] for i in own])) for text, own in zip(texts, listed) if text]
    assert tagger.batch_tags(weights, scores, sizes).tolist() == np.concatenate(alone).tolist()


def test_marks_may_overlap_run_over_or_be_incomplete():
    spans = [{"begin": 0, "end": 7, "label": "PER"}, {"begin": 4, "end": 9, "label": "ORG"}, None,
             {"begin": 20, "end": None, "label": "PER"}, {"begin": 12, "end": 12, "label": "other"}, {"begin": 12, "end": 99, "label": "LOC"}]
    assert [tagger.TAGS[tag] for tag in tagger.marked_tags([0, 4, 9, 12], spans)] == ["B-PER", "I-PER", "O", "B-LOC"]


def _samples(spark, names):
    rows = []
    for i in range(60):
        name, label, before = names[i % len(names)]
        text = f"we {before} {name}'s plan today" if i % 2 else f"They {before} {name}, again"
        start = text.index(name)
        rows.append((i, text, [(start, start + len(name) - 1, label)]))
    return spark.createDataFrame(rows + [(100, None, None), (101, "", None), (102, "?!", [])], SAMPLES)


def test_names_that_no_list_holds_are_found(spark, scratch):
    gazetteer = build_gazetteer(spark.createDataFrame([("Acme", "ORG")], "phrase string, label string"))
    samples = _samples(spark, [("Acme", "ORG", "buy from"), ("Borla Works", "ORG", "buy from"), ("Ann Lee", "PER", "met"), ("Zed", "PER", "met"),
                               ("Kim Moor", "PER", "met"), ("Sol Works", "ORG", "buy from"), ("Ida Rask", "PER", "met")])
    weights = tagger.train(samples, gazetteer, rounds=4)
    assert (weights == tagger.train(samples.orderBy("text").repartition(7), gazetteer, rounds=4)).all()

    tagger.write_tagger(spark, weights, f"{scratch}/tagger")
    assert (tagger.read_tagger(spark, f"{scratch}/tagger") == weights).all()
    texts = spark.createDataFrame([(1, "C", "é they met Mia Fox's cat"), (2, "S", "we buy from Tarn Works and met Zed"), (3, "C", None),
                                   (4, "C", "today again"), (5, "C", "")], "post_id long, kind string, text string")
    found = tagger.find_names(texts, weights, gazetteer, ["kind", "post_id"]).collect()
    assert sorted(tuple(row) for row in found) == [
        ("C", 1, 11, 17, "PER", "Mia Fox"), ("S", 2, 12, 21, "ORG", "Tarn Works"), ("S", 2, 31, 33, "PER", "Zed")]


def test_gazetteer_spans_cover_whole_tokens(spark):
    gazetteer = build_gazetteer(spark.createDataFrame([("New Tarrow", "LOC")], "phrase string, label string"))
    samples = spark.createDataFrame([(7, "in  New, Tarrow.", [])], SAMPLES)
    assert [tuple(row) for row in gazetteer_spans(samples, gazetteer).collect()] == [(7, 4, 14, "LOC")]
