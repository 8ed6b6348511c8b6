"""The vector-model hook: the model sees kept tokens aligned with their vectors."""

from __future__ import annotations

import numpy as np

from forumpulse.operators.vectors import UnknownProperNounTagger, chunk_spans, tag_with_vector_model


class FirstComponentTagger:
    """Made-up model for the test: a token is an ORG when its vector's first value is positive."""

    def __call__(self, tokens, vectors):
        tags, prev = [], False
        for v in vectors:
            hit = bool(v[0] > 0)
            tags.append(("I-ORG" if prev else "B-ORG") if hit else "O")
            prev = hit
        return tags


def test_model_hook_aligns_tokens_and_vectors(spark):
    vectors = spark.createDataFrame([("acme", [1.0, 0.0]), ("labs", [2.0, 0.0]), ("the", [-1.0, 0.0])],
                                    "word string, vector array<float>")
    posts = spark.createDataFrame([("C", 1, "The ACME  Labs, 42 the acme!"), ("C", 2, None)],
                                  "kind string, post_id long, text string")
    row = tag_with_vector_model(posts, vectors, FirstComponentTagger()).collect()
    assert len(row) == 1
    assert row[0].tags == ["O", "B-ORG", "I-ORG", "O", "B-ORG"]
    assert row[0].chunks == ["ACME  Labs", "acme"]


def test_default_model_and_chunk_rules():
    tagger = UnknownProperNounTagger()
    tags = tagger(["Zorblax", "Corp", "said", "hello"], np.array([[0, 0], [0, 0], [1, 0], [0, 0]], dtype=float))
    assert tags == ["B-MISC", "I-MISC", "O", "O"]
    assert chunk_spans(["B-PER", "B-PER", "I-ORG", "I-ORG", "O", "I-LOC"]) == [(0, 0), (1, 1), (2, 3), (5, 5)]


def test_large_vector_tables_are_joined(spark):
    vectors = spark.createDataFrame([("acme", [1.0, 0.0]), ("labs", [2.0, 0.0]), ("the", [-1.0, 0.0])],
                                    "word string, vector array<float>")
    posts = spark.createDataFrame([("C", 1, "The ACME  Labs, 42 the acme!"), ("C", 2, "nothing known"),
                                   ("C", 3, None)], "kind string, post_id long, text string")
    shipped = sorted(tag_with_vector_model(posts, vectors, FirstComponentTagger()).collect())
    joined = sorted(tag_with_vector_model(posts, vectors, FirstComponentTagger(), max_vocabulary=1).collect())
    assert shipped == joined
    assert len(joined) == 2
