"""Sketches of word shingles against the full sets of shingles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forumpulse.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, other string, _own string, source string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [w[i:i + 32] for w in (text or "").split() for i in range(0, len(w), 32)]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def words(count: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(count))


LONG = words(6000, 1)
ROWS = [(1, LONG, LONG), (2, LONG, LONG[:18_000] + words(3000, 2)), (3, words(60, 3), words(60, 3)[:150]), (4, None, ""),
        (5, None, "some words"), (6, " \t\n", None), (7, "one two", "one  two"), (8, "x" * 9000, "x" * 4500 + "y" * 4500),
        (None, "é ü " * 50, "é ü " * 50), (9, "same text", "other text"), (9, "same text", "other text")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(*row, "clash", f"s{i % 2}") for i, row in enumerate(ROWS)], SCHEMA)


def test_likeness_is_exact_for_short_texts_and_near_for_long_ones(rows):
    found = fp.compare_texts(rows, {"other": "other"}, kept=["source"]).collect()
    assert len(found) == len(ROWS)
    by_id = {row.doc_id: row for row in found}
    for doc_id, text, other in ROWS:
        a, b, row = shingles(text), shingles(other), by_id[doc_id]
        slack = 0.13 if len(a | b) >= fp.SKETCH_SIZE else 1e-9
        assert row.near_other == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=slack)
        assert row.held_by_other == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=slack)
        assert row.n_shingles == pytest.approx(len(a), rel=0.3 if len(a) >= fp.SKETCH_SIZE else 0)
        assert (row.fingerprint == row.other_fingerprint) == (a == b)
        assert row.n_chars == len(text or "")
    assert fp.compare_texts(rows.where("false"), {"other": "other"}).count() == 0


def test_sketches_of_parts_merge_into_that_of_the_whole(spark, rows):
    sketched = fp.add_sketches(rows, {"a": "text", "b": "other"})
    pairs = sketched.select(fp.merged(F.col("a"), F.col("b")).alias("both"), "a", "b").collect()
    assert all(row.both == sorted(set(row.a) | set(row.b))[:fp.SKETCH_SIZE] for row in pairs)
    whole = {}
    for row in sketched.collect():
        whole.setdefault(row.source, set()).update(row.a)
    groups = {row.source: row.a for row in fp.merge_groups(sketched, ["source"], "a").collect()}
    assert groups == {source: sorted(hashes)[:fp.SKETCH_SIZE] for source, hashes in whole.items()}


def test_no_python_runs_in_the_plan(rows, capsys):
    fp.compare_texts(rows, {"other": "other"}).explain()
    assert "Python" not in capsys.readouterr().out
