"""Near spellings against the edit distances of all pairs, and the repairs of a watchlist's typing errors."""

from __future__ import annotations

import random
from functools import cache

import pyarrow.parquet as pq

from forumpulse.operators.spelling import nearest_names
from forumpulse.plans.watchlist import watchlist_misses, watchlist_repairs


@cache
def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(text: str, names: list[tuple[str, str]]) -> tuple[int, str] | None:
    near = [(distance(text, other), name.encode()) for other, name in names]
    near = [(edits, name) for edits, name in near if edits <= 2 and 3 * edits < len(text)]
    return (min(near)[0], min(near)[1].decode()) if near else None


def test_nearest_names_are_those_of_a_full_comparison(spark):
    draw = random.Random(2)
    word = lambda low, high: "".join(draw.choice("abé") for _ in range(draw.randint(low, high)))
    names = [word(0, 9) for _ in range(60)] + ["a" * 30, "a" * 29 + "b", "ab" * 300]

    def misspelled(name):
        letters = list(name)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        return "".join(letters)

    asked = {misspelled(name) for name in names[:-1] * 3} | {"ab" * 299 + "b", ""}
    known = [(name, name.upper()) for name in names]
    found = nearest_names(spark.createDataFrame([(t,) for t in asked], "text string"), spark.createDataFrame(known, "text string, name string"), [])
    want = {text: nearest(text, [k for k in known if abs(len(k[0]) - len(text)) <= 2]) for text in asked}
    assert {row.text: (row.edits, row.name) for row in found.collect()} == {text: best for text, best in want.items() if best}


def test_repairs_name_what_was_meant(spark, medium_dir):
    column = lambda table, name: pq.read_table(f"{medium_dir}/{table}.parquet", columns=[name])[name].to_pylist()
    subs = {"S": set(column("submissions", "subreddit")), "C": set(column("comments", "subreddit"))}
    fold = lambda text: " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
    phrases = [(fold(p), p.strip(" ")) for p in column("gazetteer", "phrase")]
    want = set()
    for row in watchlist_misses(spark, medium_dir).collect():
        term = nearest(fold(row.search_term), phrases)
        sub = None if row.subreddit in subs[row.kind] else nearest(row.subreddit.lower(), [(s.lower(), s) for s in subs[row.kind]])
        repair = (term[1] if term and term[0] else None, sub[1] if sub else None)
        if any(repair):
            want.add((row.kind, row.search_term, row.subreddit, *repair))
    got = [tuple(row) for row in watchlist_repairs(spark, medium_dir).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want
