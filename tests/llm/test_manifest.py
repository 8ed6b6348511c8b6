"""The Merkle manifest against one built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from forumpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, position int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of its path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i:i + 3], below[i:i + 3]) for i in range(0, len(nodes), 3)]
        for run, members in runs:
            for place, group in enumerate(members):
                for i in group:
                    paths[i].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes, below = [digest(*run) for run, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> set[tuple]:
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        parts.append((own, *tree([leaf(*row[:5]) for row in own])))
    root, above = tree([subroot for _, subroot, _ in parts])
    result = set()
    for (own, subroot, paths), rest in zip(parts, above):
        for row, path in zip(own, paths):
            path, folded = path + rest, leaf(*row[:4], row[5])
            for left, right in path:
                folded = digest(left, folded, right)
            result.add((row[0], leaf(*row[:5]), subroot, root, digest(*(a + b for a, b in path)), folded, folded == root))
    return result


# One source is larger than a superblock; others have one row, an empty name, none, or repeated and missing ids.
ROWS = [(i, "big", "en", i, f"text {i}\n", f"text {i}\n" if i % 3 else f"text {i}") for i in range(2 * manifest.BLOCK + 100)]
ODD = [(9_001, "é", None, None, None, None), (9_002, "", "", 0, "", None), (9_003, None, "en", 1, "a", "a"),
       (None, None, "en", 1, "b", "b"), (9_004, "z", "en", 2, "x", "x"), (9_004, "z", "en", 2, "y", "y"),
       (9_004, "z", "en", 2, "y", "y"), (None, "z", None, None, "long " * 50_000, "long " * 50_000)]


@pytest.mark.parametrize("rows", [ROWS + ODD, ODD, ODD[:1]])
def test_every_proof_leads_to_the_root(spark, rows):
    table = spark.createDataFrame([(*row, "clash", 5) for row in rows], SCHEMA).repartition(5)
    found = manifest.prove_rows(table, received={"text": "received"}).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == expected(rows)


def test_an_unchanged_table_passes_and_an_empty_one_has_no_rows(spark):
    table = spark.createDataFrame([(*row, "clash", 5) for row in ODD], SCHEMA)
    assert all(row.verified for row in manifest.prove_rows(table).collect())
    assert manifest.prove_rows(table.where("false")).count() == 0
