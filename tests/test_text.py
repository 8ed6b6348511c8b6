"""Tokens, normal tokens and search folding."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumpulse.functions.text import fold, normals, tokens
from forumpulse.operators.annotate import post_tokens


def test_tokens_and_normals(spark):
    df = spark.createDataFrame([("Acme's co-op, é3 go! 42",)], "text string")
    row = df.select(tokens(F.col("text")).alias("t"), normals(tokens(F.col("text"))).alias("n")).first()
    assert row.t == ["Acme's", "co-op", ",", "é3", "go", "!", "42"]
    assert row.n == ["Acmes", "coop", None, "é", "go", None, None]


def test_token_offsets_rebuild_text(spark):
    text = "  Hello,\tworld!\n\nNew York’s  best  "
    df = spark.createDataFrame([("C", 1, text)], "kind string, post_id long, text string")
    rows = post_tokens(df).orderBy("pos").collect()
    assert [r.token for r in rows] == ["Hello", ",", "world", "!", "New", "York’s", "best"]
    for r in rows:
        assert text[r.begin:r.end + 1] == r.token


def test_empty_and_null_text_have_no_tokens(spark):
    df = spark.createDataFrame([("C", 1, ""), ("C", 2, None), ("C", 3, "   ")], "kind string, post_id long, text string")
    assert post_tokens(df).count() == 0


def test_fold_is_whole_word_and_case_insensitive(spark):
    df = spark.createDataFrame([("ACME's plan",), ("Acmeville",), ("the acme-corp",)], "text string")
    term = fold(F.lit("  acme "))
    got = [r.hit for r in df.select((F.instr(fold(F.col("text")), term) > 0).alias("hit")).collect()]
    assert got == [True, False, True]


def test_document_span(spark):
    from forumpulse.functions.text import document

    row = spark.createDataFrame([("né 42",)], "text string").select(document(F.col("text")).alias("d")).first()
    assert (row.d.result, row.d.begin, row.d.end) == ("né 42", 0, 4)
