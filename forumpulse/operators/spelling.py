"""Names that are spelled nearly like a given text, without comparing it with all of them.

If two texts are at most two edits apart, then at most two characters can be
deleted from the beginning of each so that the same string remains.  So both
sides list these strings, and only texts with one in common are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import index_range

MAX_EDITS = 2
COMPARED_BEGINNING = 16  # characters from which deletions are listed, so that long texts have few


def _one_deleted(text: Column) -> Column:
    return F.transform(index_range(F.char_length(text)), lambda at: F.concat(F.left(text, at), F.substr(text, at + 2)))


def deletions(text: Column) -> Column:
    """The text's beginning with up to two characters deleted, in every way."""
    whole = F.array(F.left(text, F.lit(COMPARED_BEGINNING)))
    one = F.flatten(F.transform(whole, _one_deleted))
    return F.array_distinct(F.concat(whole, one, F.flatten(F.transform(one, _one_deleted))))


def nearest_names(asked: DataFrame, known: DataFrame, within: list[str]) -> DataFrame:
    """The known name that is nearest to each text asked for: ``within``, text, name and the number of ``edits``.

    ``asked`` has a ``text``, ``known`` a ``name`` and its ``text``; they are
    compared where they agree in the columns ``within``.  A name is near with at
    most two edits, and fewer than a third of the characters asked for.  Of
    equally near names the first by code point counts.
    """
    left = asked.select(*within, "text").distinct().withColumn("_part", F.explode(deletions(F.col("text"))))
    right = known.select(*within, F.col("text").alias("_text"), "name").distinct().withColumn("_part", F.explode(deletions(F.col("_text"))))
    pairs = left.join(right, [*within, "_part"]).drop("_part").distinct()
    edits = pairs.withColumn("edits", F.levenshtein("text", "_text", MAX_EDITS))
    near = edits.where((F.col("edits") >= 0) & (3 * F.col("edits") < F.char_length("text")))
    return near.groupBy(*within, "text").agg(F.min(F.struct("edits", "name")).alias("_best")).select(*within, "text", "_best.*")
