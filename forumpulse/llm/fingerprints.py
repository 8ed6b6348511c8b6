"""Document fingerprints: bottom-k sketches of word shingles, in Spark's own functions.

A sketch holds the smallest hashes of a text's shingles, in ascending order.
Two sketches tell how alike their texts are, how much of one lies in the
other, and how many distinct shingles a text has; the sketches of a text's
parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Longer words count as several, so that texts without spaces have shingles too.
WORD = r"[^ \t\n\x0B\f\r]{1,32}"


def _sketch(words: Column, width: int, size: int) -> Column:
    """The ``size`` smallest shingle hashes of an array of words; fewer words than ``width`` are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
    hashes = F.transform(starts, lambda start: F.xxhash64(*(F.get(words, start + i) for i in range(-1, width - 1))))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return F.when(F.size(words) > 0, smallest).otherwise(F.array().cast("array<bigint>"))


def add_sketches(frame: DataFrame, sketches: dict[str, str], width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """Add a sketch column for each text column: ``sketches`` maps new names to text columns.

    A text that is null or has no words gets an empty sketch.
    """
    words = {name: f"_words of {name}" for name in sketches}
    split = frame.select("*", *(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)).alias(words[name])
                                for name, text in sketches.items()))
    split = settle(split, list(words.values()))
    hashed = split.select(*(F.col(f"`{c}`") for c in frame.columns),
                          *(_sketch(F.col(f"`{words[name]}`"), width, size).alias(name) for name in sketches))
    return settle(hashed, list(sketches))


def _sampled(hashes: Column, a: Column, b: Column, size: int) -> Column:
    """How many of ``hashes`` lie in the range that both sketches cover."""
    end = F.least(*(F.when(F.size(s) == size, F.element_at(s, -1)) for s in (a, b)))
    return F.size(F.filter(hashes, lambda h: F.coalesce(h <= end, F.lit(True))))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; exact for texts with fewer shingles than ``size``.

    Two texts without shingles are alike.
    """
    either = _sampled(F.array_union(a, b), a, b, size)
    return F.when(either == 0, 1.0).otherwise(_sampled(F.array_intersect(a, b), a, b, size) / either)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none in reach."""
    own = _sampled(a, a, b, size)
    return F.when(own == 0, 1.0).otherwise(_sampled(F.array_intersect(a, b), a, b, size) / own)


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = F.element_at(sketch, -1).cast("double") / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(sketches: DataFrame, keys: Sequence[str], sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group, of all its texts together; groups with no shingles have no row.

    Each task sends at most ``size`` hashes per group on, however many texts a group has.
    """
    hashes = sketches.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("_hash")
    kept = hashes.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def printed(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compare_texts(rows: DataFrame, others: dict[str, str], id_column: str = "doc_id", text_column: str = "text",
                  kept: Sequence[str] = (), width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """The fingerprint of each text, and how much other texts in the same row are like it.

    ``others`` maps names to further text columns.  Besides ``n_chars``,
    ``fingerprint`` and ``n_shingles`` (estimated) there are, for each name:
    ``<name>_fingerprint``, ``near_<name>`` (share of the shingles of either
    text that both have) and ``held_by_<name>`` (share of the text's shingles
    that the other has).

    A null text counts as empty.  Texts without words have an empty
    fingerprint and are fully alike.  Each row is compared on its own, so ids
    may be missing or repeat; other columns are left out unless ``kept`` names
    them; an empty table gives no rows.
    """
    texts = {"_own": text_column} | {f"_{name}": column for name, column in others.items()}
    chosen = rows.select(F.col(id_column).alias("doc_id"), *kept, *(F.coalesce(F.col(c), F.lit("")).alias(f"{name}_text")
                                                                    for name, c in texts.items()))
    sketched = add_sketches(chosen, {name: f"{name}_text" for name in texts}, width, size)
    own = F.col("_own")
    return sketched.select(
        "doc_id", *kept, F.char_length("_own_text").cast("bigint").alias("n_chars"), printed(own).alias("fingerprint"),
        distinct_shingles(own, size).alias("n_shingles"),
        *(printed(F.col(f"_{name}")).alias(f"{name}_fingerprint") for name in others),
        *(resemblance(own, F.col(f"_{name}"), size).alias(f"near_{name}") for name in others),
        *(containment(own, F.col(f"_{name}"), size).alias(f"held_by_{name}") for name in others))
