"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash values are computed per document.  Each
gives a few short bands, and every band of one is joined with every band of
the other to form the table keys: 9 and 9 bands of 2 values make 81 keys of 4
values from 36 hash functions, where plain banding would need 324.  Documents
that share a key are compared on their full shingle sets, so no wrong link
remains.  A pair at similarity 0.8 shares a key with probability 0.9998, a
closer pair with a higher one.

Documents with equal sets count as one throughout.  All members of a key's
group are first compared with its smallest and its largest document, which
joins a group of copies without listing its pairs.  Other pairs are compared
only where they are still in different components and two exact bounds leave
room for a link: one from what both share with the smallest document, one from
the bits in which their sets' parity bitmaps differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach, stored
from forumpulse.llm.rows import map_rows
from forumpulse.operators.components import connected_components

BANDS = 9
BAND_VALUES = 2
MIN_PERCENT = 80
CACHED_WORDS = 500_000
BITMAP_WORDS = 16
ODD = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words; a shorter text is one shingle."""

    def __init__(self, width: int):
        self._width, self._known = width, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self._width, len(words))
        if not width:
            return hashes
        shingles = np.full(len(words) - width + 1, width, np.uint64)
        for place in range(width):
            shingles = mixed(shingles * ODD + hashes[place:place + len(shingles)])
        return np.unique(shingles)


def band_keys(shingles: np.ndarray, bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """The table keys of a set: each band of the first hash collection with each of the second."""
    factors = mixed(np.arange(1, 2 * bands * values + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    least = np.array([((shingles ^ (factor >> np.uint64(1))) * factor).min() for factor in factors])
    least = least.reshape(2, bands, values)
    short = np.full((2, bands), 1, np.uint64)
    for place in range(values):
        short = mixed(short * ODD + least[:, :, place])
    numbers = np.arange(bands * bands, dtype=np.uint64).reshape(bands, bands)
    return mixed((short[0][:, None] * ODD + short[1][None, :]) ^ numbers).ravel()


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell of hash values, set where the cell holds an odd number of shingles.

    Two sets differ in at least as many shingles as their bitmaps in bits.
    """
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _measured(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, digest, keys) of each document; digest and keys are null where it can't have links."""

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingle = Shingler(width)
        for doc_id, text in rows:
            found = shingle(text)
            if doc_id is None or not len(found):
                yield doc_id, len(found), None, None
            else:
                yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(found).view(np.int64)

    return map_rows(documents, measure, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of both documents' full sets and of their intersection."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, one, other in rows:
            first, second = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            common = len(np.intersect1d(first, second, assume_unique=True))
            yield a, b, len(first), len(second), common

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    joined = pairs.join(second, "b").join(first, "a").select("a", "b", "one", "other")
    return stored(map_rows(joined, count, "a long, b long, n_a long, n_b long, common long"))


def similar(common: Column, first: Column, second: Column, min_percent: int) -> Column:
    return 100 * common >= min_percent * (first + second - common)


def _links(groups: DataFrame, documents: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(src, dst): links that join every pair of similar documents, directly or through others."""
    keyed = groups.select(F.explode("keys").alias("key"), "doc_id")
    shared_keys = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader != last")
    members = stored(keyed.join(shared_keys, "key"))
    candidates = stored(members.select("doc_id").distinct())

    def shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingle = Shingler(width)
        for doc_id, text in rows:
            found = shingle(text)
            yield doc_id, found.tobytes(), parity_bitmap(found)

    sets = stored(map_rows(documents.join(candidates, "doc_id").select("doc_id", "text"), shingles,
                           "doc_id long, shingles binary, bitmap array<long>", chunk=256).dropDuplicates(["doc_id"]))
    leaders = members.select(F.explode(F.array("leader", "last")).alias("a"), F.col("doc_id").alias("b"))
    led = _shared(leaders.where("a != b").distinct(), sets)
    first = led.where(similar(F.col("common"), F.col("n_a"), F.col("n_b"), min_percent)).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))

    labels = connected_components(first).withColumnRenamed("node", "doc_id")
    label = F.coalesce("label", "doc_id")
    labelled = candidates.join(labels, "doc_id", "left").select("doc_id", label.alias("label"))
    compared = (led.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.col("n_b").alias("n"), "common")
                .join(labelled, "doc_id")
                .join(labelled.select(F.col("doc_id").alias("leader"), F.col("label").alias("leader_label")), "leader"))
    bitmaps = sets.select("doc_id", *(F.col("bitmap")[place].alias(f"bits_{place}") for place in range(BITMAP_WORDS)))
    rows = stored(members.join(compared.join(bitmaps, "doc_id"), ["leader", "doc_id"]))
    apart = rows.where("label != leader_label").alias("x")
    most = F.least("x.common", "y.common") + F.least(F.expr("x.n - x.common"), F.expr("y.n - y.common"))
    differing = F.expr(" + ".join(f"bit_count(x.bits_{place} ^ y.bits_{place})" for place in range(BITMAP_WORDS)))
    sizes = F.col("x.n"), F.col("y.n")
    rest = apart.join(rows.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
                      & similar(most, *sizes, min_percent) & similar((sum(sizes) - differing) / 2, *sizes, min_percent))
    pairs = rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    second = _shared(pairs, sets).where(similar(F.col("common"), F.col("n_a"), F.col("n_b"), min_percent)).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    return first.union(second)


def near_duplicates(documents: DataFrame, width: int = 5, min_percent: int = MIN_PERCENT, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    Words are cut at ASCII white space, with A to Z in lower case.  Documents
    are linked when their sets' intersection is at least ``min_percent`` of the
    union; ``component_id`` is the smallest id that links reach, and ``kept``
    marks its document.  Texts without words, null ones too, and rows without
    id link with nothing and are kept.  Ids should be unique: of rows that
    repeat an id with other texts, one stands for all when links are
    confirmed.  Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    measured = stored(_measured(rows, width))
    groups = stored(measured.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")))
    labels = connected_components(_links(groups, rows, width, min_percent))
    component = groups.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("label", "doc_id").alias("component_id"))
    return attach(measured.select("doc_id", "n_shingles", "digest"), component, "digest").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
