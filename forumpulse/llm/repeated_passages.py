"""Exact removal of passages that repeat an earlier document.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Equal strings have the same smallest anchor, a hash
of ``ANCHOR`` bytes, at the same place, so strings are dealt to tasks by their
anchor.  Anchors that occur once rule out most of the text.  For the rest, each
task joins the surroundings of its anchors to one text and groups equal strings
by interval expansion on that text's Burrows-Wheeler transform.

The surroundings of a very common anchor would not fit one task.  Its strings are
cut into their windows of ``length`` bytes, which are dealt by a hash of the whole
window.  Each block sends a window only for the first document that holds it, as
the block's later ones are known to repeat it.

The documents are stored in blocks, in a bucketed table, so that what is found
about a block comes back to it without moving the text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.llm.bwt import equal_substrings
from forumpulse.llm.rows import arrow_schema, map_rows, to_batch
from forumpulse.session import work_path

LENGTH = 50
ANCHOR = 26
BLOCK_BYTES = 2 << 20
PART_BYTES = 4 << 20
GROUP_BYTES = 1 << 20  # groups end somewhat above it, and sort fastest below 2 MB
COMMON = 1 << 15  # occurrences from which an anchor's strings are dealt by window
NO_ID = np.iinfo(np.int64).max
MIXER = np.uint64(0xD6E8FEB86659FD93)
ODD = np.uint64(0x9E3779B97F4A7C15)
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
SLICE = 1 << 15

MASKS = "block long, part int, repeated binary, common binary"
SITES = ("part int, block long, places binary, owners binary, which binary, sizes binary, strings binary,"
         " starts binary, ends binary")
RANGES = "block long, starts binary, ends binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on, put together from those of 1, 2, 4, ... bytes."""
    power, size, total, done, step = text.astype(np.uint64) + ODD, 1, None, 0, 1
    while width:
        step = step * int(ODD) % (1 << 64)
        factor = np.uint64(step)
        if width & 1:
            part = power[done:]
            total = part if total is None else total[:len(part)] * factor + part[:len(total)]
            done += size
        width >>= 1
        if width:
            power = power[:-size] * factor + power[size:]
            size *= 2
    return _mixed(total)


def least_anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the smallest anchor in the ``length`` bytes from each place on; of equal ones the leftmost."""
    hashes = window_hashes(text, ANCHOR)
    least = (hashes >> HALF << HALF) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, length - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    places = (least & LOW).astype(np.int64)
    return hashes[places], places


def anchor_runs(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first start, last start, document) of each run of strings within one document that share an anchor."""
    count = len(text) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    hashes, anchor = np.empty(count, np.uint64), np.empty(count, np.int64)
    for start in range(0, count, SLICE):  # slices that stay in the processor's cache
        stop = min(start + SLICE, count)
        hashes[start:stop], places = least_anchors(text[start:stop + length - 1], length)
        anchor[start:stop] = places + start
    document = np.repeat(np.arange(len(sizes)), sizes)
    inside = document[:count] == document[length - 1:]
    moves = anchor[1:] != anchor[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= moves | ~inside[:-1]
    ends[:-1] &= moves | ~inside[1:]
    first = np.flatnonzero(begins)
    return hashes[first], first, np.flatnonzero(ends), document[first]


def _by_part(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The anchors of each part, in text order."""
    part = ((hashes >> HALF) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(members):
            yield int(part[members[0]]), members


def _block_table(documents: DataFrame, buckets: int) -> str:
    """Store (block, ids, carried, sizes, text) in a bucketed table; returns its name."""

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, carried, texts, size = [], [], [], 0
        for doc_id, text, other in rows:
            data = (text or "").encode("utf-8", "surrogatepass")
            ids.append(NO_ID if doc_id is None else doc_id)
            carried.append(other)
            texts.append(data)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield np.array(ids), carried, np.array([len(t) for t in texts]), b"".join(texts)
                ids, carried, texts, size = [], [], [], 0
        if ids:
            yield np.array(ids), carried, np.array([len(t) for t in texts]), b"".join(texts)

    spark, name = documents.sparkSession, f"blocks_{uuid.uuid4().hex}"
    packed = map_rows(documents, blocks, "ids array<long>, carried array<string>, sizes array<long>, text binary", chunk=1)
    (packed.withColumn("block", F.monotonically_increasing_id()).write.bucketBy(buckets, "block")
     .option("path", work_path(spark, name)).option("compression", "zstd").saveAsTable(name))
    return name


def _prints(rows: Iterator[tuple], length: int, parts: int) -> Iterator[tuple]:
    """Short fingerprints of each block's anchors, by part."""
    for block, sizes, text in rows:
        hashes = anchor_runs(np.frombuffer(text, np.uint8), np.array(sizes), length)[0]
        for part, members in _by_part(hashes, parts):
            yield part, block, hashes[members].astype(np.uint32).tobytes()


def _repeated(table: pa.Table, common: int) -> pa.Table:
    """Which fingerprints of a part occur more than once, and which ``common`` times, as bits in the order they came."""
    prints = [np.frombuffer(p, np.uint32) for p in table["prints"].to_pylist()]
    packed = np.sort((np.concatenate(prints).astype(np.uint64) << HALF) | np.arange(sum(map(len, prints)), dtype=np.uint64))
    values, order, cuts = packed >> HALF, (packed & LOW).astype(np.int64), np.cumsum([len(p) for p in prints])[:-1]

    def bits(marks: np.ndarray) -> list[bytes]:
        placed = np.zeros(len(packed), bool)
        placed[order] = marks
        return [np.packbits(m).tobytes() for m in np.split(placed, cuts)]

    same = np.diff(values) == 0
    repeated, often = bits(np.r_[same, False] | np.r_[False, same]), [None] * len(prints)
    if (many := values[common - 1:][values[common - 1:] == values[:max(len(values) - common + 1, 0)]]).size:
        often = bits(np.isin(values, many))
    rows = list(zip(table["block"].to_pylist(), table["part"].to_pylist(), repeated, often))
    return pa.Table.from_batches([to_batch(rows, arrow_schema(MASKS))])


def _ranges(starts: np.ndarray, length: int) -> tuple[bytes, bytes]:
    """(starts, ends) of the ranges that the ``length`` bytes from each of the ascending starts cover."""
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.r_[0, cuts + 1]].tobytes(), (starts[np.r_[cuts, len(starts) - 1]] + length).tobytes()


def _windows(text: bytes, first: np.ndarray, last: np.ndarray, owners: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, owner) of the windows in these runs whose owner is the block's first, and the starts of the others."""
    counts = last - first + 1
    starts = np.arange(counts.sum()) + np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts)
    owners, known = np.repeat(owners, counts), {}
    which = np.array([known.setdefault(text[at:at + length], len(known)) for at in starts.tolist()])
    least = np.full(len(known), NO_ID)
    np.minimum.at(least, which, owners)
    mine = owners == least[which]
    hashes = np.concatenate([window_hashes(np.frombuffer(b"".join(some), np.uint8), length)[::length]
                             for some in batched(known, SLICE)])
    return hashes[which[mine]], starts[mine], owners[mine], starts[~mine]


def _sites(rows: Iterator[tuple], length: int, parts: int) -> Iterator[tuple]:
    """By part, where a block has repeated anchors, and the strings around them, each once.

    ``starts`` and ``ends`` are ranges that an earlier document of the same block holds too.
    """
    for block, ids, sizes, text, masks in rows:
        hashes, first, last, document = anchor_runs(np.frombuffer(text, np.uint8), np.array(sizes), length)
        owners, masks = np.array(ids)[document], {m["part"]: m for m in masks}
        repeated, common = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        for part, members in _by_part(hashes, parts):
            for marks, bits in (repeated, masks[part]["repeated"]), (common, masks[part]["common"]):
                if bits:
                    marks[members] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(members))
        alone = repeated & ~common
        found = hashes[alone], first[alone], last[alone], owners[alone]
        if common.any():
            keys, starts, firsts, later = _windows(text, first[common], last[common], owners[common], length)
            found = tuple(np.concatenate(pair) for pair in zip(found, (keys, starts, starts, firsts)))
            if later.size:
                yield (block % parts, block, *(b"",) * 5, *_ranges(later, length))
        hashes, first, last, owners = found
        for part, members in _by_part(hashes, parts) if len(hashes) else ():
            known: dict[bytes, int] = {}
            which = [known.setdefault(text[a:b + length], len(known))
                     for a, b in zip(first[members].tolist(), last[members].tolist())]
            yield (part, block, first[members].tobytes(), owners[members].tobytes(), np.array(which).tobytes(),
                   np.array([len(s) for s in known]).tobytes(), b"".join(known), None, None)


def _earliest(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, owner): for each start in each string, the smallest owner of the ``length`` bytes from there on."""
    sizes = np.array([len(s) for s in strings])
    windows = sizes - length + 1
    offsets = np.r_[0, np.cumsum(windows)]
    starts = np.arange(offsets[-1]) + np.repeat(np.r_[0, np.cumsum(sizes)[:-1]] - offsets[:-1], windows)
    groups = equal_substrings(np.frombuffer(b"".join(strings), np.uint8), length)
    least = np.full(groups.max() + 1, NO_ID)
    np.minimum.at(least, groups[starts], np.repeat(owners, windows))
    return offsets, least[groups[starts]]


def _covered(table: pa.Table, length: int) -> Iterator[tuple]:
    """Ranges of each block that an earlier document holds too, for the strings of one part."""
    known: dict[bytes, int] = {}
    sites = []
    for block, places, owners, which, sizes, strings, starts, ends in zip(*(table[c].to_pylist() for c in (
            "block", "places", "owners", "which", "sizes", "strings", "starts", "ends"))):
        if starts:
            yield block, starts, ends
            continue
        edges = np.r_[0, np.cumsum(np.frombuffer(sizes, np.int64))].tolist()
        numbers = np.array([known.setdefault(strings[a:b], len(known)) for a, b in zip(edges, edges[1:])])
        sites.append((block, np.frombuffer(places, np.int64), np.frombuffer(owners, np.int64), numbers[np.frombuffer(which, np.int64)]))
    if not known:
        return
    earliest = np.full(len(known), NO_ID)
    for _, _, owners, numbers in sites:
        np.minimum.at(earliest, numbers, owners)

    # strings with one anchor stay together; groups of anchors are searched one after the other
    strings = list(known)
    anchors = _anchors(strings, length)
    order = np.argsort(anchors, kind="stable")
    limits, begin, size = [0], 0, 0
    for at, number in enumerate(order.tolist()):
        if size >= GROUP_BYTES and anchors[number] != anchors[order[at - 1]]:
            limits.append(at)
            size = 0
        size += len(strings[number])
    windows = np.array([len(s) - length + 1 for s in strings])
    offsets = np.r_[0, np.cumsum(windows)]
    least = np.empty(offsets[-1], np.int64)
    for begin, end in zip(limits, [*limits[1:], len(order)]):
        members = order[begin:end]
        inner, found = _earliest([strings[n] for n in members.tolist()], earliest[members], length)
        least[np.arange(inner[-1]) + np.repeat(offsets[members] - inner[:-1], windows[members])] = found

    for block, places, owners, numbers in sites:
        counts = windows[numbers]
        inside = np.arange(counts.sum()) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts)
        earlier = least[np.repeat(offsets[numbers], counts) + inside] < np.repeat(owners, counts)
        starts = (np.repeat(places, counts) + inside)[earlier]
        if len(starts):
            yield block, *_ranges(starts, length)


def _anchors(strings: list[bytes], length: int) -> np.ndarray:
    """The anchor of each string (all of a string's windows share it)."""
    text = np.frombuffer(b"".join(s[:length] for s in strings), np.uint8)
    return least_anchors(text, length)[0][::length]


def _kept(rows: Iterator[tuple], with_text: bool) -> Iterator[tuple]:
    for ids, carried, sizes, text, ranges in rows:
        data, change = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int64)
        for part in ranges or ():
            np.add.at(change, np.frombuffer(part["starts"], np.int64), 1)
            np.add.at(change, np.frombuffer(part["ends"], np.int64), -1)
        gone, at = np.cumsum(change)[:-1] > 0, 0
        for doc_id, other, size in zip(ids, carried, sizes):
            mine = gone[at:at + size]
            kept = data[at:at + size][~mine].tobytes()
            spans = int(np.count_nonzero(mine[1:] & ~mine[:-1])) + bool(size and mine[0])
            row = None if doc_id == NO_ID else doc_id, size, size - len(kept), spans, sha256(kept).hexdigest()
            yield (*row, kept.decode("utf-8", "ignore"), other) if with_text else row
            at += size


def remove_repeats(documents: DataFrame, length: int = LENGTH, with_text: bool = False, id_column: str = "doc_id",
                   text_column: str = "text", carried: Column | None = None, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what is left of each document without repeated passages.

    Texts are UTF-8 bytes, and strings are judged on the whole input.  With
    ``with_text`` the remaining text follows as ``kept_text``; characters that
    a removed passage cuts in two are left out of it; so does ``carried``, a
    string column that goes along with each row.  A null text counts as
    empty; rows without id come after all others and do not repeat each other,
    nor do rows with equal ids; other columns are ignored; an empty table
    gives no rows.  Anchors that occur ``common`` times are spread over many
    tasks; the result is the same for any value from 2 on.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            (F.lit(None).cast("string") if carried is None else carried).alias("carried"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = n_bytes // PART_BYTES + 1
    name = _block_table(rows, max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // (16 * BLOCK_BYTES)))
    blocks = spark.table(name)

    prints = map_rows(blocks.select("block", "sizes", "text"), lambda r: _prints(r, length, parts),
                      "part int, block long, prints binary", chunk=256)
    masks = prints.groupBy("part").applyInArrow(lambda table: _repeated(table, common), MASKS).groupBy("block").agg(
        F.collect_list(F.struct("part", "repeated", "common")).alias("masks"))
    sites = map_rows(blocks.join(masks, "block").select("block", "ids", "sizes", "text", "masks"),
                     lambda r: _sites(r, length, parts), SITES, chunk=256)

    def covered(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(list(_covered(table, length)), arrow_schema(RANGES))])

    ranges = stored(sites.groupBy("part").applyInArrow(covered, RANGES)).groupBy("block").agg(
        F.collect_list(F.struct("starts", "ends")).alias("ranges"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string, carried string" * with_text
    result = stored(map_rows(blocks.join(ranges, "block", "left").select("ids", "carried", "sizes", "text", "ranges"),
                             lambda r: _kept(r, with_text), columns, chunk=1024))
    spark.sql(f"DROP TABLE {name}")
    return result
