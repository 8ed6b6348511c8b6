"""Packing tokenized documents into training sequences of fixed size.

Documents are cut only where they exceed a sequence.  The pieces are dealt
into groups of bounded size; each group is packed best-fit, and a local search
then moves and exchanges pieces between underfull sequences, always raising
the sum of squared fills, until sequences empty.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumpulse.llm.rows import arrow_schema, map_rows
from forumpulse.session import checkpoint_root

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
END_OF_TEXT = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class ByteTokenizer:
    """Token ids of the byte-level vocabulary in ``folder``.

    The rank file gives the same ids as the JSON file several times faster;
    texts that spell out the special token go to the JSON file's tokenizer.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._file = os.path.join(folder, "byte_bpe_50k.json")
        self._full = None

    def encode(self, text: str) -> np.ndarray:
        if END_OF_TEXT not in text:
            return self._ranks.encode_to_numpy(text, disallowed_special=())
        if self._full is None:
            self._full = Tokenizer.from_file(self._file)
        return np.array(self._full.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_documents(documents: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: its token ids, then id 0, cut into ``size`` ids with the first piece shorter."""

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        for doc_id, text in rows:
            ids = np.append(tokenizer.encode(text or ""), 0).astype("<u4")
            edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
            for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())

    return map_rows(documents, pieces, PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Place pieces, longest first, each into the fullest sequence with room; returns piece numbers by sequence."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some sequence has r free tokens
    sequences: list[list[int]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            sequences[sequence].append(piece)
        else:
            room, sequence = size, len(sequences)
            sequences.append([piece])
        left = room - length
        if left:
            by_room[left].append(sequence)
            rooms |= 1 << left
    return sequences


def empty_sequences(sequences: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Local search over the underfull sequences, emptiest first.

    A piece, or two pieces, of the emptiest sequence move into the room of
    another one or change places with a shorter piece there.  The fuller
    sequence always gains what the emptier one loses, so the sum of squared
    fills rises with each step and the search ends.  A sequence that no step
    can drain further is left as it is.
    """
    least = -(-sum(lengths) // size)
    fill = [sum(lengths[i] for i in s) for s in sequences]
    count, stuck = len(sequences), set()
    owner = np.zeros(len(lengths), np.int64)
    for number, members in enumerate(sequences):
        owner[members] = number
    sizes, fills = np.array(lengths), np.array(fill)

    def accepted(room: np.ndarray) -> np.ndarray:
        """For each length, whether some sequence has room for it, at once or in place of a shorter piece."""
        free = room[owner]
        open_ones = free > 0
        least, most = sizes[open_ones] + 1, (sizes + free)[open_ones] + 1
        takes = np.cumsum(np.bincount(least, minlength=size + 2) - np.bincount(most, minlength=size + 2)) > 0
        takes[:room.max() + 1] = True
        return takes

    def exchange(source: int, out: Iterable[int], target: int, back: int | None) -> None:
        for piece in out:
            sequences[source].remove(piece)
            sequences[target].append(piece)
            owner[piece] = target
        moved = sum(lengths[i] for i in out)
        if back is not None:
            sequences[target].remove(back)
            sequences[source].append(back)
            owner[back] = source
            moved -= lengths[back]
        fills[source] -= moved
        fills[target] += moved

    while count > least:
        open_ones = [s for s in np.flatnonzero((fills < size) & (fills > 0)).tolist() if s not in stuck]
        if not open_ones:
            break
        source = min(open_ones, key=fills.__getitem__)
        while fills[source]:
            room = np.where((fills >= fills[source]) & (fills > 0), size - fills, -1)
            room[source] = -1
            takes = accepted(room)
            members = sorted(sequences[source], key=lambda i: -lengths[i])
            # a third piece of one length adds no new sum, which leaves few pairs however short the pieces are
            distinct = [i for n, i in enumerate(members) if n < 2 or lengths[members[n - 2]] != lengths[i]]
            step = None
            for out in chain(([i] for i in distinct), combinations(distinct, 2)):
                length = sum(lengths[i] for i in out)
                if not takes[length]:
                    continue
                fits = np.flatnonzero(room >= length)
                if len(fits):
                    step = out, int(fits[np.argmin(room[fits])]), None
                    break
                free = room[owner]
                pieces = np.flatnonzero((free > 0) & (sizes < length) & (sizes + free >= length))
                if len(pieces):
                    back = int(pieces[np.argmin(sizes[pieces])])
                    step = out, int(owner[back]), back
                    break
            if step is None:  # what was stuck before may fit into the room that this search left
                stuck = {s for s in stuck if fills[s] > size - fills[source]} | {source}
                break
            exchange(source, *step)
        else:
            count -= 1
    return [s for s in sequences if s]


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Piece numbers by sequence, in as few sequences of ``size`` as the search finds."""
    return empty_sequences(best_fit(lengths, size), lengths, size)


def pack_documents(documents: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    A null text counts as empty and still takes one token.  Repeated rows and
    null ids are packed as documents of their own; other columns are ignored;
    an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = cut_documents(rows, tokenizer_dir, size).checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    schema = arrow_schema(PLACED)

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(PIECES.replace(",", "").split()[::2])
        order, sequence, offsets = [], [], []
        lengths = table["length"].to_pylist()
        for number, members in enumerate(pack(lengths, size)):
            offset = 0
            for piece in members:
                order.append(piece)
                sequence.append((key[0].as_py() << 32) + number)
                offsets.append(offset)
                offset += lengths[piece]
        placed = table.take(order).append_column("sequence_id", pa.array(sequence, pa.int64()))
        return placed.append_column("offset", pa.array(offsets, pa.int64())).cast(schema)

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(place, PLACED)
