"""SentencePiece segmentation with merge dropout, and its exact inverse.

A text is cut into words, and each word is merged from characters to pieces by
an agenda of candidate merges, best score first.  Whether a candidate is skipped
is decided by a hash of the seed, the document, the word's place in it and the
candidate's number in the agenda, so every decision can be made again from its
key alone.  A word that comes twice can have other pieces each time, and all
segmentations decode to the same text.

The words of many texts are merged side by side: each step takes the next
candidate of every word at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forumpulse.llm.rows import map_rows

SPACE = "▁"
CACHED_LENGTH = 64  # words up to this length are merged side by side, longer ones each on its own
LENGTHS = 4, 8, 12, 16, 24, 32, 64  # words of similar length share a table of candidates
PLACE_BITS, PART_BITS = 6, 20  # for a character's place in such a word, and for the number of a part
NO_MERGE = 2 ** 62  # comes after all candidates
GROUP_SIZE = 150_000  # characters of the texts merged together


# Odd multipliers that spread the parts of a key over 64 bits, and those of the mixing steps after them.
PLACE_FACTOR, NUMBER_FACTOR = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
MIX_FACTORS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
ALL_BITS = 2 ** 64 - 1


def keyed_hash(document: int | np.ndarray, place: np.ndarray, number: np.ndarray) -> np.ndarray:
    """64 even bits for each candidate merge: its document's hash, the word's place and the candidate's number."""
    bits = place.astype(np.uint64) * np.uint64(PLACE_FACTOR) + number.astype(np.uint64) * np.uint64(NUMBER_FACTOR) + np.uint64(document)
    for shift, factor in zip((30, 27), MIX_FACTORS):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


class PairTable:
    """Which part two neighbouring parts merge to: a hash table of part numbers, looked up for whole arrays.

    An entry holds the pair and, in its lowest bits, what it merges to.  Pairs
    whose slot is taken go to a further table.
    """

    def __init__(self, left: list[int], right: list[int], merged: list[int]):
        rest = (np.array(left) << PART_BITS | np.array(right)) << PART_BITS | np.array(merged)
        self._tables = []
        while len(rest):
            bits = max(len(rest).bit_length() + 2, 15)
            shift, table = np.uint64(64 - bits), np.zeros(1 << bits, np.int64)
            slots = self._slots(rest >> PART_BITS, shift)
            table[slots] = rest
            self._tables.append((shift, table))
            rest = rest[table[slots] != rest]

    @staticmethod
    def _slots(pairs: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(PLACE_FACTOR) >> shift).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The part of each pair, 0 where the two don't merge."""
        pairs = left << PART_BITS | right
        found, asked = np.zeros(len(pairs), np.int64), None
        for shift, table in self._tables:
            # What differs from a found entry is only the merged part; a slot of another pair differs in higher bits.
            entries = table[self._slots(pairs, shift)]
            differs = entries ^ pairs << PART_BITS
            own = differs < 1 << PART_BITS
            if asked is None:
                found = differs * own
            else:
                found[asked[own]] = differs[own]
            others = np.flatnonzero(~own & (entries > 0))
            if not len(others):
                break
            pairs, asked = pairs[others], others if asked is None else asked[others]
        return found


class DropoutEncoder:
    """Pieces of texts under a piece model, each merge skipped with probability ``dropout``.

    Parts of words are numbered: 0 is none, a piece has its own number plus 1,
    and characters that are no piece come after the pieces.
    """

    def __init__(self, model_file: str, seed: int = 0, dropout: float = 0.1):
        model = SentencePieceProcessor(model_file=model_file)
        size = self._size = model.get_piece_size()
        self.bytes = [b""] * size  # what each piece decodes to
        self._raw = np.zeros(256, np.int64)  # the piece of each byte
        self._pieces: dict[str, tuple[float, int]] = {}
        for number in range(size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:-1], 16)
                self.bytes[number], self._raw[value] = bytes([value]), number
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                self._pieces[piece.replace(SPACE, " ")] = -model.get_score(number), number
                self.bytes[number] = piece.replace(SPACE, " ").encode()
        self._seed, self._limit = seed, min(max(int(dropout * 2 ** 64), 0), ALL_BITS)

        self._parts = {piece: number + 1 for piece, (_, number) in self._pieces.items()}
        for char in sorted({char for piece in self._pieces for char in piece} - self._parts.keys()):
            self._parts[char] = size + 1 + len(self._parts)
        self._characters = np.full(0x110000, size + 1)  # the part of each character; those in no piece are alike
        for part, number in self._parts.items():
            if len(part) == 1:
                self._characters[ord(part)] = number
        splits = [(left, right, self._parts[piece]) for piece in self._pieces for cut in range(1, len(piece))
                  if (left := self._parts.get(piece[:cut])) and (right := self._parts.get(piece[cut:]))]
        self._pairs = PairTable(*(list(column) for column in zip(*splits)))
        costs, ranks = np.unique([cost for cost, _ in self._pieces.values()], return_inverse=True)
        # What sorts candidates: the cost, then the place in the word, which is added later; the part comes along.
        self._order = np.full(size + 1, NO_MERGE)
        numbers = np.array([number + 1 for _, number in self._pieces.values()])
        self._order[numbers] = ranks << PLACE_BITS + PART_BITS | numbers

    def encode(self, text: str, key: str = "") -> list[int]:
        """Piece numbers of a text, which gets a space in front as the model expects."""
        return self.encode_all([text], [key])[0].tolist()

    def encode_all(self, texts: Sequence[str], keys: Sequence[str]) -> list[np.ndarray]:
        """The piece numbers of each text; a text's pieces don't depend on the others."""
        spaced = [" " + text if text else "" for text in texts]
        codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(text) for text in spaced])
        if not len(codes):
            return [np.zeros(0, np.int32) for _ in texts]

        # A word is a line end, or other characters with the spaces before them.
        space, line = codes == 32, codes == 10
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        begins[0] = True
        begins[ends[:-1][ends[:-1] < len(codes)]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=len(codes))
        first_words = np.searchsorted(starts, ends - [len(text) for text in spaced])
        n_words = np.diff(first_words, append=len(starts))
        places = np.arange(len(starts)) - np.repeat(first_words, n_words)
        hashes = np.array([xxhash.xxh3_64_intdigest(f"{self._seed} {key}") for key in keys], np.uint64)
        documents = np.repeat(hashes, n_words)

        # Each word's characters, with an empty part before it and after the last, which merges with nothing.
        at = np.arange(len(codes)) + np.cumsum(begins)
        parts = np.zeros(len(codes) + len(starts) + 1, np.int64)
        parts[at] = self._characters[codes]
        starts = at[starts]
        self._merge_all(parts, starts, lengths, documents, places)
        for word in np.flatnonzero(lengths > CACHED_LENGTH).tolist():
            start, end = starts[word], starts[word] + lengths[word]
            characters = codes[start - word - 1:end - word - 1].tobytes().decode("utf-32-le", "surrogatepass")
            merged = self._merge_long(characters, int(documents[word]), int(places[word]))
            parts[start:end] = [0 if part is None else self._parts.get(part, self._size + 1) for part in merged]

        parts = parts[at]
        present = np.flatnonzero(parts)
        pieces, spelt = parts[present] - 1, parts[present] > self._size
        sizes = np.ones(len(pieces), np.int64)
        if spelt.any():  # characters that are no piece are given as their bytes
            rare = codes[present[spelt]]
            sizes[spelt] = 1 + (rare >= 0x80) + (rare >= 0x800) + (rare >= 0x10000)
            raw = rare.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            pieces = np.repeat(pieces, sizes)
            pieces[np.repeat(spelt, sizes)] = self._raw[np.frombuffer(raw, np.uint8)]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return np.split(pieces.astype(np.int32), before[np.searchsorted(present, ends[:-1])])

    def _merge_all(self, parts: np.ndarray, starts: np.ndarray, lengths: np.ndarray, documents: np.ndarray,
                   places: np.ndarray) -> None:
        """Merge the ``parts`` of all words but the long ones: a merged part stands at its first character, 0 at the others."""
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        orders = self._order[self._pairs.merged(parts[:-1], parts[1:])]
        shortest = 1
        for longest in LENGTHS:
            longest = min(longest, CACHED_LENGTH)
            words = np.flatnonzero((lengths > shortest) & (lengths <= longest))
            shortest = max(shortest, longest)
            if len(words):
                within = np.arange(longest)[:, None]
                at = np.minimum(starts[words] + within, len(orders) - 1)
                agenda = np.where(within < lengths[words] - 1, orders[at] + (within << PART_BITS), NO_MERGE)
                self._merge_similar(parts, after, before, agenda, starts[words], documents[words], places[words])

    def _merge_similar(self, parts: np.ndarray, after: np.ndarray, before: np.ndarray, agenda: np.ndarray, starts: np.ndarray,
                       documents: np.ndarray, places: np.ndarray) -> None:
        """Merge words of similar length; ``agenda`` has a row per place and a column per word, with the merge that begins there."""
        for number in count():
            best = agenda.min(axis=0)
            words = np.flatnonzero(best < NO_MERGE)
            if not len(words):
                return
            if len(words) < len(best) * 0.7:  # the others are done
                agenda = agenda.take(words, axis=1)
                best, starts, documents, places = best[words], starts[words], documents[words], places[words]
                words = np.arange(len(words))
            elif len(words) < len(best):
                best = best[words]
            width, flat = len(starts), agenda.reshape(-1)
            place = best >> PART_BITS & (1 << PLACE_BITS) - 1
            skips = keyed_hash(documents[words], places[words], np.array([number])) < np.uint64(self._limit)
            flat[place[skips] * width + words[skips]] = NO_MERGE
            merges = np.flatnonzero(~skips)
            words, place, part = words[merges], place[merges], best[merges] & (1 << PART_BITS) - 1

            start = starts[words]
            left = start + place
            right = after[left]
            parts[left], parts[right] = part, 0
            flat[(right - start) * width + words] = NO_MERGE
            right = after[left] = after[right]
            before[right] = left
            flat[place * width + words] = self._order[self._pairs.merged(part, parts[right])] + (place << PART_BITS)
            inner = np.flatnonzero(place)
            words, first = words[inner], before[left[inner]]
            place = first - start[inner]
            flat[place * width + words] = self._order[self._pairs.merged(parts[first], part[inner])] + (place << PART_BITS)

    def _skips(self, document: int, place: int, number: int) -> bool:
        """``keyed_hash`` of one candidate against the limit, in plain whole numbers."""
        bits = place * PLACE_FACTOR + number * NUMBER_FACTOR + document & ALL_BITS
        bits = (bits ^ bits >> 30) * MIX_FACTORS[0] & ALL_BITS
        bits = (bits ^ bits >> 27) * MIX_FACTORS[1] & ALL_BITS
        return bits ^ bits >> 31 < self._limit

    def decode(self, pieces: list[int]) -> str:
        table = self.bytes
        return b"".join([table[p] for p in pieces]).decode("utf-8", "surrogatepass")[1:]

    def _merge_long(self, word: str, document: int, place: int) -> list[str | None]:
        """The parts of a word of any length, each at its first character."""
        table, size = self._pieces, len(word)
        parts: list[str | None] = list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda, numbers = [], count()
        for left in range(size - 1):
            if found := table.get(word[left:left + 2]):
                agenda.append((found[0], left, 2))
        heapify(agenda)
        while agenda:
            _, left, length = heappop(agenda)
            part = parts[left]
            right = after[left]
            if part is None or right >= size or len(part) + len(parts[right]) != length:
                continue  # one side has been merged since
            if self._skips(document, place, next(numbers)):
                continue
            part = parts[left] = part + parts[right]
            parts[right] = None
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if found := table.get(part + parts[right]):
                    heappush(agenda, (found[0], left, length + len(parts[right])))
            first = before[left]
            if first >= 0 and (found := table.get(parts[first] + part)):
                heappush(agenda, (found[0], first, length + len(parts[first])))
        return parts


@lru_cache(1)
def _encoder(model_file: str, seed: int, dropout: float) -> DropoutEncoder:
    """Kept for the further tasks of the same worker."""
    return DropoutEncoder(model_file, seed, dropout)


def _groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows of (doc_id, text) in lists of ``GROUP_SIZE`` characters or a little more."""
    group, size = [], 0
    for doc_id, text in rows:
        group.append((doc_id, text or ""))
        size += len(text or "")
        if size >= GROUP_SIZE:
            yield group
            group, size = [], 0
    if group:
        yield group


def sample_pieces(documents: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, pieces, n_pieces, restored): a sampled segmentation of each text, and whether it decodes to it.

    A null text counts as empty.  Repeated rows get equal pieces; other
    columns are ignored; an empty table gives no rows.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = _encoder(model_file, seed, dropout)
        for group in _groups(rows):
            for (doc_id, text), pieces in zip(group, encoder.encode_all([text for _, text in group], [str(key) for key, _ in group])):
                yield doc_id, pieces, len(pieces), encoder.decode(pieces.tolist()) == text

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return map_rows(rows, encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean", chunk=512)
