"""Personal data in text: fixed written forms, and a semi-Markov conditional random field for looser ones.

The field scores whole spans.  A segment that is an entity of some kind has
the sum of its feature weights as score, text outside entities scores 0, and
dynamic programming over segments of bounded length picks boundaries and
kinds together.  An entity must hold a digit run or an at-sign, so only the
text around those is tokenized; everything else is outside in any case.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

ADDRESS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

MAX_TOKENS = 15
MAX_CHARS = 64
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
ANCHOR = re.compile(r"[0-9]{3}|@|[(\[]at[)\]]")
CUES = {"phone": "phone", "tel": "phone", "call": "phone", "fax": "phone", "mobile": "phone", "card": "card",
        "visa": "card", "mail": "email", "email": "email", "contact": "email", "ip": "ip", "host": "ip",
        "order": "number", "id": "number", "no": "number", "isbn": "number", "invoice": "number"}


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str, start: int, stop: int) -> Iterator[Span]:
    """Addresses within a run; when none begins at a place, none begins later in the same word either."""
    while m := EMAIL.match(text, start, stop) or NEXT_EMAIL.search(text, start, stop):
        yield "email", m.start(), m.end()
        start = m.end()


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed forms, by kind and then start."""
    spans: list[Span] = []
    if "@" in text:
        at, end = text.find("@"), 0
        while at >= 0:  # a match lies within the run of address characters around its at-sign
            start = stop = at
            while start > end and text[start - 1] in ADDRESS:
                start -= 1
            while stop < len(text) and text[stop] in ADDRESS:
                stop += 1
            spans += emails(text, start, stop)
            end = stop
            at = text.find("@", end)
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def candidates(text: str, begin: int, end: int) -> tuple[int, dict[int, list[tuple[int, int, int]]]]:
    """Tokens of a window and, by end token, the (start token, start, end) of segments that can be entities."""
    tokens = [(m.start(), m.end(), m[0]) for m in TOKEN.finditer(text, begin, end)]
    ends: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for first, (start, _, opening) in enumerate(tokens):
        if not (opening.isalnum() or opening in "(+["):
            continue
        digits, at = 0, False
        for last in range(first, min(first + MAX_TOKENS, len(tokens))):
            _, stop, word = tokens[last]
            if stop - start > MAX_CHARS or "\n" in text[start:stop]:
                break
            digits += len(word) if word[0] in "0123456789" else 0
            at = at or word in ("@", "at")
            if word.isalnum() and (digits >= 7 or at):
                ends[last + 1].append((first, start, stop))
    return len(tokens), ends


def features(text: str, start: int, end: int) -> list[str]:
    """What the field knows of a whole segment: its shape, checks that it passes, and its neighbours."""
    span = text[start:end]
    digits = digits_of(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 20):start])
    separators = "".join(sorted(set(re.sub(r"[^\W_]", "", span))))
    left, right = text[start - 1:start], text[end:end + 1]
    return [
        f"shape={shape}",
        f"digits={min(len(digits), 20)}",
        f"letters={'a' in shape},{len(digits) > 6}",
        f"separators={separators}",
        f"luhn={16 <= len(digits) <= 19 and passes_luhn(digits)},{len(digits) > 15}",
        f"at={bool(re.search(r'@|[(\[]at[)\]]', span))},{bool(re.search(r'[.]|dot', span))}",
        f"cue={CUES.get(before[-1].lower(), 'word') if before else 'none'}",
        f"joined={left.isalnum() or left in set('.-/@+')},{right.isalnum() or right in set('-/@')}",
    ]


def best_segments(text: str, begin: int, end: int, weights: dict[tuple[str, str], float]) -> list[Span]:
    """The highest-scoring segmentation of a window (semi-Markov Viterbi)."""
    count, ends = candidates(text, begin, end)
    best, back = [0.0] * (count + 1), [None] * (count + 1)
    for stop in range(1, count + 1):
        best[stop] = best[stop - 1]
        for first, start, last in ends.get(stop, ()):
            seen = features(text, start, last)
            for kind in KINDS:
                score = best[first] + sum(weights.get((kind, f), 0.0) for f in seen) + weights.get((kind, ""), 0.0)
                if score > best[stop]:
                    best[stop], back[stop] = score, (first, (kind, start, last))
    spans, stop = [], count
    while stop:
        if back[stop]:
            stop, span = back[stop]
            spans.append(span)
        else:
            stop -= 1
    return spans[::-1]


def training_texts(count: int, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Made-up lines with entities in many written forms, and with numbers and words that only look like them."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice(("ta", "re", "on", "is", "mo", "the", "and", "li")) for _ in range(draw.randint(1, 3)))

    def card() -> str:
        body = "4" + number(14)
        return next(body + d for d in "0123456789" if passes_luhn(body + d))

    def entity() -> tuple[str, str]:
        kind = draw.choice(KINDS)
        if kind == "phone":
            a, b, c = number(3), number(3), number(4)
            return kind, draw.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+1 ({a}) {b}-{c}", f"{a}.{b}.{c}", f"+44 {a} {b} {c}"))
        if kind == "card":
            d = card()
            return kind, draw.choice(("", " ", "-", ".")).join((d[:4], d[4:8], d[8:12], d[12:]))
        if kind == "ip":
            return kind, ".".join(str(draw.randint(10, 255)) for _ in range(4))
        name, host = word(), word()
        return kind, draw.choice((f"{name}@{host}.com", f"{name} (at) {host} (dot) com", f"{name} [at] {host}.org", f"{name} @ {host}.net"))

    def decoy() -> str:
        wrong = card()
        wrong = wrong[:-1] + str((int(wrong[-1]) + draw.randint(1, 9)) % 10)
        return draw.choice((
            wrong, f"{number(4)}-{number(2)}-{number(2)}", f"20{number(2)}-{number(2)}-{number(2)} {number(2)}:{number(2)}:{number(2)}",
            number(draw.randint(5, 24)), f"{number(3)},{number(3)},{number(3)}", f"{number(1)}.{number(2)}.{number(5)}",
            f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", f"{word()} @ {number(3)}", f"${number(4)}.{number(2)} {number(4)}",
            f"{number(4)} {number(4)} {number(2)}", f"| {number(3)} | {number(4)} | {number(3)} |"))

    texts = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            text += " ".join(word() for _ in range(draw.randint(1, 4))) + " "
            if draw.random() < 0.3:
                text += draw.choice(list(CUES)) + draw.choice((" ", ": "))
            if draw.random() < 0.5:
                kind, written = entity()
                spans.append((kind, len(text), len(text) + len(written)))
                text += written
            else:
                text += decoy()
            text += draw.choice((" ", ", ", ". ", "%%% "))
        texts.append((text + word(), spans))
    return texts


@cache
def fit_weights(count: int = 600, rounds: int = 8, rate: float = 0.3, decay: float = 1e-4) -> dict[tuple[str, str], float]:
    """Feature weights that maximise the likelihood of the training texts' segmentations."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    windows = []
    for text, spans in training_texts(count):
        tokens, ends = candidates(text, 0, len(text))
        segments = [(first, stop, ["", *features(text, start, last)], {k for k, s, e in spans if (s, e) == (start, last)})
                    for stop in sorted(ends) for first, start, last in ends[stop]]
        windows.append((tokens, segments))
    for step in range(rounds):
        for tokens, segments in windows:
            scored = [(first, stop, kind, seen, kind in gold, sum(weights[kind, f] for f in seen))
                      for first, stop, seen, gold in segments for kind in KINDS]
            by_stop, by_first = defaultdict(list), defaultdict(list)
            for segment in scored:
                by_stop[segment[1]].append(segment)
                by_first[segment[0]].append(segment)
            ahead, behind = [0.0] * (tokens + 1), [0.0] * (tokens + 1)
            for at in range(1, tokens + 1):
                ahead[at] = _log_sum([ahead[at - 1], *(ahead[s[0]] + s[5] for s in by_stop[at])])
            for at in range(tokens - 1, -1, -1):
                behind[at] = _log_sum([behind[at + 1], *(behind[s[1]] + s[5] for s in by_first[at])])
            for first, stop, kind, seen, gold, score in scored:
                change = gold - math.exp(ahead[first] + score + behind[stop] - ahead[tokens])
                if abs(change) > 1e-3:
                    for f in seen:
                        weights[kind, f] += rate / (1 + step) * (change - decay * weights[kind, f])
    return {key: round(value, 4) for key, value in weights.items() if abs(value) > 1e-3}


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def find_personal_data(text: str, weights: dict[tuple[str, str], float]) -> tuple[list[Span], list[Span]]:
    """(spans of the fixed forms, all spans), by kind and then start; the field's spans never touch a fixed one."""
    fixed = fixed_spans(text)
    added, reached = [], 0
    taken = sorted((start, end) for _, start, end in fixed)
    anchors = [m.start() for m in ANCHOR.finditer(text)]
    at = 0
    while at < len(anchors):
        begin = end = anchors[at]
        while at < len(anchors) and anchors[at] <= end + 2 * MAX_CHARS:
            end = anchors[at]
            at += 1
        begin, end = max(reached, begin - MAX_CHARS), min(len(text), end + 2 * MAX_CHARS)
        while begin > reached and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        reached = end
        added += best_segments(text, begin, end, weights)
    free = [s for s in added if not any(start < s[2] and s[1] < end for start, end in taken)] if taken else added
    return fixed, sorted([*fixed, *free], key=lambda s: (KINDS.index(s[0]), s[1]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first covers both."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       carried: Column | None = None) -> DataFrame:
    """Personal data per document: counts and a digest of the fixed forms, all ``spans``, and the ``masked`` text.

    Offsets count code points, ends are exclusive.  ``carried`` is a string
    column that goes along with each row.  A null text counts as empty and
    gives no spans; repeated rows are scanned one by one; other columns are
    ignored; an empty table gives no rows.
    """
    weights = fit_weights()

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, other in rows:
            fixed, spans = find_personal_data(text or "", weights)
            counts = Counter(kind for kind, _, _ in fixed)
            yield (doc_id, *(counts[k] for k in KINDS), sha256(written(fixed).encode()).hexdigest(), written(spans),
                   mask(text or "", spans), other)

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            (F.lit(None).cast("string") if carried is None else carried).alias("carried"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_rows(rows, scan, f"doc_id long, {counts}, base_sha256 string, spans string, masked string, carried string")
