"""Secrets in text: fixed written forms, and a linear-chain conditional random field for other credentials.

The field tags tokens as the beginning of a secret, inside one or outside,
from their shape, the words around them and what the whole file looks like;
the Viterbi path gives the spans.  Only a token of eight or more characters
that mixes letters with digits can begin a secret, so tokens far from any
such token are outside in any case and are not scored.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.rows import map_rows

KINDS = ("assign", "access", "hex")
Span = tuple[str, int, int]

ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
TOKEN_CHARACTER = re.compile(r"[A-Za-z0-9+/_-]")
OPENING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+")
CONTEXT_CHARS = 48
KEYWORDS = re.compile(r"(?i)pass|pwd|secret|token|key|auth|bearer|credential|private")
HARMLESS = re.compile(r"(?i)sha|md5|hash|commit|checksum|uuid|id|order|page|http|version")
CODE = re.compile(r"[{};]\n|^[ \t]*+(?:export|def|import|set)\s|[A-Za-z_]\s?=\s?[\"']", re.M)

BEGIN, INSIDE, OUTSIDE = TAGS = range(3)


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed forms, by start and then kind."""
    spans = [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def can_begin(token: str) -> bool:
    return len(token) >= 8 and any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def token_features(tokens: list[str], at: int, code: bool) -> list[str]:
    """Shape of the token, its neighbouring words, and the look of the file."""
    token = tokens[at]
    classes = "".join(name for name, pattern in (("A", "[A-Z]"), ("a", "[a-z]"), ("9", "[0-9]"), ("-", "[+/_-]"))
                      if re.search(pattern, token))
    changes = len(re.findall(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]", token))
    before = " ".join(tokens[max(0, at - 5):at])
    return [
        "any",
        f"classes={classes}",
        f"length={min(len(token) // 4, 10)}",
        f"changes={min(8 * changes // max(len(token), 1), 4)},{len(token) > 11}",
        f"spread={len(set(token)) * 4 // max(len(token), 1)},{len(token) > 11}",
        f"key={bool(KEYWORDS.search(before))},{len(token) > 7}",
        f"harmless={bool(HARMLESS.search(before))}",
        f"previous={tokens[at - 1] if at and not tokens[at - 1].isalnum() else 'word'}",
        f"next={tokens[at + 1] if at + 1 < len(tokens) and not tokens[at + 1].isalnum() else 'word'}",
        f"code={code},{can_begin(token)}",
    ]


def _scores(seen: list[list[str]], tokens: list[str], weights: dict) -> list[list[float]]:
    """Score of each tag at each token; a token that can't begin a secret can't have that tag."""
    return [[sum(weights.get((tag, f), 0.0) for f in row) if tag != BEGIN or can_begin(token) else -1e9
             for tag in (BEGIN, INSIDE)] + [0.0] for row, token in zip(seen, tokens)]


def _step(before: int, after: int, weights: dict) -> float:
    """Score of a tag after another; inside must follow a beginning or inside."""
    return -1e9 if before == OUTSIDE and after == INSIDE else weights.get((before, after), 0.0)


def viterbi(seen: list[list[str]], tokens: list[str], weights: dict) -> list[int]:
    steps = [[_step(a, b, weights) for a in TAGS] for b in TAGS]
    best, back = [0.0 if tag == OUTSIDE else -1e9 for tag in TAGS], []
    for scores in _scores(seen, tokens, weights):
        choice = [max(TAGS, key=lambda a, b=b: best[a] + steps[b][a]) for b in TAGS]
        best = [best[choice[b]] + steps[b][choice[b]] + scores[b] for b in TAGS]
        back.append(choice)
    tag, path = max(TAGS, key=best.__getitem__), []
    for choice in reversed(back):
        path.append(tag)
        tag = choice[tag]
    return path[::-1]


def training_files(count: int, seed: int = 11) -> list[tuple[list[str], list[int], bool]]:
    """Made-up token lines with their tags: credentials of many forms among words, ids, hashes, paths and numbers."""
    draw = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    some = lambda chars, low, high: "".join(draw.choice(chars) for _ in range(draw.randint(low, high)))
    word = lambda: some(letters, 2, 12)
    files = []
    for _ in range(count):
        tokens, tags, code = [], [], draw.random() < 0.5
        for _ in range(draw.randint(2, 5)):
            outside = [word() for _ in range(draw.randint(1, 5))]
            secret: list[str] = []
            if draw.random() < 0.45:
                body = some(letters + letters.upper() + "0123456789" * 2, 12, 40)
                while not can_begin(body):
                    body = some(letters + letters.upper() + "0123456789" * 2, 12, 40)
                outside += draw.choice((["Authorization", ":", "Bearer"], ["auth", "="], ["private", "key", "is"], ["pwd", ":"],
                                        ["credential", "="], ["pass", "="], ["secret", "value"]))
                secret = draw.choice(([body], [body, ".", some(letters + letters.upper() + "0123456789", 8, 20)]))
            else:
                outside += draw.choice((
                    ["commit", some("0123456789abcdef", 7, 12)], ["version", some("0123456789", 1, 2) + "b" + some("0123456789", 6, 8)],
                    ["/" + word() + "/" + word() + some("0123456789", 1, 3)], [some("0123456789", 8, 20)],
                    ["page", word() + some("0123456789", 1, 4)], [word() + "_" + word() + some("0123456789", 1, 2)],
                    [word() + some("0123456789", 1, 3), "@", "mail" + some("0123456789", 1, 1), ".", "com"], ["key", "to", "the", word()],
                    [word().capitalize() + some("0123456789", 2, 4) + word()], ["order", some(letters.upper(), 2, 3) + "-" + some("0123456789", 6, 9)]))
            tokens += outside + secret
            tags += [OUTSIDE] * len(outside) + ([BEGIN] + [INSIDE] * (len(secret) - 1) if secret else [])
            if draw.random() < 0.5:
                tokens.append(draw.choice(",;.\"'"))
                tags.append(OUTSIDE)
        files.append((tokens, tags, code))
    return files


@cache
def fit_weights(count: int = 500, rounds: int = 8, rate: float = 0.3, decay: float = 1e-4) -> dict:
    """Weights that maximise the likelihood of the training files' tags (forward-backward gradients)."""
    weights: dict = defaultdict(float)
    files = [(tokens, tags, [token_features(tokens, i, code) for i in range(len(tokens))])
             for tokens, tags, code in training_files(count)]
    for turn in range(rounds):
        pace = rate / (1 + turn)
        for tokens, tags, seen in files:
            scores = _scores(seen, tokens, weights)
            steps = [[_step(a, b, weights) for b in TAGS] for a in TAGS]
            ahead = [[scores[0][b] + steps[OUTSIDE][b] for b in TAGS]]
            for row in scores[1:]:
                ahead.append([row[b] + _log_sum([ahead[-1][a] + steps[a][b] for a in TAGS]) for b in TAGS])
            behind = [[0.0] * len(TAGS)]
            for row in scores[:0:-1]:
                behind.append([_log_sum([steps[a][b] + row[b] + behind[-1][b] for b in TAGS]) for a in TAGS])
            behind.reverse()
            total = _log_sum(ahead[-1])
            for at, tag in enumerate(tags):
                for b in (BEGIN, INSIDE):
                    change = (tag == b) - math.exp(ahead[at][b] + behind[at][b] - total)
                    if abs(change) > 1e-3:
                        for f in seen[at]:
                            weights[b, f] += pace * (change - decay * weights[b, f])
                for a in TAGS if at else (OUTSIDE,):
                    for b in TAGS:
                        start = ahead[at - 1][a] if at else 0.0
                        chance = math.exp(start + steps[a][b] + scores[at][b] + behind[at][b] - total)
                        weights[a, b] += pace * ((tag == b and (tags[at - 1] if at else OUTSIDE) == a) - chance)
    return {key: round(value, 4) for key, value in weights.items() if abs(value) > 1e-3}


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def window_start(text: str, opening: int) -> int:
    """Where to begin tagging for a token at ``opening``: some words before it, at a space or else between two tokens.

    It lies within twice the context, so texts without spaces are not tagged again and again.
    """
    start = max(0, opening - CONTEXT_CHARS)
    space = text.rfind(" ", max(0, start - CONTEXT_CHARS), start)
    if space >= 0 or not start:
        return space + 1
    while start < opening and TOKEN_CHARACTER.match(text, start - 1):
        start += 1
    return start


def find_secrets(text: str, weights: dict) -> tuple[list[Span], list[Span]]:
    """(spans of the fixed forms, all spans) by start; the field's spans, of kind ``secret``, never touch a fixed one."""
    fixed = fixed_spans(text)
    openings = [m for m in OPENING.finditer(text) if can_begin(m[0])]
    if not openings:
        return fixed, fixed
    code, added, at = bool(CODE.search(text)), [], 0
    while at < len(openings):
        begin, end = openings[at].span()
        while at < len(openings) and openings[at].start() <= end + 2 * CONTEXT_CHARS:
            end = openings[at].end()
            at += 1
        begin = window_start(text, begin)
        found = list(TOKEN.finditer(text, begin, min(len(text), end + CONTEXT_CHARS)))
        tokens = [m[0] for m in found]
        path = viterbi([token_features(tokens, i, code) for i in range(len(tokens))], tokens, weights)
        for i, tag in enumerate(path):
            if tag == BEGIN:
                added.append(("secret", found[i].start(), found[i].end()))
            elif tag == INSIDE:
                added[-1] = ("secret", added[-1][1], found[i].end())
    free = [s for s in dict.fromkeys(added) if not any(f[1] < s[2] and s[1] < f[2] for f in fixed)]
    return fixed, sorted([*fixed, *free], key=lambda s: (s[1], (*KINDS, "secret").index(s[0])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets per document: counts and a digest of the fixed forms, and all ``spans``.

    Offsets count code points, ends are exclusive.  A null text counts as
    empty and gives no spans; repeated rows are scanned one by one; other
    columns are ignored; an empty table gives no rows.
    """
    weights = fit_weights()

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            fixed, spans = find_secrets(text or "", weights)
            counts = Counter(kind for kind, _, _ in fixed)
            yield doc_id, *(counts[k] for k in KINDS), sha256(written(fixed).encode()).hexdigest(), written(spans)

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_rows(rows, scan, f"doc_id long, {counts}, base_sha256 string, spans string")
