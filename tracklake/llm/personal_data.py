"""Personal data in texts: strict patterns, and a semi-Markov random field for the rest.

Patterns find well-formed addresses and numbers. Looser forms (``ann at mail dot example dot
com``, a phone number without its country code) are left to a semi-Markov conditional random
field: it scores whole spans of up to eight words by features of the whole span, and dynamic
programming chooses the boundaries and types of all spans in a stretch of text jointly. What it
finds outside the patterns' spans is added to them.

The field is trained here on made-up stretches. It only has to look at words with a digit, an
``@`` or a spelled-out ``at`` or ``dot``: a span must hold such words throughout, or join them,
so everything between such stretches is certainly no span.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import text_blocks

KINDS = ("email", "ip", "card", "phone")
# Words that a span may hold at most.
LONGEST = 8

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match could start inside a run of digits, as each one takes whole runs.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the strict patterns: for each kind leftmost and apart, failing ones dropped."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in EMAIL_NAME_CHARACTERS:
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            found.append((start, host.end(), "email"))
            last = host.end()
        at = text.find("@", max(at + 1, last))
    if DIGITS.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NOT_DIGITS.sub("", m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((*m.span(), "card"))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                    found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the random field -------------------------------------------------------------------

JOINTS = frozenset(("at", "dot", "(at)", "(dot)", "[at]", "[dot]"))
CUES = {
    "phone": "phone", "tel": "phone", "tel.": "phone", "call": "phone", "mobile": "phone", "fax": "phone",
    "card": "card", "visa": "card", "mastercard": "card", "mail": "email", "email": "email", "contact": "email",
    "ip": "ip", "host": "ip", "server": "ip",
}
EDGE = re.compile(r"^[^\w+(@]+|[^\w)]+$")


def span_features(before: str, words: list[str]) -> list[str]:
    """Features of a whole span and the word before it."""
    text = " ".join(words)
    digits = NOT_DIGITS.sub("", text)
    n = len(digits)
    letters = any(c.isalpha() for c in text)
    joints = [w for w in words if w in JOINTS]
    size = "0" if not n else "1-6" if n < 7 else "7-8" if n < 9 else "9-11" if n < 12 else "12-15" if n < 16 else "16" if n == 16 else "17+"
    parts = re.split(r"\.|\[\.\]|\(\.\)| dot ", text)
    quad = len(parts) == 4 and all(p.isdigit() and int(p[-4:]) <= 255 and len(p) <= 3 for p in parts)
    mail = (
        len(words) > 1 and words[0] not in JOINTS and words[-1] not in JOINTS and len(joints) * 2 + 1 == len(words)
        and [j.strip("()[]") for j in joints] == ["at"] + ["dot"] * (len(joints) - 1) and len(joints) > 1
    )
    found = [
        f"digits {size} letters {letters}", f"words {min(len(words), 5)}", f"cue {CUES.get(before.lower().strip(':'), '-')}",
        f"quad {quad}", f"mail {mail}",
    ]
    if not letters and 12 <= n <= 19:
        found.append(f"luhn {luhn(digits)}")
    if not letters and 7 <= n <= 15:
        grouped = [len(g) for g in re.findall(r"[0-9]+", text)]
        found += [f"grouped {len(grouped) > 1 and max(grouped) <= 5}", f"area {'(' in text and ')' in text}"]
    return found


def _scores(words: list[str], before: str, weights: dict) -> dict[tuple[int, int], list[float]]:
    """Score of each kind for every span that may be one."""
    return {
        (i, j): [sum(weights.get((k, f), 0.0) for f in found) for k in KINDS]
        for i in range(len(words))
        for j in range(i + 1, min(len(words), i + LONGEST) + 1)
        for found in [span_features(words[i - 1] if i else before, words[i:j])]
    }


def decode(words: list[str], before: str, weights: dict) -> list[tuple[int, int, str]]:
    """The best set of spans, as word numbers and kind. A word outside all spans scores 0."""
    scores = _scores(words, before, weights)
    best, back = [0.0], [None]
    for j in range(1, len(words) + 1):
        choices = [(best[j - 1], None)]
        for i in range(max(0, j - LONGEST), j):
            top = max(scores[i, j])
            choices.append((best[i] + top, (i, j, KINDS[scores[i, j].index(top)])))
        value, span = max(choices, key=lambda c: c[0])
        best.append(value)
        back.append(span)
    found, j = [], len(words)
    while j:
        if back[j]:
            found.append(back[j])
        j = back[j][0] if back[j] else j - 1
    return found[::-1]


def made_up_stretches(count: int, seed: int = 7) -> list[tuple[str, list[str], list[tuple[int, int, str]]]]:
    """Training stretches invented here: the word before, the words, and their true spans."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        digits = rng.choice("3456") + number(14)
        return digits + next(d for d in "0123456789" if luhn(digits + d))

    def wrong_card() -> str:
        right = card()
        return right[:-1] + str((int(right[-1]) + rng.randint(1, 9)) % 10)

    def entity(kind: str) -> str:
        if kind == "card":
            c = card()
            return rng.choice([c, " ".join(c[i : i + 4] for i in range(0, 16, 4)), ".".join(c[i : i + 4] for i in range(0, 16, 4))])
        if kind == "ip":
            return rng.choice([".", "[.]", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))
        if kind == "email":
            at, dot = rng.choice([("at", "dot"), ("(at)", "(dot)"), ("[at]", "[dot]")])
            return f" {dot} ".join([f"{word()} {at} {word()}"] + [word() for _ in range(rng.randint(1, 2))])
        return rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"({number(4)}) {number(6)}", f"+{number(2)} {number(3)} {number(3)} {number(4)}"])

    def other() -> str:
        return rng.choice([
            number(rng.randint(1, 6)), wrong_card(), wrong_card(), number(20), f"20{number(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
            f"{number(2)}.{number(2)}", f"{number(1)}.{number(1)}.{number(1)}", hashlib.sha1(number(9).encode()).hexdigest(),
            f"{word()} at {word()}", f"{number(8)}", f"{number(10)}", f"{word()}{number(2)}", f"{number(3)} {number(2)}", f"at {number(2)}",
        ])

    out = []
    for _ in range(count):
        before, words, spans = word(), [], []
        kinds = [rng.choice(KINDS) if rng.random() < 0.5 else None for _ in range(rng.randint(1, 2))]
        if kinds[0] and rng.random() < 0.3:
            before = rng.choice([c for c, k in CUES.items() if k == kinds[0]])
        for kind in kinds:
            new = (entity(kind) if kind else other()).split(" ")
            if kind:
                spans.append((len(words), len(words) + len(new), kind))
            words += new
        out.append((before, words, spans))
    return out


def train(examples: int = 500, passes: int = 12, rate: float = 0.3, decay: float = 1e-3) -> dict[tuple[str, str], float]:
    """Weights of (kind, feature) that make the true spans of made-up stretches likely.

    Each step follows the gradient of the conditional likelihood: features of the true spans
    less those expected under the model, from forward and backward sums over all segmentations.
    """
    weights: dict[tuple[str, str], float] = {}
    stretches = made_up_stretches(examples)
    features = [
        {(i, j): span_features(words[i - 1] if i else before, words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + LONGEST) + 1)}
        for before, words, _ in stretches
    ]
    for step in range(passes):
        pace = rate / (1 + step / 4)
        for (_, words, spans), found in zip(stretches, features):
            n = len(words)
            scores = {(i, j, k): math.exp(min(50.0, sum(weights.get((k, f), -0.5) for f in fs))) for (i, j), fs in found.items() for k in KINDS}
            ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[i] * scores[i, j, k] for i in range(max(0, j - LONGEST), j) for k in KINDS)
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1] + sum(behind[j] * scores[i, j, k] for j in range(i + 1, min(n, i + LONGEST) + 1) for k in KINDS)
            for (i, j, k), s in scores.items():
                gap = ((i, j, k) in spans) - ahead[i] * s * behind[j] / ahead[n]
                if abs(gap) > 1e-4:
                    for f in found[i, j]:
                        w = weights.get((k, f), -0.5)
                        weights[k, f] = w + pace * (gap - decay * w)
    for kind in KINDS:
        for f in {f for found in features for fs in found.values() for f in fs}:
            weights.setdefault((kind, f), -0.5)
    return weights


WORD = re.compile(r"\S+")
TELLING = re.compile(r"[0-9@]")


def field_spans(text: str, weights: dict) -> list[Span]:
    """Spans that the random field finds in a text."""
    has_digits = DIGITS.search(text)
    spelled = " at " in text and " dot " in text or "(at)" in text or "[at]" in text
    if not (has_digits or spelled):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    telling = set()
    for k, (a, b) in enumerate(places):
        if has_digits and TELLING.search(text, a, b):
            telling.add(k)
        elif spelled and text[a:b] in JOINTS:
            telling.update((k - 1, k, k + 1))
    found: list[Span] = []
    stretch: list[int] = []
    for k in [*sorted(k for k in telling if 0 <= k < len(places)), -9]:
        if stretch and k != stretch[-1] + 1:
            words, edges = [], []
            for w in stretch:
                a, b = places[w]
                word = text[a:b]
                core = EDGE.sub("", word) if word not in JOINTS else word
                a += word.find(core)
                words.append(core or word)
                edges.append((a, a + len(core or word)))
            before = text[slice(*places[stretch[0] - 1])] if stretch[0] else ""
            found += [(edges[i][0], edges[j - 1][1], kind) for i, j, kind in decode(words, before, weights)]
            stretch = []
        stretch.append(k)
    return found


def all_spans(text: str, weights: dict) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the field's further ones, by start and kind."""
    base = pattern_spans(text)
    more = [s for s in field_spans(text, weights) if all(s[1] <= a or s[0] >= b for a, b, _ in base)]
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of pattern spans of each kind, and all spans as text.

    Takes ``doc_id, text``. ``base_spans`` and ``spans`` list ``kind:start:end`` in code points,
    the end exclusive, joined by commas. A null or empty text has none.
    """
    weights = train()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches):
            rows = [all_spans(text or "", weights) for text in batch.column("text").to_pylist()]
            counts = {f"n_{k}": pa.array([sum(s[2] == k for s in base) for base, _ in rows], pa.int64()) for k in KINDS}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts,
                "base_spans": [written(base) for base, _ in rows], "spans": [written(spans) for _, spans in rows],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {counts}, base_spans string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, such as ``<phone>``.

    Overlapping spans are replaced together, under the kind of the first. All other columns and
    null texts stay as they are.
    """
    weights = train()

    def masked(text: str) -> str:
        parts, at = [], 0
        for start, end, kind in all_spans(text, weights)[1]:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches):
            texts = [None if t is None else masked(t) for t in batch.column("text").to_pylist()]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def digest(found: DataFrame) -> DataFrame:
    """The findings with the pattern spans as a SHA-256 digest."""
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
