"""Toxicity of texts that may hide their words.

Hidden words are restored first, as by a noisy channel: a writer meant some word and then
swapped letters for look-alikes (``1d10t``), spaced them out (``i d i o t``) or repeated them
(``idiooot``). Every suspicious stretch becomes a lattice of the letters that each character
may stand for, and a Viterbi search under a character model of the corpus picks the likeliest
reading. Where a look-alike may as well stand for itself (``hat3``, ``hate!``), both readings
count. The restored text is then scored by the word beginnings and whole words that set
toxic documents apart in labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import text_blocks, word_spans

# Labelled documents of each class that the word weights are learned from, at most.
FIT_ROWS = 6_000
# A telling word must newly explain so many toxic documents, and this part of all toxic ones.
LEAST_DOCS, LEAST_PART = 3, 0.003
# A word in so many toxic documents is no chance and tells by itself, if it is rarely clean.
COMMON_DOCS, COMMON_PART, RARELY = 12, 0.025, 0.05
# Readings of words that a task remembers.
READINGS = 50_000
# Word beginnings, in characters.
STEMS = range(4, 8)

# Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Characters put between letters.
FILLERS = " .-_*"
# Log-probabilities of the writer's changes.
SWAP, KEEP, FILL, REPEAT = -1.0, -7.0, -0.5, -0.5

N_LETTERS = 27  # a to z, and one for every other character
OTHER = N_LETTERS - 1


def _letter(character: str) -> int:
    return ord(character) - 97 if "a" <= character <= "z" else OTHER


def _classes() -> np.ndarray:
    """Letter of each byte; non-ASCII bytes and all others share one."""
    classes = np.full(256, OTHER)
    classes[97:123] = classes[65:91] = np.arange(26)
    return classes


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after another, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, pairs = _classes(), np.zeros(N_LETTERS**2, np.int64)
        for _, data, _ in text_blocks(batches):
            letters = classes[data]
            pairs += np.bincount(letters[:-1] * N_LETTERS + letters[1:], minlength=len(pairs))
        yield pa.RecordBatch.from_pydict({"pair": np.arange(len(pairs)), "n": pairs})

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.ones((N_LETTERS, N_LETTERS))
    for r in rows:
        counts.flat[r.pair] += r.n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def restore_words(words: list[str], model: np.ndarray) -> list[str]:
    """The likeliest reading of each lower-case word. Words of equal length advance together."""
    out = [""] * len(words)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    for length, members in by_length.items():
        step = max(1, 200_000 // max(length, 1) // N_LETTERS)
        for at in range(0, len(members), step):
            part = members[at : at + step]
            for i, found in zip(part, _decode([words[i] for i in part], length, model)):
                out[i] = found
    return out


def _decode(words: list[str], length: int, model: np.ndarray) -> list[str]:
    n, never = len(words), -1e9
    symbols = sorted({c for w in words for c in w})
    emit = np.full((len(symbols), N_LETTERS), never)
    drop = np.full(len(symbols), never)
    for k, c in enumerate(symbols):
        emit[k, _letter(c)] = 0
        for letter in LOOKALIKES.get(c, ""):
            emit[k, _letter(letter)] = SWAP
        if c in LOOKALIKES:
            emit[k, OTHER] = KEEP
        if c in FILLERS:
            drop[k] = FILL
            emit[k, OTHER] = KEEP
    number = {c: k for k, c in enumerate(symbols)}
    seen = np.array([[number[c] for c in w] for w in words]).reshape(n, length)
    # Characters that repeat the one before them in a row of three or more.
    same = np.pad(seen[:, 1:] == seen[:, :-1], ((0, 0), (1, 1)))[:, : length + 1]
    stretched = same[:, :-1] & (same[:, 1:] | np.pad(same[:, :-1], ((0, 0), (1, 0)))[:, :length])
    # State N_LETTERS - 1 also stands for the word's start.
    score = np.full((n, N_LETTERS), never)
    score[:, OTHER] = 0
    back = np.zeros((length, n, N_LETTERS), np.int8)
    states = np.arange(N_LETTERS)
    for t in range(length):
        reach = score[:, :, None] + model
        source = reach.argmax(axis=1)
        best = np.take_along_axis(reach, source[:, None], axis=1)[:, 0] + emit[seen[:, t]]
        skip = drop[seen[:, t]]
        skip = np.where(stretched[:, t], np.maximum(skip, REPEAT), skip)
        stay = score + skip[:, None]
        back[t] = np.where(stay > best, -1 - states, source)
        score = np.maximum(stay, best)
    state = (score + model[:, OTHER]).argmax(axis=1)
    letters = [[""] * length for _ in words]
    rows = np.arange(n)
    for t in range(length - 1, -1, -1):
        came = back[t, rows, state].astype(int)
        for i in np.flatnonzero(came >= 0):
            letters[i][t] = chr(97 + state[i]) if state[i] != OTHER else words[i][t]
        state = np.where(came < 0, -1 - came, came)
    return ["".join(x) for x in letters]


def suspicious_spans(data: np.ndarray, offsets: np.ndarray, doubtful: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of stretches that may hide a word.

    They are words with a look-alike or filler before a letter, words with a letter three
    times in a row, and runs of four or more single letters. ``doubtful`` adds all other words
    that hold a letter and a look-alike, and lets look-alikes count as letters in runs that hold
    at least one letter.
    """
    starts, ends, text = word_spans(data, offsets)
    if not len(starts):
        return starts, ends, text
    letter = np.zeros(256, bool)
    letter[65:91] = letter[97:123] = True
    marks = np.zeros(256, bool)
    marks[[ord(c) for c in (*LOOKALIKES, *FILLERS)]] = True
    marks[ord(" ")] = False
    is_letter = letter[data]
    at = np.flatnonzero(marks[data[:-1]] & is_letter[1:])
    same = data[1:] == data[:-1]
    repeats = np.flatnonzero(same[:-1] & same[1:] & is_letter[2:])
    odd = np.zeros(len(starts), bool)
    for found in (at, repeats):
        odd[np.searchsorted(starts, found, "right") - 1] = True
    single = (ends - starts == 1) & is_letter[starts]
    if doubtful:
        swaps = np.zeros(256, bool)
        swaps[[ord(c) for c in LOOKALIKES]] = True
        letters = np.concatenate(([0], np.cumsum(is_letter)))
        swapped = np.searchsorted(starts, np.flatnonzero(swaps[data]), "right") - 1
        odd[swapped[letters[ends[swapped]] > letters[starts[swapped]]]] = True
        single |= (ends - starts == 1) & swaps[data[starts]]
    linked = single[1:] & single[:-1] & (text[1:] == text[:-1]) & (starts[1:] - ends[:-1] == 1)
    group = np.concatenate(([0], np.cumsum(~linked)))
    sizes = np.bincount(group)
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    hidden = (sizes >= 4) & (np.bincount(group, is_letter[starts]) > 0)
    runs = np.flatnonzero(hidden)
    odd &= ~hidden[group]
    begin = np.concatenate((starts[odd], starts[first[runs]]))
    end = np.concatenate((ends[odd], ends[first[runs] + sizes[runs] - 1]))
    owner = np.concatenate((text[odd], text[first[runs]]))
    order = np.argsort(begin, kind="stable")
    return begin[order], end[order], owner[order]


def restored_texts(data: np.ndarray, offsets: np.ndarray, model: np.ndarray, known: dict[str, str]) -> list[str]:
    """The texts of a block in lower case, hidden words restored. ``known`` keeps readings.

    Doubtful words stay as they are, and their other readings follow at the text's end.
    """
    begin, end, owner = suspicious_spans(data, offsets)
    raw = data.tobytes()
    words = [raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(begin, end)]
    others: list[set[str]] = [set() for _ in offsets[1:]]
    for a, b, i in zip(*suspicious_spans(data, offsets, doubtful=True)):
        word = raw[a:b].decode("utf-8", "replace").lower()
        # A last exclamation mark may be a letter or end the sentence.
        others[i].update((word, word.rstrip("! ")))
    if len(known) > READINGS:
        known.clear()
    new = list({w for w in chain(words, *others) if w not in known})
    known.update(zip(new, restore_words(new, model)))
    out, k = [], 0
    for i in range(len(offsets) - 1):
        at, parts = offsets[i], []
        while k < len(owner) and owner[k] == i:
            others[i].discard(words[k])
            parts += [raw[at : begin[k]].decode("utf-8", "replace").lower(), known[words[k]]]
            at, k = end[k], k + 1
        parts.append(raw[at : offsets[i + 1]].decode("utf-8", "replace").lower())
        parts += [" " + known[w] for w in sorted(others[i])]
        out.append("".join(parts))
    return out


def word_features(text: str) -> set[str]:
    """The words of a restored text, each with a space after it, and their beginnings."""
    words = set(re.findall(r"[^\W\d_]+", text))
    found = {w + " " for w in words}
    for size in STEMS:
        found.update(w[:size] for w in words if len(w) >= size)
    return found


@dataclass
class ToxicityModel:
    """``shares`` gives the toxic share of documents with a telling word beginning, or whole
    word (ending in a space); ``usual`` is the share among all labelled documents."""

    characters: np.ndarray
    shares: dict[str, float]
    usual: float


def choose_telling(candidates: list[tuple[str, float, float]], toxic_docs: list[list[str]], weight: float) -> dict[str, float]:
    """A small set of features that explains the toxic documents, with their toxic shares.

    ``candidates`` holds each feature with its toxic and clean documents, ``toxic_docs`` the
    candidates in every toxic document. The feature that settles most documents that no chosen
    one has explained, less the clean ones it would accuse, is taken until too few are left.
    Words that toxic documents share by chance or by being copies thus find nothing to explain.
    Words common among toxic documents are taken in any case.
    """
    names = [name for name, _, _ in candidates]
    number = {name: i for i, name in enumerate(names)}
    has = np.zeros((len(toxic_docs), len(names)), bool)
    for row, found in zip(has, toxic_docs):
        row[[number[f] for f in found]] = True
    clean = np.array([c for _, _, c in candidates])
    left, chosen = has.sum(axis=0), {}
    least = max(LEAST_DOCS, LEAST_PART * len(toxic_docs))
    while len(names):
        best = int(np.argmax(left * weight - clean))
        if left[best] < least or left[best] * weight <= clean[best]:
            break
        _, t, c = candidates[best]
        chosen[names[best]] = (t + 1) / (t + c + 2)
        explained = has[:, best].copy()
        left = left - has[explained].sum(axis=0)
        has[explained] = False
    common = max(COMMON_DOCS * weight, COMMON_PART * len(toxic_docs) * weight)
    return {f: (t + 1) / (t + c + 2) for f, t, c in candidates if t >= common and c <= RARELY * t} | chosen


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    The character model reads all texts. Word weights come from at most ``fit_rows`` labelled
    documents of each class, chosen by a hash of their ids, and weighted back to the classes'
    true sizes. Rows with a null id or label are ignored.
    """
    characters = character_model(docs)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(characters, {}, float(bool(toxic)))
    chosen = None
    for kind in (0, 1):
        some = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
        chosen = some if chosen is None else chosen.unionByName(some)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, readings = (Counter(), Counter()), {}
        for batch, data, offsets in text_blocks(batches):
            kinds = batch.column("toxic").to_pylist()
            for kind, text in zip(kinds, restored_texts(data, offsets, characters, readings)):
                counts[kind].update(word_features(text))
        for kind, found in enumerate(counts):
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(found.keys(), pa.string()), "toxic": pa.array([kind] * len(found), pa.int64()), "n": pa.array(found.values(), pa.int64()),
            })

    # At most twice fit_rows ids are sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    weight = {0: max(1.0, clean / fit_rows), 1: max(1.0, toxic / fit_rows)}
    n_toxic, n_all = (
        F.sum(F.when(F.col("toxic") == 1, F.col("n") * weight[1]).otherwise(0)),
        F.sum(F.col("n") * F.when(F.col("toxic") == 1, weight[1]).otherwise(weight[0])),
    )
    candidates = sorted(
        (r.feature, r.t, r.a - r.t)
        for r in texts.mapInArrow(count, "feature string, toxic long, n long").groupBy("feature")
        .agg(n_toxic.alias("t"), n_all.alias("a")).where((F.col("t") >= LEAST_DOCS) & (F.col("t") >= LEAST_PART * toxic) & (2 * F.col("t") > F.col("a")))
        .collect()
    )
    wanted = {f for f, _, _ in candidates}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings: dict[str, str] = {}
        for _, data, offsets in text_blocks(batches):
            found = [sorted(word_features(t) & wanted) for t in restored_texts(data, offsets, characters, readings)]
            yield pa.RecordBatch.from_pydict({"found": pa.array(found, pa.list_(pa.string()))})

    toxic_docs = [r.found for r in texts.where("toxic = 1").select("text").mapInArrow(present, "found array<string>").collect()]
    return ToxicityModel(characters, choose_telling(candidates, toxic_docs, weight[1]), toxic / (toxic + clean))


def _scorer(model: ToxicityModel):
    """A function from a block of texts to their scores."""
    stems = ahocorasick.Automaton()
    for feature, share in model.shares.items():
        stem = feature.rstrip()
        stems.add_word(stem, max((feature, share), stems.get(stem, ("", 0.0)), key=lambda x: x[1]))
    stems.make_automaton()
    readings: dict[str, str] = {}

    def score(data: np.ndarray, offsets: np.ndarray) -> list[float]:
        scores = []
        for text in restored_texts(data, offsets, model.characters, readings):
            best = model.usual / 2
            for end, (feature, share) in stems.iter(text) if model.shares else ():
                if share > best:
                    begin = end + 1 - len(feature.rstrip())
                    starts = begin == 0 or not text[begin - 1].isalpha()
                    if starts and (feature[-1] != " " or end + 1 == len(text) or not text[end + 1].isalpha()):
                        best = share
            scores.append(best)
        return scores

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``).

    The score is the highest toxic share of any word in the restored text. Texts without a
    telling word, among them null and empty ones, get half the usual share of toxic documents.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scorer(data, offsets), pa.float64())})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch, data, offsets in text_blocks(batches):
            yield batch.filter(pa.array([s < 0.5 for s in scorer(data, offsets)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
