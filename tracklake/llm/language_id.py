"""Language identification by rank-order profiles.

The profile of a language lists its most frequent letter n-grams (one to three characters)
by rank. A document's own n-grams are ranked the same way and compared with each profile:
every n-gram adds how far its two ranks lie apart, and one that the profile lacks adds the
profile's length. The language with the smallest total wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import text_blocks

PROFILE_SIZE = 400
UNKNOWN = "und"
SPACE = 0x20
# Characters of a long text whose n-grams are sorted at once.
PIECE = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark that may belong to one, or 0."""
    return np.fromiter((" ML".find(unicodedata.category(chr(c))[0], 1) for c in range(0x110000)), np.int8, 0x110000).clip(0)


def merge_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal n-grams summed up, in n-gram order."""
    found, place = np.unique(grams, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def count_grams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their counts.

    Case is ignored and everything but letters and their marks is a word boundary. An n-gram
    packs up to three code points into 63 bits and may hold a boundary at its ends only. A text
    without letters has none.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    kinds = letters[codes]
    if not (kinds == 2).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(kinds > 0, codes, SPACE)
    codes = np.concatenate(([SPACE], codes, [SPACE]))
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    found = []
    for at in range(0, len(codes) - 1, PIECE):
        a = codes[at : at + PIECE + 2]
        two = a[:-1] << 21 | a[1:]
        grams = np.concatenate((
            a[:PIECE][a[:PIECE] != SPACE],
            two[:PIECE],
            (two[:-1] << 21 | a[2:])[a[1:-1] != SPACE],
        ))
        grams.sort()
        edges = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1], [True]))) if len(grams) else [0]
        found.append((grams[edges[:-1]], np.diff(edges)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return found[0] if len(found) == 1 else merge_counts(*map(np.concatenate, zip(*found)))


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams by rank; ties are ordered by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, rank, gram``: the ranked n-grams of each language in ``docs`` (``text, lang``).

    Rows with a null text or language are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = letter_table(), {}

        def fold(lang: str) -> None:
            totals[lang] = [merge_counts(*map(np.concatenate, zip(*totals[lang])))]

        for batch, _, _ in text_blocks(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                totals.setdefault(lang, []).append(count_grams(text, letters))
            for lang in totals:
                fold(lang)
        for lang, [(grams, counts)] in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.select("lang", rank.alias("rank"), "gram").where(F.col("rank") < size)


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` (0 to 1) is how much closer the best profile is than the second best. A null
    text, one without letters, or having no profiles at all gives ``und`` and 0; equally
    close profiles are decided by language name. Profiles are collected: they hold ``size``
    n-grams for each language.
    """
    ranked = sorted((r.lang, r.rank, r.gram) for r in profiles.collect())
    langs = sorted({lang for lang, _, _ in ranked})
    grams = np.unique(np.array([g for _, _, g in ranked], np.int64))
    # The last row stands for n-grams that no profile has.
    ranks = np.full((len(grams) + 1, len(langs)), -1, np.int64)
    if ranked:
        ranks[np.searchsorted(grams, [g for _, _, g in ranked]), np.searchsorted(langs, [x for x, _, _ in ranked])] = [
            r for _, r, _ in ranked
        ]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch, _, _ in text_blocks(batches):
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                top = top_grams(*count_grams(text or "", letters), size)
                if not len(top) or not langs:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(grams, top)
                at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
                apart = np.where(ranks[at] < 0, size, np.abs(ranks[at] - np.arange(len(top))[:, None])).sum(axis=0)
                best = int(apart.argmin())
                others = np.delete(apart, best)
                second = int(others.min()) if len(others) else size * len(top)
                found.append(langs[best])
                scores.append(1 - apart[best] / second if second else 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64()),
            })

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
