"""Benchmark passages inside documents, found even after small edits.

Benchmark items are cut into overlapping windows: long ones, which leave room for edits, and
short ones, so close together that any excerpt of ``EXCERPT`` bytes holds a whole one. A text
region within ``k`` edits of a window still shares at least ``length - q + 1 - k * q`` of its q-grams (the q-gram lemma),
and those lie on nearly the same diagonal. So shared q-grams are counted in overlapping
diagonal bands, only regions that reach the bound are kept, and a banded alignment decides.

A run of one character, such as the indentation of code, counts as ``LONGEST_RUN`` of them at most.
It says nothing about a text, but each of its q-grams would match all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import SpanHasher, text_blocks

Q = 12
WINDOW = 120
# The shortest excerpt that is always found if copied exactly, about 13 English words.
EXCERPT = 80
SHORT_WINDOW = 64
# Length of the windows and the distance between their starts.
WINDOWS = ((WINDOW, WINDOW // 2), (SHORT_WINDOW, EXCERPT - SHORT_WINDOW + 1))
EDITS = 0.07  # of a window's bytes
# Edits of a whole window; diagonal bands are twice as wide and start this far apart.
REACH = int(WINDOW * EDITS)
# Bytes of benchmark text that every task indexes at once. Larger benchmarks take more passes.
BENCHMARK_BYTES = 3 << 19
FILTER_BITS = 22
# Runs of one byte are cut to this length, which keeps every q-gram from being one.
LONGEST_RUN = 8
# Pairs of equal q-grams that are counted at once.
PAIRS = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def without_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the bytes that remain when long runs within a text are cut short."""
    starts = np.ones(len(data), bool)
    starts[1:] = data[1:] != data[:-1]
    starts[offsets[offsets < len(data)]] = True
    at = np.arange(len(data))
    return np.flatnonzero(at - np.maximum.accumulate(np.where(starts, at, 0)) < LONGEST_RUN)


class PassageIndex:
    """The q-grams of all windows of some benchmark texts."""

    def __init__(self, texts: list[str]):
        self.hasher = SpanHasher()
        self.windows: list[tuple[int, np.ndarray]] = []
        for item, text in enumerate(texts):
            data = LOWER[np.frombuffer(text.encode(), np.uint8)]
            data = data[without_runs(data, np.zeros(1, np.int64))]
            spans = set()
            for length, step in WINDOWS:
                last = max(0, len(data) - length)
                spans.update((start, min(start + length, len(data))) for start in (*range(0, last, step), last))
            if len(data) >= Q:
                windows = {data[start:end].tobytes(): data[start:end] for start, end in sorted(spans)}
                self.windows += [(item, w) for w in windows.values()]
        self.lengths = np.array([len(w) for _, w in self.windows], np.int64)
        # Short windows get fewer edits, so that some shared q-gram is always required.
        self.edits = np.minimum(self.lengths * EDITS, (self.lengths - Q) // Q).astype(np.int64)
        self.least = self.lengths - Q + 1 - self.edits * Q
        grams = [self.grams(w) for _, w in self.windows]
        keys = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.window = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order] if grams else order
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.bytes = np.zeros((len(self.windows), WINDOW), np.uint8)
        for row, (_, w) in zip(self.bytes, self.windows):
            row[: len(w)] = w

    def grams(self, data: np.ndarray) -> np.ndarray:
        if len(data) < Q:
            return np.zeros(0, np.uint64)
        sums = self.hasher.sums(data)
        return (sums[Q:] - sums[:-Q]) * self.hasher.inverses[: len(data) - Q + 1]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """``(text, item, start, end, edits)`` of every window found in a block of texts."""
        data, given = LOWER[data], offsets
        place = without_runs(data, offsets)
        data, offsets = data[place], np.searchsorted(place, offsets)
        grams = self.grams(data)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        text = np.searchsorted(offsets, at, "right") - 1
        known = (high > low) & (at + Q <= offsets[text + 1])
        at, low, times, text = at[known], low[known], (high - low)[known], text[known]
        if not len(at):
            return []
        n_bands = (len(data) + 2 * WINDOW) // REACH + 2
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        total = np.cumsum(times)
        for cut in np.split(np.arange(len(at)), np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))):
            many = times[cut]
            entry = np.arange(many.sum()) + np.repeat(low[cut] - (np.cumsum(many) - many), many)
            diagonal = np.repeat(at[cut], many) - self.place[entry] + WINDOW  # never negative
            found = (np.repeat(text[cut], many) * len(self.windows) + self.window[entry]) * n_bands + diagonal // REACH
            more, counts = np.unique(np.concatenate((found, found - 1)), return_counts=True)
            keys, where = np.unique(np.concatenate((keys, more)), return_inverse=True)
            shared = np.bincount(where, np.concatenate((shared, counts)), len(keys)).astype(np.int64)
        rest, band = keys // n_bands, keys % n_bands
        text, window = rest // len(self.windows), rest % len(self.windows)
        enough = shared >= self.least[window]
        text, window, band = text[enough], window[enough], band[enough]
        found = []
        for part in range(0, len(text), 4096):
            found += self.align(data, offsets, *(x[part : part + 4096] for x in (text, window, band)))
        return [
            (t, item, int(place[offsets[t] + start] - given[t]), int(place[offsets[t] + end - 1] + 1 - given[t]), edits)
            for t, item, start, end, edits in found
        ]

    def align(self, data, offsets, text, window, band) -> list[tuple[int, int, int, int, int]]:
        """Edit distance of each window to the text around its band, kept if within budget."""
        width = 4 * REACH + 1
        first = band * REACH - WINDOW - REACH
        # Text that the band can reach; 0 stands for what lies outside the document.
        reach = first[:, None] + np.arange(WINDOW + width)
        inside = (reach >= offsets[text][:, None]) & (reach < offsets[text + 1][:, None])
        around = np.where(inside, data[np.clip(reach, 0, len(data) - 1)], 0)
        steps = np.arange(width)
        cost = np.zeros((len(text), width), np.int64)
        done = np.zeros_like(cost)
        for i in range(WINDOW):
            swap = cost + (around[:, i : i + width] != self.bytes[window, i][:, None])
            drop = np.pad(cost[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=WINDOW)
            cost = np.minimum(swap, drop)
            cost = np.minimum.accumulate(cost - steps, axis=1) + steps
            done[self.lengths[window] == i + 1] = cost[self.lengths[window] == i + 1]
        best = done.argmin(axis=1)
        edits = done[np.arange(len(text)), best]
        out = []
        for k in np.flatnonzero(edits <= self.edits[window]):
            end = int(min(first[k] + self.lengths[window[k]] + best[k], offsets[text[k] + 1]) - offsets[text[k]])
            start = max(0, end - int(self.lengths[window[k]]))
            out.append((int(text[k]), self.windows[window[k]][0], start, end, int(edits[k])))
        return out


def _passes(benchmark: DataFrame) -> list[list[tuple]]:
    """The benchmark's items in parts that each task can index."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    for k in range(parts):
        yield [(r.item_id, r.text) for r in items.where(part == k).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_byte, end_byte, edits`` for each benchmark item in a document.

    Takes ``doc_id, text`` and ``item_id, text``; case of ASCII letters is ignored. A document
    matches an item if it holds one of its windows (120 or 64 bytes, or the whole of a shorter
    item) with at most 7 % edits, so exact excerpts count from 80 bytes on; the bytes run from the first such window to the last, and ``edits``
    is the most that one window took. Of a run of one character, eight count. Null and empty texts match nothing, nor do items of fewer
    than 12 bytes. Repeated documents are reported each. Nothing found gives an empty result.
    """
    kinds = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start_byte long, end_byte long, edits long"
    result = None
    for items in _passes(benchmark):
        found = docs.select("doc_id", "text").mapInArrow(_finder(items, schema), schema)
        result = found if result is None else result.unionByName(found)
    return result


def _finder(items: list[tuple], schema: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex([text for _, text in items])
        for batch, data, offsets in text_blocks(batches):
            spans: dict[tuple[int, int], tuple[int, int, int]] = {}
            for text, item, start, end, edits in index.find(data, offsets):
                a, b, e = spans.get((text, item), (start, end, edits))
                spans[text, item] = min(a, start), max(b, end), max(e, edits)
            if spans:
                ids = batch.column("doc_id").take(pa.array([t for t, _ in spans], pa.int64()))
                values = np.array(list(spans.values()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([items[i][0] for _, i in spans]), *map(pa.array, values.T)],
                    names=["doc_id", "item_id", "start_byte", "end_byte", "edits"],
                )

    return find


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, all columns unchanged."""

    def dropping(items: list[tuple]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex([text for _, text in items])
            for batch, data, offsets in text_blocks(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in index.find(data, offsets)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for items in _passes(benchmark):
        docs = docs.mapInArrow(dropping(items), docs.schema)
    return docs
