"""Texts of Arrow batches as plain byte arrays, in blocks of bounded size.

Operators that work on every byte of every text handle a block of texts at once with numpy
instead of looping over characters. A text is never cut: one longer than a block is a block
by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

# ASCII whitespace, which separates words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the bytes of their ``text`` column and the texts' offsets.

    A null text has no bytes.
    """
    for batch in batches:
        column = batch.column("text")
        if not len(column):
            continue
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(column))
            part = offsets[first : last + 1]
            yield batch.slice(first, last - first), whole[part[0] : part[-1]], part - part[0]
            first = last


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, packed``: the texts compressed, for joins that shuffle them. A null text is empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            packed = [zlib.compress(data[a:b], 1) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "packed": pa.array(packed, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, packed binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of bounded size, with the bytes of their ``packed`` texts as ``text``."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for i, packed in enumerate(batch.column("packed"), 1):
            texts.append(zlib.decompress(packed.as_py()))
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i == batch.num_rows:
                part = batch.slice(first, i - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "text"])
                texts, size, first = [], 0, i


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never run from one text into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~SPACES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running sum.

    The sum adds a random number for each byte times a power of an odd base, so the
    difference of two sums, times the inverse power, depends on the span's content alone.
    """

    def __init__(self, lower_case: bool = False):
        letters = mix(np.arange(1, 257, dtype=np.uint64) * HASH_BASE)
        if lower_case:
            letters[0x41:0x5B] = letters[0x61:0x7B]
        self.letters = letters
        self.base = HASH_BASE
        self.inverse = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data``, one more than it has bytes."""
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, 2 * len(self.powers))
            self.powers, self.inverses = np.full(size, self.base), np.full(size, self.inverse)
            self.powers[0] = self.inverses[0] = 1
            np.cumprod(self.powers, out=self.powers)
            np.cumprod(self.inverses, out=self.inverses)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])
