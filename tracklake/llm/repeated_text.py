"""Removal of long repeated strings, found by parsing the corpus into phrases.

A rolling hash picks trigger positions: of all 40-byte strings inside a 100-byte window, the
one with the least hash. Windows with the same trigger form a phrase, the text they cover. As
triggers depend on content alone, repeated text is parsed into the same phrases wherever it
occurs. The corpus is thus a dictionary of distinct phrases and a parse that refers to it.

A phrase seen before repeats as a whole. Only where repeated text starts or ends do phrases
differ although they share a trigger string. Equal windows always share it, so the dictionary's
phrases are dealt by trigger string, and a suffix array of each part brings equal windows
together. The places of the phrases in the parse tell which of them comes first in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import BLOCK_BYTES, SpanHasher, packed_texts, text_blocks, unpacked
from tracklake.session import release_shuffles, work_dir

WINDOW = 100
TRIGGER = 40
# Phrases of one trigger string that a suffix array may hold; those of more common ones are compared
# window by window, so that they can be dealt to many tasks.
COMMON_PHRASES = 10_000
# Low bits of a packed trigger hold its position in a block.
PLACE_BITS = np.uint64(30)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` neighbours, from running minima of fixed blocks."""
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, size)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def phrases(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher):
    """Text, first window, number of windows, trigger hash and content hash of all phrases."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none
    sums = hasher.sums(data)
    at = np.arange(len(data) - TRIGGER + 1)
    triggers = hasher.spans(sums, at, at + TRIGGER)
    packed = triggers >> PLACE_BITS << PLACE_BITS | at.astype(np.uint64)
    chosen = (sliding_minimum(packed, WINDOW - TRIGGER + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    fits = starts + WINDOW <= offsets[text + 1]
    starts, text, chosen = starts[fits], text[fits], chosen[fits]
    if not len(starts):
        return none, none, none, none, none
    edges = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]))))
    first, windows = starts[edges], np.diff(np.append(edges, len(starts)))
    whole = hasher.spans(sums, first, first + windows + WINDOW - 1)
    return text[edges], first - offsets[text[edges]], windows, triggers[chosen[edges]].view(np.int64), whole.view(np.int64)


def later_ones(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows have a key that also occurs at a smaller place."""
    order = np.lexsort((places, keys))
    key, place = keys[order], places[order]
    starts = np.concatenate(([True], key[1:] != key[:-1]))
    later = np.zeros(len(keys), bool)
    later[order] = place != place[starts][np.cumsum(starts) - 1]
    return later


def _places(ids: pa.Array, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers that order positions of a block by document id, then by position."""
    rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    return rank[text] << 32 | first


def _parse(docs: DataFrame) -> DataFrame:
    """``trigger, phrase, doc_id, first, windows, role`` of phrases whose trigger string repeats.

    The role tells what the row's own block of texts shows: the trigger occurs once (0), here
    first of several times (1), not first (2), or the whole phrase occurs earlier (3). Only one
    row of a trigger for each block has to meet those of other blocks, so a passage that very
    many documents share does not fill a single task.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch, data, offsets in text_blocks(batches):
            text, first, windows, trigger, phrase = phrases(data, offsets, hasher)
            places = _places(batch.column("doc_id"), text, first)
            _, name, times = np.unique(trigger, return_inverse=True, return_counts=True)
            role = (times[name] > 1).astype(np.int8) + later_ones(trigger, places) + later_ones(phrase, places)
            yield pa.RecordBatch.from_pydict({
                "trigger": trigger, "phrase": phrase, "doc_id": batch.column("doc_id").take(pa.array(text)),
                "first": first.astype(np.int32), "windows": windows.astype(np.int32), "role": role,
            })

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted; the last one waits for the next batch to tell whether it is alone.
        held, held_shared = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            keys = table.column("trigger").to_numpy()
            same = keys[1:] == keys[:-1]
            keep = np.concatenate(([held_shared], same)) | np.concatenate((same, [False])) | (table.column("role").to_numpy() > 0)
            held_shared = bool(keep[-1])
            held = table.slice(len(keys) - 1).to_batches()[0]
            yield from table.slice(0, len(keys) - 1).filter(pa.array(keep[:-1])).to_batches()
        if held and held_shared:
            yield held

    schema = f"trigger long, phrase long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, first int, windows int, role byte"
    found = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(parse, schema)
    dealt = found.repartition(F.when(F.col("role") < 2, F.col("trigger")).otherwise(F.xxhash64("doc_id", "first")))
    return dealt.sortWithinPartitions("trigger").mapInArrow(repeated, schema)


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every suffix among all suffixes, by its first ``WINDOW`` bytes.

    This is the suffix array by prefix doubling, ended where strings are long enough: suffixes
    share a rank if their common prefix has ``WINDOW`` bytes. Suffixes shorter than that have ranks
    without a meaning.
    """
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").ravel()
    ranks, size = np.unique(words, return_inverse=True)[1].astype(np.uint64), 8
    while size < WINDOW:
        # The last step overlaps, so that both halves together have the wanted length.
        step = min(size, WINDOW - size)
        ahead = np.concatenate((ranks[step:], np.zeros(step, np.uint64)))
        ranks = np.unique(ranks << np.uint64(32) | ahead, return_inverse=True)[1].astype(np.uint64)
        size += step
    return ranks[: len(data)]


def _cut_phrases(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """``key, doc_id, first, later, text``: the given dictionary phrases with their text.

    ``key`` is the trigger string's hash. Phrases of a very common trigger are cut into single
    windows instead. Those have their own hash as the key and no text, and ``later`` marks the
    ones that occur earlier in their own block of texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch, data, offsets in text_blocks(unpacked(batches)):
            spans = batch.column("spans")
            text = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
            trigger, first, windows, common = (spans.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
            first = first.astype(np.int64)
            begin, raw, ids = offsets[text] + first, data.tobytes(), batch.column("doc_id")
            whole = np.flatnonzero(~common)
            yield pa.RecordBatch.from_pydict({
                "key": trigger[whole], "doc_id": ids.take(pa.array(text[whole])), "first": first[whole].astype(np.int32),
                "later": np.zeros(len(whole), bool),
                "text": pa.array([raw[a : a + n + WINDOW - 1] for a, n in zip(begin[whole].tolist(), windows[whole].tolist())], pa.binary()),
            })
            single = np.flatnonzero(common)
            if len(single):
                times = windows[single]
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at, owner = np.repeat(begin[single], times) + step, np.repeat(text[single], times)
                window = hasher.spans(hasher.sums(data), at, at + WINDOW).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "key": window, "doc_id": ids.take(pa.array(owner)), "first": (at - offsets[owner]).astype(np.int32),
                    "later": later_ones(window, _places(ids, owner, at - offsets[owner])), "text": pa.nulls(len(at), pa.binary()),
                })

    spans = entries.groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "first", "windows", "common")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return packed_texts(docs).join(spans, "doc_id").mapInArrow(cut, f"key long, doc_id {kind}, first int, later boolean, text binary")


def _later_in_phrases(phrases: pa.RecordBatch) -> pa.RecordBatch:
    """``doc_id, first, windows``: runs of windows that occur earlier in the corpus.

    The suffix array of the phrases brings equal windows together, and the places where the
    parse has the phrases first put them in corpus order.
    """
    (_, data, offsets), = text_blocks(iter([phrases]), block_bytes=1 << 62)
    times = np.diff(offsets) - WINDOW + 1
    owner = np.repeat(np.arange(len(times)), times)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)
    first, ids = phrases.column("first").to_numpy()[owner] + step, phrases.column("doc_id")
    later = later_ones(suffix_ranks(data)[offsets[owner] + step], _places(ids, owner, first))
    follows = np.concatenate(([False], later[:-1] & (owner[1:] == owner[:-1])))
    starts, total = np.flatnonzero(later & ~follows), np.cumsum(later)
    runs = np.diff(np.append(total[starts] - 1, total[-1]))
    return pa.RecordBatch.from_pydict({
        "doc_id": ids.take(pa.array(owner[starts])), "first": first[starts].astype(np.int32), "windows": runs.astype(np.int32),
    })


def _later_windows(cuts: DataFrame) -> DataFrame:
    """``doc_id, first, windows`` of all windows but the earliest of equal ones, in one sorted pass.

    Phrases are settled in blocks that hold all phrases of their triggers. Single windows already
    known to be later ones go to any task.
    """

    def whole(*parts: pa.RecordBatch | None) -> pa.RecordBatch | None:
        rows = pa.Table.from_batches([p for p in parts if p is not None and p.num_rows] or [parts[-1]])
        return rows.combine_chunks().to_batches()[0] if rows.num_rows else None

    def alone(rows: pa.RecordBatch) -> pa.RecordBatch:
        ones = pa.array(np.ones(rows.num_rows, np.int32))
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("first"), ones], names=["doc_id", "first", "windows"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = waiting = None
        for batch in batches:
            has_text = pc.is_valid(batch.column("text"))
            waiting = whole(waiting, batch.filter(has_text))
            if waiting is not None and waiting.nbytes > BLOCK_BYTES:
                # The last trigger may have more phrases in the next batch.
                keys = waiting.column("key").to_numpy()
                done = int(np.searchsorted(keys, keys[-1]))
                if done:
                    yield _later_in_phrases(waiting.slice(0, done))
                    waiting = whole(waiting.slice(done))
            known = batch.column("later")
            yield alone(batch.filter(known))
            rows = whole(earliest, batch.filter(pc.invert(pc.or_(known, has_text))))
            if rows is None:
                continue
            # The earliest place of the last window leads the next batch.
            window = rows.column("key").to_numpy()
            starts = np.concatenate(([True], window[1:] != window[:-1]))
            heads = rows.take(pa.array(np.flatnonzero(starts)[np.cumsum(starts) - 1]))
            yield alone(rows.filter(pc.or_(*(pc.not_equal(rows.column(c), heads.column(c)) for c in ("doc_id", "first")))))
            earliest = heads.slice(len(window) - 1)
        if waiting is not None:
            yield _later_in_phrases(waiting)

    dealt = cuts.repartition(F.when(F.col("later"), F.xxhash64("doc_id", "first")).otherwise(F.col("key")))
    kind = cuts.schema["doc_id"].dataType.simpleString()
    return dealt.sortWithinPartitions("key", "doc_id", "first").mapInArrow(settle, f"doc_id {kind}, first int, windows int")


def _written(df: DataFrame) -> DataFrame:
    """The rows from a table in the shared work folder, which is smaller than a checkpoint."""
    path = work_dir(df.sparkSession, "repeated-text")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    A byte goes if it lies in a 100-byte string that also starts earlier: in a document with a
    smaller id, or further up in the same one. Strings are judged on the texts as given, and
    never run across documents. ``kept`` holds the remaining bytes, ``n_spans`` counts maximal
    removed runs. A null text counts as empty. A row without an id keeps its text, and repeated
    rows of one document count as one. Strings are compared by 64-bit hashes.
    """
    parsed = _written(_parse(docs))
    release_shuffles(docs.sparkSession)
    place = F.struct("doc_id", "first")
    spread = parsed.where("role < 3")
    dictionary = spread.groupBy("trigger", "phrase", "windows").agg(F.min(place).alias("earliest"))
    again = spread.join(dictionary, ["trigger", "phrase", "windows"]).where(place != F.col("earliest")).select("doc_id", "first", "windows")
    again = again.unionByName(parsed.where("role = 3").select("doc_id", "first", "windows"))
    # Trigger strings with several phrases: repeated text starts or ends there.
    edges = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = dictionary.join(edges, "trigger").select(
        "trigger", "earliest.doc_id", "earliest.first", "windows", (F.col("n") > COMMON_PHRASES).alias("common")
    )
    spans = again.unionByName(_later_windows(_cut_phrases(docs, entries))).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(unpacked(batches)):
            sizes, removed, runs, kept = np.diff(offsets), [], [], []
            for i, found in enumerate(batch.column("spans")):
                text = data[offsets[i] : offsets[i + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if found.is_valid:
                    first, count = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + WINDOW - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": sizes, "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return packed_texts(docs).join(spans, "doc_id", "left").mapInArrow(remove, schema)


def digest(found: DataFrame) -> DataFrame:
    """The result with the remaining bytes as a SHA-256 digest."""
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
