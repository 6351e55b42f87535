"""Groups of documents whose word n-grams overlap, by an exact Jaccard similarity join.

A document is the set of its distinct five-word shingles. The space of shingle hashes is cut
into segments, more of them for larger sets, so that two similar sets differ in fewer places
than there are segments: some segments must then hold exactly the same shingles in both.
Those subsets are the keys under which documents meet.

Which keys a document uses follows their cost. It needs one more key than it may have
differences, and takes the largest subsets first, since small ones are the likeliest to be
shared by chance. It also takes some spare keys, and drops as many of those that turn out to
be shared most often, such as subsets of a passage that very many documents quote. No pair is
lost by that: all sets that may meet have the same number to spare, whatever their own sizes, so
similar sets share more keys than either may drop, and both drop by one order. Where a few
shingles make up the whole set, keeping it in one piece and adding all subsets that lack one
shingle is cheaper than cutting it.

Everything that meets is checked exactly. Documents with equal sets count as one from the
start. In rounds, every document is compared with one that it meets often and is not yet
connected with; once few of those prove similar, the rest meet again under finer keys, and all
families of documents that still do so are compared block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.text_blocks import HASH_BASE, SpanHasher, mix, text_blocks, unpacked, word_spans
from tracklake.operators.components import connected_components

WORDS = 5
SIMILARITY = 80  # percent
# Average shingles of a segment in the largest sets of a size band.
SEGMENT_SIZE = 3
# Cost of comparing by a subset under three shingles, next to that of one key.
CHANCE_COST = 20
# Spare keys, next to the ones needed.
SPARE = 0.5
# Rounds go on while more than this part of the pairs they compare are similar.
WORTHWHILE = 0.05
# Rows of a key beyond which they are no longer counted.
MANY = 10_000
# Sets of a family that are compared with as many others at once.
BLOCK = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of a block of texts, and the texts' offsets among them.

    ``hasher`` ignores the case of ASCII letters. A text of fewer than five words has one
    shingle, the whole sequence; one without words has none.
    """
    n = len(offsets) - 1
    starts, ends, text = word_spans(data, offsets)
    words = hasher.spans(hasher.sums(data), starts, ends)
    counts = np.bincount(text, minlength=n)
    first = np.cumsum(counts) - counts

    def combined(at: np.ndarray, size: int) -> np.ndarray:
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total = total * HASH_BASE + words[at + k]
        return mix(total)

    full = np.flatnonzero(text[: -WORDS + 1] == text[WORDS - 1 :]) if len(text) >= WORDS else np.zeros(0, np.int64)
    hashes, sizes = combined(full, WORDS), np.maximum(counts - WORDS + 1, 0)
    begins = np.cumsum(sizes) - sizes
    short = {}
    for size in range(1, WORDS):
        few = np.flatnonzero(counts == size)
        short.update(zip(few.tolist(), combined(first[few], size)))
    sets = [
        np.unique(hashes[b : b + s]) if s else np.array([short[i]], np.uint64) if i in short else hashes[:0]
        for i, (b, s) in enumerate(zip(begins.tolist(), sizes.tolist()))
    ]
    places = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    return (np.concatenate(sets) if sets else hashes), places


def set_ids(shingles: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ HASH_BASE), dtype=np.uint64)))
    return mix(sums[places[1:]] - sums[places[:-1]] + np.diff(places).astype(np.uint64) * HASH_BASE).view(np.int64)


def most_differences(size: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """How many shingles two similar sets of these sizes may not share, at most."""
    return (size + partner) * (100 - SIMILARITY) // (100 + SIMILARITY)


def keeps_whole(band: int) -> bool:
    """Whether sets of ``2 ** band`` to ``2 ** (band + 1) - 1`` shingles stay in one piece.

    That works if they may differ in a single shingle. It takes a key for each shingle and one
    more, but none is small; cut sets need two keys, most of them small.
    """
    top = 2 ** (band + 1) - 1
    differences = int(most_differences(np.int64(top), np.int64(top * 100 // SIMILARITY)))
    return differences == 1 and 1 + top < (differences + 1) * CHANCE_COST


def join_keys(shingles: np.ndarray, places: np.ndarray, fine: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block of sets, the number of the set that each belongs to, and its lot.

    A set has a lot of keys for each way it is cut; ``lot // 256`` of them are spare. In some
    lot, two similar but different sets share at least one key more than either has to spare.
    ``fine`` cuts nearly every shingle off by itself and takes all spare keys there are.
    """
    sizes = np.diff(places)
    bands = np.zeros(len(sizes), np.int64)
    bands[sizes > 0] = np.log2(sizes[sizes > 0]).astype(np.int64)
    largest = sizes * 100 // SIMILARITY
    found = []
    # A pair meets in the band of its larger set, so sets near a band's top join the next too.
    for step in (0, 1):
        band = bands + step
        partner = np.minimum(largest, 2 ** (band + 1) - 1)
        differences = most_differences(sizes, partner)
        joins = (differences > 0) & ((step == 0) | (largest >= 2**band))
        whole = joins & np.isin(band, [b for b in range(8) if keeps_whole(b)])
        for i in np.flatnonzero(whole):
            own = mix(shingles[places[i] : places[i + 1]])
            total = own.sum(dtype=np.uint64)
            found.append((mix(np.concatenate(([total], total - own)) + np.uint64(1)), np.full(len(own) + 1, i), np.full(len(own) + 1, step * 64)))
        left, level = np.flatnonzero(joins & ~whole), 2 * fine
        while len(left):
            segments = (2 ** (band[left] + 1) // SEGMENT_SIZE + 1) * 4**level
            # Sets of one band must agree on this number, so it follows from the band's middle size.
            middle = 3 * 2 ** band[left] // 2
            most_spare = sizes[left] if fine else (SPARE * (most_differences(middle, middle) + 1)).astype(np.int64)
            keys, owner, spare, enough = _segment_keys(shingles, places, left, segments, band[left] * 64 + level, differences[left], most_spare)
            found.append((keys, owner, spare * 256 + step * 64 + level))
            # Too few filled segments to rule out a miss: cut finer as well.
            left, level = left[~enough], level + 1
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _segment_keys(shingles, places, sets, segments, salt, differences, most_spare):
    """The cheapest sufficient keys of each set, and whether its filled segments suffice.

    A set has ``most_spare`` keys to spare, or all that its filled segments leave if those are fewer.
    """
    times = places[sets + 1] - places[sets]
    total = np.cumsum(times)
    owner = np.repeat(np.arange(len(sets)), times)
    own = shingles[np.arange(total[-1]) + np.repeat(places[sets] - (total - times), times)]
    # Hashes are sorted, so each segment's shingles lie side by side.
    segment = (own >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1]))))
    subset = np.add.reduceat(mix(own), starts)
    size = np.diff(np.append(starts, len(own)))
    owner = owner[starts]
    keys = mix(subset + segment[starts] * HASH_BASE + mix(salt[owner].astype(np.uint64)))
    order_key = (np.uint64(255) - np.minimum(size, 255).astype(np.uint64)) << np.uint64(56) | keys >> np.uint64(8)
    order = np.lexsort((order_key, owner))
    filled = np.bincount(owner, minlength=len(sets))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(filled) - filled, filled)
    spare = np.clip(filled - differences - 1, 0, most_spare)
    chosen = order[rank <= (differences + spare)[owner[order]]]
    return keys[chosen], sets[owner[chosen]], spare[owner[chosen]], filled > differences


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id`` for every row of ``docs`` (``doc_id, text``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(lower_case=True)
        for batch, data, offsets in text_blocks(batches):
            shingles, places = shingle_sets(data, offsets, hasher)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": np.diff(places), "set_id": set_ids(shingles, places)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_id long")


def _shared(rows: DataFrame) -> DataFrame:
    """The rows (``key, set_id, lot``) of keys that several sets have, once each.

    ``n`` tells how many rows the key has, or ``MANY`` if they are more.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted, so those of one key lie side by side, perhaps over several batches.
        # The last key's rows wait for the next batch; of MANY, only the last one does.
        held, many = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)], False
        for batch in chain(batches, [None]):
            columns = held
            if batch is not None:
                columns = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            if not len(columns[0]):
                continue
            differs = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            key, name, lot = (c[np.concatenate(([True], differs))] for c in columns)
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            times = np.diff(np.append(starts, len(key)))
            n, several = np.minimum(times, MANY), name[starts] != name[starts + times - 1]
            if many:
                n[0], several[0] = MANY, True
            many = n[-1] == MANY
            done = len(key) if batch is None else len(key) - 1 if many else starts[-1]
            kept = np.flatnonzero(np.repeat(several, times)[:done])
            yield pa.RecordBatch.from_pydict({
                "key": key[kept], "set_id": name[kept], "lot": lot[kept], "n": np.repeat(n, times)[kept].astype(np.int32),
            })
            held = [key[done:], name[done:], lot[done:]]

    dealt = rows.select("key", "set_id", "lot").repartition("key").sortWithinPartitions("key", "set_id", "lot")
    return dealt.mapInArrow(shared, "key long, set_id long, lot int, n int")


def _meetings(texts: DataFrame, fine: bool = False) -> DataFrame:
    """``key, set_id`` for the keys under which several sets meet.

    ``texts`` has one column, ``text`` or ``packed`` (compressed).
    """
    packed, schema = texts.columns == ["packed"], "key long, set_id long, lot int"

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = SpanHasher(lower_case=True), set()
        for _, data, offsets in text_blocks(unpacked(batches) if packed else batches):
            shingles, places = shingle_sets(data, offsets, hasher)
            names = set_ids(shingles, places)
            keys, owner, lot = join_keys(shingles, places, fine)
            new = np.array([not (n in seen or seen.add(n)) for n in names.tolist()], bool)
            kept = new[owner]
            yield pa.RecordBatch.from_pydict({"key": keys[kept].view(np.int64), "set_id": names[owner[kept]], "lot": lot[kept].astype(np.int32)})

    met = _shared(texts.mapInArrow(emit, schema))
    rank = F.row_number().over(Window.partitionBy("set_id", "lot").orderBy(F.desc("n"), "key"))
    kept = met.withColumn("rank", rank).where("rank > shiftright(lot, 8)")
    return _shared(kept.withColumn("lot", F.lit(0))).select("key", "set_id").checkpoint()


def _set_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, packed``: one compressed text for each set of ``wanted`` (``set_id``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = SpanHasher(lower_case=True), set()
        for _, data, offsets in text_blocks(batches):
            names = set_ids(*shingle_sets(data, offsets, hasher)).tolist()
            new = [i for i, n in enumerate(names) if not (n in seen or seen.add(n))]
            packed = [zlib.compress(data[offsets[i] : offsets[i + 1]], 1) for i in new]
            yield pa.RecordBatch.from_pydict({"set_id": pa.array([names[i] for i in new], pa.int64()), "packed": pa.array(packed, pa.binary())})

    texts = docs.select("text").mapInArrow(pack, "set_id long, packed binary")
    return texts.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def _shingles(packed: bytes, hasher: SpanHasher) -> np.ndarray:
    """The shingle set of one compressed text."""
    data = np.frombuffer(zlib.decompress(packed), np.uint8)
    return shingle_sets(data, np.array([0, len(data)]), hasher)[0]


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a, b``) of sets that are similar, compared in full."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = SpanHasher(lower_case=True), (None, None)

        for batch in batches:
            same = []
            for b, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b"))):
                if known[0] != b:
                    known = b, _shingles(text_b, hasher)
                one = _shingles(text_a, hasher)
                shared = len(np.intersect1d(one, known[1], assume_unique=True))
                same.append(100 * shared >= SIMILARITY * (len(one) + len(known[1]) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    both = (
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("packed").alias("text_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("packed").alias("text_b")), "b")
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _similar_in_families(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a, b``) that connect all similar sets within each family (``node, component``).

    A family is split into blocks of about ``BLOCK`` sets, and every two blocks are compared as
    matrices of sets and shingles. So even a family in which everything nearly meets the
    similarity makes no row for each pair, and no task holds more than two blocks.
    """

    hasher = SpanHasher(lower_case=True)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [_shingles(packed, hasher) for packed in group["packed"]]
        sizes, names = np.array([len(x) for x in sets]), group["set_id"].to_numpy()
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = times[column] > 1
        owner, column = owner[several], (np.cumsum(times > 1) - 1)[column[several]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, (first, first + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[low:high], column[low:high] - first] = 1
            shared += has @ has.T
        close = 100 * shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(close, True)
        # Every set takes the least number among its similar ones until nothing changes.
        label = np.arange(len(sets))
        while True:
            least = np.where(close, label, len(sets)).min(axis=1)
            if (least == label).all():
                break
            label = least
        linked = label != np.arange(len(sets))
        return pd.DataFrame({"a": names[linked], "b": names[label[linked]]})

    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        families.join(blocks, "component").withColumn("own", own)
        .select("component", F.col("node").alias("set_id"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("component", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    # Comparing takes long for little data, so it is dealt to a fixed number of tasks.
    tasks = int(families.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.join(texts, "set_id").repartition(tasks, "component", "i", "j")
    return dealt.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if they share at least 80 % of all their distinct shingles, and
    ``component_id`` is the least document id that links lead to. A document without words is
    linked to none. Rows with a null id take part, but give no component its name. Repeated
    rows stay. Sets are told apart by 64-bit hashes.
    """
    sets = document_sets(docs).checkpoint()
    meetings = _meetings(docs.select("text"))
    # Ids can be null or repeat with other texts, so each text gives its set the name again.
    texts = _set_texts(docs, meetings.select("set_id").distinct()).checkpoint()

    links, joined, turn = None, None, 0
    while True:
        # Rows of keys under which sets of several components meet.
        placed = meetings.withColumn("component", F.col("set_id"))
        if joined is not None:
            placed = meetings.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
                "key", "set_id", F.coalesce("component", "set_id").alias("component")
            )
        # Another set leads each key in every round.
        leads = F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "component")
        mixed = placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min(leads).alias("lead")
        ).where("low != high").select("key", F.col("lead.set_id").alias("b"), F.col("lead.component").alias("cb"))
        open_rows = placed.join(mixed, "key").checkpoint()
        often = open_rows.where("component != cb").groupBy("set_id", "b").count()
        tried = often.groupBy(F.col("set_id").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b")).checkpoint()
        found = _similar(tried, texts).checkpoint()
        links = found if links is None else links.unionByName(found)
        joined = connected_components(links)
        turn += 1
        if found.count() <= WORTHWHILE * tried.count():
            break

    # Few of the rest are similar. Let them meet again under finer keys, of which they can spare
    # most, and compare the families that still do.
    left = texts.join(open_rows.select("set_id").distinct(), "set_id", "left_semi").select("packed")
    again = _meetings(left, fine=True)
    open_rows = again.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    leads = open_rows.groupBy("key").agg(F.min("set_id").alias("b"), F.min("component").alias("low"), F.max("component").alias("high"))
    meet = open_rows.join(leads.where("low != high"), "key").select(F.col("set_id").alias("a"), "b").distinct().checkpoint()
    families = connected_components(meet)
    links = links.unionByName(_similar_in_families(families, texts)).checkpoint()
    components = connected_components(links).withColumnRenamed("node", "set_id")

    grouped = sets.join(components, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    names = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("name"))
    return grouped.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id")
    )
