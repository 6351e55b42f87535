"""Shards whose rows lie close together in several metadata dimensions at once.

Each dimension is quantised into eight levels at its own exact quantiles, and a Hilbert curve
turns the three levels into one index. Neighbours on the curve are neighbours in every
dimension, so runs cut from curve order hold narrow ranges of each, and readers that filter
by any of them can skip shards and row groups.

All shards hold equally many rows, give or take one. Positions come from counts: rows are
counted by curve cell and salt, the counts are summed up in order, and each row adds its
place among the few rows of its own cell and salt. No task ever sorts the whole table or a
crowded cell by itself.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import work_root

LEVEL_BITS = 3
# Rows of one cell are spread over so many ordered parts.
SALTS = 128


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a lattice point on the Hilbert curve through a cube of side ``2 ** bits``."""
    x = list(point)
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    q = 1 << (bits - 1)
    while q > 1:
        if x[n - 1] & q:
            flip ^= q - 1
        q >>= 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for v in x:
            index = index << 1 | ((v ^ flip) >> bit & 1)
    return index


def _quantiles(values: DataFrame, at: list[float]) -> list:
    """Exact quantiles over all rows of the column ``value``, in its own order.

    Distinct values are counted and dealt into sorted ranges. The rows in each range tell where
    a quantile lies, and only ranges that hold one are searched.
    """
    spark = values.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).repartitionByRange(ranges, "value")
    # The ranges have to stay as they are between the two reads.
    counts = counts.withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = sorted(counts.groupBy("range").agg(F.sum("n").alias("n")).collect())
    ends = list(accumulate(r.n for r in sizes))
    if not ends:
        return []
    ranks = [math.ceil(ends[-1] * p) for p in at]
    held = [bisect_left(ends, rank) for rank in ranks]
    wanted = [(sizes[i].range, rank - ends[i] + sizes[i].n) for i, rank in zip(held, ranks)]
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    hits = [(F.col("range") == part) & F.col("upto").between(rank, F.lit(rank - 1) + F.col("n")) for part, rank in wanted]
    searched = counts.where(F.col("range").isin([part for part, _ in wanted])).withColumn("upto", upto)
    found = searched.where(reduce(or_, hits)).collect()
    return [next(r.value for r in found if r.range == part and r.upto - r.n < rank <= r.upto) for part, rank in wanted]


def _level(value: Column, cuts: list) -> Column:
    """How many of the quantile cuts lie below the value."""
    return sum(((value > F.lit(c)).cast("int") for c in cuts), F.lit(0))


def shard_by_curve(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, curve_index, shard, slot`` for every document.

    Takes ``doc_id, text, lang, source, n_chars``; other columns are ignored. ``size`` is the
    text's UTF-8 bytes plus one, and a null text counts as an empty one. Null metadata sorts
    first. Shards are runs of curve order with row counts at most one apart, and ``slot``
    counts from 0 within a shard. Ties are ordered by document id and text checksum; fully
    equal rows take any order among themselves. An empty table gives an empty result.
    """
    keys = {
        "k0": F.coalesce("lang", F.lit("")),
        "k1": F.coalesce("source", F.lit("")),
        "k2": F.coalesce(F.col("n_chars").cast("long"), F.lit(-1)),
    }
    steps = 1 << LEVEL_BITS
    at = [i / steps for i in range(1, steps)]
    work_root(docs.sparkSession)
    cuts = {n: _quantiles(docs.select(k.alias("value")), at) for n, k in keys.items()}
    levels = [_level(k, cuts[n]) for n, k in keys.items()]
    cell = levels[0] * steps * steps + levels[1] * steps + levels[2]
    curve = F.array(*[
        F.lit(hilbert_index((a, b, c), LEVEL_BITS))
        for a in range(steps) for b in range(steps) for c in range(steps)
    ])
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")

    def with_bin(df: DataFrame, *more: Column) -> DataFrame:
        placed = df.select("doc_id", cell.alias("cell"), salt.alias("salt"), *more)
        return placed.withColumn("curve_index", F.get(curve, F.col("cell"))).withColumn(
            "bin", F.col("curve_index") * SALTS + F.col("salt")
        ).drop("cell", "salt")

    text = F.coalesce("text", F.lit(""))
    rows = with_bin(docs, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # At most one row for each cell and salt, however many documents there are.
    everything = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = with_bin(docs).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(
        "bin",
        (F.sum("n").over(Window.orderBy("bin")) - F.col("n")).alias("start"),
        F.sum("n").over(everything).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("bin").orderBy("doc_id", "text_crc32"))
    placed = rows.withColumn("place", place).join(starts, "bin").withColumn(
        "position", F.col("start") + F.col("place") - 1
    )
    # Whole-number arithmetic: a quotient of doubles could round across a shard's edge.
    shard = F.expr(f"cast(position * {shards} div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve_index", "shard", (F.col("position") - first).cast("long").alias("slot")
    )
