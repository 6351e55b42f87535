"""A training mix that blends sources in target proportions, by weighted fair queueing.

Each source serves its documents in shuffled order, as if a line were served at a speed equal to
its target. A document's virtual finish time is the number of words its source has served by then,
divided by the target. Sorted by finish time, the sources stay in proportion at every point of
the mix. At time 1 every source has served its target, and all of them together the budget: there
the mix is cut. A source whose target exceeds its size is served again from the start.

Words are summed up in parts of bounded size, so that neither a source that holds most of the
corpus nor the whole mix has to pass through one task. Only the list of sources does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
# Documents that are put in order by one task, on average.
PART_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: DataFrame, budget: float, passes: int) -> DataFrame:
    """``source, source_size, target``: how many words of each source the mix takes.

    ``sizes`` has ``source, size`` and ``weights`` has ``source, weight``. The sources share
    ``budget`` times all words by weight. None gives more than ``passes`` times its size; what is
    beyond goes to the others by weight. A source without a positive weight gives nothing.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = weights.where("weight > 0").select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    known = found.join(listed, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").select(
        "*", (F.col("source_size") * passes).alias("room"), F.sum("source_size").over(Window.partitionBy()).alias("total"),
    )
    # Sources fill up in this order while the level, the words for each unit of weight, rises.
    order = Window.orderBy(F.expr("room / weight").asc_nulls_last(), "source")
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(F.col("weight").isNotNull(), (F.col("total") * budget - filled) / still_open)
    levels = known.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") < F.col("room"), F.col("level"))).over(Window.partitionBy())
    share = F.when(F.col("weight").isNull(), 0.0).otherwise(F.least("room", F.coalesce(F.col("weight") * final, "room")))
    return levels.select("source", "source_size", share.cast("double").alias("target"))


def queued_documents(docs: DataFrame, weights: DataFrame, budget: float = 1.5, passes: int = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, row, begin`` for every row of ``docs``
    (``doc_id, source, text``).

    ``size`` counts words, none for a null text. ``begin`` tells how many words the source serves
    before the document in each pass. The order is shuffled by a hash of the id, so reruns
    agree; repeated rows each have their own ``row`` number and place. A null source is a source.
    """
    work_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(
        "doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("hash"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    parts = sizes.count() // PART_ROWS + 1
    sizes = sizes.withColumn("part", F.pmod("hash", F.lit(parts)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.groupBy("source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(sizes, weights, budget, passes).withColumnRenamed("source", "name")
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets, F.col("source").eqNullSafe(F.col("name"))
    ).select("name", F.col("part").alias("name_part"), "start", "source_size", "target")
    ahead = Window.partitionBy("source", "part").orderBy("hash", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    return placed.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("name_part"))).select(
        "doc_id", "source", "size", "source_size", "target", "row", (F.col("start") + F.col("ahead")).alias("begin")
    ).checkpoint()


def mix_sources(queued: DataFrame, passes: int = 2) -> DataFrame:
    """``position, doc_id, source, row, pass, finish, taken``: the mix in its order.

    Takes the result of ``queued_documents``. ``position`` is the number of words in the mix
    before the document. ``taken`` is its size, or less for the one document of each source that
    is being served when the budget is used up: the mix takes its first words.
    """
    served = queued.where("size > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass")
    ).withColumn("served", F.col("begin") + F.col("pass") * F.col("source_size"))
    goal = F.round("target").cast("long")
    taken = served.where(F.col("served") < goal).select(
        "doc_id", "source", "row", "pass", F.least("size", goal - F.col("served")).alias("taken"),
        F.least(F.lit(1.0), (F.col("served") + F.col("size")) / F.col("target")).alias("finish"),
    )
    # Slices of virtual time hold about equally many words, as all sources are served evenly.
    slices = queued.count() * passes // PART_ROWS + 1
    taken = taken.withColumn("slice", F.least(F.lit(slices - 1), F.floor(F.col("finish") * slices)))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = taken.groupBy("slice").agg(F.sum("taken").alias("words")).select(
        "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    ahead = Window.partitionBy("slice").orderBy("finish", "row", "pass").rowsBetween(Window.unboundedPreceding, -1)
    placed = taken.withColumn("ahead", F.coalesce(F.sum("taken").over(ahead), F.lit(0))).join(starts, "slice")
    return placed.select(
        (F.col("start") + F.col("ahead")).alias("position"), "doc_id", "source", "row", "pass", "finish", "taken"
    ).orderBy("position")


def words_taken(queued: DataFrame, mix: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_position`` for every queued document.

    ``taken`` adds up all passes; a document that the mix leaves out has none and no position.
    """
    used = mix.groupBy("row").agg(F.sum("taken").alias("taken"), F.min("position").alias("first_position"))
    return queued.join(used, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_position"
    )
