"""The collaboration network: artists linked by being credited on the same track row.

The network is kept as a bipartite table of ``(row, artist)`` credits instead of artist
pairs: two artists are neighbours when they share a row. Walking artist -> row -> artist
reaches the same neighbours as a pair list would, but a row crediting k artists costs k
table rows rather than k * (k - 1) / 2 pairs, and no group is ever expanded into pairs.

Rows and artists are numbered first, since whole numbers take far less room in shuffles than
ids. Rows that credit one artist link nobody and leave the network there. Searches and walks
keep the links in memory, dealt by the key they are read by, so that a round only shuffles
what it found. Their state is checkpointed to the cluster's checkpoint folder, which cuts the
growing lineage and lets a lost executor's work be recomputed from the last checkpoint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.components import connected_components as link_components
from tracklake.session import release_shuffles, work_root


def _checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder, computing it once.

    An eager checkpoint runs its plan for the checkpoint write; caching first lets that
    write read the cached blocks instead of running the plan again.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = cached.checkpoint()
    cached.unpersist()
    return result


def _dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` kept in memory, or on disk where that runs short, so that joins and groups by
    ``key`` need not shuffle it again."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)
    # Spark only knows how the rows are dealt once all of them are in place.
    kept.count()
    return kept


def credit_rows(clean: DataFrame) -> DataFrame:
    """Distinct ``(row, artist_id)`` for clean track rows.

    A row's key is a 128-bit digest of its id and id list together; identical repeated rows
    share a key, as they credit the same artists.
    """
    text = F.concat_ws("\u0001", F.coalesce(F.col("id"), F.lit("\u0000")), F.to_json("id_artists"))
    lists = clean.where(F.size("id_artists") > 0).select(F.unhex(F.md5(text)).alias("row"), "id_artists")
    return lists.dropDuplicates(["row"]).select("row", F.explode(F.array_distinct("id_artists")).alias("artist_id"))


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The network in numbers: its artists, and the links of rows that credit several.

    Artists are ``artist_id, artist, rows, alone``: the id, its number, how many rows credit it
    and how many of those credit nobody else. Links are ``row, artist``, both numbers.
    """
    work_root(rows.sparkSession)
    teams = rows.groupBy("row").agg(F.collect_set(F.struct("artist_id")).alias("team")).persist(StorageLevel.MEMORY_AND_DISK)
    credits = teams.select(F.inline("team"), (F.size("team") == 1).cast("int").alias("alone"))
    artists = _checkpointed(
        credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("alone").alias("alone"))
        .withColumn("artist", F.monotonically_increasing_id())
    )
    shared = teams.where(F.size("team") > 1).select(F.monotonically_increasing_id().alias("row"), "team")
    links = _checkpointed(
        shared.select("row", F.inline("team"))
        .join(artists.select("artist_id", "artist"), "artist_id").select("row", "artist")
    )
    teams.unpersist()
    return artists, links


def connected_components(rows: DataFrame) -> DataFrame:
    """Each artist with the smallest artist id (binary order) of its connected component.

    Every artist of a row is linked to the row's first one. Rows with a single artist link
    nobody and take no part in the search.
    """
    artists, links = _numbered(rows)
    teams = links.groupBy("row").agg(F.collect_list("artist").alias("team"))
    found = link_components(teams.select(F.explode("team").alias("a"), F.array_min("team").alias("b")))
    placed = _checkpointed(
        artists.join(found.withColumnRenamed("node", "artist"), "artist", "left")
        .select("artist_id", F.coalesce("component", "artist").alias("number"))
    )
    names = placed.groupBy("number").agg(F.min("artist_id").alias("component"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return placed.join(names, "number", "left").select("artist_id", F.coalesce("component", "artist_id").alias("component"))


# Levels of the search that are folded into one table at a time.
FOLD_LEVELS = 20


def hops_from(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest shared-row hops from the one-row ``source`` (column ``artist_id``) to every
    reachable artist, by breadth-first expansion through rows until nobody new is reached.

    Neighbours of a level lie in it or next to it, so new artists are compared with the last
    two levels only.
    """
    artists, links = _numbered(rows)
    source = _checkpointed(source.select("artist_id"))
    by_artist, by_row = _dealt(links, "artist"), _dealt(links, "row")
    before, level = None, _checkpointed(artists.join(source, "artist_id", "left_semi").select("artist", F.lit(0).alias("hops")))
    reached, depth = level, 0
    while True:
        depth += 1
        near = by_artist.join(level, "artist", "left_semi").select("row").distinct()
        known = level if before is None else level.unionByName(before)
        new = _checkpointed(
            by_row.join(near, "row", "left_semi").select("artist").distinct()
            .join(known, "artist", "left_anti").withColumn("hops", F.lit(depth))
        )
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if depth % FOLD_LEVELS == 0:
            reached = _checkpointed(reached)
        before, level = level, new
    by_artist.unpersist()
    by_row.unpersist()
    others = artists.join(reached.where("hops > 0"), "artist").select("artist_id", "hops")
    return source.withColumn("hops", F.lit(0)).unionByName(others)


# Links of one block of rows, which a task holds in memory.
BLOCK_LINKS = 1_000_000


def _walk_block(sent: pa.Table, links: pa.Table) -> pa.Table:
    """What the artists of one block of rows get back for the shares they sent there."""
    artists, artist = np.unique(links["artist"].to_numpy(), return_inverse=True)
    row = np.unique(links["row"].to_numpy(), return_inverse=True)[1]
    at = np.searchsorted(artists, sent["sender"].to_numpy())
    share = np.zeros(len(artists))
    share[at] = sent["share"].to_numpy()
    each = np.bincount(row, share[artist]) / np.bincount(row)
    mass = np.bincount(artist, each[row])
    mass[at] += sent["kept"].to_numpy()
    return pa.table({"artist": artists, "mass": mass})


def collaboration_rank(rows: DataFrame, tolerance: float = 1e-4, damping: float = 0.85,
                       checkpoint_every: int = 10) -> DataFrame:
    """Centrality of each artist: PageRank of a walk that moves artist -> row -> artist.

    From an artist the walk picks one of its rows uniformly, then one artist of that row;
    with probability ``1 - damping`` it jumps to a uniformly chosen artist. Artists credited
    on many rows shared with well-ranked artists rank high. Scores sum to 1.

    Rows are dealt into blocks. In each step an artist sends its share once to every block
    that credits it, and each block answers with one sum for each of its artists. Artists who
    share no row keep the score they start with.

    ``checkpoint_every`` steps run as one plan, then the scores are checkpointed. The walk goes
    on until such a run changes all scores together by no more than ``tolerance``.
    """
    artists, links = _numbered(rows)
    n, blocks = artists.count(), links.count() // BLOCK_LINKS + 1
    start = F.lit(1.0 / max(n, 1))
    links = _dealt(links.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), "block")
    places = links.groupBy("artist").agg(F.collect_set("block").alias("blocks"))
    walkers = _dealt(artists.select("artist", "rows", "alone").join(places, "artist"), "artist")
    score = walkers.select("artist", start.alias("score"))
    settled, step = score, 0
    while not links.isEmpty():
        step += 1
        sent = walkers.join(score, "artist").select(
            F.col("artist").alias("sender"), (F.col("score") / F.col("rows")).alias("share"), "alone", F.posexplode("blocks").alias("nth", "block")
        ).select("block", "sender", "share", F.when(F.col("nth") == 0, F.col("share") * F.col("alone")).otherwise(0.0).alias("kept"))
        back = sent.groupBy("block").cogroup(links.groupBy("block")).applyInArrow(_walk_block, "artist long, mass double")
        score = back.groupBy("artist").agg((F.lit((1 - damping) / n) + F.lit(damping) * F.sum("mass")).alias("score"))
        if step % checkpoint_every == 0:
            score = _checkpointed(score)
            release_shuffles(rows.sparkSession)
            change = score.join(settled.withColumnRenamed("score", "old"), "artist").agg(F.sum(F.abs(F.col("score") - F.col("old"))))
            if change.first()[0] <= tolerance:
                break
            settled = score
    score = _checkpointed(score)
    links.unpersist()
    walkers.unpersist()
    return artists.join(score, "artist", "left").select("artist_id", F.coalesce("score", start).alias("score"))
