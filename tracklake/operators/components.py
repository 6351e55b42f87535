"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import release_shuffles, work_root


def least_labels(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The least node that links ``a[i], b[i]`` lead to, for each of the nodes 0, 1, ..."""
    label = np.arange(nodes)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link for each node of the partition, to the least node that its links lead to."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    ends = pa.concat_arrays([*table.column("u").chunks, *table.column("v").chunks])
    names, at = np.unique(ends.to_numpy(zero_copy_only=False), return_inverse=True)
    label = least_labels(*np.split(at, 2), len(names))
    moved = np.flatnonzero(label != np.arange(len(names)))
    for part in np.array_split(moved, len(moved) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(names[x], ends.type) for x in (part, label[part])], names=["u", "v"])


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node points to two others, or to one that points on."""
    ends = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.lit(None).alias("v")))
    seen = ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.bool_or(F.isnull("v")).alias("root"))
    return not seen.where("low != high OR (root AND low IS NOT NULL)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), with the least node of each
    component as its name.

    First each partition replaces its own links by stars around their least nodes, which
    settles a graph that fits one partition. Then two steps alternate until every node points
    straight to the least one: every node hands its larger neighbours to the least node it
    sees, and then its smaller ones. Each round shortens long paths by a factor, so a chain of
    n nodes takes about log n rounds. Links of a node to itself only name it; links with a null
    end are ignored. Each round is checkpointed, and its shuffle files are released.
    """
    work_root(links.sparkSession)
    usable = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = usable.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Every link points from its larger end to its smaller one.
    edges = usable.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.hint("rebalance").mapInArrow(_stars, edges.schema).checkpoint()
    while _unfinished(edges):
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = near.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        release_shuffles(links.sparkSession)
    roots = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
