"""Committed outputs for micro-batch sinks.

``foreachBatch`` may run an epoch again after a failure. Each attempt writes a new folder
``{root}/data/epoch=<n>/attempt=<id>`` and then appends one commit record to
``{root}/_commits``. Readers use, per epoch, only the latest committed attempt, so a
replayed epoch is never counted twice and an attempt that died before its commit is never
seen. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def commit(df: DataFrame, root: str, epoch: int,
           write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` as the output of ``epoch`` and commit it; returns the folder.

    ``write`` writes the data to a folder (Parquet when not given).
    """
    root = root.rstrip("/")
    folder = f"{root}/data/epoch={epoch}/attempt={uuid.uuid4().hex}"
    if write is None:
        df.write.parquet(folder)
    else:
        write(df, folder)
    spark = df.sparkSession
    (spark.createDataFrame([(epoch, folder)], "epoch long, folder string")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").json(f"{root}/_commits"))
    return folder


def committed_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(epoch, folder)`` of the latest committed attempt of every epoch, by epoch.

    One record per epoch: this is commit metadata, not data.
    """
    try:
        log = spark.read.schema("epoch long, folder string, committed_at timestamp").json(
            f"{root.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    latest = log.groupBy("epoch").agg(F.max_by("folder", "committed_at").alias("folder"))
    return sorted((int(r[0]), r[1]) for r in latest.collect())


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of every committed epoch's output."""
    folders = [f for _, f in committed_folders(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Output of the last committed epoch (for sinks that write a whole table each epoch)."""
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1][1])


def read_since(spark: SparkSession, root: str, schema: T.StructType, after_epoch: int) -> DataFrame:
    """Union of the committed outputs of epochs after ``after_epoch``."""
    folders = [f for e, f in committed_folders(spark, root) if e > after_epoch]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_before(spark: SparkSession, root: str, schema: T.StructType, epoch: int) -> DataFrame:
    """Union of the committed outputs of epochs before ``epoch``."""
    folders = [f for e, f in committed_folders(spark, root) if e < epoch]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
