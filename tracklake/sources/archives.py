"""Zipped catalog deliveries: one row per archive file with its bytes.

Spark has no ZIP source, so archives are opened inside tasks (``mapInPandas``): each task
takes the archives of its partition, reads the wanted member with the standard library's
``zipfile`` and ``csv`` readers, and yields bounded pandas batches. Parallelism comes from
the number of archives; the input is either ``spark.read.format("binaryFile")`` over the
landing folder or a table with the same ``path``/``content`` columns.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The task functions below run in executor Python workers. Shipping this module's code
# with them (rather than a reference to it) lets the scan run where the package is
# importable on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Members the catalog scan reads, matched exactly (case-sensitive, top level only).
TRACKS_MEMBER = "tracks.csv"
ARTISTS_MEMBER = "artists.csv"
SCANNED_MEMBERS = (TRACKS_MEMBER, ARTISTS_MEMBER)

# Rows per pandas batch handed back to Spark.
BATCH_ROWS = 10_000

INVENTORY_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("scanned", T.BooleanType()),
])


def landed_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Archives under a landing folder: ``path``, ``modified_at``, ``length``, ``content``."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(pattern)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One row per member of every archive, with its size and whether the scan reads it."""

    def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        out.append((path, info.filename, info.file_size, info.filename in SCANNED_MEMBERS))
            yield pd.DataFrame(out, columns=INVENTORY_SCHEMA.fieldNames())

    return archives.select("path", "content").mapInPandas(list_members, INVENTORY_SCHEMA)


def _records(lines: Iterator[str], columns: list[str | None]) -> Iterator[list[str | None]]:
    # Whole fields are kept however long; the reader's default cap is 128 KiB.
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(lines)
    header = next(reader, None)
    if header is None:
        return
    where = {name: i for i, name in enumerate(header)}
    picks = [where.get(c) for c in columns]
    for record in reader:
        if not record:
            continue
        yield [
            (record[i] if i is not None and i < len(record) and record[i] != "" else None)
            for i in picks
        ]


def member_schema(columns: list[str]) -> T.StructType:
    """Schema of scanned member records: the text columns, then ``archive`` and ``line``."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("archive", T.StringType()), T.StructField("line", T.IntegerType())]
    )


def scan_members_csv(archives: DataFrame, members: dict[str, list[str]]) -> DataFrame:
    """Records of several top-level CSV members of every archive, as text, in one pass.

    ``members`` gives the columns wanted of each member. They are picked from the header by name;
    an empty field is NULL, and so is a column that a member does not have. Each record also gets
    ``archive`` (the archive path), ``line`` (its 1-based place among the member's data records)
    and ``member``.
    """
    columns = list(dict.fromkeys(c for wanted in members.values() for c in wanted))
    schema = member_schema(columns).add("member", T.StringType())

    def read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in members.keys() & set(zf.namelist()):
                        wanted = [c if c in members[member] else None for c in columns]
                        # Decompress and parse as a stream: memory holds one output batch,
                        # not the whole member.
                        with zf.open(member) as raw:
                            lines = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
                            rows = []
                            for line, values in enumerate(_records(lines, wanted), start=1):
                                rows.append([*values, path, line, member])
                                if len(rows) >= BATCH_ROWS:
                                    yield pd.DataFrame(rows, columns=schema.fieldNames())
                                    rows = []
                            if rows:
                                yield pd.DataFrame(rows, columns=schema.fieldNames())

    return archives.select("path", "content").mapInPandas(read_members, schema)


def scan_member_csv(archives: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """Records of the top-level ``member`` CSV of every archive (see ``scan_members_csv``)."""
    return scan_members_csv(archives, {member: columns}).drop("member")
