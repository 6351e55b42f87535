"""The catalog CSV dialect, for publishing and reading back cleaned data.

UTF-8, a header line, comma separators; a field holding a comma, quote or line break is
quoted with quotes doubled; NULL is an unquoted empty field; padding is never trimmed.
Spark's CSV defaults differ on several of these (the writer trims padding, the reader
splits quoted line breaks), so every option is set explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.schemas import text_schema

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_catalog_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a folder of headered CSV part files at a new ``path``, or in place of the
    folder that an earlier run wrote there."""
    df.write.mode("overwrite" if replace else "errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str | list[str], columns: list[str],
                     by_position: bool = False) -> DataFrame:
    """Read a catalog CSV folder with every column as text.

    By default the header must name ``columns`` (checked by the reader). With
    ``by_position`` the header line is skipped and fields take the names in ``columns``
    in order, as a positional bulk load does.
    """
    return (
        spark.read.options(**READ_OPTIONS, enforceSchema="true" if by_position else "false")
        .schema(text_schema(columns)).csv(path)
    )


def read_delivery_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read raw delivery CSV (files or folders) keyed by header: every field as text, the
    wanted ``columns`` picked by name in any file order; a column the header lacks is NULL.

    No schema is inferred, so values keep their spelling; quoted fields may span lines.
    """
    raw = spark.read.options(**READ_OPTIONS, inferSchema="false").csv(path)
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c) for c in columns
    ])
