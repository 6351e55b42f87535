"""A catalog that later sessions open by its location alone.

Next to the tables, the load ledger and the recoveries, the catalog's folder holds the queries of
its tables and reports as text. Opening it makes all of them queryable by name. The queries read
the ledger themselves, so names once opened also show what other sessions load afterwards. They
name no absolute place, and the folder may be moved.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import loading as L
from tracklake.operators.views import VIEW_NAMES

LOCATION = "{location}"
DEFINITION_SCHEMA = "name string, kind string, query string, saved_at timestamp"


def _definitions() -> list[tuple[str, str, str]]:
    """Name, kind and query of both tables and the three reports, in the order they build on."""
    committed = f"SELECT load_id FROM parquet.`{LOCATION}/ledger` UNION ALL SELECT load_id FROM parquet.`{LOCATION}/recoveries`"
    tables = [
        (t, "table", f"SELECT {', '.join(f'`{c}`' for c in types)} FROM parquet.`{LOCATION}/{t}` WHERE load_id IN ({committed})")
        for t, types in L.TABLE_TYPES.items()
    ]
    texts = resources.files("tracklake.operators") / "sql"
    return tables + [(name, "view", (texts / f"{name}.sql").read_text()) for name in VIEW_NAMES]


def store_definitions(spark: SparkSession, root: str) -> None:
    """Keep the queries with the catalog at ``root``, unless it has the same ones already."""
    L.ensure_catalog(spark, root)
    path = L._path(root, "definitions")
    wanted, known = _definitions(), L._read_or_none(spark, path)
    if known is None or {(d.name, d.kind, d.query) for d in _newest(known)} != set(wanted):
        rows = spark.createDataFrame(wanted, "name string, kind string, query string").withColumn("saved_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(path)


def _newest(definitions: DataFrame) -> list:
    """The definitions saved last: a handful of rows, tables first."""
    last = definitions.agg(F.max("saved_at")).first()[0]
    return definitions.where(F.col("saved_at") == F.lit(last)).orderBy("kind", "name").collect()


def open_catalog(spark: SparkSession, root: str) -> dict[str, str]:
    """Make the tables and reports of the catalog at ``root`` queryable by name in this session;
    returns the kind of each name.

    Raises an error if there is no catalog, if part of it cannot be read, or if its tables do
    not hold as many rows as its ledger and recoveries say.
    """
    found = _newest(spark.read.parquet(L._path(root, "definitions")))
    for d in found:
        query = d.query.replace(LOCATION, root.rstrip("/"))
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {d.name} AS {query}")
    loaded = L.ledger(spark, root).where(F.col("status") == L.LOADED).agg(
        F.sum("track_rows").alias(L.TRACKS), F.sum("artist_rows").alias(L.ARTISTS)
    ).first()
    recovered = spark.read.parquet(L._path(root, "recoveries")).groupBy("table_name").agg(F.sum("recovered")).collect()
    for table in L.TABLE_TYPES:
        expected, rows = (loaded[table] or 0) + dict(map(tuple, recovered)).get(table, 0), spark.table(table).count()
        if rows != expected:
            raise RuntimeError(f"table {table} of the catalog at {root} has {rows} rows instead of {expected}")
    return {d.name: d.kind for d in found}
