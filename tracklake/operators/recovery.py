"""Recovery of the sound rows of rejected batches.

A batch loads as a whole or not at all, so one bad value keeps all its other rows out of the
catalog. The recovery judges those rows one by one. Each gets the first outcome that applies:

* ``null_id``: it has no id;
* ``duplicate_id``: another row of its batch and table has the same id;
* ``bad_value``: some value does not convert to its catalog type;
* ``already_loaded``: the table holds the id, or an earlier rejected batch gives it that row now;
* ``recovered``: none of these.

Recovered rows are appended to the final tables, so ids stay unique there. The others are kept
under ``set_aside``, as the text they came in, with their outcome. A run is committed by writing
its counts to ``recoveries``, like a load by its ledger entries; each rejected batch is judged once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import loading as L

RECOVERED = "recovered"
OUTCOMES = (RECOVERED, L.NULL_ID, L.DUPLICATE_ID, L.BAD_VALUE, L.ALREADY_LOADED)


def _judged(rows: DataFrame, table: str, taken_ids: DataFrame) -> DataFrame:
    """The text rows with ``outcome``. ``taken_ids`` (``id``) are those in the final table.

    Of several candidates with one id, the one of the earliest batch wins. That takes one
    aggregation, as a candidate's outcome does not depend on the rest of its batch.
    """
    repeated = rows.where("id IS NOT NULL").groupBy("batch_id", "id").count().where("count > 1").select("batch_id", "id", F.lit(True).alias("_repeated"))
    bad = L.with_typed_values(rows.withColumn("_row", F.struct(*rows.columns)), table, ["_row"]).select("_row.*", "_bad")
    checked = bad.join(repeated, ["batch_id", "id"], "left").join(taken_ids.select("id", F.lit(True).alias("_taken")), "id", "left")
    own = F.struct("exported_at", "batch_id")
    sound = checked.where("id IS NOT NULL AND _repeated IS NULL AND NOT _bad AND _taken IS NULL")
    first = sound.groupBy("id").agg(F.min(own).alias("_first"))
    outcome = (
        F.when(F.col("id").isNull(), L.NULL_ID)
        .when(F.col("_repeated"), L.DUPLICATE_ID)
        .when(F.col("_bad"), L.BAD_VALUE)
        .when(F.col("_taken") | (own != F.col("_first")), L.ALREADY_LOADED)
        .otherwise(RECOVERED)
    )
    return checked.join(first, "id", "left").select(*rows.columns, outcome.alias("outcome"))


def recover_rejected(spark: SparkSession, track_exports: DataFrame, artist_exports: DataFrame, root: str) -> DataFrame:
    """Judge the rows of every rejected batch of the catalog at ``root`` that has not been judged
    yet; returns one row for each rejected batch and table with the number of rows by outcome."""
    stored = lambda: spark.read.parquet(L._path(root, "recoveries")).select(*L.RECOVERY_SCHEMA.fieldNames())
    L.ensure_catalog(spark, root)
    rejected = L.ledger(spark, root).where(F.col("status") == L.REJECTED).select("batch_id")
    rejected = rejected.join(stored().select("batch_id"), "batch_id", "left_anti")
    if rejected.isEmpty():
        return stored()
    run_id = "recovery-" + uuid.uuid4().hex
    loads, counts = L.committed_loads(spark, root), []
    for table, exports in ((L.TRACKS, track_exports), (L.ARTISTS, artist_exports)):
        rows = exports.join(rejected, "batch_id", "left_semi").select(*L.TABLE_TYPES[table], "batch_id", "exported_at")
        taken = L.catalog_table(spark, root, table, loads=loads).select("id")
        judged = L._written(_judged(rows, table, taken), L._path(root, "staging", run_id, table))
        good = L.with_typed_values(judged.where(F.col("outcome") == RECOVERED), table, ["batch_id"]).drop("_bad")
        good.write.parquet(L._path(root, table, f"load_id={run_id}"))
        judged.where(F.col("outcome") != RECOVERED).write.parquet(L._path(root, "set_aside", table, f"load_id={run_id}"))
        number = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
        counts.append(judged.groupBy("batch_id").agg(*number).select("batch_id", F.lit(table).alias("table_name"), *OUTCOMES))
    counts[0].unionByName(counts[1]).write.parquet(L._path(root, "recoveries", f"load_id={run_id}"))
    return stored()
