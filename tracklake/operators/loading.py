"""Key-checked loading of published batches into the catalog tables.

A published batch is every row of ``track_exports`` and ``artist_exports`` with one
``batch_id``. Batches are offered in ``(exported_at, batch_id)`` order. A batch loads into
both tables, or neither, only when every value converts to its catalog type and, per
table, no id is NULL, repeats within the batch, or is already loaded.

The loader works on sets, not one batch at a time:

1. **Stage** all pending batches with their typed values and conversion failures (the
   write forces every conversion).
2. **Check** each batch for bad values, NULL ids and repeated ids (aggregations). One count
   of the rows of each id finds those on several rows or loaded before. Only they can break
   the key, so repeats and conflicts are looked for among their rows alone.
3. **Resolve** which clean batches load. Whether a batch loads depends on earlier batches
   that share one of its ids, and only if those loaded. Batches sharing no id with another
   batch are decided at once; the rest are decided in rounds, each round settling every
   batch whose earlier conflicting batches are all settled. Rounds only touch ids held by
   more than one batch, and the number of rounds is the longest chain of such batches.
4. **Promote** the accepted rows into a new partition of each final table, then append the
   outcome of every batch to the ledger. The ledger append is the commit: readers see only
   partitions of committed runs, a rerun skips every batch in the ledger, and a run that
   stopped before its ledger append is redone under a new id. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.functions.conversion import convert
from tracklake.schemas import (
    ARTIST_SQL_TYPES,
    ARTIST_TYPED_SCHEMA,
    TRACK_SQL_TYPES,
    TRACK_TYPED_SCHEMA,
)

TRACKS, ARTISTS = "tracks", "artists"
LOADED, REJECTED, UNDECIDED = "loaded", "rejected", "undecided"
BAD_VALUE, NULL_ID, DUPLICATE_ID, ALREADY_LOADED = (
    "bad_value", "null_id", "duplicate_id", "already_loaded",
)

TABLE_TYPES = {TRACKS: TRACK_SQL_TYPES, ARTISTS: ARTIST_SQL_TYPES}
TABLE_SCHEMAS = {TRACKS: TRACK_TYPED_SCHEMA, ARTISTS: ARTIST_TYPED_SCHEMA}

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("track_rows", T.LongType()),
    T.StructField("artist_rows", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

KEY_VIOLATION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("violation", T.StringType()),
])

# What became of the rows of a rejected batch in one table (see ``recovery``).
RECOVERY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("recovered", NULL_ID, DUPLICATE_ID, BAD_VALUE, ALREADY_LOADED)],
])


# ---------------------------------------------------------------------------------------
# Typed conversion
# ---------------------------------------------------------------------------------------

def with_typed_values(df: DataFrame, table: str, keep: list[str], report: bool = False) -> DataFrame:
    """Typed columns of ``table``, then ``keep`` columns, then ``_bad``.

    ``_bad`` is true when some value fails to convert. With ``report``, ``_violations`` is
    added: one ``struct(column_name, value)`` per column, NULL where the value converts.
    Two projections: the first converts each column once (``_v_<name>``) next to its text,
    the second reads each converted value for the typed column and for its check, so no
    conversion is evaluated twice and each generated method stays small.
    """
    types = TABLE_TYPES[table]
    typed = [n for n, t in types.items() if t != "string"]
    others = [k for k in keep if k not in types]
    step = df.select(
        *[F.col(n) for n in types], *[F.col(k) for k in others],
        *[convert(F.col(n), types[n])[0].alias(f"_v_{n}") for n in typed],
    )
    ok = {}
    for n in typed:
        if types[n].startswith("varchar"):
            ok[n] = convert(F.col(n), types[n])[1]
        else:
            ok[n] = F.col(n).isNull() | F.col(f"_v_{n}").isNotNull()
    all_ok = F.lit(True)
    for n in typed:
        all_ok = all_ok & ok[n]
    cols = [(F.col(f"_v_{n}") if n in typed and not types[n].startswith("varchar") else F.col(n)).alias(n)
            for n in types]
    cols += [F.col(k) for k in others] + [(~all_ok).alias("_bad")]
    if report:
        cols.append(F.array(*[
            F.when(~ok[n], F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")))
            for n in typed
        ]).alias("_violations"))
    return step.select(*cols)


def to_catalog_types(df: DataFrame, table: str, extra: list[str] | None = None) -> DataFrame:
    """Convert published text to the catalog types; values that do not convert become NULL."""
    return with_typed_values(df, table, extra or []).drop("_bad")


def value_violations(df: DataFrame, table: str, keep: list[str]) -> DataFrame:
    """One row per value of ``df`` that fails the conversion rules of ``table``.

    Columns: ``keep`` columns, then ``column_name`` and ``value`` (the text as given).
    """
    return (
        with_typed_values(df, table, keep, report=True)
        .filter(F.col("_bad"))
        .select(*keep, F.explode("_violations").alias("v"))
        .filter(F.col("v").isNotNull())
        .select(*keep, F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
    )


# ---------------------------------------------------------------------------------------
# Catalog storage
# ---------------------------------------------------------------------------------------

def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _with_field(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType())])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every batch offered so far with its outcome (plus the ``load_id`` of its run)."""
    df = _read_or_none(spark, _path(root, "ledger"))
    if df is None:
        return spark.createDataFrame([], _with_field(LEDGER_SCHEMA, "load_id"))
    return df


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    """Ids of the load and recovery runs whose outcomes are written.

    This is run metadata, one value per run, not data; it drives partition pruning.
    """
    runs = ledger(spark, root).select("load_id")
    recovered = _read_or_none(spark, _path(root, "recoveries"))
    if recovered is not None:
        runs = runs.unionByName(recovered.select("load_id"))
    return [r[0] for r in runs.distinct().collect()]


def catalog_table(spark: SparkSession, root: str, table: str, with_batch: bool = False,
                  loads: list[str] | None = None) -> DataFrame:
    """The catalog ``tracks`` or ``artists`` table: rows of every committed load run.

    ``loads`` (the committed run ids) may be passed when the caller already read them.
    """
    schema = TABLE_SCHEMAS[table]
    loads = committed_loads(spark, root) if loads is None else loads
    df = _read_or_none(spark, _path(root, table)) if loads else None
    if df is None:
        return spark.createDataFrame([], _with_field(schema, "batch_id") if with_batch else schema)
    cols = [c.name for c in schema] + (["batch_id"] if with_batch else [])
    return df.filter(F.col("load_id").isin(loads)).select(*cols)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key violations found for every committed batch (null, repeated and already loaded ids)."""
    loads = committed_loads(spark, root)
    df = _read_or_none(spark, _path(root, "key_violations")) if loads else None
    if df is None:
        return spark.createDataFrame([], KEY_VIOLATION_SCHEMA)
    return df.filter(F.col("load_id").isin(loads)).select(*KEY_VIOLATION_SCHEMA.fieldNames())


def ensure_catalog(spark: SparkSession, root: str) -> None:
    """Create the catalog when there is none yet: empty tables, and the ledger last.

    Tables with loaded rows but no ledger are a damaged catalog, which raises an error rather
    than being taken for a new one.
    """
    if _read_or_none(spark, _path(root, "ledger")) is not None:
        return
    schemas = {t: _with_field(s, "batch_id") for t, s in TABLE_SCHEMAS.items()}
    for name, schema in (schemas | {"recoveries": RECOVERY_SCHEMA, "ledger": LEDGER_SCHEMA}).items():
        found = _read_or_none(spark, _path(root, name))
        if found is not None and not found.where("load_id != 'init'").isEmpty():
            raise RuntimeError(f"the catalog at {root} has rows in {name} but no ledger")
        empty = spark.createDataFrame([], schema)
        empty.coalesce(1).write.mode("append").parquet(_path(root, name, "load_id=init"))


# ---------------------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------------------

def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the run's folder and read it back: one job, and the lineage ends."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _order(exported_at: Column, batch_id: Column) -> Column:
    return F.struct(exported_at.alias("t"), batch_id.alias("b"))


def _reason_if(flag: Column, code: str) -> Column:
    return F.when(flag, F.lit(code))


def _contested_members(staged: dict[str, DataFrame], preloaded: DataFrame, work: str) -> DataFrame:
    """``tbl, id, batch_id, rows, preloaded`` for each staged id that can break a key, per batch.

    These are the ids on more than one staged row and those in ``preloaded`` (``tbl, id``).
    ``rows`` counts the rows of the id in that batch. The ids are written before they are
    joined, so that Spark knows their size and shuffles all rows only if they are many. The
    joined rows are written before they are counted, so that one very frequent id can be split.
    """
    rows = (
        staged[TRACKS].select(F.lit(TRACKS).alias("tbl"), "id", "batch_id")
        .unionByName(staged[ARTISTS].select(F.lit(ARTISTS).alias("tbl"), "id", "batch_id"))
        .filter(F.col("id").isNotNull())
    )
    contested = (
        rows.select("tbl", "id", F.lit(False).alias("preloaded"))
        .unionByName(preloaded.select("tbl", "id", F.lit(True).alias("preloaded")))
        .groupBy("tbl", "id").agg(F.count(F.lit(1)).alias("n"), F.max("preloaded").alias("preloaded"))
        .filter(F.col("n") > 1).select("tbl", "id", "preloaded")
    )
    contested = _written(contested, f"{work}/contested_ids")
    held = _written(rows.join(contested, ["tbl", "id"]), f"{work}/contested_rows")
    members = held.groupBy("tbl", "id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("preloaded").alias("preloaded")
    )
    return _written(members, f"{work}/members")


def _batch_checks(staged: DataFrame, members: DataFrame, table: str) -> DataFrame:
    """Per batch of one staged table: row count and the intrinsic violation flags."""
    per_batch = staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias(f"{table}_rows"),
        F.max("_bad").alias(f"{table}_bad"),
        F.max(F.col("id").isNull()).alias(f"{table}_null"),
    )
    dups = (
        members.filter((F.col("tbl") == table) & (F.col("rows") > 1))
        .select("batch_id").distinct().withColumn(f"{table}_dup", F.lit(True))
    )
    return per_batch.join(dups, "batch_id", "left")


def _resolve(spark: SparkSession, candidates: DataFrame, members: DataFrame, work: str) -> DataFrame:
    """Decide which clean batches load; returns ``(batch_id, status)``.

    ``candidates``: clean batches ``(batch_id, ord)``. ``members``: distinct
    ``(tbl, id, batch_id, ord)`` of those batches, where ``preloaded`` marks ids already in
    the final tables. Ids that are neither there nor in another batch may be left out. Each
    round's statuses are written under ``work``.
    """
    blocked_now = members.filter("preloaded").select("batch_id").distinct()
    shared_ids = (
        members.groupBy("tbl", "id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .select("tbl", "id")
    )
    conflicts = members.join(shared_ids, ["tbl", "id"], "left_semi")
    waiting = conflicts.select("batch_id").distinct().withColumn("_waits", F.lit(True))
    status = (
        candidates.join(blocked_now.withColumn("_blocked", F.lit(True)), "batch_id", "left")
        .join(waiting, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("_blocked"), F.lit(REJECTED))
            .when(F.col("_waits"), F.lit(UNDECIDED))
            .otherwise(F.lit(LOADED)).alias("status"),
        )
    )
    status = _written(status, f"{work}/status/0")
    conflicts = _written(conflicts, f"{work}/conflicts")
    rounds = 0
    while status.filter(F.col("status") == UNDECIDED).limit(1).count() > 0:
        rounds += 1
        s = conflicts.join(status, "batch_id")
        per_id = s.groupBy("tbl", "id").agg(
            F.min(F.when(F.col("status") == LOADED, F.col("ord"))).alias("first_loaded"),
            F.min(F.when(F.col("status") == UNDECIDED, F.col("ord"))).alias("first_undecided"),
        )
        decision = (
            s.filter(F.col("status") == UNDECIDED).join(per_id, ["tbl", "id"])
            .groupBy("batch_id").agg(
                F.max(F.coalesce(F.col("first_loaded") < F.col("ord"), F.lit(False))).alias("blocked"),
                F.max(F.coalesce(F.col("first_undecided") < F.col("ord"), F.lit(False))).alias("waits"),
            )
        )
        status = (
            status.join(decision, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("status") != UNDECIDED, F.col("status"))
                .when(F.col("blocked"), F.lit(REJECTED))
                .when(~F.col("waits"), F.lit(LOADED))
                .otherwise(F.lit(UNDECIDED)).alias("status"),
            )
        )
        status = _written(status, f"{work}/status/{rounds}")
    return status


def load_batches(spark: SparkSession, track_exports: DataFrame, artist_exports: DataFrame,
                 root: str) -> DataFrame:
    """Offer every batch not yet in the ledger to the catalog at ``root``; returns the ledger.

    The result has one row per batch ever offered: batch_id, exported_at, status
    (``loaded``/``rejected``), track_rows, artist_rows and the sorted reasons.
    """
    ensure_catalog(spark, root)
    run_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    done = ledger(spark, root).select("batch_id")
    loads = committed_loads(spark, root)

    batches = (
        track_exports.select("batch_id", "exported_at")
        .unionByName(artist_exports.select("batch_id", "exported_at"))
        .groupBy("batch_id").agg(F.min("exported_at").alias("exported_at"))
        .join(done, "batch_id", "left_anti")
    )

    if batches.limit(1).count() == 0:
        return ledger(spark, root).select(*LEDGER_SCHEMA.fieldNames())

    # 1. Stage: typed values plus conversion failures, forced by the write. The pending
    # batch list is written first, so the steps below read it instead of re-deriving it
    # from both export tables.
    staging = _path(root, "staging", run_id)
    batches = _written(batches, _path(staging, "batches"))
    for table, exports in ((TRACKS, track_exports), (ARTISTS, artist_exports)):
        pending = exports.join(batches.select("batch_id"), "batch_id", "left_semi")
        with_typed_values(pending, table, ["batch_id"]).write.parquet(_path(staging, table))
    staged = {t: spark.read.parquet(_path(staging, t)) for t in (TRACKS, ARTISTS)}

    # 2. Intrinsic checks per batch.
    preloaded = (
        catalog_table(spark, root, TRACKS, loads=loads).select(F.lit(TRACKS).alias("tbl"), "id")
        .unionByName(catalog_table(spark, root, ARTISTS, loads=loads).select(F.lit(ARTISTS).alias("tbl"), "id"))
    )
    members = _contested_members(staged, preloaded, staging)
    checks = (
        batches.join(_batch_checks(staged[TRACKS], members, TRACKS), "batch_id", "left")
        .join(_batch_checks(staged[ARTISTS], members, ARTISTS), "batch_id", "left")
        .select(
            "batch_id", "exported_at",
            _order(F.col("exported_at"), F.col("batch_id")).alias("ord"),
            F.coalesce(F.col("tracks_rows"), F.lit(0)).alias("track_rows"),
            F.coalesce(F.col("artists_rows"), F.lit(0)).alias("artist_rows"),
            F.coalesce(F.col("tracks_bad") | F.col("artists_bad"), F.col("tracks_bad"),
                       F.col("artists_bad"), F.lit(False)).alias("bad_value"),
            F.coalesce(F.col("tracks_null") | F.col("artists_null"), F.col("tracks_null"),
                       F.col("artists_null"), F.lit(False)).alias("null_id"),
            F.coalesce(F.col("tracks_dup") | F.col("artists_dup"), F.col("tracks_dup"),
                       F.col("artists_dup"), F.lit(False)).alias("duplicate_id"),
            "tracks_null", "artists_null",
        )
    )
    checks = _written(checks, _path(staging, "checks"))

    # 3. Resolve conflicts between clean batches and with earlier loads.
    members = members.join(checks.select("batch_id", "ord"), "batch_id")
    clean = ~(F.col("bad_value") | F.col("null_id") | F.col("duplicate_id"))
    candidates = checks.filter(clean).select("batch_id", "ord")
    status = _resolve(
        spark, candidates, members.join(candidates.select("batch_id"), "batch_id", "left_semi"),
        staging,
    )
    loaded = status.filter(F.col("status") == LOADED).select("batch_id")

    # Key violations of every pending batch, against the tables as each batch met them.
    # An id held by a single pending batch can only clash with the tables as they were, so
    # the join with this run's loads is limited to ids that several pending batches share.
    shared = (
        members.groupBy("tbl", "id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .select("tbl", "id")
    )
    shared_members = members.join(shared, ["tbl", "id"], "left_semi")
    first_load = (
        shared_members.join(loaded, "batch_id", "left_semi")
        .groupBy("tbl", "id").agg(F.min("ord").alias("loaded_ord"))
    )
    already_in_run = shared_members.join(first_load, ["tbl", "id"]).filter(
        F.col("loaded_ord") < F.col("ord"))
    already_before = members.filter("preloaded")
    already = (
        already_in_run.select("batch_id", "tbl", "id").unionByName(already_before.select("batch_id", "tbl", "id"))
        .select("batch_id", F.col("tbl").alias("table_name"), "id",
                F.lit(ALREADY_LOADED).alias("violation"))
    )
    dup_or_null = members.filter(F.col("rows") > 1).select(
        "batch_id", F.col("tbl").alias("table_name"), "id", F.lit(DUPLICATE_ID).alias("violation"))
    for table in (TRACKS, ARTISTS):
        nulls = checks.filter(f"{table}_null").select(
            "batch_id", F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("id"),
            F.lit(NULL_ID).alias("violation"))
        dup_or_null = dup_or_null.unionByName(nulls)
    violations = _written(dup_or_null.unionByName(already.distinct()),
                          _path(root, "key_violations", f"load_id={run_id}"))

    # 4. Promote accepted batches, then commit the run in the ledger.
    for table in (TRACKS, ARTISTS):
        cols = [c for c in TABLE_TYPES[table]]
        (staged[table].join(loaded, "batch_id", "left_semi").select(*cols, "batch_id")
         .write.parquet(_path(root, table, f"load_id={run_id}")))

    has_already = (
        violations.filter(F.col("violation") == ALREADY_LOADED).select("batch_id").distinct()
        .withColumn("_already", F.lit(True))
    )
    outcome = (
        checks.join(status, "batch_id", "left").join(has_already, "batch_id", "left")
        .select(
            "batch_id", "exported_at",
            F.when(F.col("status") == LOADED, F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
            F.col("track_rows").cast("bigint").alias("track_rows"),
            F.col("artist_rows").cast("bigint").alias("artist_rows"),
            F.when(F.col("status") == LOADED, F.array().cast("array<string>")).otherwise(
                F.array_sort(F.array_compact(F.array(
                    _reason_if(F.col("bad_value"), BAD_VALUE),
                    _reason_if(F.col("null_id"), NULL_ID),
                    _reason_if(F.col("duplicate_id"), DUPLICATE_ID),
                    _reason_if(F.coalesce(F.col("_already"), F.lit(False)), ALREADY_LOADED),
                )))
            ).alias("reasons"),
        )
    )
    outcome.write.parquet(_path(root, "ledger", f"load_id={run_id}"))
    return ledger(spark, root).select(*LEDGER_SCHEMA.fieldNames())
