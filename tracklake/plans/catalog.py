"""Catalog jobs: load published batches under a base folder, then report on the tables.

The catalog for an input folder lives in the shared work folder, keyed by that input. The
loader resumes: a later job over the same input finds every batch in the ledger and only
reads the committed tables, so the load runs once per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import loading as L
from tracklake.operators import recovery as R
from tracklake.operators import stored_catalog as S
from tracklake.operators import views as V
from tracklake.session import source_key, work_dir
from tracklake.sources import delivered as D


def catalog_root(spark: SparkSession, base: str) -> str:
    return work_dir(spark, "catalog", source_key(base))


def load_catalog(spark: SparkSession, base: str, root: str | None = None) -> tuple[DataFrame, str]:
    """Offer every published batch to the catalog, refresh the views; returns (ledger, root)."""
    root = root or catalog_root(spark, base)
    report = L.load_batches(spark, D.track_exports(spark, base), D.artist_exports(spark, base), root)
    tracks, artists = catalog_tables(spark, root)
    V.register_views(spark, tracks, artists)
    return report, root


def catalog_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    loads = L.committed_loads(spark, root)
    return (L.catalog_table(spark, root, L.TRACKS, loads=loads),
            L.catalog_table(spark, root, L.ARTISTS, loads=loads))


def _loaded(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    _, root = load_catalog(spark, base)
    return catalog_tables(spark, root)


def load_catalog_batches(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every published batch: loaded, or rejected with its reasons."""
    report, _ = load_catalog(spark, base)
    return report


def loaded_tracks(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base)[0]


def loaded_artists(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base)[1]


def primary_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null, repeated and already-loaded ids of every batch, as the loader met them."""
    _, root = load_catalog(spark, base)
    return L.key_violations(spark, root)


def refresh_catalog_views(spark: SparkSession, base: str) -> DataFrame:
    """Load, re-register the three reports by name, and return each one's row count."""
    load_catalog(spark, base)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        for name in V.VIEW_NAMES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def track_followers(spark: SparkSession, base: str) -> DataFrame:
    return V.track_followers(*_loaded(spark, base))


def tracks_with_followers(spark: SparkSession, base: str) -> DataFrame:
    return V.tracks_with_followers(*_loaded(spark, base))


def most_energetic_per_year(spark: SparkSession, base: str) -> DataFrame:
    return V.most_energetic_per_year(_loaded(spark, base)[0])


def max_energy_by_year(spark: SparkSession, base: str) -> DataFrame:
    return V.max_energy_by_year(_loaded(spark, base)[0])


def matched_credits(spark: SparkSession, base: str) -> DataFrame:
    return V.matched_credits(*_loaded(spark, base))


def orphan_catalog_credits(spark: SparkSession, base: str) -> DataFrame:
    return V.orphan_catalog_credits(*_loaded(spark, base))


def durable_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Load all batches, keep the reports with the tables, and list what a new session finds
    when it opens the catalog by its location: each name with its kind and row count."""
    root = catalog_root(spark, base)
    S.store_definitions(spark, root)
    load_catalog(spark, base, root)
    later = spark.newSession()
    found = S.open_catalog(later, root)
    rows = [(name, kind, later.table(name).count()) for name, kind in found.items()]
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def recover_rejected_batches(spark: SparkSession, base: str) -> DataFrame:
    """Load all batches, then add the sound rows of rejected ones; report each row's outcome.

    This catalog is kept apart from the one in which batches load as a whole or not at all.
    """
    root = work_dir(spark, "recovered_catalog", source_key(base))
    tracks, artists = D.track_exports(spark, base), D.artist_exports(spark, base)
    L.load_batches(spark, tracks, artists, root)
    return R.recover_rejected(spark, tracks, artists, root)
