import io
import zipfile

from pyspark.sql import functions as F

from tracklake.operators import publish as P
from tracklake.schemas import ARTIST_RAW_COLUMNS, TRACK_RAW_COLUMNS
from tracklake.sources import archives as Z
from tracklake.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Invented values with separators, quotes, line breaks, padding and non-ASCII text.
    values = ["a,b", ' "q" ', "line1\nline2", "back\\", "  ", None, "é ü 中", "\t", "x\r\ny"]
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    write_catalog_csv(df, f"{scratch}/out")
    back = read_catalog_csv(spark, f"{scratch}/out", cols).first()
    assert list(back) == values


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def _csv(header, rows):
    out = io.StringIO()
    import csv
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return out.getvalue()


TRACK_ROW = ["t1", 'A "quoted",\nname', "5", "200000", "0", "['X']", "['a1']", "2001", "0.7", "0.5",
             "1", "-5", "1", "0.1", "0.1", "0.1", "0.1", "0.1", "120", "4"]


def _archives(spark):
    a1 = _zip({
        "tracks.csv": _csv(TRACK_RAW_COLUMNS, [TRACK_ROW, ["t2", "", "5", "100", "", "[]", "['a2']", "", "", "", "", "", "", "", "", "", "", "", "", ""]]),
        "artists.csv": _csv(ARTIST_RAW_COLUMNS, [["a1", "10.0", "[]", "One", "3"], ["a9", "1.0", "[]", "Nine", "1"]]),
        "notes.txt": "not data",
        "X.CSV": "id\nzz\n",
        "sub/tracks.csv": _csv(TRACK_RAW_COLUMNS, [["t9"] + TRACK_ROW[1:]]),
    })
    a2 = _zip({"tracks.csv": _csv(TRACK_RAW_COLUMNS, [])})
    return spark.createDataFrame([("z/a1.zip", a1), ("z/a2.zip", a2)], "path string, content binary")


def test_zip_scan_reads_only_top_level_member(spark):
    rows = Z.scan_member_csv(_archives(spark), Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS).orderBy("line").collect()
    assert [(r["id"], r["line"], r["archive"]) for r in rows] == [("t1", 1, "z/a1.zip"), ("t2", 2, "z/a1.zip")]
    assert rows[0]["name"] == 'A "quoted",\nname'
    assert rows[1]["name"] is None and rows[1]["explicit"] is None


def test_archive_inventory_flags_scanned_members(spark):
    inv = {(r["archive"], r["member"]): r["scanned"] for r in Z.archive_inventory(_archives(spark)).collect()}
    assert inv[("z/a1.zip", "tracks.csv")] and inv[("z/a1.zip", "artists.csv")]
    assert not inv[("z/a1.zip", "X.CSV")] and not inv[("z/a1.zip", "sub/tracks.csv")]
    assert not inv[("z/a1.zip", "notes.txt")]


def test_publish_counts_and_reads_back(spark, scratch):
    archives = _archives(spark)
    tracks = Z.scan_member_csv(archives, Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS)
    artists = Z.scan_member_csv(archives, Z.ARTISTS_MEMBER, ARTIST_RAW_COLUMNS)
    counts = {r["dataset"]: r["rows"] for r in P.publish(spark, tracks, artists, scratch).collect()}
    assert counts == {"tracks": 1, "artists": 1}
    pub_t, pub_a = P.read_published(spark, scratch)
    assert pub_t.first()["id_artists"] == '["a1"]'
    assert [r["id"] for r in pub_a.collect()] == ["a1"]
    P.publish(spark, tracks.filter(F.lit(False)), artists, scratch)
    assert P.read_published(spark, scratch)[0].count() == 0


def test_archives_are_opened_once_for_both_members(spark, scratch):
    from tracklake.plans.publishing import publish_archives
    opened = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            opened.add(len(pdf))
            yield pdf

    archives = _archives(spark)
    watched = archives.mapInPandas(count, archives.schema)
    for runs in (1, 2):
        counts = {r["dataset"]: r["rows"] for r in publish_archives(spark, watched, scratch).collect()}
        assert counts == {"tracks": 1, "artists": 1} and opened.value == 2 * runs
    tracks, artists = P.read_published(spark, scratch)
    assert [r["id"] for r in tracks.collect()] == ["t1"] and [r["followers"] for r in artists.collect()] == ["10.0"]
    none = publish_archives(spark, archives.where("false"), f"{scratch}/none").collect()
    assert {r["dataset"]: r["rows"] for r in none} == {"tracks": 0, "artists": 0}


def test_published_folders_load_by_position(spark, scratch):
    from tracklake.operators import loading as L
    archives = _archives(spark)
    tracks = Z.scan_member_csv(archives, Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS)
    artists = Z.scan_member_csv(archives, Z.ARTISTS_MEMBER, ARTIST_RAW_COLUMNS)
    P.publish(spark, tracks, artists, f"{scratch}/pub")
    report = L.load_batches(spark, *P.published_batch(spark, f"{scratch}/pub"), f"{scratch}/cat").collect()
    assert [(r["status"], r["track_rows"], r["artist_rows"]) for r in report] == [("loaded", 1, 1)]
    loaded = L.catalog_table(spark, f"{scratch}/cat", L.TRACKS).first()
    assert loaded["id"] == "t1" and loaded["popularity"] == 5 and loaded["explicit"] is False
    P.publish(spark, tracks.unionByName(tracks), artists, f"{scratch}/pub")
    report = L.load_batches(spark, *P.published_batch(spark, f"{scratch}/pub"), f"{scratch}/cat")
    statuses = {r["status"]: list(r["reasons"]) for r in report.collect()}
    assert statuses["rejected"] == ["already_loaded", "duplicate_id"]


def test_archives_listed_again_are_not_read_again(spark, scratch):
    from tracklake.streaming.jobs import ARCHIVE_SCHEMA
    from tracklake.streaming import jobs
    only_artists = _zip({"artists.csv": _csv(ARTIST_RAW_COLUMNS, [["a1", "5.0", "[]", "Other", "3"]])})
    rows = [r["content"] for r in _archives(spark).orderBy("path").collect()]
    listed = [(f"z/{i}.zip", None, None, c) for i, c in enumerate([*rows, only_artists, _zip({})])]
    landed, counts = f"{scratch}/landed", []
    for _ in range(2):
        spark.createDataFrame(listed, ARCHIVE_SCHEMA).write.mode("append").parquet(landed)
        report = jobs.archive_ingest(spark, landed, f"{scratch}/out")
        counts.append({r["dataset"]: r["rows"] for r in report.collect()})
    assert counts[0] == counts[1] and counts[0]["artists"] == 2
    # A new archive replaces the published folders.
    late = _zip({"tracks.csv": _csv(TRACK_RAW_COLUMNS, [["late", *TRACK_ROW[1:]]])})
    spark.createDataFrame([("z/late.zip", None, None, late)], ARCHIVE_SCHEMA).write.mode("append").parquet(landed)
    for _ in range(2):
        jobs.archive_ingest(spark, landed, f"{scratch}/out")
        tracks, artists = P.read_published(spark, f"{scratch}/out")
        assert tracks.count() == counts[0]["tracks"] + 1 and tracks.where("id = 'late'").count() == 1 and artists.count() == 2


def test_landed_zip_files_scan_like_the_archive_table(spark, scratch):
    import os
    os.makedirs(f"{scratch}/landing/2026-01-01")
    rows = _archives(spark).collect()
    for r in rows:
        with open(f"{scratch}/landing/2026-01-01/{os.path.basename(r['path'])}", "wb") as fh:
            fh.write(r["content"])
    with open(f"{scratch}/landing/2026-01-01/readme.txt", "w") as fh:
        fh.write("not an archive")
    landed = Z.landed_archives(spark, f"{scratch}/landing/*")
    assert landed.count() == 2
    got = Z.scan_member_csv(landed, Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS)
    assert sorted(r["id"] for r in got.collect()) == ["t1", "t2"]


def test_delivery_csv_is_read_by_header_name(spark, scratch):
    import random

    from edge_rows import TRACK_HEADER, TRACK_ROWS
    from helpers import raw_tracks_df

    from tracklake.operators import cleaning as C
    from tracklake.sources.catalog_csv import read_delivery_csv
    expected = raw_tracks_df(spark, TRACK_ROWS, TRACK_HEADER)
    shuffled = list(TRACK_RAW_COLUMNS)
    random.Random(5).shuffle(shuffled)
    write_catalog_csv(expected.select(*shuffled), f"{scratch}/tracks")
    got = read_delivery_csv(spark, f"{scratch}/tracks", TRACK_RAW_COLUMNS)
    assert got.columns == TRACK_RAW_COLUMNS
    a, b = C.clean_tracks(got), C.clean_tracks(expected)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    partial = read_delivery_csv(spark, f"{scratch}/tracks", ["id", "not_there"])
    assert partial.filter(F.col("not_there").isNotNull()).count() == 0


def test_zip_scan_keeps_very_long_fields(spark):
    long_name = "x" * 300_000
    row = ["t1", long_name] + TRACK_ROW[2:]
    archive = _zip({"tracks.csv": _csv(TRACK_RAW_COLUMNS, [row])})
    df = spark.createDataFrame([("z/long.zip", archive)], "path string, content binary")
    got = Z.scan_member_csv(df, Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS).select(F.length("name")).first()[0]
    assert got == 300_000
