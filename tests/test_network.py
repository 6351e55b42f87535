"""Long chains, the choice of source and what is shuffled in the collaboration network."""

from tracklake.operators import graph as G
from tracklake.plans.network import most_credited_artist


def chain(spark, length):
    """Row k credits artists k and k + 1; ids are padded so that text order is number order."""
    name = lambda k: f"a{k:05d}"
    rows = [(f"r{k}", name(j)) for k in range(length - 1) for j in (k, k + 1)]
    return spark.createDataFrame([*rows, ("solo", "z")], "row string, artist_id string")


def test_a_long_chain_is_one_component(spark):
    found = {r.artist_id: r.component for r in G.connected_components(chain(spark, 300)).collect()}
    assert len(found) == 301
    assert {c for a, c in found.items() if a != "z"} == {"a00000"} and found["z"] == "z"


def test_distances_along_a_chain_are_exact(spark):
    source = spark.createDataFrame([("a00000",)], "artist_id string")
    found = {r.artist_id: r.hops for r in G.hops_from(chain(spark, 26), source).collect()}
    assert found == {f"a{k:05d}": k for k in range(26)}


def test_source_is_the_artist_with_most_tracks_then_the_smallest_id(spark):
    clean = spark.createDataFrame(
        [("t1", ["b", "c"]), ("t2", ["b", "a"]), ("t3", ["a", "d"]), ("t3", ["d"]), ("t3", ["d"])], "id string, id_artists array<string>"
    )
    assert [r.artist_id for r in most_credited_artist(clean).collect()] == ["a"]


def test_scores_do_not_depend_on_how_rows_are_dealt_into_blocks(spark, monkeypatch):
    rows = chain(spark, 12)
    score = lambda: {r.artist_id: r.score for r in G.collaboration_rank(rows, 1e-3).collect()}
    whole = score()
    monkeypatch.setattr(G, "BLOCK_LINKS", 4)
    dealt = score()
    assert abs(sum(dealt.values()) - 1) < 1e-9 and dealt.keys() == whole.keys()
    assert max(abs(dealt[a] - whole[a]) for a in whole) < 1e-12


def test_keys_of_rows_stay_short(spark):
    clean = spark.createDataFrame([("t", [f"artist {k}" for k in range(50)]), (None, ["a", "a"]), ("u", ["a"]), ("u", ["a"])], "id string, id_artists array<string>")
    rows = G.credit_rows(clean).collect()
    assert len(rows) == 52 and {len(r.row) for r in rows} == {16}


def test_rounds_of_a_search_do_not_shuffle_the_links(spark):
    links = spark.range(1000).selectExpr("id div 3 AS row", "id % 100 AS artist")
    kept = G._dealt(links, "artist")
    level = spark.range(10).withColumnRenamed("id", "artist")
    plan = kept.hint("merge").join(level, "artist", "left_semi")._jdf.queryExecution().executedPlan().toString()
    links_side = plan[plan.index("SortMergeJoin"):plan.index("InMemoryRelation")]
    assert "InMemoryTableScan" in links_side and "Exchange" not in links_side
    kept.unpersist()


def test_components_are_found_by_number_and_named_by_id(spark, monkeypatch):
    seen, search = [], G.link_components
    monkeypatch.setattr(G, "link_components", lambda links: seen.append(links.dtypes) or search(links))
    found = {r.artist_id: r.component for r in G.connected_components(chain(spark, 5)).collect()}
    assert found == {f"a{k:05d}": "a00000" for k in range(5)} | {"z": "z"}
    assert seen == [[("a", "bigint"), ("b", "bigint")]]
