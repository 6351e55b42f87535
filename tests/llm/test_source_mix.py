"""The mix of sources against a plain Python queue, on small made-up documents."""

import random

from tracklake.llm import source_mix

SIZES = {"a": [50] * 20, "b": [5, 400, 30], "c": [7] * 100, None: [1, 2, 3, 0], "empty": [0], "unused": [10, 10]}
WEIGHTS = [("a", 3), ("b", 1), ("c", 2.0), (None, 3), ("empty", 1), ("unknown", 5)]


def corpus(spark):
    rows = [(s, " ".join(["w"] * n) if n else None) for s, sizes in SIZES.items() for n in sizes]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, s, t, 1) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, size int")
    return docs, spark.createDataFrame([(s, float(w)) for s, w in WEIGHTS], "source string, weight double")


def shared_out(budget, passes):
    """Targets by sharing the budget again and again among sources that have room."""
    room = {s: passes * sum(sizes) for s, sizes in SIZES.items()}
    weight = {s: w for s, w in WEIGHTS if s in room}
    full, left = {s: 0.0 for s in room}, budget * sum(room.values()) / passes
    while weight:
        level = left / sum(weight.values())
        over = [s for s, w in weight.items() if w * level >= room[s]]
        if not over:
            return full | {s: w * level for s, w in weight.items()}
        for s in over:
            full[s] = room[s]
            left -= room[s]
            del weight[s]
    return full


def test_targets_and_words(spark):
    docs, weights = corpus(spark)
    for budget, passes in ((1.5, 2), (0.3, 1), (9.0, 2)):
        queued = source_mix.queued_documents(docs, weights, budget, passes)
        want = shared_out(budget, passes)
        mix = source_mix.mix_sources(queued, passes).collect()
        for source, target in want.items():
            rows = queued.where(queued.source.eqNullSafe(source)).collect()
            assert all(abs(r.target - target) < 1e-6 for r in rows) and {r.source_size for r in rows} == {sum(SIZES[source])}
            assert abs(sum(r.taken for r in mix if r.source == source) - target) <= 0.5
        # No gap in the positions, and finish times in order.
        assert [r.position for r in mix] == [sum(r.taken for r in mix[:i]) for i in range(len(mix))]
        assert [r.finish for r in mix] == sorted(r.finish for r in mix)


def test_every_part_of_the_mix_is_balanced(spark):
    docs, weights = corpus(spark)
    mix = source_mix.mix_sources(source_mix.queued_documents(docs, weights)).collect()
    total = sum(r.taken for r in mix if r.source == "c")
    half = sum(r.taken for r in mix if r.source == "c" and r.finish <= 0.5)
    assert abs(half - total / 2) <= 7


def test_parts_change_neither_sums_nor_order(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "PART_ROWS", 10)
    docs, weights = corpus(spark)
    queued = source_mix.queued_documents(docs, weights)
    mix = source_mix.mix_sources(queued).collect()
    assert [r.position for r in mix] == [sum(r.taken for r in mix[:i]) for i in range(len(mix))]
    starts = sorted((r.begin, r["size"]) for r in queued.where("source = 'c'").collect())
    assert starts == [(7 * i, 7) for i in range(100)]


def test_repeated_rows_and_reruns(spark):
    docs, weights = corpus(spark)
    twice = docs.unionByName(docs).drop("size")
    results = [
        sorted((r.doc_id, r.taken) for r in source_mix.words_taken(q, source_mix.mix_sources(q)).collect())
        for q in (source_mix.queued_documents(twice, weights) for _ in range(2))
    ]
    assert results[0] == results[1] and len(results[0]) == 2 * docs.count()
    none = source_mix.queued_documents(docs.where("false"), weights)
    assert source_mix.words_taken(none, source_mix.mix_sources(none)).count() == 0
