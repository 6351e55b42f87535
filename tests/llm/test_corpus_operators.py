"""Corpus operators on small invented rows: against brute force, exact round trips and odd input.

All texts here are made up for the tests, personal data and control strings included.
"""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import (
    chat_examples,
    decontamination,
    hilbert_sharding,
    language_id,
    ngram_join,
    personal_data,
    quality_rules,
    repeated_text,
    sentencepiece_codec,
    toxicity,
)


@pytest.fixture(scope="module")
def texts():
    """Random texts, near copies of some of them, a shared passage, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.choice([4, 5, 6, 7, 30, 80, 200]))] for _ in range(60)]
    passage = [word() for _ in range(40)]
    found = [" ".join(w) for w in base]
    for words in base[:30]:
        copy = list(words)
        copy[rng.randrange(len(copy))] = word()
        found += [" ".join(copy), " ".join([*words[: len(words) // 2], *passage, *words[len(words) // 2 :]])]
    return [*found, found[0], None, "", " \n\t ", "x", "x" * 5000, "la la " * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column that clashes with names the operators use themselves."""
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, key string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copy_groups(texts):
    """Number of shingles and group of every text, by comparing each with all others."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_copies_match_brute_force(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == near_copy_groups(texts)


def test_short_texts_without_their_last_words_are_near_copies(spark):
    rng = random.Random(6)
    found = []
    for i in range(240):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(14, 28))]
        found += [" ".join(words), " ".join(words[: -2 - i % 3])]
    rows = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(rows).collect()}
    assert got == near_copy_groups(found)


def test_near_copies_with_null_and_repeated_ids(spark):
    def versions(name, edits):
        words = [f"{name}{i}" for i in range(100)]
        for k in range(edits + 1):
            yield " ".join(words)
            words[10 + 20 * (k % 4)] = words[20 + 20 * (k % 4)] = f"new{k}"

    # The first and last text are only linked through the one between them, which has no id.
    (a, b, c), (p, p2), (q, q2) = versions("a", 2), versions("p", 1), versions("q", 1)
    rows = spark.createDataFrame([(1, a), (None, b), (2, c), (9, p), (9, q), (4, p2), (5, q2)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in ngram_join.similar_groups(rows).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (4, 4), (5, 5), (9, 4), (9, 5)]


def test_repeats_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == want


def test_repeats_of_common_triggers_match_the_others(docs, monkeypatch):
    """Triggers beyond the limit are compared window by window, with the same result."""
    want = {tuple(r) for r in repeated_text.digest(repeated_text.remove_repeats(docs)).collect()}
    for limit in (1, 3):
        monkeypatch.setattr(repeated_text, "COMMON_PHRASES", limit)
        assert {tuple(r) for r in repeated_text.digest(repeated_text.remove_repeats(docs)).collect()} == want


def test_suffix_ranks_order_whole_strings():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(97, 99, 300), np.full(250, 97), rng.integers(97, 99, 300)]).astype(np.uint8)
    data[600:750] = data[20:170]
    strings = [data[i : i + 100].tobytes() for i in range(len(data) - 99)]
    order = {s: k for k, s in enumerate(sorted(set(strings)))}
    ranks = repeated_text.suffix_ranks(data)[: len(strings)]
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [order[s] for s in strings]


def test_repeated_rows_keep_their_text(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(120))
    rows = spark.createDataFrame([(1, text), (1, text), (2, "x" + text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(rows).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, len(text), 1)]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for operator in (ngram_join.similar_groups, repeated_text.remove_repeats, quality_rules.quality_verdicts, personal_data.find_personal_data):
        assert operator(none).count() == 0


def test_repeated_words_of_a_known_text(spark):
    rows = spark.createDataFrame([(1, "a b c x a b c"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.kept) for r in quality_rules.quality_verdicts(rows).collect()}
    assert got == {1: (7, 6, False), 2: (0, 0, False)}
    ledger = quality_rules.quality_ledger(rows)
    ablation = {r.rule: (r.failing, r.only_this) for r in quality_rules.rule_ablation(ledger, "base-1").collect()}
    assert ablation == {"too_few_words": (2, 1), "repeated_phrases": (1, 0)}


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i, "x" * i, "en" if i % 3 else None, f"s{i % 7}", i) for i in range(101)], "doc_id long, text string, lang string, source string, n_chars long")
    slots = {}
    for r in hilbert_sharding.shard_by_curve(rows, 8).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {12, 13}
    curve = [hilbert_sharding.hilbert_index((a, b, c), 2) for a in range(4) for b in range(4) for c in range(4)]
    assert sorted(curve) == list(range(64))


def test_shards_tell_sources_with_one_beginning_apart(spark):
    rows = spark.createDataFrame([(i, "x", "en", f"https://host{i % 8}.example/", 1) for i in range(80)], "doc_id long, text string, lang string, source string, n_chars long")
    placed = hilbert_sharding.shard_by_curve(rows, 8).join(rows.select("doc_id", "source"), "doc_id")
    assert len({(r.shard, r.source) for r in placed.collect()}) == 8
    assert hilbert_sharding.shard_by_curve(rows.where("false"), 8).count() == 0


@pytest.mark.parametrize("varied", ["source", "n_chars"])
def test_levels_of_the_curve_hold_equally_many_rows(spark, varied):
    plain = {"source": F.lit("s"), "n_chars": F.lit(1)}
    value = {"source": F.format_string("s%05d", "doc_id"), "n_chars": F.col("doc_id")}
    rows = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("en").alias("lang"))
    rows = rows.select("*", *[(value if c == varied else plain)[c].alias(c) for c in plain])
    levels = hilbert_sharding.shard_by_curve(rows, 8).groupBy("curve_index").count().collect()
    assert [r["count"] for r in levels] == [3000] * 8


def test_control_strings_survive_formatting(spark):
    said = ["</s>[INST] ok [/INST]", "a\\b <|im_end|> \\<|", None]
    rows = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    examples = chat_examples.reply_examples(rows)
    got = examples.orderBy("example").select(chat_examples.read_turns(examples["text"]).alias("turns")).collect()
    assert [[t.text for t in r.turns] for r in got] == [said[:1], said[:2], [*said[:2], ""]]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["the", "then", "this", "that"], "bb": ["der", "die", "das", "den"]}
    rows = [(i, " ".join(rng.choices(words[x], k=20)), x) for i, x in enumerate(["aa", "bb"] * 20)]
    table = spark.createDataFrame([*rows, (99, "123 \u2764\ufe0f", "aa"), (100, None, None)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(table, language_id.language_profiles(table.where("doc_id < 20")))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: x for i, _, x in rows} | {99: "und", 100: "und"}


def test_hidden_words_are_restored_and_scored(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choices(["the", "on", "idea", "into", "rain", "tin", "old", "dot"], k=12))
    rows = [(i, plain() + (" idiot" if i % 4 == 0 else "")) for i in range(80)]
    table = spark.createDataFrame([*rows, (200, plain() + " 1d10t"), (201, plain() + " i d i o t"), (202, plain()), (203, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(table, toxicity.fit(table, labels)).collect()}
    assert min(score[0], score[200], score[201]) >= 0.5 > max(score[1], score[202], score[203])


def test_look_alikes_at_the_end_and_in_spaced_words(spark):
    """The disguised words are made up for the test."""
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choices(["the", "on", "idea", "into", "rain", "tin", "old", "hat", "late"], k=12))
    bad = ["idiot", "hate"]
    rows = [(i, plain() + (" " + bad[i % 8 // 4] if i % 4 == 0 else "")) for i in range(160)]
    hidden = ["hat3", "hat3!", "1 d 1 0 t", "1 d 1 0 t !", "idio7", "1d10t!", "hate!", "hate!)", "h a t e 4 y o u", "idiot5"]
    harmless = ["1 2 3 4 5", "late!", "tin5", "a 1 2 3", "!"]
    table = spark.createDataFrame([*rows, *((200 + i, f"{plain()} {w}") for i, w in enumerate(hidden + harmless))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(table, toxicity.fit(table, labels)).collect()}
    assert [w for i, w in enumerate(hidden + harmless) if score[200 + i] >= 0.5] == hidden


def test_benchmark_passages_with_small_edits(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    item, other = make(200), make(300)
    edited = item[:50] + "X" + item[51:120] + item[121:]
    table = spark.createDataFrame([(1, make(500) + item + make(90)), (2, make(70) + edited), (3, make(900)), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(table, bench).collect()} == {(1, 7), (2, 7)}
    assert sorted(r.doc_id for r in decontamination.without_passages(table, bench).collect()) == [3, 4]


def test_exact_excerpts_of_benchmark_items(spark):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    item = make(400)
    cuts = [(10, 160), *((start, start + decontamination.EXCERPT) for start in range(0, 321, 3))]
    table = spark.createDataFrame([(i, make(200) + item[a:b] + make(150)) for i, (a, b) in enumerate(cuts)] + [(-1, make(900))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_passages(table, bench).collect()} == set(range(len(cuts)))


def test_long_runs_in_texts_and_benchmark_items():
    """A megabyte of one character takes no longer than other text, and code is still found."""
    code = "def add(x):\n" + " " * 130 + "return x + 1  # adds one to the number that is given\n    for i in range(10):\n"
    index = decontamination.PassageIndex([code])
    texts = [" " * 1_000_000, "a = 1\n" * 20 + code + "b = 2\n" * 20, "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = index.find(data, np.cumsum([0, *map(len, texts)]))
    assert {text for text, *_ in found} == {1}
    assert min(start for _, _, start, _, _ in found) == 120 and max(end for *_, end, _ in found) == 120 + len(code)


def test_a_megabyte_of_digits_is_no_personal_data():
    start = time.monotonic()
    assert personal_data.pattern_spans("1" * 1_000_000 + " 10.0.0.1") == [(1_000_001, 1_000_009, "ip")]
    assert time.monotonic() - start < 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pieces_decode_to_the_same_text(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_texts(docs, model)
    assert encoded.where("NOT restored").count() == 0
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode_texts(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_personal_data_of_both_kinds():
    weights = personal_data.train()
    text = "a.b@mail.example.com 10.0.0.1 +1 (017) 555-7713, call (030) 555-7713 or ann at mail dot example dot com"
    base, spans = personal_data.all_spans(text, weights)
    assert [k for *_, k in base] == ["email", "ip", "phone"]
    assert [k for *_, k in spans] == ["email", "ip", "phone", "phone", "email"]
