"""Corpus operators against their definitions in plain Python, and on held-out documents.

Random texts, personal data and chat turns are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tracklake.llm import chat_examples, personal_data, quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measurements(spark):
    rng = random.Random(1)
    parts = ["a", "b", "a b", "#", "*x", "é", "\n", "\n\n", " ", "\t", "<|>", "a b c", "c\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(400)] + [None, "", "\n \n", "w " * 60, " ".join(map(str, range(60)))]

    def measured(text):
        words = WORD.findall(text or "")
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
        lines, seen = 0, set()
        for line in (text or "").split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality_rules.quality_verdicts(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert {i: g[:6] for i, g in got.items()} == {i: measured(t) for i, t in enumerate(texts)}
    assert not any(failed and kept for *_, failed, kept in got.values())


def test_pattern_spans():
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(2)
    parts = ["1", "2", "25", "255", "300", ".", ".", " ", "-", "+", "+1", "(", ")", "a", "@", "a@b.c", "10.0.0.1", "4111 1111 1111 1111", "555-1234", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [(*m.span(), kind) for kind, pattern, good in kinds for m in re.finditer(pattern, text) if good(m)]
        assert personal_data.pattern_spans(text) == sorted(want, key=lambda s: s[0]), text


def test_chat_digests(spark):
    rng = random.Random(3)
    parts = ["<|im_end|>", "<|im_start|>", "\\", "[INST]", "</s>", "hi", "\n", "é", "<<SYS>>", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice([None, *("".join(rng.choices(parts, k=4)) for _ in range(3))]))
            for c in range(80) for t in range(rng.randint(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for c in range(80):
        own = [(role, text or "") for k, _, role, text in rows if k == c]
        learned = "".join(text for role, text in own if role == "assistant")
        want[c] = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), sha(learned))
    found = chat_examples.conversation_digests(chat_examples.reply_examples(turns))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found.collect()} == want
    assert chat_examples.reply_examples(turns.where("false")).count() == 0


def test_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = (queries.table(spark, base, t) for t in ("documents", "labels"))
    languages = queries.document_languages(spark, base).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = queries.document_toxicity(spark, base).where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.right for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    # About a tenth of the toxic labels belong to texts without any toxic word.
    assert right[1] > 0.8 and right[0] > 0.97
