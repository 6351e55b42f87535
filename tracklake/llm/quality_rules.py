"""Quality rules as a ledger: every rule is evaluated once per document and kept as a bit.

``quality_ledger`` measures each text and stores the measurements together with
``failures``, a bitmask with one bit for each failed rule. A policy is a named, versioned
set of rules, so a policy is applied (``apply_policy``) or taken apart (``rule_ablation``)
from the stored bits without reading any text again.

Everything is built-in column expressions. A null text counts as an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Each rule's place is its bit, so rules are only ever appended.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "n_words > 0 AND (word_chars < 3 * n_words OR word_chars > 12 * n_words)",
}

BASE_RULES = ("too_few_words", "repeated_phrases")
# Policies by version: the rules a document must pass to be kept.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE_RULES,
    "strict-1": tuple(RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return reduce(lambda mask, rule: mask | 1 << names.index(rule), rules, 0)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _repeated_words(grams: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice.

    ``grams`` holds one hash for each window in text order. Sorting (hash, place) pairs puts
    equal windows side by side; the places of those windows, in order again, cover three
    words each, less what the next one covers too.
    """
    placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def places(pairs: Column) -> Column:
        last = F.size(pairs) - 1
        repeated = F.filter(
            pairs,
            lambda x, k: ((k > 0) & (F.get(pairs, k - 1)["g"] == x["g"]))
            | ((k < last) & (F.get(pairs, k + 1)["g"] == x["g"])),
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return _total(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))))

    # A one-element transform names a value once for the expressions that use it often.
    once = F.transform(F.array(placed), places)
    return F.get(F.transform(once, covered), F.lit(0))


def measure_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, WHITESPACE + "+"), "").alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    n = F.size("words")
    grams = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    hashed = split.select(
        "doc_id",
        "n_symbols",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        grams.alias("grams"),
    )
    has_repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    return hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(has_repeats, _repeated_words(F.col("grams"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of each document and ``failures``, a bit for each rule it fails.

    Takes ``doc_id`` and ``text``; other columns are ignored. Repeated rows give repeated
    ledger rows; an empty table gives an empty ledger.
    """
    bits = [
        F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long")
        for bit, condition in enumerate(RULES.values())
    ]
    failures = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return measure_quality(docs).withColumn("failures", failures)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``policy`` and ``kept``: whether the document passes all its rules."""
    mask = policy_mask(POLICIES[policy])
    return ledger.withColumns({
        "policy": F.lit(policy),
        "kept": F.col("failures").bitwiseAND(F.lit(mask)) == 0,
    })


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``policy, rule, failing, only_this``.

    ``failing`` counts the documents that fail the rule, ``only_this`` those that would be
    kept if the policy dropped it. Documents are first counted by bitmask, of which there are
    few, so the rules are compared on those counts alone.
    """
    mask = policy_mask(POLICIES[policy])
    by_mask = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("long").alias("bit"))
        for r in POLICIES[policy]
    ])
    each = by_mask.select("bits", "count", F.inline(rules))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy(F.lit(policy).alias("policy"), "rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )


def quality_verdicts(docs: DataFrame, policy: str = "strict-1") -> DataFrame:
    """The ledger under a policy, with ``base_failed`` for the base rules alone."""
    base = F.col("failures").bitwiseAND(F.lit(policy_mask(BASE_RULES))) != 0
    return apply_policy(quality_ledger(docs), policy).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & F.col("kept")).alias("kept"), "n_lines", "failures", "policy",
    )
