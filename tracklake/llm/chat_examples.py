"""Chat conversations as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trainable. Turns are wrapped in markers. Control strings that occur
inside a text are escaped with a backslash, so a text can neither end its turn nor start a
new one, and unescaping restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# The first character of a control string, seen by what follows it: <|...|> markers,
# <s>, </s>, [INST], [/INST] and <<SYS>>.
CONTROL = r"<(?=\||/?s>|<SYS>|</SYS>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Double every backslash and put one inside every control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_length`` with a row for each assistant turn.

    ``loss_start`` (from 0) and ``loss_length`` mark the trainable characters of ``text``.
    A conversation that does not end in an assistant turn gets one more example with all its
    turns and nothing trainable, so that no turn is lost.

    Turns are ordered by ``turn``, then role and text; repeated rows stay. A null role or text
    counts as empty, and a null ``conv_id`` is a conversation too. Other columns are ignored.
    A conversation is put together in one place, as each example holds its whole context.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    head = lambda t: F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END))
    pieces = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body")
        )).alias("pieces"),
    ).select(
        "conv_id", "pieces",
        F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))).alias("formatted"),
    )
    targets = F.filter(
        F.sequence(F.lit(1), F.size("pieces")),
        lambda i: (F.get("pieces", i - 1)["role"] == TRAINED_ROLE) | (i == F.size("pieces")),
    )
    each = pieces.select("conv_id", "pieces", "formatted", F.explode(targets).alias("target"))
    target = F.get("pieces", F.col("target") - 1)
    whole = F.array_join(F.slice("formatted", F.lit(1), F.col("target")), "")
    shown = each.select(
        "conv_id", F.col("target").alias("example"), whole.alias("text"),
        F.when(target["role"] == TRAINED_ROLE, F.length(target["body"])).otherwise(0).alias("loss_length"),
    )
    return shown.select(
        "conv_id", "example", "text",
        (F.length("text") - len(TURN_END) - F.col("loss_length")).alias("loss_start"), "loss_length",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    parts = F.slice(F.split(text, r"<\|im_start\|>", -1), F.lit(2), F.greatest(F.lit(0), F.size(F.split(text, r"<\|im_start\|>", -1)) - 1))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, ROLE_END, 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|im_sep\|>(.*)<\|im_end\|>", 1)).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts alone:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_examples``."""
    learned = F.struct("example", unescape(F.expr("substring(text, loss_start + 1, loss_length)")).alias("text"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(learned)).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_examples"),
    ).select(
        "conv_id", read_turns(F.col("text")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("learned"),
        "formatted_chars", "n_examples",
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples",
    )
