"""Chat formatting: one training example for every assistant turn.

An example holds all turns before a reply as context and then the reply, and only the reply
is trained on. Turns are wrapped in control strings. Should a text hold such a string itself,
its first character is written as an entity, so that the text can be read back exactly.

A conversation is the unit of this format: its last example repeats it whole. The examples of
a conversation therefore grow with the square of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nightjar.llm.text import let

TURN, END = "<|turn|>", "<|end|>"
#: Strings that tokenizers and other templates treat as control, kept out of texts.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
ENTITIES = {"<": "&lt;", "[": "&#91;", "\n": "&#10;", "&": "&amp;"}
TRAINED = "assistant"


def escape(text: Column) -> Column:
    """A text without control strings; :func:`unescape` gives the original back."""
    text = F.replace(text, F.lit("&"), F.lit(ENTITIES["&"]))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(ENTITIES[control[0]] + control[1:]))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in ENTITIES.items():  # the ampersand comes last
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def by_conversation(rows: DataFrame) -> GroupedData:
    """Rows grouped by conversation; each row without a conv_id is one of its own."""
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    return rows.withColumn("__alone", alone).groupBy("conv_id", "__alone")


def examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id, turn, role, text``) into training examples.

    Columns: ``conv_id``; ``example``, from 0; ``text``; and ``loss_start``, ``loss_chars``, the
    part of the text to train on (from 0, in characters). Turns after the last reply, or a
    conversation without one, give a last example with nothing to train on.

    Turns with the same number are ordered by role and text, and repeated rows stay. Null
    roles and texts are empty. Each row without a conv_id is a conversation of its own.
    """
    role = F.coalesce("role", F.lit(""))
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), F.replace(escape(role), F.lit("\n"), F.lit(ENTITIES["\n"])),
                    F.lit("\n"))
    row = F.struct("turn", role.alias("role"), body.alias("body"), head.alias("head"))
    talks = by_conversation(turns).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    last = F.size("turns") - 1
    replies = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("turns", i)["role"] == TRAINED)
    ends = let(replies, lambda r: F.when(F.array_contains(r, last), r)
               .otherwise(F.concat(r, F.array(last))))
    shown = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("upto") + 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    final = F.get("turns", F.col("upto"))
    trained = F.when(final["role"] == TRAINED, F.length(final["body"])).otherwise(0)
    return (talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
            .select("conv_id", "example", shown.alias("text"), trained.alias("loss_chars"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"),
                    "loss_chars"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its examples say, to verify an export.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break;
    ``loss_sha256`` and ``loss_chars`` cover the trained texts in order. ``formatted_chars``
    is the length of the whole conversation as formatted.
    """
    reply = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    parsed = F.transform(
        F.filter(F.split("whole", F.lit(END.replace("|", r"\|"))), lambda t: t != ""),
        lambda t: F.substring(t, F.lit(len(TURN) + 1), F.length(t)))

    def plain(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        return F.concat(unescape(role), F.lit("\n"),
                        unescape(F.substring(turn, F.length(role) + 2, F.length(turn))),
                        F.lit("\n"))

    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return (
        by_conversation(formatted).agg(
            F.max_by("text", "example").alias("whole"),
            F.sort_array(F.collect_list(F.struct("example", reply.alias("reply"))))
            .alias("replies"))
        .select("conv_id", parsed.alias("turns"), loss.alias("loss"),
                F.length("whole").cast("long").alias("formatted_chars"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("turns", plain), ""), 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
