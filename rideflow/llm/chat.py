"""Chat formatting: turn each assistant reply into a training example of its own.

An example holds all turns up to a reply as context, and only that reply is
trained on. Turns are written as

    <s>[INST]role[/INST]text</s>

and control strings inside a role or text get a backslash after their first
character (one more if they have some already), so that no text can fake a
turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import let, ready

OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
CONTROL = r"(/?s>|/?INST\])"
TRAINED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn, and one for what follows the last of them.

    * ``conv_id`` and ``example``, counted from 0 in each conversation;
    * ``text``: the formatted turns from the start of the conversation to the reply;
    * ``loss_start``, ``loss_chars``: where the trained reply stands in it, in
      characters from 0; the reply is everything between its header and ``</s>``;
    * ``last``: whether no turn of the conversation comes later.

    Turns after the last reply, or a conversation without one, give an example
    that trains on nothing (``loss_chars`` is null), so no turn is lost. Turns
    are ordered by ``turn``, then role and text, nulls first; repeated rows are
    kept. A null role or text is an empty one; rows without ``conv_id`` form a
    conversation together.
    """
    ready(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(OPEN), escape(role), F.lit(MIDDLE))
    turns = conversations.select("conv_id", F.struct(
        "turn", "role", F.col("text").alias("said"), header.alias("header"), escape(text).alias("text"),
        (role == TRAINED).alias("trained"),
    ).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def written(t: Column) -> Column:
        return F.concat(t["header"], t["text"], F.lit(CLOSE))

    ends = F.filter(
        F.transform("turns", lambda t, i: F.when(t["trained"] | (i == F.size("turns") - 1), i + 1)), lambda i: i.isNotNull()
    )
    examples = turns.select("conv_id", "turns", F.posexplode(ends).alias("example", "n"))
    reply = F.element_at("turns", F.col("n"))
    whole = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n")), written), "")
    size = F.when(reply["trained"], F.length(reply["text"]))
    return examples.select(
        "conv_id", "example", whole.alias("text"), size.alias("loss_chars"), (F.col("n") == F.size("turns")).alias("last"),
    ).select(
        "conv_id", "example", "text",
        (F.length("text") - F.length(F.lit(CLOSE)) - F.col("loss_chars")).alias("loss_start"), "loss_chars", "last",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with escapes undone."""
    def turn(written: Column) -> Column:
        return let(F.instr(written, MIDDLE), lambda at: F.struct(
            unescape(F.substring(written, F.lit(len(OPEN) + 1), at - 1 - len(OPEN))).alias("role"),
            unescape(F.substring(written, at + len(MIDDLE), F.length(written))).alias("text"),
        ))

    parts = F.split(text, CLOSE, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_reply(text: Column, start: Column, size: Column) -> Column:
    """The trained reply of an example, with escapes undone; null where nothing is trained."""
    return unescape(F.substring(text, start + 1, size))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from them.

    ``n_turns`` and ``turns_sha256`` (role, line end, text, line end for each
    turn) come from the last example, which holds all turns. ``loss_chars`` and
    ``loss_sha256`` come from the trained replies of all examples in order;
    ``formatted_chars`` counts all formatted text.
    """
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    reply = read_reply(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    read = examples.select(
        "conv_id", F.length("text").cast("long").alias("chars"), F.size(turns).cast("long").alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.struct("example", reply.alias("reply")).alias("reply"), "last",
    )
    loss = F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: F.coalesce(r["reply"], F.lit(""))), "")
    found = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("n"))).alias("n_turns"), F.max("said").alias("said"),
        loss.alias("loss"), F.sum("chars").alias("formatted_chars"),
    )
    return found.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
