"""Conversations as training texts of limited length, with a mask of what to learn.

The prefix sums of the turns' tokens divide a conversation into spans of whole turns; each becomes one text. Every text opens
with the conversation's system turn, then repeats the turns just before its span, up to `history` tokens, then has the span.
The loss mask covers the assistant's turns of the span; repeated ones are not learned again.

A turn reads `<|turn|>role<|says|>text<|end|>`. Inside roles and texts a backslash goes into everything that looks like a
control string of this or other common templates, after its first character; what had backslashes there gets one more, so the
change can be undone. Only built-in functions are used. Prefix sums are made in blocks of turns, so a conversation of any
length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of a control string: `<|`, `<s>`, `</s>`, `[INST]`, `[/INST]`, `<<SYS>>`, `<</SYS>>`.
TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
#: Turns whose tokens are summed at once.
BLOCK = 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){TAIL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){TAIL}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes."""
    return F.ceil(F.octet_length(text) / 4)


def format_conversations(turns: DataFrame, budget: int = 4096, history: int = 512, tokens=estimated_tokens) -> DataFrame:
    """(conv_id, window, text, loss, repeated) from rows (conv_id, turn, role, text).

    `loss` has the start, from 0, and the length of each learned part in characters of `text`; `repeated` is the number of
    turns in front that an earlier window had. A text keeps to `budget` tokens, unless a single turn with the system turn is
    longer: turns are never cut. `tokens` makes a column of token counts from a text column; a turn's marks count as four.
    Null roles and texts are empty; turns of equal number, null ones first, are in the order of their roles and texts, and
    repeated rows are turns of their own.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block")
    ).withColumn("tokens", (tokens(F.col("text")) + 4).cast("long"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", "tokens")).alias("first"))
    conversation = Window.partitionBy("conv_id").orderBy("block")
    whole = conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("first").over(whole)
    blocks = blocks.select(
        F.col("conv_id").alias("of"),
        F.col("block").alias("part"),
        (F.sum("sum").over(conversation) - F.col("sum")).alias("before"),
        F.sum("sum").over(whole).alias("total"),
        F.when(first["role"] == "system", first["tokens"]).otherwise(0).alias("system"),
    )
    placed = rows.join(blocks, rows["conv_id"].eqNullSafe(blocks["of"]) & (rows["block"] == blocks["part"]))
    end = F.col("before") + F.sum("tokens").over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0))
    # A turn belongs to the span that it ends in. It may begin before, by no more than its length: hence half of what is free.
    placed = placed.withColumn("end", end).withColumn("start", F.col("end") - F.col("tokens")).withColumn("width", F.greatest(F.lit(1), F.floor((budget - history - F.col("system")) / 2)))
    placed = placed.withColumn("span", F.floor((F.col("end") - 1) / F.col("width")))
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    near_end = (F.col("span") + 1) * F.col("width") - F.col("start") <= history
    last = F.when(is_system, F.floor((F.col("total") - 1) / F.col("width"))).when(near_end, F.col("span") + 1).otherwise(F.col("span"))

    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    marked = placed.select("conv_id", "start", "span", "role", head.alias("head"), escaped(F.col("text")).alias("body"), F.explode(F.sequence("span", last)).alias("window"))
    turn = F.struct(
        "start",
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.length("head").alias("head"),
        F.length("body").alias("body"),
        (F.col("window") > F.col("span")).alias("old"),
        (F.col("role") == "assistant").alias("learned"),
    )
    windows = marked.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns")).where(F.exists("turns", lambda t: ~t["old"]))
    loss = F.expr(f"""
        aggregate(turns, named_struct('at', 0, 'parts', cast(array() AS array<struct<start: int, length: int>>)),
            (done, t) -> named_struct(
                'at', done.at + t.head + t.body + {len(END)},
                'parts', IF(t.learned AND NOT t.old, concat(done.parts, array(named_struct('start', done.at + t.head, 'length', t.body))), done.parts)),
            done -> done.parts)""")
    return windows.select("conv_id", "window", F.array_join("turns.text", "").alias("text"), loss.alias("loss"), F.size(F.filter("turns", lambda t: t["old"])).alias("repeated"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before it."""
    parts = F.transform(F.split(text, r"<\|end\|>"), lambda part: F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), r"<\|says\|>"))
    return F.transform(F.filter(parts, lambda part: F.size(part) == 2), lambda part: F.struct(unescaped(part[0]).alias("role"), unescaped(part[1]).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The learned parts of a formatted text, as they were before it."""
    return F.transform(loss, lambda part: unescaped(F.substring(text, part["start"] + 1, part["length"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back from the result, and gives a digest of each and of what is learned from it."""
    read = format_conversations(turns).select(
        "conv_id",
        "window",
        F.slice(read_turns(F.col("text")), F.col("repeated") + 1, F.lit(2**31 - 1)).alias("turns"),
        F.array_join(read_loss(F.col("text"), F.col("loss")), "").alias("loss"),
        F.length("text").alias("size"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"), F.sum("size").alias("formatted_chars"))
    turns = F.flatten("windows.turns")
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("windows.loss", "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
