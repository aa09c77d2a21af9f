"""Conversations as training texts: windows of whole turns under a token budget, with a loss mask.

A prefix sum of the turns' tokens places each turn on a line with regular cuts.
Turns between the same cuts form a window, and a turn across a cut is a window
of its own.  Each window opens with the conversation's first system turn, if
that came earlier, and the last turns before it, up to ``history`` tokens; those
repeats are left out of the loss mask, which covers each assistant text once.

The cuts are as far apart as the system turn and the history leave room in the
budget; the history reserves at most half of what the system turn leaves, and
is shorter where a window's own turns take more.  So a window exceeds the budget
only if it holds a single turn that does not fit beside the system turn.

Turns are written ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line
feed.  In texts, a backslash after the first character disarms the strings
that mark turns in this or other common templates; one more is added where
there are some already, so that removing one restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What follows the first character, `<` or `[`, of a control string.
_CONTROL = r"\\*(?:\||/?s>|/?INST\])"
_TURN = "struct<number:int,marks_at:int,text_at:int,length:int,repeated:boolean,target:boolean>"
#: Tokens that a turn's marks and role take.
_MARKS = 5


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL})", "$1")


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row for each window of each conversation of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``window`` (the number of its first own turn),
    ``formatted`` and ``turns``, an array with each turn's number, where its
    marks and its text start in ``formatted`` (from 1), the text's length, and
    whether it is ``repeated`` and a ``target`` of the loss.

    Turns are numbered from 1 by ``turn``, then role and text, NULL first, so
    repeated rows are turns of their own.  NULL roles and texts are written as
    empty.  Rows with a NULL ``conv_id`` form one conversation.  Other columns
    are ignored.

    A turn counts as a token for every four bytes of its text, and five more.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.select(
        "conv_id",
        F.row_number().over(order).alias("number"),
        F.concat(F.lit("<|im_start|>"), F.url_encode("role"), F.lit("\n")).alias("head"),
        escaped(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("answer"),
        (F.col("role") == "system").alias("rule"),
        (F.ceil(F.octet_length("text") / 4) + _MARKS).alias("tokens"),
    )
    order = Window.partitionBy("conv_id").orderBy("number")
    placed = turns.withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("start", F.expr("end - tokens"))
    turn = F.struct("number", "head", "body", "answer", "start", "end")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    placed = placed.select(
        "conv_id",
        turn.alias("own"),
        F.collect_list(turn).over(recent).alias("before"),
        F.first(F.when(F.col("rule"), turn), ignorenulls=True).over(whole).alias("system"),
    )
    rule = F.coalesce(F.expr("system.end - system.start"), F.lit(0))
    room = F.greatest(budget - rule - history, F.ceil((budget - rule) / 2), F.lit(1))
    windows = placed.groupBy(
        "conv_id", F.floor(F.col("own.start") / room).alias("low"), F.floor((F.col("own.end") - 1) / room).alias("high")
    ).agg(
        F.array_sort(F.collect_list("own")).alias("own"),
        F.min_by("before", "own.number").alias("before"),
        F.first("system").alias("system"),
    )
    first, begin = F.col("own")[0]["number"], F.col("own")[0]["start"]
    ruled = F.col("system.number") < first
    left = budget - (F.element_at("own", -1)["end"] - begin) - F.when(ruled, rule).otherwise(0)
    repeats = F.concat(
        F.when(ruled, F.array("system")).otherwise(F.array()),
        F.filter("before", lambda t: (t["start"] >= begin - left) & ~t["number"].eqNullSafe(F.col("system.number"))),
    )
    every = F.concat(repeats, "own")
    end = "<|im_end|>\n"
    formatted = F.array_join(F.transform(every, lambda t: F.concat(t["head"], t["body"], F.lit(end))), "")
    nothing = F.struct(F.lit(1).alias("at"), F.expr(f"CAST(array() AS array<{_TURN}>)").alias("turns"))

    def placed_turn(done: Column, t: Column) -> Column:
        text_at = done["at"] + F.length(t["head"])
        repeated = t["number"] < first
        entry = F.struct(
            t["number"].alias("number"),
            done["at"].alias("marks_at"),
            text_at.alias("text_at"),
            F.length(t["body"]).alias("length"),
            repeated.alias("repeated"),
            (t["answer"] & ~repeated).alias("target"),
        )
        return F.struct(
            (text_at + F.length(t["body"]) + len(end)).alias("at"), F.array_append(done["turns"], entry).alias("turns")
        )

    spans = F.aggregate(every, nothing, placed_turn)["turns"]
    return windows.select("conv_id", first.alias("window"), formatted.alias("formatted"), spans.alias("turns"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``(conv_id, number, role, text, target)`` for each turn, once, as parsed from the formatted windows."""
    turn = windows.select("conv_id", "formatted", F.explode("turns").alias("t")).where("NOT t.repeated")
    head = F.substring(F.col("formatted"), F.col("t.marks_at"), F.col("t.text_at") - F.col("t.marks_at"))
    body = F.substring(F.col("formatted"), F.col("t.text_at"), F.col("t.length"))
    return turn.select(
        "conv_id",
        "t.number",
        F.url_decode(F.regexp_extract(head, r"^<\|im_start\|>(.*)\n$", 1)).alias("role"),
        unescaped(body).alias("text"),
        "t.target",
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row for each conversation: its turns and its loss text as read back from its windows, as digests."""
    turns = F.array_sort(F.collect_list(F.struct("number", "role", "text", "target")))
    read = read_turns(windows).groupBy("conv_id").agg(turns.alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    sizes = windows.groupBy(F.col("conv_id").alias("of_id")).agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    return (
        read.select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            loss.alias("loss"),
        )
        .join(sizes, F.expr("conv_id <=> of_id"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
