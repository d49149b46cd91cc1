"""Formatting conversations as training text, in windows of bounded size.

A conversation longer than a model's context is cut between turns.  Prefix sums of the turns'
tokens say which window each turn falls into, so no step walks a conversation turn by turn.
Every window repeats the system turn and a little of what came before, and the loss mask
covers each assistant turn once, in the window that it belongs to.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates and tokenizers treat as control marks.
CONTROL = (
    "<|", "|>", "<s>", "</s>", "<unk>", "<pad>", "<bos>", "<eos>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<start_of_turn>", "<end_of_turn>",
)
ASSISTANT, SYSTEM = "assistant", "system"

#: Tokens of a window, and how many of them are kept for repeated turns.
BUDGET, HISTORY_TOKENS = 2048, 512
HISTORY_TURNS = 4
#: Tokens are reckoned from a turn's UTF-8 length.
BYTES_PER_TOKEN = 3
#: Turn numbers that one task handles together, so that a huge conversation is split.
BLOCK = 1024

_ESCAPED = "|".join([r"\\", *(f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in CONTROL)])


def escape(text: Column) -> Column:
    """The text with a backslash inside every control string and after every backslash."""
    return F.regexp_replace(text, f"({_ESCAPED})", r"$1\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)(.)\\", "$1")


def format_conversations(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Windows of training text from rows (conv_id, turn, role, text).

    Returns conv_id, section (turn numbers in steps of ``BLOCK``), n_sections of the conversation,
    first_turn (the place of the window's first new turn in its conversation, from 1),
    n_repeated (turns at its start that earlier windows have), n_tokens, text, and loss:
    (start, length) in characters of ``text`` for every new assistant turn.

    Turns are taken in the order of ``turn``, then role and text; repeated rows are turns of
    their own, and nulls come first.  A null role or text is empty, and rows without a conv_id
    are one conversation.  The system turn takes its own length from the room for new turns; one
    over half of that room is told once and not repeated.  A turn over half of what is left has a
    window of its own, which exceeds ``budget`` only if that turn leaves no room for what is
    repeated.  Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.floor(F.col("turn") / BLOCK).alias("section")
    )
    # the last turns of a section go to the next one too, as its history
    ends = F.pmod("turn", F.lit(BLOCK)) >= BLOCK - HISTORY_TURNS
    sections = F.when(ends, F.array("section", F.col("section") + 1)).otherwise(F.array("section"))
    rows = turns.select("conv_id", F.posexplode(sections).alias("old", "section"), "turn", "role", "text")
    # one shuffle of the texts: every later step works within a section
    rows = rows.unionByName(_sections(turns), allowMissingColumns=True).repartition("conv_id", "section")
    rows = rows.withColumn("tokens", _tokens("role", "text")).withColumn("new", F.coalesce(F.col("old") == 0, F.lit(False)).cast("int"))

    order = Window.partitionBy("conv_id", "section").orderBy(F.col("about").isNull(), "turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.struct("role", F.when(F.col("tokens") <= HISTORY_TOKENS, F.col("text")).alias("text"), "tokens")
    placed = rows.select(
        "*",
        F.sum("new").over(so_far).alias("place"),
        F.first("about", ignorenulls=True).over(so_far).alias("known"),
        *(F.lag(earlier, k).over(order).alias(f"back_{k}") for k in range(1, HISTORY_TURNS + 1)),
    )
    own_system = F.when((F.col("place") == 1) & (F.col("known.n_before") == 0) & (F.col("role") == SYSTEM), F.col("text"))
    placed = placed.where("new = 1").withColumn("system", F.coalesce("known.system", F.first(own_system, ignorenulls=True).over(so_far)))
    most = budget - HISTORY_TOKENS
    taken = _tokens(F.lit(SYSTEM), "system")
    placed = placed.withColumn("system", F.when(taken <= most // 2, F.col("system"))).withColumn("room", most - F.when(F.col("system").isNull(), 0).otherwise(taken))
    placed = placed.withColumn("alone", (F.col("tokens") > F.floor(F.col("room") / 2)).cast("int")).withColumn("brief", F.when(F.col("alone") == 0, F.col("tokens")).otherwise(0))
    placed = placed.select(
        "*",
        F.sum("alone").over(so_far).alias("long"),
        F.sum("brief").over(so_far).alias("short"),
        F.max("brief").over(Window.partitionBy("conv_id", "section")).alias("longest"),
    )
    # a short turn goes by where it starts, and may reach beyond the cell by its own length; after each long turn a new window begins
    cell = F.when(F.col("alone") == 1, -1).otherwise(F.floor((F.col("short") - F.col("tokens")) / (F.col("room") - F.col("longest"))))
    placed = placed.withColumn("cell", cell)
    placed = placed.withColumn("starts", F.coalesce(F.lag(F.struct("long", "cell")).over(order) != F.struct("long", "cell"), F.lit(True)))

    def turn(role: Column, text: Column, is_new: int) -> Column:
        head = F.concat(F.lit(START), escape(role), F.lit(MIDDLE))
        return F.struct(F.lit(is_new).alias("new"), role.alias("role"), F.length(head).alias("head"), F.concat(head, escape(text), F.lit(END)).alias("body"))

    past, total = [], F.lit(0)
    for k in range(1, HISTORY_TURNS + 1):
        back = F.col(f"back_{k}")
        total = total + back["tokens"]
        past.insert(0, F.when((total <= HISTORY_TOKENS) & (back["role"] != SYSTEM), turn(back["role"], back["text"], 0)))
    system = F.when(F.col("system").isNotNull(), turn(F.lit(SYSTEM), F.col("system"), 0))
    at = F.col("known.n_before") + F.col("place")
    repeated = F.when(F.col("starts") & (at > 1), F.filter(F.array(system, *past), lambda t: t.isNotNull()))
    own = F.struct(at.alias("at"), turn(F.col("role"), F.col("text"), 1).alias("turn"), repeated.alias("repeated"))
    windows = placed.groupBy("conv_id", "section", "long", "cell").agg(
        F.max("known.n_sections").alias("n_sections"), F.sort_array(F.collect_list(own)).alias("own")
    )
    first = F.col("own")[0]
    told = F.transform("own", lambda x: x["turn"])
    windows = windows.select(
        "conv_id", "section", "n_sections", first["at"].alias("first_turn"), F.when(first["repeated"].isNull(), told).otherwise(F.concat(first["repeated"], told)).alias("turns")
    )

    def step(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["head"]).alias("start"), (F.length(turn["body"]) - turn["head"] - len(END)).alias("length"))
        target = (turn["new"] == 1) & (turn["role"] == ASSISTANT)
        return F.struct(
            (state["at"] + F.length(turn["body"])).alias("at"),
            F.when(target, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: t["body"]), "")
    return windows.select(
        "conv_id", "section", "n_sections", "first_turn",
        F.size(F.filter("turns", lambda t: t["new"] == 0)).alias("n_repeated"),
        F.ceil(F.octet_length(text) / BYTES_PER_TOKEN).alias("n_tokens"),
        text.alias("text"),
        F.aggregate("turns", empty, step, lambda s: s["loss"]).alias("loss"),
    )


def _tokens(role: Column | str, text: Column | str) -> Column:
    return F.ceil((F.octet_length(role) + F.octet_length(text) + len(START + MIDDLE + END)) / BYTES_PER_TOKEN)


def _sections(turns: DataFrame) -> DataFrame:
    """(conv_id, section, about) with about: n_before (turns in earlier sections), n_sections, and in later sections the system turn's text."""
    counts = turns.groupBy("conv_id", "section").agg(F.count("*").alias("n"), F.min("turn").alias("turn"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("section")
    known = counts.select(
        "conv_id", "section",
        F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.count("*").over(whole).alias("n_sections"),
        F.first("turn").over(ordered).alias("head"),
    )
    long = known.where("n_sections > 1 and n_before = 0").select(F.col("conv_id").alias("id"), "head")
    system = turns.where(F.col("role") == SYSTEM).join(long, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("turn").eqNullSafe(F.col("head")))
    system = system.groupBy("id").agg(F.min("text").alias("system"))
    about = F.struct("n_before", "n_sections", F.col("system"))
    return known.join(system, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("n_before") > 0), "left").select("conv_id", "section", about.alias("about"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    bodies = F.filter(F.split(text, re.escape(END)), lambda x: x != "")
    parts = F.transform(bodies, lambda x: F.split(F.substr(x, F.lit(len(START) + 1)), re.escape(MIDDLE)))
    return F.transform(parts, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, text under the loss mask, and their SHA-256.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256, formatted_chars, n_windows.  Only conversations of several
    sections are gathered from different tasks.
    """
    turns = F.filter(read_turns(F.col("text")), lambda t, i: i >= F.col("n_repeated"))
    learnt = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id", "section", "n_sections", "first_turn", F.length("text").alias("chars"), turns.alias("turns"), F.array_join(learnt, "").alias("learnt")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    sections = read.groupBy("conv_id", "section").agg(
        F.max("n_sections").alias("n_sections"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("first_turn", said.alias("said"), "learnt"))).alias("parts"),
        F.sum(F.length("learnt")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    alone = F.col("n_sections") == 1
    sections = sections.select(
        "conv_id", "n_turns", "loss_chars", "formatted_chars", "n_windows",
        F.struct("section", *(F.when(alone, F.sha2(joined(k), 256)).otherwise(joined(k)).alias(k) for k in ("said", "learnt"))).alias("part"),
        alone.alias("alone"),
    )
    whole = sections.groupBy("conv_id").agg(
        *(F.sum(k).cast("long").alias(k) for k in ("n_turns", "loss_chars", "formatted_chars", "n_windows")),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.max("alone").alias("alone"),
    )
    digest = lambda name: F.when(F.col("alone"), F.col("parts")[0][name]).otherwise(F.sha2(joined(name), 256))
    return whole.select(
        "conv_id", "n_turns", digest("said").alias("turns_sha256"), "loss_chars", digest("learnt").alias("loss_sha256"), "formatted_chars", "n_windows"
    )
