"""Conversations as training text in windows of a token budget.

Running sums of the turns' tokens decide where a window ends, always between
turns.  Every window begins with the system turn and repeats the last turns of
the window before as far as they fit the history budget.  Only assistant texts
that are new in a window carry loss, so each is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common templates, each after its first character: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """A backslash after the first character of each control string; ``unescape`` takes it out again."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


#: Characters that a role's name may not hold inside the template, percent sign first.
ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C", "[": "%5B"}


def _coded(role: Column, back: bool = False) -> Column:
    for plain, code in reversed(ROLE_CODES.items()) if back else ROLE_CODES.items():
        role = F.replace(role, F.lit(code if back else plain), F.lit(plain if back else code))
    return role


def estimated_tokens(text: Column) -> Column:
    """About four bytes to a token, and four tokens for the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text", tokens: Column | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``loss``, ``repeated`` and ``tokens``.

    ``loss`` lists the character ranges of ``text`` that carry loss and
    ``repeated`` is the number of leading turns known from earlier windows.
    ``tokens`` gives a turn's size, by default an estimate.  A turn that alone
    exceeds the budget is kept whole in a window of its own.  Null roles and
    texts are empty, null turn numbers come last, ties are ordered by role and
    text, and rows with a null id form one conversation.  A conversation is
    put together in one task.
    """
    by_id = Window.partitionBy("conv_id")
    in_order = by_id.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    plain = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"), (estimated_tokens(F.coalesce(text, F.lit(""))) if tokens is None else tokens).cast("long").alias("tokens"))
    head = F.concat(F.lit(START), _coded(F.col("role")), F.lit("\n"))
    placed = (plain.withColumns({"head": F.length(head), "message": F.concat(head, escape(F.col("text")), F.lit(END + "\n"))})
              .withColumns({"n": F.row_number().over(in_order), "end": F.sum(F.greatest("tokens", F.lit(1))).over(upto),
                            "chars": F.sum(F.length("message")).over(upto)})
              .withColumn("begin", F.col("end") - F.greatest("tokens", F.lit(1))))
    # The first turn that a window beginning here would repeat.
    recent = F.min("n").over(by_id.orderBy("begin").rangeBetween(-history, 0))
    talks = (placed.withColumn("recent", recent).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("n", "role", "head", "message", "begin", "end", "chars", "recent"))).alias("turns")))

    first = F.col("turns")[0]
    system = F.when(first["role"] == "system", 1).otherwise(0)
    system_end = F.when(first["role"] == "system", first["end"]).otherwise(0)
    opening_of = lambda n, begin: F.struct(n.cast("int").alias("n"), begin.cast("long").alias("begin"))
    # A turn that would end beyond the room opens the next window, unless it is the first after the system turn.
    starts = F.aggregate(
        F.slice("turns", F.col("system") + 1, F.size("turns")), F.array(opening_of(F.lit(1), F.col("system_end"))),
        lambda found, t: F.when((t["n"] > F.col("system") + 1) & (t["end"] - F.element_at(found, -1)["begin"] > F.col("room")),
                                F.concat(found, F.array(opening_of(t["n"], t["begin"])))).otherwise(found))
    # Each window takes only its own turns along, so memory grows with the conversation.
    def cut(start: Column, window: Column) -> Column:
        at, system_turns = start["n"], F.col("system")
        following = F.coalesce(F.get("starts", window + 1)["n"], F.size("turns") + 1)
        from_turn = F.when(window == 0, at).otherwise(F.greatest(F.element_at("turns", at)["recent"], system_turns + 1))
        return F.struct(window.alias("window"), F.slice("turns", F.lit(1), F.when(window == 0, 0).otherwise(system_turns)).alias("kept"),
                        F.slice("turns", from_turn, at - from_turn).alias("past"), F.slice("turns", at, following - at).alias("new"))

    cut = (talks.withColumns({"system": system, "system_end": system_end})
           .withColumn("room", F.lit(budget - history) - F.col("system_end"))
           .withColumn("starts", starts)
           .select("conv_id", F.explode(F.transform("starts", cut)).alias("cut")).select("conv_id", "cut.*"))
    length = lambda part: F.aggregate(part, F.lit(0), lambda total, t: total + F.length(t["message"]))
    joined = F.array_join(F.transform(F.concat("kept", "past", "new"), lambda t: t["message"]), "")
    said = F.filter("new", lambda t: t["role"] == "assistant")
    shift = F.col("lead") - (F.col("new")[0]["chars"] - F.length(F.col("new")[0]["message"]))
    loss = F.transform(said, lambda t: F.struct(
        (F.col("shift") + t["chars"] - F.length(t["message"]) + t["head"]).cast("int").alias("start"),
        (F.col("shift") + t["chars"] - len(END) - 1).cast("int").alias("end")))
    used = F.aggregate(F.concat("kept", "past", "new"), F.lit(0).cast("long"), lambda total, t: total + t["end"] - t["begin"])
    return (cut.withColumn("lead", length(F.concat("kept", "past"))).withColumn("shift", shift)
            .select("conv_id", "window", joined.alias("text"), loss.alias("loss"), F.size(F.concat("kept", "past")).alias("repeated"), used.alias("tokens"))
            .withColumnRenamed("conv_id", conv_id))


def read_windows(windows: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """What windows say, read back from their text alone: ``conv_id``, ``turns`` (role, text) and ``targets``.

    Repeated turns are left out, so ``turns`` is the whole conversation in order
    and ``targets`` holds every text under the loss mask.
    """
    messages = F.split("text", r"<\|im_end\|>\n", -1)
    new = F.slice("messages", F.col("repeated") + 1, F.size("messages") - 1 - F.col("repeated"))
    parse = lambda m: F.struct(
        _coded(F.substring_index(F.substr(m, F.lit(len(START) + 1)), "\n", 1), back=True).alias("role"),
        unescape(F.substr(m, F.instr(m, "\n") + 1)).alias("text"))
    targets = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    parts = (windows.withColumn("messages", messages)
             .select(F.col(conv_id).alias("conv_id"), "window", F.transform(new, parse).alias("turns"), targets.alias("targets"), F.length("text").alias("chars")))
    whole = F.array_sort(F.collect_list(F.struct("window", "turns", "targets")))
    return (parts.groupBy("conv_id").agg(whole.alias("parts"), F.sum("chars").alias("formatted_chars"))
            .select(F.col("conv_id").alias(conv_id), F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
                    F.flatten(F.transform("parts", lambda p: p["targets"])).alias("targets"), "formatted_chars"))
