"""Chat formatting: conversations cut into windows of whole turns under a token budget.

Prefix sums of turn costs choose where windows start.  Every window opens with the
conversation's system turn, repeats a limited stretch of the turns before it as
context, and then holds its new turns.  The loss mask covers the text of new assistant
turns only, so a repeated turn is never trained on twice.

A turn is written as ``[INST]role[/INST]text</s>``.  Where a role or text holds one of
the control strings, a backslash goes behind its first character (and one more where
backslashes stand there already), which :func:`unescaped` takes out again.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(?=/?INST\]|/?s>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<]\\*)\\" + _CONTROL, "$1")


def token_cost(text: Column) -> Column:
    """Words and single marks in a text, plus three for the marks around the turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")) + 3


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window: ``conv_id, window, text, repeated, loss``.

    ``repeated`` is the number of leading turns shown only as context.  ``loss`` lists the
    ``(start, length)`` of trained text, in characters of ``text`` from 0.  System turn,
    history and new turns together stay within ``budget`` unless one turn alone is longer
    than the room it gets; such a turn fills a window of its own and is never cut.

    Turns go by ``turn``, then role and text; null turns come first, a null role or text is
    empty, and repeated rows are kept.  Rows without a ``conv_id`` form one conversation.
    Other columns are not read.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("cost", token_cost(F.col("text")).cast("bigint"))
    rows = rows.select(
        "conv_id", "role", "text", "cost",
        F.row_number().over(order).alias("place"),
        F.sum("cost").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    talks = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "end", "cost", "role", "text"))).alias("turns")
    )
    first = F.element_at("turns", 1)
    head = F.when(first["role"] == "system", first["cost"]).otherwise(0)
    talks = talks.withColumn("room", F.greatest(F.lit(budget) - F.lit(history) - head, F.lit(1)))

    # A window starts at the first turn whose prefix sum leaves the room of the one before.
    nothing = F.struct(F.lit(0).cast("bigint").alias("base"), F.array().cast("array<int>").alias("starts"))
    talks = talks.withColumn("starts", F.aggregate(
        F.transform("turns", lambda t: F.struct(t["place"], t["end"], t["cost"])), nothing,
        lambda s, t: F.when(
            (F.size(s["starts"]) == 0) | (t["end"] - s["base"] > F.col("room")),
            F.struct((t["end"] - t["cost"]).alias("base"), F.concat(s["starts"], F.array(t["place"])).alias("starts")),
        ).otherwise(s),
        lambda s: s["starts"],
    ))
    windows = talks.select("conv_id", "turns", "starts", F.posexplode("starts").alias("window", "start"))
    windows = windows.withColumn(
        "stop", F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1)
    ).withColumn("before", F.get("turns", F.col("start") - 1)["end"] - F.get("turns", F.col("start") - 1)["cost"])
    near = lambda t: (t["place"] < F.col("start")) & (F.col("before") - (t["end"] - t["cost"]) <= history)
    system = lambda t: (t["place"] == 1) & (t["role"] == "system")
    windows = windows.select("conv_id", "window", "start", F.filter(
        "turns", lambda t: (t["place"] < F.col("stop")) & ((t["place"] >= F.col("start")) | system(t) | near(t))
    ).alias("shown"))
    written = F.transform("shown", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(CLOSE)).alias("mark"),
        escaped(t["text"]).alias("text"),
        ((t["place"] >= F.col("start")) & (t["role"] == "assistant")).alias("trained"),
    ))
    windows = windows.select(
        "conv_id", F.col("window").cast("bigint").alias("window"), written.alias("written"),
        F.size(F.filter("shown", lambda t: t["place"] < F.col("start"))).alias("repeated"),
    )
    spans = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("written", lambda t: F.concat(t["mark"], t["text"], F.lit(END))), "").alias("text"),
        "repeated",
        F.aggregate(
            "written", spans,
            lambda s, t: F.struct(
                (s["at"] + F.length(t["mark"]) + F.length(t["text"]) + len(END)).alias("at"),
                F.when(t["trained"], F.concat(s["loss"], F.array(F.struct(
                    (s["at"] + F.length(t["mark"])).alias("start"), F.length(t["text"]).alias("length")
                )))).otherwise(s["loss"]).alias("loss"),
            ),
            lambda s: s["loss"],
        ).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations read from formatted windows: ``conv_id, turns, trained, formatted_chars``.

    ``turns`` lists every ``(role, text)`` once, in order; ``trained`` lists the texts under
    the loss mask.
    """
    pieces = F.split("text", END)
    fresh = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    parts = windows.select(
        "conv_id", "window",
        F.transform(fresh, lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 2**30), CLOSE, 1)).alias("role"),
            unescaped(p.substr(F.instr(p, CLOSE) + len(CLOSE), F.length(p))).alias("text"),
        )).alias("turns"),
        F.transform("loss", lambda s: unescaped(
            F.col("text").substr(s["start"] + 1, s["length"])
        )).alias("trained"),
        F.length("text").cast("bigint").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "trained"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id", F.flatten(F.col("parts")["turns"]).alias("turns"),
        F.flatten(F.col("parts")["trained"]).alias("trained"), "formatted_chars",
    )
