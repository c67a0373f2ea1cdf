"""Chat training text in windows of a token budget, by DataFrame functions only.

Turns of a conversation are laid out in order.  Prefix sums of their token counts cut
them into spans of whole turns.  A window holds the conversation's system turn, a
limited history from the span before, and its own span.  Only assistant texts of the
own span are targets, so a repeated turn is never learned twice.

A turn is written ``<|role|>text</s>``.  Control strings inside a role or text get a
backslash after their first character, and backslashes are doubled, so `unescape`
gives the exact text back.

Results for odd input: null roles and texts are empty; turns with equal numbers (or
none) are ordered by role and text, and repeated rows stay repeated; a turn that exceeds
the budget, alone or together with the system turn, is the only one of its span, and its
window is flagged ``over_budget``.  No other window exceeds the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</s>"
# A backslash, or the first character of <| |> <s> </s> [INST] [/INST].
_TO_ESCAPE = r"(\\|<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\]))"
_ESCAPED = r"([\\<|\[])\\"
# About one token for each run of up to four letters or digits and for each other mark.
_TOKEN = r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window of each conversation.

    ``turns`` has conv_id, turn, role and text.  Columns: conv_id, window, formatted,
    n_repeated (turns at the front that earlier windows hold), n_turns, n_tokens,
    over_budget, and loss_spans, an array of (start, length) in code points of
    ``formatted``.

    Prefix sums are laid on a grid whose cells hold what the budget leaves beside the
    system turn and the history.  A span holds the turns that start in one cell; where the
    last of them reaches too far into the next cell, it is a span of its own.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    in_cell, in_span = Window.partitionBy("conv_id", "cell"), Window.partitionBy("conv_id", "window")
    next_span = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1)
    laid_out = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", F.regexp_count("text", F.lit(_TOKEN)) + 3)
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("leads", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("own", F.when(F.col("leads"), 0).otherwise(F.col("tokens")))
        .withColumn("left", budget - F.coalesce(F.max(F.when(F.col("leads"), F.col("tokens"))).over(Window.partitionBy("conv_id")), F.lit(0)))
        .withColumn("room", F.greatest(F.col("left") - history, F.floor(F.col("left") / 2), F.lit(1)))
        .withColumn("before", F.coalesce(F.sum("own").over(so_far), F.lit(0)))
        .withColumn("cell", F.floor(F.col("before") / F.col("room")))
        .withColumn("start", F.min("before").over(in_cell))
        .withColumn("apart", (F.col("before") > F.col("start")) & (F.col("before") + F.col("own") - F.col("start") > F.col("room")))
        .withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("cell", "apart")))
        .withColumn("span_end", F.max(F.col("before") + F.col("own")).over(in_span))
        .withColumn("span_tokens", F.sum("own").over(in_span))
        .withColumn("spare", F.least(F.lit(history), F.col("left") - F.max("span_tokens").over(next_span)))
        .withColumn("last", F.max("window").over(Window.partitionBy("conv_id")))
    )
    recent = (F.col("window") < F.col("last")) & (F.col("span_end") - F.col("before") <= F.col("spare"))
    shown_in = (
        F.when(F.col("leads"), F.sequence("window", "last"))
        .when(recent, F.array("window", F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    placed = laid_out.select(
        "conv_id", F.explode(shown_in).alias("shown"), "window", "place", "role", "tokens",
        F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")).alias("head"), escape(F.col("text")).alias("body"),
    )
    in_window = Window.partitionBy("conv_id", "shown").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.concat("head", "body", F.lit(TURN_END))
    offset = F.coalesce(F.sum(F.length(piece)).over(in_window), F.lit(0)) + F.length("head")
    target = (F.col("role") == "assistant") & (F.col("window") == F.col("shown"))
    parts = placed.select(
        "conv_id", "shown", "tokens", (F.col("window") < F.col("shown")).alias("repeated"),
        F.struct("place", piece.alias("piece")).alias("part"),
        F.when(target, F.struct(offset.alias("start"), F.length("body").cast("long").alias("length"))).alias("loss"),
    )
    return parts.groupBy("conv_id", F.col("shown").alias("window")).agg(
        F.concat_ws("", F.sort_array(F.collect_list("part")).getField("piece")).alias("formatted"),
        F.count_if("repeated").alias("n_repeated"),
        F.count("*").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        (F.sum("tokens") > budget).alias("over_budget"),
        F.sort_array(F.collect_list("loss")).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: turns, targets and size.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each
    turn), loss_chars, loss_sha256 (of all target text), formatted_chars.  A digest
    needs its conversation's text in one row.
    """
    written = F.split("formatted", TURN_END, -1)
    fresh = F.slice(written, F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    texts = F.transform(fresh, lambda t: F.concat(
        unescape(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)), F.lit("\n"),
        unescape(F.substr(t, F.instr(t, "|>") + 2)), F.lit("\n")))
    targets = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select(
        "conv_id", F.length("formatted").alias("chars"), F.size(fresh).alias("turns"),
        F.struct("window", F.concat_ws("", texts).alias("text")).alias("part"),
        F.struct("window", F.concat_ws("", targets).alias("text")).alias("target"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"),
        F.concat_ws("", F.sort_array(F.collect_list("part")).getField("text")).alias("text"),
        F.concat_ws("", F.sort_array(F.collect_list("target")).getField("text")).alias("target"),
        F.sum("chars").alias("formatted_chars"),
    )
    return joined.select("conv_id", "n_turns", F.sha2("text", 256).alias("turns_sha256"), F.length("target").cast("long").alias("loss_chars"),
                         F.sha2("target", 256).alias("loss_sha256"), "formatted_chars")
