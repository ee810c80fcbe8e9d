"""Chat formatting: conversations as training texts of limited length.

A conversation that exceeds the token budget becomes several windows of whole
turns. Each later window repeats the system turn and a limited history before
its own turns. The loss mask covers the assistant texts among a window's own
turns, so a target that is repeated as history is not learnt twice.

A turn is written as ``<turn:role>text</turn>``. In roles and texts the
characters ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and ``\\g``, so no text
can pass for markup and every text can be read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
OPEN, CLOSE = "<turn:", "</turn>"
SYSTEM, TARGET = "system", "assistant"
BUDGET = 512
HISTORY = 128


def escape(text: Column) -> Column:
    """The text without any character that markup consists of."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def token_count(text: Column) -> Column:
    """Tokens of a turn as the budget counts them: its words and two for its marks."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long") + 2


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``n_repeated`` and ``loss`` of every window.

    ``n_repeated`` tells how many turns at the start are repeated from earlier
    windows; ``loss`` lists start (from 1) and length of each target in ``text``.
    A window holds its own turns up to ``budget`` less the system turn and
    ``history``; a turn longer than that has a window to itself and stays whole.

    Turns follow each other by ``turn`` (nulls first), then role and text.
    Null roles and texts count as empty, repeated rows as turns of their own,
    further columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(text).alias("text"), token_count(text).alias("tokens"))
    # Tokens up to and including each turn; they grow with every turn, so they also give the order.
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct(F.sum("tokens").over(so_far).alias("total"), "role", "text", "tokens")
    rows = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    starts_with_system = F.col("turns")[0].role == SYSTEM
    system = F.when(starts_with_system, F.col("turns")[0].tokens).otherwise(F.lit(0))
    rows = rows.withColumn("room", F.greatest(budget - history - system, F.lit(1)))

    def before(position: Column) -> Column:
        return F.when(position == 1, F.lit(0)).otherwise(F.try_element_at("turns", position - 1).total)

    # A window begins at the first turn, and wherever the tokens since the last beginning exceed the room.
    begins = F.aggregate(
        F.sequence(F.lit(2), F.greatest(F.size("turns"), F.lit(2))),
        F.array(F.lit(1)),
        lambda found, i: F.when(before(i + 1) - before(F.element_at(found, F.lit(-1))) > F.col("room"), F.concat(found, F.array(i))).otherwise(found),
    )
    fixed = F.when(starts_with_system, F.lit(1)).otherwise(F.lit(0))

    def window(begin: Column, number: Column) -> Column:
        end = F.coalesce(F.try_element_at("begins", number + 2), F.size("turns") + 1)
        first = F.greatest(begin - history // 2, fixed + 1)  # as a turn has two tokens at least
        recent = F.filter(F.slice("turns", first, F.greatest(begin - first, F.lit(0))), lambda t: before(begin) - t.total + t.tokens <= history)
        repeated = F.concat(F.slice("turns", 1, F.least(fixed, begin - 1)), recent)
        return F.struct(number.alias("window"), repeated.alias("repeated"), F.slice("turns", begin, end - begin).alias("own"))

    # The windows are cut before they become rows, so that no row carries the whole conversation.
    rows = rows.withColumn("begins", begins).select("conv_id", F.inline(F.transform("begins", window)))

    def written(turns: str) -> Column:
        return F.transform(turns, lambda t: F.concat(F.lit(OPEN), t.role, F.lit(">"), t.text, F.lit(CLOSE)))

    rows = rows.withColumns({"before": F.array_join(written("repeated"), ""), "parts": written("own")})
    start = F.struct((F.char_length("before") + 1).cast("long").alias("next"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        length = F.char_length(pair.own.text).cast("long")
        ends = state.next + F.char_length(pair.parts)
        span = F.struct((ends - len(CLOSE) - length).alias("start"), length.alias("length"))
        spans = F.when(pair.own.role == TARGET, F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(ends.alias("next"), spans.alias("spans"))

    loss = F.aggregate(F.arrays_zip("own", "parts"), start, add, lambda state: state.spans)
    text = F.concat("before", F.array_join("parts", ""))
    return rows.select("conv_id", "window", text.alias("text"), F.size("repeated").alias("n_repeated"), loss.alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the turns and of the targets, read from formatted windows alone.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn and
    ``loss_sha256`` all text under the loss mask, each once and in order.
    """
    marked = F.filter(F.split("text", CLOSE), lambda part: part != "")
    own = F.slice(marked, F.col("n_repeated") + 1, F.greatest(F.size(marked) - F.col("n_repeated"), F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ">", 1)
        return F.concat(unescape(F.substring(role, len(OPEN) + 1, F.char_length(role))), F.lit("\n"), unescape(F.substring(part, F.char_length(role) + 2, F.char_length(part))), F.lit("\n"))

    targets = F.transform("loss", lambda s: unescape(F.substring("text", s.start.cast("int"), s.length.cast("int"))))
    parts = windows.select(
        "conv_id",
        F.struct("window", F.array_join(F.transform(own, turn), "").alias("turns"), F.array_join(targets, "").alias("loss")).alias("part"),
        F.size(own).alias("n"),
        F.char_length("text").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    whole = whole.withColumns({"turns": F.array_join("parts.turns", ""), "loss": F.array_join("parts.loss", "")})
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
