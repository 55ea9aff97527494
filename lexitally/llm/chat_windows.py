"""Format conversations as training windows of a bounded number of tokens.

The prefix sum of turn tokens says where a turn lies in its conversation.  A grid
on that sum cuts the conversation between turns; a turn that crosses a grid line
is a window of its own.  Every window starts with the system turn, whose tokens
make the grid narrower, and repeats as much history as its new turns leave room
for.  Only assistant turns that are new to it count for the loss.
No step needs a whole conversation in one task.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.token_counts import token_count
from lexitally.session import materialize

BUDGET = 2048
HISTORY = 512
# Tokens that the marks of a turn take.
TURN_OVERHEAD = 4
# Turns are summed in blocks of so many turn numbers.
BLOCK_TURNS = 1000

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that tokenizers or chat templates read as control tokens.
CONTROL_STRINGS = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>"]

_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _located(turns: DataFrame) -> DataFrame:
    """Add each turn's place in its conversation, the tokens before it and its own, and those of the leading system turn.

    ``begin`` starts after the system turn, which itself lies before 0.
    """
    block = F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS)
    turns = turns.withColumn("block", block)
    within = Window.partitionBy("conv", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = turns.select("*", F.count(F.lit(1)).over(within).alias("place"), F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("begin"))
    leading = F.when((F.col("place") == 0) & (F.col("role") == "system"), F.col("tokens")).otherwise(0)
    blocks = counted.groupBy("conv", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"), F.sum(leading).alias("s"))
    blocks = blocks.select("conv", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"),
                           F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
                           F.coalesce(F.first("s").over(earlier), "s").alias("system"))
    return counted.join(blocks, ["conv", "block"]).select(
        "conv", "role", "text", "tokens", (F.col("place") + F.col("turns_before")).alias("place"),
        (F.col("begin") + F.col("tokens_before") - F.col("system")).alias("begin"), "system")


def chat_windows(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 budget: int = BUDGET, history: int = HISTORY, vocabulary: str | None = None) -> DataFrame:
    """Format conversations: (conv_id, window, formatted, n_repeated, loss_spans).

    ``n_repeated`` leading turns of a window are context from earlier ones;
    ``loss_spans`` are ranges of code points of ``formatted`` that hold the new
    assistant texts.  A window keeps to ``budget`` tokens, repeated turns included,
    unless the system turn and one new turn alone are longer.  Turns go by number, nulls first, and equal ones
    by role and text; repeated rows are turns too.  A null role or text is
    empty, and rows with a null id form one conversation.
    """
    named = turns.select(F.struct(F.col(conv_id).alias("id")).alias("conv"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    located = _located(named.withColumn("tokens", token_count(escape(F.col("text")), vocabulary) + TURN_OVERHEAD))
    free = budget - F.col("system")
    # New turns get at least half of what the system turn leaves; with nothing left, each turn is a window.
    room = F.greatest(free - history, F.floor(free / 2), F.lit(1))
    end, line = F.col("begin") + F.col("tokens"), F.floor(F.col("begin") / room)
    crosses = F.floor((end - 1) / room) > line
    leads = (F.col("place") == 0) & (F.col("role") == "system")
    placed = materialize(located.withColumns({"leads": leads, "end": end, "window": F.when(leads, 0).otherwise(2 * line + crosses.cast("int"))}))

    windows = placed.groupBy("conv", "window").agg(
        F.min("begin").alias("at"), F.least(F.lit(history), budget - F.max("system") - F.sum("tokens")).alias("spare")).where("window > 0")
    columns = ["conv", "window", "place", "role", "text"]
    system = placed.where("leads").drop("window").join(windows, "conv").select(*columns)
    near = (placed.where("not leads").drop("window")
            .withColumn("slot", F.explode(F.array(F.floor(F.col("begin") / history), F.floor(F.col("begin") / history) + 1))))
    recent = near.join(windows.withColumn("slot", F.floor(F.col("at") / history)), ["conv", "slot"]).where(
        (F.col("end") <= F.col("at")) & (F.col("at") - F.col("begin") <= F.col("spare"))).select(*columns)
    members = placed.select(*columns, F.lit(0).alias("repeated")).union(system.union(recent).select("*", F.lit(1)))

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rendered = members.withColumns({"head": head, "body": escape(F.col("text"))}).select(
        "conv", "window", F.struct(
            "place", "repeated", F.char_length("head").alias("skip"), F.char_length("body").alias("size"),
            ((F.col("role") == "assistant") & (F.col("repeated") == 0)).alias("target"),
            F.concat("head", "body", F.lit(END)).alias("shown")).alias("t"))
    joined = rendered.groupBy("conv", "window").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    spans = F.expr(f"""
        aggregate(turns, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
          (s, t) -> named_struct('at', s.at + t.skip + t.size + {len(END)}, 'spans', if(t.target,
            concat(s.spans, array(named_struct('start', s.at + t.skip, 'end', s.at + t.skip + t.size))), s.spans)),
          s -> s.spans)""")
    return joined.select(
        F.col("conv.id").alias("conv_id"), "window", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
        F.aggregate("turns", F.lit(0), lambda n, t: n + t["repeated"]).alias("n_repeated"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as an array of (role, text)."""
    shown = F.filter(F.split(formatted, re.escape(END)), lambda t: t != "")
    part = lambda t, i: unescape(F.split(F.substring(t, len(TURN) + 1, 2 ** 31 - 1), re.escape(TEXT))[i])
    return F.transform(shown, lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, as an array."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digest of what the windows of each conversation hold, read back from them in order.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    new turns as role and text, each followed by a line feed, and the texts
    under the loss mask.  Windows are streamed in order, so a long conversation
    takes time but no memory.
    """
    fresh = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.greatest(F.lit(1), F.size(read_turns(F.col("formatted")))))
    # Sorting first also keeps the optimizer from repeating the formatting in every expression below.
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    said = ordered.select(
        "conv_id", F.char_length("formatted").cast("long").alias("chars"), fresh.alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    flat = said.select("conv_id", "chars", F.size("turns").cast("long").alias("n"),
                       F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"), "loss")
    return flat.mapInArrow(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _digest(batches):
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = object(), None

    def row():
        n, turns, loss_chars, loss, chars = state
        return dict(zip(names, (current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    for batch in batches:
        done = []
        for conv, chars, n, said, loss in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                if state is not None:
                    done.append(row())
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += n
            state[1].update(said.encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += chars
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if state is not None:
        yield pa.RecordBatch.from_pylist([row()], schema=schema)
