"""Turn reply trees into training conversations.

Messages form trees by their parents. Self-joins double each message's reach
towards its root, so a chain of n messages takes log2(n) joins; they give every
root-to-leaf path its score. The best paths of a tree are walked by the same
jumps, and each becomes one conversation in a chat template, with a loss mask
over the assistant's texts.

The template marks turns by control strings. Where a role or text holds one, or
one of another common template, a backslash goes after its first character (one
more if there are some already), so that reading back gives the exact text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.llm.text import let
from swarmlens.plans.storage import checkpointed

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_RESTS})", r"$1$2$3")


def best_paths(messages: DataFrame, most: int = 1) -> DataFrame:
    """The `most` best root-to-leaf paths of each tree: tree, leaf, id and up (steps above the leaf).

    `messages` has tree, id (unique in its tree), parent and score. A path's score is
    the sum of its messages'; ties go to the longer path, then the smaller leaf id.
    A message whose parent is null or unknown is a root. Messages in a circle have no path.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    known = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"))
    same = lambda of, tree="t", i="i": F.col("tree").eqNullSafe(F.col(tree)) & (F.col(of) == F.col(i))
    reach = checkpointed(nodes.join(known, same("parent"), "left").select("tree", "id", F.col("i").alias("up"), "total", F.lit(1).cast("long").alias("depth")))
    leaves = reach.select("tree", "id").join(reach.where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("i")).distinct(), same("id"), "left_anti")
    # Messages that reach their root leave the turns that follow, which only long chains need.
    jumps, at_root, climbing = [], reach.where("up is null"), reach.where("up is not null")
    for _ in range(reach.count().bit_length() + 1):
        if not climbing.take(1):
            break
        jumps.append(climbing.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("above")))
        further = at_root.union(climbing).select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("up2"), F.col("total").alias("total2"), F.col("depth").alias("depth2"))
        plus = lambda a, b: (F.col(a) + F.col(b)).alias(a)
        moved = checkpointed(climbing.join(further, same("up")).select("tree", "id", F.col("up2").alias("up"), plus("total", "total2"), plus("depth", "depth2")))
        at_root, climbing = at_root.union(moved.where("up is null")), moved.where("up is not null")
    ends = at_root.join(leaves.select(F.col("tree").alias("t"), F.col("id").alias("i")), same("id"), "left_semi")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("depth"), "id"))
    paths = checkpointed(ends.withColumn("rank", rank).where(F.col("rank") <= most).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up")))
    for k, jump in enumerate(jumps):
        more = paths.join(jump, same("id")).select("tree", "leaf", F.col("above").alias("id"), (F.col("up") + (1 << k)).alias("up"))
        paths = paths.union(checkpointed(more))
    return paths


def format_paths(messages: DataFrame, most: int = 1) -> DataFrame:
    """One conversation for each chosen path: tree, leaf, formatted, and parts (text, loss).

    `messages` has tree, id, parent, score, role and text; null roles and texts count as
    empty. The parts make up the formatted text; `loss` marks those to train on. All of
    a conversation's turns are one row, as they are one training example.
    """
    texts = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, most).join(texts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    parts = F.array(part(F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)), no), part(escaped(F.col("text")), F.col("role") == TRAINED_ROLE), part(F.lit(END), no))
    turns = turns.select("tree", "leaf", F.struct((-F.col("up")).alias("place"), parts.alias("parts")).alias("turn"))
    whole = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("tree", "leaf", F.flatten("turns.parts").alias("parts")).withColumn("formatted", F.array_join("parts.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were."""
    pieces = F.split(formatted, re.escape(END))
    turns = let(pieces, lambda p: F.slice(p, F.lit(1), F.size(p) - 1))
    start, middle = re.escape(START), re.escape(MIDDLE)
    return F.transform(
        turns,
        lambda t: let(F.split(F.regexp_replace(t, f"^{start}", ""), middle), lambda x: F.struct(unescaped(F.get(x, F.lit(0))).alias("role"), unescaped(F.get(x, F.lit(1))).alias("text"))),
    )


def linear_trees(turns: DataFrame) -> DataFrame:
    """Conversations given as rows (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Null turns come first; turns with the same number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text")
    return numbered.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and describe what was read: turns, trained text, lengths."""
    done = format_paths(checkpointed(linear_trees(turns)))
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    read = done.select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"
    )
