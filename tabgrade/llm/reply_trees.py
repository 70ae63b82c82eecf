"""Conversations out of reply trees, formatted for training.

A thread is the way from a first message to one that nobody answered. Threads
are found by joining the messages to themselves: each round doubles how far up a
message knows what it answers, so long threads take few rounds. The best threads
of each tree become one text each, with marks around every turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import cut_lineage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without anything that reads as a mark: in each ``<|``, also one
    with backslashes between, one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text for (role, text) turns, and the stretches of it that a model
    learns from, as start and end: the texts of LEARNED_ROLE."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for part in formatted.split(CLOSE + "\n")[:-1]:
        role, _, text = part.removeprefix(OPEN).partition("\n")
        plain = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((plain, unescape(text)))
    return turns


def threads(messages: DataFrame) -> DataFrame:
    """All ways from a first message to an unanswered one: ``tree, leaf, node,
    above``, one row per message of each way, ``above`` counting from its end.

    ``messages`` has ``tree, node, parent``; (tree, node) names a message, and a
    first message has no parent. Messages whose way up does not end at a first
    message (a missing one, a circle) are on no thread."""
    known = messages.select("tree", "node", "parent")
    answered = known.where("parent IS NOT NULL").select("tree", F.col("parent").alias("node")).distinct()
    leaves = known.join(answered, ["tree", "node"], "left_anti")
    ways = cut_lineage(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("above")))
    up = cut_lineage(known.where("parent IS NOT NULL"))
    longest = known.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest and not up.isEmpty():
        higher = ways.join(up, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), F.col("above") + step)
        ways = cut_lineage(ways.union(higher))
        further = up.select("tree", F.col("node").alias("parent"), F.col("parent").alias("far"))
        up = cut_lineage(up.join(further, ["tree", "parent"]).select("tree", "node", F.col("far").alias("parent")))
        step *= 2
    whole = ways.join(known.where("parent IS NULL"), ["tree", "node"]).select("tree", "leaf").distinct()
    return ways.join(whole, ["tree", "leaf"], "left_semi")


def format_threads(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best threads of each tree as texts: ``tree, leaf, rank,
    formatted, learned``.

    ``messages`` has ``tree, node, parent, role, text, score``. A thread is as good
    as the mean score of its messages; a missing score counts as 0, and of equals
    the one with the lesser leaf goes first. A null role or text is an empty one.
    ``learned`` lists the stretches of the text that carry loss."""
    nodes = messages.select("tree", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    turns = threads(messages).join(nodes, ["tree", "node"])
    turn = F.struct((-F.col("above")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    best = (turns.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree).drop("score"))
    chosen = (turns.join(best, ["tree", "leaf"]).groupBy("tree", "leaf", "rank")
              .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in frame.pop("turns")]
            yield frame.assign(formatted=[text for text, _ in done],
                               learned=[[{"start": a, "end": b} for a, b in learned] for _, learned in done])

    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    return chosen.mapInPandas(rows, f"tree {kinds['tree']}, leaf {kinds['leaf']}, rank int, formatted string, "
                                    "learned array<struct<start:bigint,end:bigint>>")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """``conversations`` (``conv_id, turn, role, text``) as trees without branches:
    each row answers the one before it. Rows go by turn, missing ones first, then
    by role and text; repeated rows stay."""
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
            .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0)))
