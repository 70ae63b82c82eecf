"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn. Edits have costs, and the cheapest ones are found in
three steps:

1. Spark sorts all turns by conversation and turn, over as many tasks as it likes,
   and sums up each turn in one letter: who speaks, and what is wrong.
2. From the last letter to the first, each place in the conversation and each state
   of the role pattern (a node) gets the least cost to the end, and the edits that
   reach it. Of equally cheap lists of edits, the first by alphabet counts: nodes
   are ranked by the edits ahead, for lengths of 1, 2, 4 and so on, each time from
   the ranks of half the length, and the ranks select the path.
3. The edits are joined back to the turns by their place.

Only letters are gathered by conversation, as many as its list of edits has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import cut_lineage

DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
FAULTS = ("", "truncated", "blank", "duplicate")
SPEAKERS = "sua"
ORDERLY = ("su", "ua", "au")
BLOCK = 1 << 14

# States of the role pattern: nothing yet, after a system, a user, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ACCEPTED = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_WANTED = [_USER, _USER, _ASSISTANT, _USER]  # the state that a new or relabelled turn leads to
_END = (0, 6, 3, 0)  # the cost of completing the pattern after the last turn


def sorted_turns(rows: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the order of conversation and turn (nulls first,
    ties as the rows came), and their first ``fault``, if any."""
    blank, ends_well = "[^\\x20\\x09-\\x0D]", "[.!?][\\x20\\x09-\\x0D]*\\z"
    known = rows.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
        F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.asc_nulls_first("turn"), "row"]
    placed = cut_lineage(known.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    # Copies are summed up before they are shuffled, and only their first places join.
    firsts = placed.groupBy("conv_id", said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(blank), "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(ends_well), "truncated").otherwise(""))
    return placed.join(firsts, "place", "left").select("conv_id", "turn", "role", "text", "part", "place", fault.alias("fault"))


def _letter() -> Column:
    """One letter for each speaker (s, u, a or another) and fault."""
    speaker = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    fault = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")).cast("int")
    return F.char(F.lit(ord("A")) + (fault - 1) * 4 + speaker)


@functools.cache
def _before(letter: int, after: tuple) -> tuple[tuple, int, tuple]:
    """Least costs by state before a turn, from those after it: relative to the
    least, which is returned too, with the edits that reach them. An edit is the state
    it leads to, or -1, by state and edit."""
    speaker, fault = (SPEAKERS + "o")[(letter - ord("A")) % 4], FAULTS[(letter - ord("A")) // 4]
    added = TRUNCATED_COST if fault == "truncated" else 0
    ways = []
    for state in range(4):
        options = {DELETE: (COSTS[DELETE] + after[state], state)}
        if fault not in ("blank", "duplicate"):
            kept = _ACCEPTED.get(speaker, {}).get(state)
            if kept is not None:
                options[KEEP] = (COSTS[KEEP] + added + after[kept], kept)
            options[REROLE] = (COSTS[REROLE] + added + after[_WANTED[state]], _WANTED[state])
        ways.append(options)
    costs = [min(cost for cost, _ in options.values()) for options in ways]
    for _ in range(2):  # turns may be inserted twice in a row at most
        costs = [min(cost, COSTS[INSERT] + costs[_WANTED[state]]) for state, cost in enumerate(costs)]
    for state, options in enumerate(ways):
        options[INSERT] = (COSTS[INSERT] + costs[_WANTED[state]], _WANTED[state])
    reached = tuple(tuple(options[e][1] if e in options and options[e][0] == costs[state] else -1 for e in EDITS)
                    for state, options in enumerate(ways))
    return tuple(cost - min(costs) for cost in costs), min(costs), reached


_AT_END = tuple(tuple(_WANTED[state] if e == INSERT and _END[state] else -1 for e in EDITS) for state in range(4))


def _least_path(targets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes on the path of least edits from ``start``, and these edits.
    ``targets`` has the node that each edit leads to, or -1, by node and edit."""
    nodes, open_ = np.arange(len(targets)), targets >= 0
    going = open_.any(axis=1)
    first = open_.argmax(axis=1)
    rank, ahead = np.where(going, first + 1, 0), np.where(going, targets[nodes, first], nodes)
    while (ahead != ahead[ahead]).any():
        rank = np.unique(rank * (len(nodes) + len(EDITS)) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
    edit = np.where(open_, np.arange(len(EDITS)) * len(nodes) + rank[targets], len(EDITS) * len(nodes)).argmin(axis=1)
    ahead, path = np.where(going, targets[nodes, edit], nodes), np.array([start])
    while going[path[-1]]:
        path, ahead = np.concatenate([path, ahead[path]]), ahead[ahead]
    path = path[:np.count_nonzero(going[path]) + 1]
    return path, edit[path[:-1]]


def cheapest_edits(letters: str) -> tuple[int, str, str]:
    """Cost of the cheapest edits of a conversation, their initials in order (the
    first by alphabet, if several are as cheap), and for each edit the speaker that it
    names (``u`` or ``a``), or a blank."""
    after, cost, reached = _END, 0, [_AT_END]
    for letter in reversed(letters.encode()):
        after, least, ways = _before(letter, after)
        cost += least
        reached.append(ways)
    reached.reverse()
    state, audit, names = _START, [], []
    for at in range(0, len(reached), BLOCK):  # a very long conversation goes through in blocks
        ways = np.array(reached[at:at + BLOCK])
        same_place = np.array([e == INSERT for e in EDITS])
        place = np.arange(len(ways))[:, None, None] + ~same_place
        targets = np.where(ways >= 0, 4 * place + ways, -1).reshape(-1, len(EDITS))
        targets = np.concatenate([targets, np.full((4, len(EDITS)), -1)])  # where the next block begins
        path, edits = _least_path(targets, state)
        named = np.isin(edits, [EDITS.index(INSERT), EDITS.index(REROLE)])
        audit.append("".join([EDITS[e] for e in edits]))
        names.append("".join(np.where(named, np.array(list("  ua"))[path[1:] % 4], " ")))
        state = int(path[-1] % 4)
    return cost + after[_START], "".join(audit), "".join(names)


def _solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        letters = ["".join(s["letters"] for s in segments) for segments in frame["segments"]]
        speakers = ["".join([(SPEAKERS + "o")[(b - ord("A")) % 4] for b in text.encode()]) for text in letters]
        faults = [np.bincount((np.frombuffer(text.encode(), np.uint8) - ord("A")) // 4, minlength=4) for text in letters]
        solutions = {text: cheapest_edits(text) for text in set(letters)}
        cost, audit, names = zip(*map(solutions.get, letters))
        yield pd.DataFrame({
            "conv_id": frame["conv_id"], **{name: [int(f[i]) for f in faults] for i, name in enumerate(FAULTS) if name},
            "illegal": [sum(a + b not in ORDERLY for a, b in zip(s, s[1:])) for s in speakers],
            "cost": cost, "audit": audit, "names": names,
            "places": [[{"first": s["first"], "n": len(s["letters"])} for s in segments] for segments in frame["segments"]]})


def _as_table(parts: list[tuple]) -> pd.DataFrame:
    conv_ids, starts, audits, names, places = zip(*parts)
    sizes = [len(audit) for audit in audits]
    edits = np.array(list("".join(audits)))
    place = pd.array(np.zeros(len(edits), np.int64), "Int64")
    place[edits != INSERT], place[edits == INSERT] = np.concatenate(places), pd.NA
    return pd.DataFrame({"conv_id": np.repeat(conv_ids, sizes), "number": np.concatenate([np.arange(s, s + n) for s, n in zip(starts, sizes)]) + 1,
                         "edit": edits, "place": place, "named": [{"u": "user", "a": "assistant"}.get(n) for n in "".join(names)]})


def _edit_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits in tables of about BLOCK rows, from few or many conversations."""
    parts, held = [], 0
    for frame in frames:
        for conv_id, audit, names, segments in zip(frame["conv_id"], frame["audit"], frame["names"], frame["places"]):
            places, done = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in segments]), 0
            for at in range(0, len(audit), BLOCK):
                part = audit[at:at + BLOCK]
                turns = len(part) - part.count(INSERT)
                parts.append((conv_id, at, part, names[at:at + BLOCK], places[done:done + turns]))
                done, held = done + turns, held + len(part)
                if held >= BLOCK:
                    yield _as_table(parts)
                    parts, held = [], 0
    if parts:
        yield _as_table(parts)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the edits, one row each.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored. Turns go by
    ``turn``, nulls first and ties as the rows came. The report has ``conv_id``; how
    many turn numbers are missing (``gaps``); turns by their first fault: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (doesn't end in ``.``,
    ``!`` or ``?``); ``illegal`` changes of speaker; the least ``cost`` of repair and
    its ``audit``, the edits' initials. Edits are keep, delete (the only one for blank
    and duplicate turns), rerole (to user or assistant) and insert (an empty turn).

    An edit's row has ``conv_id, number, edit, turn, role, text``, as they are after
    the edit; deleted turns are listed too. A null role or text counts as empty. Rows
    without a conv_id belong to no conversation and are left out."""
    turns = cut_lineage(sorted_turns(rows))
    kind = rows.schema["conv_id"].dataType.simpleString()
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(missing.cast("long"), F.lit(0)).alias("gaps"))
    segments = turns.groupBy("conv_id", "part").agg(
        F.min("place").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter")))), lambda t: t["letter"]), "").alias("letters"))
    solved = cut_lineage(
        segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("segments")).mapInPandas(
            _solve, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, names string, "
                    "places array<struct<first: long, n: long>>"))
    report = solved.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = solved.select("conv_id", "audit", "names", "places").mapInPandas(
        _edit_rows, f"conv_id {kind}, number long, edit string, place long, named string")
    repaired = edits.join(turns.select("place", "turn", "role", "text"), "place", "left").select(
        "conv_id", "number", "edit", "turn", F.coalesce("named", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
