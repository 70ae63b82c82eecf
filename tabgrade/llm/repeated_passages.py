"""Removal of passages that occur more than once, within a text or across texts.

Every run of a fixed number of words has a Rabin-Karp hash, and Spark counts
them. Most runs occur once, and a cheap test rules those out before the
shuffle: among the short word groups inside a run, the one of least hash is its
anchor. Equal runs have equal anchors, so a run whose anchor occurs once can't
repeat. Only about one word in twelve starts an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import Words, hash_words, slices, sliding


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The word groups' hashes, and the anchor of the run from each word on; 0
    where the run leaves its text."""
    span = max(1, window * 2 // 3)
    groups = words.run_hashes(window - span + 1)
    whole = words.whole_runs(window)
    return groups, np.where(whole, sliding(np.minimum, groups, span), 0) if len(whole) else np.zeros(0, np.uint64)


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = max(1, window * 2 // 3)
        for batch in slices(batches):
            words = hash_words(batch.column("text"))
            groups, anchors = _anchors(words, window)
            if len(anchors):
                edge = np.zeros(span - 1, np.uint64)
                chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, anchors, edge]), span) == groups)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(words.text[chosen])), pa.array(groups[chosen].view(np.int64))],
                    ["doc_id", "anchor"])
    return rows


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(batch.column("anchors").is_valid())
            if not batch.num_rows:
                continue
            words = hash_words(batch.column("text"))
            _, anchors = _anchors(words, window)
            repeated = batch.column("anchors").flatten().to_numpy().view(np.uint64)
            at = np.flatnonzero(np.isin(anchors, repeated) & words.whole_runs(window)) if len(anchors) else np.zeros(0, int)
            if len(at):
                text = words.text[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array((at - words.bounds[text]).astype(np.int32)),
                     pa.array(words.run_hashes(window)[at].view(np.int64))], ["doc_id", "at", "passage"])
    return rows


def _kept_rows(window: int):
    def keep(text: str | None, starts) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        if starts is None or not len(words):
            return len(words), 0, b" ".join(words).decode()
        steps = np.zeros(len(words) + window + 1, dtype=np.int64)
        starts = np.unique(starts)
        starts = starts[starts + window <= len(words)]
        steps[starts] += 1
        steps[starts + window] -= 1
        covered = np.cumsum(steps)[:len(words)] > 0
        kept = b" ".join([w for w, gone in zip(words, covered.tolist()) if not gone])
        return len(words), int(covered.sum()), kept.decode()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            starts = batch.column("starts")
            done = [keep(t.as_py(), s.values.to_numpy() if s.is_valid else None) for t, s in zip(batch.column("text"), starts)]
            n_words, n_removed, kept = zip(*done)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, n_words, n_removed, kept``, where ``kept`` holds the words left,
    joined by one blank.

    A word goes when a run of ``window`` words that covers it has the same words
    as a run starting anywhere else in ``docs``, the same text included. All
    copies go, the first too. Overlapping runs merge into one removal. Runs are
    judged on the texts as they come, not on what is left. Null and blank texts
    have no words. ``doc_id`` names a text: a row without one is counted but
    keeps its words, and different texts under one doc_id lose the places found
    in any of them. Runs are told apart by 64-bit hashes."""
    texts = docs.select("doc_id", "text")
    anchors = texts.mapInArrow(_anchor_rows(window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, anchor long")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    by_text = anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(by_text.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _window_rows(window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, passage long")
    twice = windows.groupBy("passage").count().where("count > 1").select("passage")
    starts = windows.join(twice, "passage", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("starts"))
    return texts.join(starts.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _kept_rows(window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
