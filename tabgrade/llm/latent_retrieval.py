"""Benchmark passages inside documents, also reworded ones.

Documents and benchmark items are cut into passages, weighted by TF-IDF over
the benchmark's words. A distributed randomised SVD finds the directions in
which the documents' passages vary most. Passages that lie close to a piece of
an item there are candidates. A candidate must hold one of the piece's rarest
words, which stand for the answer, and must share a long enough common subsequence of
words with the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import Words, hash_words, slices

STRETCH = 16
ITEMS_AT_ONCE = 5_000
ANSWER_WORDS = 8


@dataclass(frozen=True)
class Retrieval:
    """``rank`` directions are kept. A passage is a candidate from a cosine of
    ``cosine`` on, and a match if ``shared`` of the item's words come in order."""

    rank: int = 64
    cosine: float = 0.5
    shared: float = 0.65


class _Items:
    """Benchmark items and their vocabulary."""

    def __init__(self, ids: list, texts: list[str]):
        words = hash_words(pa.array(texts, pa.string()), lower_ascii=True)
        self.ids = ids
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        self.vocabulary = np.unique(words.hashes)
        # Pieces as long as a passage, each half overlapping the next.
        self.pieces = [(i, w[at:at + 2 * STRETCH]) for i, w in enumerate(self.words) if len(w)
                       for at in range(0, max(1, len(w) - STRETCH), STRETCH)]

    def features(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the vocabulary, and their numbers there."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        return known, at[known]


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The stretch of STRETCH words that each word is in, and each stretch's text."""
    counts = -(-np.diff(words.bounds) // STRETCH)
    before = np.cumsum(counts) - counts
    place = np.arange(len(words.hashes)) - words.bounds[words.text]
    return before[words.text] + place // STRETCH, np.repeat(np.arange(len(counts)), counts)


def _sums(table: np.ndarray, columns: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """For each of n groups, the sum of its columns of the table. The groups come
    in order. Sums run along the rows, where numpy adds neighbours in memory."""
    out = np.zeros((len(table), n), table.dtype)
    if len(groups):
        firsts = np.flatnonzero(np.diff(groups, prepend=-1))
        out[:, groups[firsts]] = np.add.reduceat(np.take(table, columns, axis=1), firsts, axis=1)
    return out


def _rarity(docs: DataFrame, items: _Items) -> np.ndarray:
    """Inverse document frequency of each word of the vocabulary, over all
    stretches of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, found, total = len(items.vocabulary), np.zeros(len(items.vocabulary), np.int64), 0
        for batch in slices(batches):
            words = hash_words(batch.column("text"), lower_ascii=True)
            stretch, texts = _stretches(words)
            known, feature = items.features(words.hashes)
            found += np.bincount(np.unique(stretch[known] * size + feature) % size, minlength=size)
            total += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array([*range(size), -1]), pa.array([*found.tolist(), total])], ["feature", "n"])

    counts = dict(docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect())
    seen = np.array([counts.get(i, 0) for i in range(len(items.vocabulary))])
    return np.log((counts.get(-1, 0) + 1) / (seen + 1)).astype(np.float32) + np.float32(0.01)


def _directions(docs: DataFrame, items: _Items, rarity: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of the passages' main directions, one row per word.

    With A the table of passages by words, each task multiplies its rows into
    (A'A)R for one random R, and the sums span the leading right singular
    vectors. Cosines don't depend on which basis of that space is used."""
    size = len(items.vocabulary)
    rank = min(rank, size)
    start = np.ascontiguousarray((np.random.default_rng(5).standard_normal((size, rank)) * rarity[:, None]).T, np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, size))
        for batch in slices(batches):
            words = hash_words(batch.column("text"), lower_ascii=True)
            stretch, texts = _stretches(words)
            known, feature = items.features(words.hashes)
            seen = _sums(start, feature, stretch[known], len(texts))
            order = np.argsort(feature, kind="stable")
            total += _sums(seen, stretch[known][order], feature[order], size)
        total *= rarity
        cells = pa.FixedSizeListArray.from_arrays(pa.array(total.T.ravel()), rank).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), cells], ["feature", "row"])

    rows = (docs.select("text").mapInArrow(multiply, "feature long, row array<double>")
            .groupBy("feature").agg(F.array(*[F.sum(F.col("row")[i]) for i in range(rank)])).collect())
    product = np.zeros((size, rank))
    for feature, row in rows:
        product[feature] = row
    return np.linalg.qr(product)[0]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (b == word)))
    return int(best[-1])


def _unit(columns: np.ndarray) -> np.ndarray:
    return (columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-9)).astype(np.float32)


def _find(docs: DataFrame, items: _Items, rarity: np.ndarray, basis: np.ndarray, settings: Retrieval, id_type: str) -> DataFrame:
    latent = np.ascontiguousarray((basis * rarity[:, None]).T, np.float32)
    numbers = [items.features(piece)[1] for _, piece in items.pieces]
    pieces = _unit(np.column_stack([latent[:, f].sum(axis=1) for f in numbers]))
    wanted = [items.features(item)[1] for item in items.words]
    rarest = [np.unique(f[np.argsort(-rarity[f], kind="stable")[:ANSWER_WORDS]]) for f in numbers]
    # Which pieces a word is an answer of: those from answer_starts[word] on, answer_counts[word] of them.
    answers = np.concatenate(rarest)
    answer_pieces = np.repeat(np.arange(len(rarest)), [len(f) for f in rarest])[np.argsort(answers, kind="stable")]
    answer_counts = np.bincount(answers, minlength=len(rarity))
    answer_starts = np.cumsum(answer_counts) - answer_counts
    owner = np.array([i for i, _ in items.pieces])

    def matches(batch: pa.RecordBatch) -> dict[tuple[int, int], float]:
        words = hash_words(batch.column("text"), lower_ascii=True)
        stretch, texts = _stretches(words)
        if not len(texts):
            return {}
        known, feature = items.features(words.hashes)
        halves = _sums(latent, feature, stretch[known], len(texts) + 1)
        joined = np.append(texts[1:] == texts[:-1], False)
        passages = _unit(halves[:, :-1] + halves[:, 1:] * joined)
        counts = answer_counts[feature]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(answer_starts[feature] - ends + counts, counts)
        held = np.zeros((len(texts) + 1, len(owner)), bool)
        held[np.repeat(stretch[known], counts), answer_pieces[at]] = True
        held = held[:-1] | (held[1:] & joined[:, None])
        passage, piece = np.nonzero((passages.T @ pieces >= settings.cosine) & held)
        found: dict[tuple[int, int], float] = {}
        starts = np.searchsorted(stretch, np.arange(len(texts)))
        # Words by their number in the vocabulary; one number more stands for all others.
        numbered = np.full(len(words.hashes), len(rarity))
        numbered[known] = feature
        present = np.zeros(len(rarity) + 1, bool)
        for p, i in {(int(p), int(owner[q])) for p, q in zip(passage, piece)}:
            text, item = int(texts[p]), wanted[i]
            around = numbered[max(words.bounds[text], starts[p] - len(item)):
                              min(words.bounds[text + 1], starts[p] + 2 * STRETCH + len(item))]
            present[around] = True
            common = np.count_nonzero(present[item])
            present[around] = False
            if common / len(item) >= settings.shared:
                shared = common_subsequence(item, around) / len(item)
                if shared >= max(settings.shared, found.get((text, i), 0)):
                    found[text, i] = shared
        return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = matches(batch)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([t for t, _ in found])), pa.array([items.ids[i] for _, i in found], pa.int64()),
                     pa.array(found.values(), pa.float64())], ["doc_id", "item_id", "shared"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, item_id long, shared double")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, settings: Retrieval = Retrieval()) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold an item of ``benchmark``
    (``item_id``, ``text``): ``doc_id, item_id, shared``, the last the share of the
    item's words that the document has in the same order and in one place.

    Items are searched for ITEMS_AT_ONCE at a time, which bounds what tasks hold.
    Null and blank texts match nothing; letters of ASCII count without case. Rows
    that repeat a document give repeated results."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"doc_id {id_type}, item_id long, shared double")
    held: list = []

    def search() -> DataFrame:
        items = _Items([i for i, _ in held], [t for _, t in held])
        rarity = _rarity(docs, items)
        return found.union(_find(docs, items, rarity, _directions(docs, items, rarity, settings.rank), settings, id_type))

    for row in benchmark.select("item_id", "text").where(r"text RLIKE '[^ \\t-\\r]'").toLocalIterator():
        held.append(tuple(row))
        if len(held) == ITEMS_AT_ONCE:
            found, held = search(), []
    return search() if held else found
