"""Approximate nearest neighbours by inner product, over balanced posting lists.

Centroids are fitted on a bounded sample, all vectors are put on the lists of
the centroids they are near to, and those on a border go on several. Centroids
form a graph of neighbours, held in memory, that leads from any centroid to the
ones nearest to a vector. A query reads the lists whose centroids are at most a
ratio farther than its nearest one; the ratio is measured on the sample.

Lists are dealt into a fixed number of groups. A task holds a block of queries and
lets the vectors of one group stream past them, so that each query leaves one best
selection per group, however many lists it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import cut_lineage

BLOCK = 65_536
GROUPS = 24
WAITING = 1 << 20


@dataclass(frozen=True)
class ListSettings:
    """``sample_rows`` fit the centroids. There is one list per ``list_rows``
    vectors, up to ``most_lists``, which bounds what is broadcast. ``border`` is the
    ratio of distances up to which a vector is stored on more lists, ``copies`` at
    most. Queries reach as far as ``found`` of the nearest vectors in the sample need."""

    sample_rows: int = 20_000
    list_rows: int = 256
    most_lists: int = 4096
    border: float = 1.03
    copies: int = 3
    found: float = 0.95
    links: int = 24


class CentroidGraph:
    """Centroids, each linked to its nearest ones."""

    def __init__(self, centroids: np.ndarray, links: int, sample: np.ndarray):
        self.centroids = centroids
        #: A vector that lies on its centroid has no ratio to go by; it looks as far as the mean one does.
        self.usual = np.mean([self._distances(part).min(axis=1).mean() for part in np.array_split(sample, -(-len(sample) // 1024))])
        near = np.argsort(self._distances(centroids), axis=1, kind="stable")[:, 1:links + 1]
        ring = (np.arange(len(centroids)) + 1) % len(centroids)  # keeps the graph in one piece
        self.links = np.column_stack([near, ring])

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(axis=1)[:, None] + (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        return np.sqrt(np.maximum(squares, 0))

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distance from each vector to the centroids found within ``ratio`` of the
        nearest, and infinity for the others. The walk visits the nearest centroid
        not visited yet for as long as that is within the ratio."""
        rows = np.arange(len(vectors))
        found = np.full((len(vectors), len(self.centroids)), np.inf)
        waiting = found.copy()
        entries = np.linspace(0, len(self.centroids) - 1, min(16, len(self.centroids)), dtype=int)
        found[:, entries] = waiting[:, entries] = np.linalg.norm(vectors[:, None] - self.centroids[entries], axis=2)
        while len(rows):
            at = waiting[rows].argmin(axis=1)
            going = waiting[rows, at] <= ratio * np.maximum(found[rows].min(axis=1), self.usual)
            rows, at = rows[going], at[going]
            waiting[rows, at] = np.inf
            next_ones = self.links[at]
            owner, place = np.nonzero(np.isinf(found[rows[:, None], next_ones]))
            r, c = rows[owner], next_ones[owner, place]
            found[r, c] = waiting[r, c] = np.linalg.norm(vectors[r] - self.centroids[c], axis=1)
        return np.where(found <= ratio * np.maximum(found.min(axis=1, keepdims=True), self.usual), found, np.inf)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """K-means in which a centroid with many vectors looks farther away."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    burden = np.zeros(lists)
    for _ in range(rounds):
        squares = (centroids**2).sum(axis=1) - 2 * sample @ centroids.T
        nearest = (squares + burden).argmin(axis=1)
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
        burden += 0.05 * squares.std() * (counts * lists / len(sample) - 1)
    return centroids


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be searched: an id, and a vector that
    is not zero and has only finite components. Where lengths differ, the most
    common one counts."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _with_lists(vectors: DataFrame, graph: CentroidGraph, largest: float, ratio: float, most: int, stored: bool) -> DataFrame:
    """Vectors with the lists they are stored on, or those that a query reads.
    ``largest`` is the greatest squared length of any stored vector."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for frame in (whole[i:i + 1024] for i in range(0, len(whole), 1024)):
                points = np.stack(frame["vector"].to_numpy())
                found = graph.within(_lifted(points, largest) if stored else _as_long(points, largest), ratio)
                order = np.argsort(found, axis=1, kind="stable")[:, :most]
                chosen = [o[np.isfinite(f[o])] for o, f in zip(order, found)]
                yield frame.assign(lists=chosen)
    return vectors.select("head", "vector").mapInPandas(rows, "head long, vector array<double>, lists array<int>")


def _lifted(points: np.ndarray, largest: float) -> np.ndarray:
    """Stored vectors with a further coordinate that brings all to the same length, so
    that the nearest to a query are those of largest inner product."""
    return np.column_stack([points, np.sqrt(np.maximum(largest - (points**2).sum(axis=1), 0))])


def _as_long(points: np.ndarray, largest: float) -> np.ndarray:
    """Queries stretched to that length, which changes no order of inner products."""
    return np.column_stack([points * np.sqrt(largest / (points**2).sum(axis=1, keepdims=True)), np.zeros(len(points))])


def measured_reach(points: np.ndarray, largest: float, graph: CentroidGraph, k: int, settings: ListSettings) -> float:
    """The ratio of distances within which queries from the sample find the wanted share
    of their nearest in the sample. In the whole table these are nearer still."""
    asking = points[:: max(1, len(points) // 256)]
    nearest = np.argsort(-asking @ points.T, axis=1)[:, :k + 1]
    distances = graph._distances(_as_long(asking, largest))
    distances /= np.maximum(distances.min(axis=1, keepdims=True), graph.usual)
    needed = []
    for ratios, near in zip(distances, nearest):
        on_lists = graph.within(_lifted(points[near], largest), settings.border)
        first = np.argsort(on_lists, axis=1, kind="stable")[:, :settings.copies]
        needed.append(np.where(np.isfinite(np.take_along_axis(on_lists, first, axis=1)), ratios[first], np.inf).min(axis=1))
    return max(1.0, float(np.quantile(np.concatenate(needed), settings.found)))


class _Selection:
    """A block of queries and the k stored vectors of largest inner product that each
    has met. Ties go to the lesser id."""

    def __init__(self, k: int):
        self.k, self.frames, self.queries = k, [], None

    def ask(self, frame: pd.DataFrame) -> None:
        self.frames.append(frame)

    def _start(self) -> None:
        asked = pd.concat(self.frames)
        self.heads, self.queries = asked["head"].to_numpy(), np.stack(asked["vector"].to_numpy())
        lists = asked["lists"].to_numpy()
        reader = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        lists = np.concatenate(lists)
        order = np.argsort(lists, kind="stable")
        self.lists, self.reader = lists[order], reader[order]
        self.bar = np.full(len(self.heads), -np.inf)
        self.found, self.waiting = [], 0

    def meet(self, number: int, heads: np.ndarray, vectors: np.ndarray) -> None:
        """Vectors of one list pass by the queries that read it."""
        if self.queries is None:
            self._start()
        readers = self.reader[np.searchsorted(self.lists, number):np.searchsorted(self.lists, number, side="right")]
        for some in np.array_split(readers, len(readers) * len(heads) // WAITING + 1):
            scores = self.queries[some] @ vectors.T
            query, stored = np.nonzero(scores >= self.bar[some][:, None])
            self.found.append((some[query], heads[stored], scores[query, stored]))
            self.waiting += len(query)
            if self.waiting > WAITING:
                self._settle()

    def _settle(self) -> None:
        query, head, score = (np.concatenate(column) for column in zip(*self.found))
        order = np.lexsort((head, query))  # a vector may be on several lists
        once = order[np.append(True, (np.diff(query[order]) != 0) | (np.diff(head[order]) != 0))[:len(order)]]
        order = once[np.lexsort((head[once], -score[once], query[once]))]
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.found, self.waiting = [(query[kept], head[kept], score[kept])], 0
        last = order[place == self.k - 1]
        self.bar[query[last]] = score[last]

    def best(self) -> pd.DataFrame:
        if self.queries is None or not self.found:
            return pd.DataFrame({"query": np.zeros(0, np.int64), "head": np.zeros(0, np.int64), "score": np.zeros(0)})
        self._settle()
        query, head, score = self.found[0]
        return pd.DataFrame({"query": self.heads[query], "head": head, "score": score})


def _search(stored: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """``query, head, score``: the k best of each group of lists for each query."""
    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, selection = None, None
        for frame in frames:
            for place, part in frame.groupby(["block", "group"], sort=False):
                if place != current:
                    if selection:
                        yield selection.best()
                    current, selection = place, _Selection(k)
                queries, vectors = part[part["list"] < 0], part[part["list"] >= 0]
                if len(queries):
                    selection.ask(queries)
                for number, rows in vectors.groupby("list", sort=False):
                    selection.meet(number, rows["head"].to_numpy(), np.stack(rows["vector"].to_numpy()))
        if selection:
            yield selection.best()

    blocks = -(-asking.count() // BLOCK)
    block = F.pmod(F.xxhash64("head"), F.lit(max(1, blocks))).alias("block")
    reads = asking.select("head", "vector", block, F.explode("lists").alias("list")).withColumn("group", F.col("list") % GROUPS)
    queries = reads.groupBy("block", "group", "head").agg(F.first("vector").alias("vector"), F.collect_list("list").alias("lists"))
    on_lists = stored.select("head", "vector", F.explode("lists").alias("list"))
    wanted = reads.select("block", "group", "list").distinct()
    passing = on_lists.join(F.broadcast(wanted), "list")
    both = queries.select("block", "group", F.lit(-1).alias("list"), "head", "vector", "lists").unionByName(
        passing.select("block", "group", "list", "head", "vector", F.lit(None).cast("array<int>").alias("lists")))
    return (both.repartition("block", "group").sortWithinPartitions("block", "group", "list")
            .mapInPandas(select, "query long, head long, score double"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, settings: ListSettings = ListSettings()) -> DataFrame:
    """The ``k`` vectors found of largest inner product for each query, without the
    query's own row: ``query_id, rank, vec_id, score``, ties to the lesser vec_id.

    ``vectors`` has ``vec_id, embedding``; ``queries`` has the ``vec_id`` of those to
    search for. Null and zero vectors and those with a null or non-finite component
    take no part. Rows of equal vectors are searched as one; the k+1 least ids of
    each are enough to answer any query, so many copies of a vector cost nothing."""
    usable = usable_vectors(vectors)
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = cut_lineage(usable.distinct().withColumn("n", rank).where(F.col("n") <= k + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                           .select(F.col("ids")[0].alias("head"), "vector", "ids"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, largest = distinct.agg(F.count("*"), F.max(squares)).first()
    asked = cut_lineage(usable.join(queries.select("vec_id").distinct(), "vec_id").join(distinct.select("head", "vector"), "vector")
                        .select(F.col("vec_id").alias("query_id"), F.col("head").alias("query")))
    if not n:
        return asked.select("query_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score"))
    sample = distinct.orderBy(F.xxhash64("head")).limit(settings.sample_rows).select("vector").toPandas()
    points = np.stack(sample["vector"].to_numpy())
    lifted = _lifted(points, largest)
    lists = int(min(settings.most_lists, len(points), max(1, n // settings.list_rows)))
    graph = CentroidGraph(balanced_centroids(lifted, lists), settings.links, lifted)
    reach = measured_reach(points, largest, graph, k, settings)

    stored = cut_lineage(_with_lists(distinct, graph, largest, settings.border, settings.copies, stored=True))
    asking = distinct.join(asked.select(F.col("query").alias("head")).distinct(), "head", "left_semi")
    found = cut_lineage(_search(stored, cut_lineage(_with_lists(asking, graph, largest, reach, lists, stored=False)), k + 1))
    # Queries far from everything may have read too few vectors. They read all lists.
    rich = found.groupBy("query").agg(F.countDistinct("head").alias("n")).where(F.col("n") >= min(k + 1, n)).select(F.col("query").alias("head"))
    poor = cut_lineage(asking.join(rich, "head", "left_anti").withColumn("lists", F.sequence(F.lit(0), F.lit(lists - 1))))
    if not poor.isEmpty():
        found = found.union(_search(stored, poor, k + 1))
    first = lambda *by: F.row_number().over(Window.partitionBy(by[0]).orderBy(F.desc("score"), by[1]))
    top = (found.groupBy("query", "head").agg(F.max("score").alias("score"))
           .withColumn("n", first("query", "head")).where(F.col("n") <= k + 1))
    return (asked.join(top, "query").join(distinct.select("head", "ids"), "head")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .withColumn("rank", first("query_id", "vec_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
