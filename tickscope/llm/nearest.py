"""Approximate nearest neighbours by Euclidean distance, with an inverted multi-index.

Either half of the vectors is quantised by its own centroids; a pair of centroids is a cell of
the index. A query walks the cells by the sum of its halves' distances to the two centroids,
nearest first, with a heap. The first cells give it a radius that holds enough neighbours; it
then goes on as far as cells may hold nearer ones, and every entry of the cells it visits is
compared exactly. How far that is beyond the radius is learned from true neighbours in a sample,
so clustered vectors need few cells and vectors without any structure many.

Equal vectors are one entry, so copies cost nothing. Cells and their visitors are split into
parts of bounded size, which Spark brings together by key.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import fetch_numbers, keep, read_table

#: Vectors that centroids and slack are learned from.
SAMPLE = 16384
#: Mean entries of a cell, until the index has MAX_CENTROIDS squared cells.
CELL_ENTRIES = 256
MAX_CENTROIDS = 1024
#: Entries that a query compares before it has a radius.
FIRST_ENTRIES = 1024
#: Entries and queries that are compared in one group.
PART = 4096
#: Share of the sample's true neighbours that the slack must reach.
REACH = 0.98


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1), 0)


def find_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spread rows of ``x``; a centroid without rows stays."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = squared_distances(x, centroids).argmin(axis=1)
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass
class MultiIndex:
    """Centroids of both halves, the entries per cell and the slack of the second walk."""

    left: np.ndarray
    right: np.ndarray
    entries: np.ndarray
    slack: float = 0.0

    @classmethod
    def learn(cls, x: np.ndarray, k: int, neighbours: int) -> MultiIndex:
        half = x.shape[1] // 2
        made = cls(find_centroids(x[:, :half], k), find_centroids(x[:, half:], k), np.zeros(k * k, dtype=np.int64))
        probes = x[:: len(x) // 256 + 1]
        distances = squared_distances(probes, x)
        near = np.argsort(distances, axis=1)[:, : neighbours + 1]
        a, b = made.halves(probes)
        cells = made.cells(x)[near]
        sums = np.take_along_axis(a, cells // k, axis=1) + np.take_along_axis(b, cells % k, axis=1)
        made.slack = float(np.quantile(sums - np.take_along_axis(distances, near, axis=1), REACH))
        return made

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each vector to their centroids."""
        half = x.shape[1] // 2
        return squared_distances(x[:, :half], self.left), squared_distances(x[:, half:], self.right)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(axis=1) * len(self.right) + b.argmin(axis=1)

    def walk(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells that have entries, by the sum of a query's distances ``a`` and ``b``."""
        by_a, by_b = np.argsort(a), np.argsort(b)
        a, b = a[by_a], b[by_b]
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            total, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            cell = int(by_a[i] * len(b) + by_b[j])
            if self.entries[cell]:
                yield total, cell


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that have a distance: no null, zero or non-finite ones, all of the most frequent length."""
    rows = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector")).dropna()
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)

    rows = rows.where((F.size("vector") == (length.n if length else 0)) & ~F.exists("vector", broken))
    return rows.where(F.exists("vector", lambda x: x != 0))


def _visits(queries: DataFrame, index: MultiIndex, again: bool) -> DataFrame:
    """The cells that each query visits: the first ones, or those after them within its radius."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = index.halves(_matrix(batch["vector"])) if batch.num_rows else ([], [])
            reach = batch["radius"].to_numpy() ** 2 + index.slack
            rows, cells = [], []
            for row, (a, b) in enumerate(zip(*halves, strict=True)):
                met = 0
                for total, cell in index.walk(a, b):
                    first = met < FIRST_ENTRIES
                    met += index.entries[cell]
                    if not first and (not again or total > reach[row]):
                        break
                    if first != again:
                        rows.append(row)
                        cells.append(cell)
                if len(rows) > PART:
                    yield send(batch, rows, cells)
                    rows, cells = [], []
            yield send(batch, rows, cells)

    def send(batch: pa.RecordBatch, rows: list[int], cells: list[int]) -> pa.RecordBatch:
        met = batch.take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), *met.columns], names=["cell", *met.schema.names])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.select("query", "vector", "radius").mapInArrow(run, f"cell long, query long, vector {kind}, radius double")


def _compare(visits: DataFrame, entries: DataFrame, neighbours: int) -> DataFrame:
    """The nearest entries of each query among the cells that it visits, with exact distances."""

    def nearest(queries: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and found.num_rows:
            x, ids = _matrix(found["vector"]), found["ids"].to_pylist()
            for name, radius, vector in zip(queries["query"].to_pylist(), queries["radius"].to_pylist(), _matrix(queries["vector"]), strict=True):
                distance = np.sqrt(((x - vector) ** 2).sum(axis=1))
                limit = np.partition(distance, neighbours - 1)[neighbours - 1] if len(x) > neighbours else math.inf
                close = np.flatnonzero(distance <= min(limit, radius))
                own = sorted((distance[k], i) for k in close for i in ids[k])
                rows += [(name, i, d) for d, i in own[:neighbours]]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query", "id", "distance"])

    def parts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("parts"))

    cells = parts(entries).join(parts(visits).withColumnRenamed("parts", "visitor_parts"), "cell")
    every = {name: F.explode(F.sequence(F.lit(1), name)) for name in ("parts", "visitor_parts")}
    own = {name: F.pmod(F.xxhash64("vector"), name) + 1 for name in every}
    key = ["cell", "part", "visitor_part"]
    left = visits.join(cells, "cell").withColumns({"part": every["parts"], "visitor_part": own["visitor_parts"]})
    right = entries.join(cells, "cell").withColumns({"part": own["parts"], "visitor_part": every["visitor_parts"]})
    left, right = left.select(*key, "query", "radius", "vector"), right.select(*key, "ids", "vector")
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(nearest, "query long, id long, distance double")


def _first(rows: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each key, numbered from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def find_neighbours(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` (over column ``id``) holds.

    Returns query_id, rank (from 1), vec_id and score, the exact Euclidean distance; equally
    near rows by id. Queries have fewer rows if there are fewer others. Rows with a null id, or
    a vector that is null, zero, of an unusual length or holds null or non-finite components,
    take no part. Repeated rows count once; an id with several vectors is as near as its nearest.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    # One more than k: a query meets itself. Copies beyond that are never among the nearest.
    copies = _first(vectors.distinct(), "vector", ["id"], k + 1)
    entries = keep(copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    n = entries.count()
    order = F.xxhash64("vector", F.lit(1))
    share = F.pmod(order, F.lit(1 << 20)) <= (2 * SAMPLE << 20) // max(n, 1)
    sample = entries.where(share).orderBy(order).limit(SAMPLE).select("vector").toArrow()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _matrix(sample["vector"])
    centroids = min(math.ceil(math.sqrt(n / CELL_ENTRIES)), MAX_CENTROIDS, len(x))
    index = MultiIndex.learn(x, centroids, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(index.cells(_matrix(batch["vector"]))))

    kind = entries.schema["vector"].dataType.simpleString()
    entries = keep(entries.mapInArrow(place, f"vector {kind}, ids array<long>, cell long"), "cells")
    cells, sizes = fetch_numbers(entries.groupBy("cell").count())
    index.entries[cells] = sizes

    asked = vectors.where(is_query).select("id", F.xxhash64("vector").alias("query"), "vector")
    queries = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    start = queries.withColumn("radius", F.lit(math.inf))
    found = keep(_compare(_visits(start, index, again=False), entries, k + 1), "near")
    radius = _first(found, "query", ["distance", "id"], k + 1).groupBy("query").agg(
        F.when(F.count("*") > k, F.max("distance")).otherwise(math.inf).alias("radius"))
    more = _compare(_visits(queries.join(radius, "query"), index, again=True), entries, k + 1)
    near = found.union(more).groupBy("query", "id").agg(F.min("distance").alias("score"))
    near = _first(near, "query", ["score", "id"], k + 1).select("query", F.col("id").alias("vec_id"), "score")
    pairs = asked.select(F.col("id").alias("query_id"), "query").join(near, "query").where("vec_id <> query_id")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return _first(pairs, "query_id", ["score", "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest of every hundredth id."""
    return find_neighbours(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)
