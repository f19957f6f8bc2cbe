"""Nearest neighbours of vectors, found with a forest of random-projection trees.

Each node of a tree splits its vectors at the median of their projections on a random line. A query goes down all
trees at once: a shared priority queue holds the branches it has not taken, nearest first, and gives it the next
leaf, of whichever tree. Vectors in the leaves it visits are compared exactly. How many leaves a query visits
follows from the data: some queries are compared with all vectors first, and the forest then visits as many
leaves as these needed to find nearly all their neighbours.

Trees are fitted on a bounded sample, and every vector is filed in a leaf of each tree. Vectors and visiting
queries meet by leaf; a task holds the vectors of one leaf, or of a part of a large one, and reads the queries in
a stream. Equal vectors are searched for once, and only the few with the smallest ids are filed, so a vector with very
many copies makes no large leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

TREES = 3
VECTORS_PER_LEAF = 1024
#: The trees are fitted on about so many vectors; a leaf gets at least ``SAMPLE_PER_LEAF`` of them.
SAMPLE = 1 << 15
SAMPLE_PER_LEAF = 16
#: Leaves are searched until about this share of the neighbours of ``TRIAL_QUERIES`` queries is found.
RECALL = 0.96
TRIAL_QUERIES = 256
#: A leaf with more vectors is split into parts of about this size.
VECTORS_PER_PART = 1 << 14
QUERIES_AT_ONCE = 1024
SEED = 7


@dataclass
class Forest:
    """Trees of equal depth: node ``i`` of a tree has the children ``2 * i + 1`` and ``2 * i + 2``.

    ``lines`` are unit vectors and ``cuts`` the medians, for each tree and inner node.
    """

    depth: int
    lines: np.ndarray
    cuts: np.ndarray

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        found = np.zeros((len(vectors), len(self.cuts)), np.int64)
        for tree, (lines, cuts) in enumerate(zip(self.lines, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, lines[node]) > cuts[node])
            found[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return found

    def visits(self, queries: np.ndarray, count: int) -> list[list[int]]:
        """The first ``count`` leaves for each query, from one queue of branches for all trees.

        A branch is as far away as the cuts that lie between it and the query.
        """
        trees, inner = len(self.cuts), self.leaves - 1
        if not inner:
            return [list(range(trees))[:count]] * len(queries)
        sides = queries @ self.lines.reshape(trees * inner, -1).T - self.cuts.reshape(-1)
        found = []
        for side in sides.tolist():
            queue, leaves = [(0.0, tree, 0) for tree in range(trees)], []
            while queue and len(leaves) < count:
                far, tree, node = heapq.heappop(queue)
                while node < inner:
                    apart = side[tree * inner + node]
                    near = 2 * node + 1 + (apart > 0)
                    heapq.heappush(queue, (far + apart * apart, tree, 4 * node + 3 - near))
                    node = near
                leaves.append(tree * self.leaves + node - inner)
            found.append(leaves)
        return found


def fit_forest(sample: np.ndarray, depth: int) -> Forest:
    """A forest of ``TREES`` trees; each line runs through two vectors of its node, drawn at random."""
    draw, inner = np.random.default_rng(SEED), (1 << depth) - 1
    lines, cuts = np.zeros((TREES, inner, sample.shape[1])), np.zeros((TREES, inner))
    for tree in range(TREES):
        members = [sample]
        for node in range(inner):
            own = members[node]
            a, b = own[draw.integers(len(own), size=2)] if len(own) else np.zeros((2, sample.shape[1]))
            line = a - b if (a != b).any() else draw.normal(size=sample.shape[1])
            lines[tree, node] = line / np.linalg.norm(line)
            along = own @ lines[tree, node]
            cuts[tree, node] = np.median(along) if len(own) else 0
            members += [own[along <= cuts[tree, node]], own[along > cuts[tree, node]]]
            members[node] = None
    return Forest(depth, lines, cuts)


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query as rows ``query number, vector number, distance``, by query and distance.

    Fast products pick the vectors, with some room for rounding; distances are then taken exactly. Equally near
    vectors are taken by their ``ids``.
    """
    apart = (vectors * vectors).sum(1) - 2 * (queries @ vectors.T)
    if len(ids) > k:
        bar = np.partition(apart, k - 1, axis=1)[:, k - 1 : k]
        query, found = np.nonzero(apart <= bar + 1e-9 * ((queries * queries).sum(1)[:, None] + np.abs(bar)))
    else:
        query, found = (x.reshape(-1) for x in np.indices(apart.shape))
    return _first(k, query, found, np.sqrt(((queries[query] - vectors[found]) ** 2).sum(1)), ids[found])


def _first(k: int, query: np.ndarray, found: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, score, query))
    query, found, score = query[order], found[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], found[keep], score[keep]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("ask").orderBy("score", "vec_id")
    return pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def usable(rows: DataFrame) -> DataFrame:
    """Rows ``vec_id, embedding`` that take part: with an id, and a vector of finite numbers that are not all 0."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _sample(rows: DataFrame, total: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``size`` of the ``total`` rows, chosen by a hash of their ids."""
    picked = rows.where(F.pmod(F.xxhash64(F.lit(SEED), "vec_id"), F.lit(max(1, total // size))) == 0).toArrow()
    ids = picked["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], _matrix(picked["embedding"].combine_chunks())[order]


def leaves_to_visit(rows: DataFrame, asks: DataFrame, forest: Forest, k: int) -> int:
    """How many leaves lead to ``RECALL`` of the true neighbours of about ``TRIAL_QUERIES`` queries.

    All vectors are compared with these queries. Each task keeps only the nearest it has seen.
    """
    ids, trial = _sample(asks, asks.count(), TRIAL_QUERIES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, near = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        leaves = np.zeros((0, TREES), np.int64)
        for batch in batches:
            own, names = _matrix(batch["embedding"]), batch["vec_id"].to_numpy()
            q, found, s = nearest(trial, own, names, k) if len(names) and len(ids) else (query[:0], near[:0], score[:0])
            query, score, near = np.append(query, q), np.append(score, s), np.append(near, names[found])
            leaves = np.concatenate([leaves, forest.leaves_of(own)[found]])
            query, kept, score = _first(k, query, np.arange(len(query)), score, near)
            near, leaves = near[kept], leaves[kept]
        filed = pa.array(leaves.tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(near), pa.array(score), filed], ["ask", "vec_id", "score", "leaves"])

    true = _best(rows.mapInArrow(compare, "ask bigint, vec_id bigint, score double, leaves array<bigint>"), k).collect()
    place = {i: {leaf: n for n, leaf in enumerate(v, 1)} for i, v in zip(ids.tolist(), forest.visits(trial, forest.leaves * TREES))}
    needed = sorted(min(place[r["ask"]][leaf] for leaf in r["leaves"]) for r in true if r["ask"] != r["vec_id"])
    return needed[math.ceil(RECALL * len(needed)) - 1] if needed else 1


def search_leaves(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each query in each leaf; the rows of a leaf follow each other, vectors before queries."""
    here, ids, own = None, [], []
    for batch in batches:
        places = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("leaf", "part", "asks")], 1)
        cuts = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if start == end:
                continue
            leaf, part, asks = places[start].tolist()
            if (leaf, part) != here:
                here, ids, own = (leaf, part), [], []
            some, found = batch["vec_id"].to_numpy()[start:end], _matrix(batch["embedding"].slice(start, end - start))
            if not asks:
                ids.append(some), own.append(found)
            elif ids:
                ids, own = [np.concatenate(ids)], [np.concatenate(own)]
                for at in range(0, len(some), QUERIES_AT_ONCE):
                    query, near, score = nearest(found[at : at + QUERIES_AT_ONCE], own[0], ids[0], k)
                    columns = [pa.array(some[at + query]), pa.array(ids[0][near]), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, ["ask", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest ``vectors`` found for each of the ``queries``.

    Both have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance in double precision; equally near
    vectors are ranked by ``vec_id``; a query never finds its own id. Null, zero and non-finite vectors take
    no part, nor do rows without an id or with a vector of another length than most. Repeated rows count once.
    An id with several different vectors takes part with each of them, so it can have several ranks.
    Other columns are ignored.
    """
    rows, queries = usable(vectors), usable(queries)
    size = F.size("embedding").alias("size")
    most = rows.groupBy(size).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    total, length = (most["n"], most["size"]) if most else (0, 0)
    single = all(x.schema["embedding"].dataType.simpleString() == "array<float>" for x in (rows, queries))
    vector = "array<float>" if single else "array<double>"
    rows, queries = (
        x.where(F.size("embedding") == length).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(vector)) for x in (rows, queries)
    )
    queries = queries.distinct()
    asks = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding"))
    sample = np.unique(_sample(rows, total, SAMPLE)[1], axis=0)
    depth = min(math.ceil(math.log2(max(1, total / VECTORS_PER_LEAF))), int(math.log2(max(1, len(sample) / SAMPLE_PER_LEAF))))
    forest = fit_forest(sample, depth)
    count = leaves_to_visit(rows, asks, forest, k + 1)
    parts = max(1, math.ceil(total / forest.leaves / VECTORS_PER_PART))

    # Of equal vectors, only the k + 1 with the smallest ids can be among the nearest of any query.
    alike = Window.partitionBy("_hash", "embedding").orderBy("vec_id")
    rows = rows.withColumn("_hash", F.xxhash64("embedding")).withColumn("_n", F.dense_rank().over(alike)).where(F.col("_n") <= k + 1)
    rows = rows.dropDuplicates(["_hash", "embedding", "vec_id"])

    def placed(batch: pa.RecordBatch, row: np.ndarray, leaf: np.ndarray, part: np.ndarray, asks: bool) -> pa.RecordBatch:
        chosen = batch.take(pa.array(row))
        columns = [pa.array(leaf), pa.array(part.astype(np.int64)), pa.array(np.full(len(row), asks)), chosen["vec_id"], chosen["embedding"]]
        return pa.RecordBatch.from_arrays(columns, ["leaf", "part", "asks", "vec_id", "embedding"])

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves_of(_matrix(batch["embedding"])).reshape(-1)
            yield placed(batch, np.repeat(np.arange(len(batch)), TREES), leaves, np.repeat(batch["_hash"].to_numpy() % parts, TREES), False)

    def file_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.slice(start, 64)
                visits = np.array(forest.visits(_matrix(some["embedding"]), count))
                row = np.repeat(np.arange(len(some)), visits.shape[1] * parts)
                yield placed(some, row, np.repeat(visits.reshape(-1), parts), np.tile(np.arange(parts), visits.size), True)

    filed = f"leaf bigint, part bigint, asks boolean, vec_id bigint, embedding {vector}"
    met = rows.select("vec_id", "embedding", "_hash").mapInArrow(file_vectors, filed).unionByName(asks.mapInArrow(file_queries, filed))
    met = met.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
    pairs = met.mapInArrow(lambda batches: search_leaves(batches, k + 1), "ask bigint, vec_id bigint, score double")
    pairs = _best(pairs.distinct(), k + 1)  # several trees can lead to the same vector
    near = pairs.groupBy("ask").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    near = near.join(asks.select(F.col("vec_id").alias("ask"), "embedding"), "ask").select("embedding", "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    found = queries.withColumnRenamed("vec_id", "query_id").join(near, "embedding").select("query_id", F.posexplode(others).alias("at", "one"))
    return found.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of each hundredth one, by ``vec_id``."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
