"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is indexed by its leaf.
A query walks the tree best bin first: a priority queue holds the branches
seen so far by the distance to their centre, and the nearest is opened next.
The number of leaves to visit is widened on the sample until the neighbours
found reach the wanted recall against brute force.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch

SAMPLE = 20_000  # vectors that the tree is fitted and calibrated on
BRANCHES = 8
LEAF = 250  # sampled vectors in a leaf at most
RECALL = 0.95
BLOCK = 20_000  # candidates of a leaf that are compared at a time
QUERIES = 5_000  # and queries that they are compared with


@dataclass
class Tree:
    """Centres of the branches and, below them, further trees or leaves."""

    centres: np.ndarray
    below: list = field(default_factory=list)

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centre each time."""
        out = np.zeros(len(vectors), np.int64)
        nearest = _nearest(vectors, self.centres)
        for i, below in enumerate(self.below):
            own = nearest == i
            out[own] = below.leaf(vectors[own]) if isinstance(below, Tree) else below
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue, n = [(0.0, 0, self)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Tree):
                yield node
                continue
            for distance, below in zip(((node.centres - query) ** 2).sum(axis=1).tolist(), node.below):
                n += 1
                heapq.heappush(queue, (distance, n, below))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF, seed: int = 1) -> Tree:
    """Split by k-means until leaves are small or all alike."""
    random, leaves = np.random.default_rng(seed), iter(range(1 << 62))

    def split(own: np.ndarray) -> Tree | int:
        different = np.unique(own, axis=0) if len(own) > leaf else own[:1]
        if len(different) < 2:
            return next(leaves)
        centres = different[random.permutation(len(different))[:branches]].copy()
        for _ in range(12):
            nearest = _nearest(own, centres)
            for i in range(len(centres)):
                if (mine := nearest == i).any():
                    centres[i] = own[mine].mean(axis=0)
        nearest = _nearest(own, centres)
        used = np.unique(nearest)
        if len(used) < 2:
            return next(leaves)
        return Tree(centres[used], [split(own[nearest == i]) for i in used])

    root = split(vectors)
    return root if isinstance(root, Tree) else Tree(np.zeros((1, vectors.shape[1])), [root])


def leaves_to_visit(tree: Tree, vectors: np.ndarray, k: int, recall: float = RECALL, queries: int = 300) -> int:
    """Widen the visit until, over sampled queries, that share of the true k
    nearest neighbours lies in the visited leaves."""
    leaf, needed = tree.leaf(vectors), []
    for i in np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int):
        distance = ((vectors - vectors[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[:min(k, len(vectors) - 1)]
        order = {x: n for n, x in enumerate(tree.visit(vectors[i]), 1)}
        needed.extend(order[x] for x in leaf[near].tolist())
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _leaves(tree: Tree, query: np.ndarray, sizes: dict[int, int], visits: int, least: int) -> list[int]:
    """The nearest leaves: as many as calibrated, and more until they hold
    enough candidates."""
    found, held = [], 0
    for leaf in tree.visit(query):
        if leaf in sizes:
            found.append(leaf)
            held += sizes[leaf]
        if len(found) >= visits and held >= least:
            break
    return found


def _compared(indexed: DataFrame, asked: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """The ``k`` nearest candidates in each leaf that a query visits, no
    farther than its limit.  Leaves are cut into blocks and their queries into
    parts, so that no task holds more than one of each."""
    spark = indexed.sparkSession
    wanted = dict(asked.groupBy("leaf").count().collect())
    cuts = spark.createDataFrame(
        [(leaf, -(-n // BLOCK), -(-wanted[leaf] // QUERIES)) for leaf, n in sizes.items() if leaf in wanted], "leaf long, blocks int, parts int")
    group = ["leaf", "block", "part"]

    def dealt(table: DataFrame, own: str, pieces: str, other: str, others: str) -> DataFrame:
        table = table.join(F.broadcast(cuts), "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), pieces).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))

    candidates = dealt(indexed, "block", "blocks", "part", "parts").select(*group, "vec_id", "embedding")
    queries = dealt(asked, "part", "parts", "block", "blocks").select(*group, "vec_id", "embedding", "limit")

    def compare(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        queries, found, scores = [], [], []
        if len(block) and len(wanted):
            block = block.sort_values("vec_id")
            ids, points = block["vec_id"].to_numpy(), _matrix(block["embedding"])
            for query, at, limit in zip(wanted["vec_id"], wanted["embedding"], wanted["limit"]):
                score = np.sqrt(((points - np.asarray(at, np.float64)) ** 2).sum(axis=1))
                near = np.flatnonzero((score <= limit) & (ids != query) & np.isfinite(score))
                best = near[np.argsort(score[near], kind="stable")[:k]]
                queries.append(np.full(len(best), query))
                found.append(ids[best])
                scores.append(score[best])
        none = [np.empty(0)]
        return pd.DataFrame({"query_id": np.concatenate(queries or none), "vec_id": np.concatenate(found or none), "score": np.concatenate(scores or none)})

    return candidates.groupBy(*group).cogroup(queries.groupBy(*group)).applyInPandas(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL,
                       sample: int = SAMPLE) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance.

    ``vectors`` and ``queries`` have vec_id and embedding; other columns are
    ignored.  A query's own id is no candidate for it.  Returns query_id,
    rank from 1, vec_id and score, the distance in double precision; ties go
    to the smaller vec_id, and there are fewer rows where there are fewer
    candidates.  Vectors that are null, all zero, of another length than most
    or hold null or non-finite components take no part, nor do rows without
    an id; of rows that repeat an id and a vector, one does.  Without vectors
    the result is empty.
    """
    scratch = Scratch(spark, "neighbours")
    result = "query_id long, rank int, vec_id long, score double"

    def usable(table: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad & F.exists("embedding", lambda x: x != 0)))

    vectors, queries = usable(vectors), usable(queries)
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], result)
    vectors, queries = (x.where(F.size("embedding") == length.n) for x in (vectors, queries))
    # The rows with the smallest hashes: a random sample that reruns share.
    fitted = np.array([x.embedding for x in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toLocalIterator()])
    tree = fit_tree(fitted)
    visits = leaves_to_visit(tree, fitted, k, recall)

    @F.pandas_udf("long")
    def leaf_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(_matrix(embedding)))

    indexed = scratch.keep(vectors.dropDuplicates(["vec_id", "embedding"]).withColumn("leaf", leaf_of("embedding")), "index")
    sizes = dict(indexed.groupBy("leaf").count().collect())  # at most one row per sampled vector

    @F.pandas_udf("array<long>")
    def leaves_near(embedding: pd.Series) -> pd.Series:
        return pd.Series([_leaves(tree, x, sizes, visits, k + 1) for x in _matrix(embedding)])

    asked = queries.dropDuplicates(["vec_id", "embedding"]).select("vec_id", "embedding", F.posexplode(leaves_near("embedding")).alias("visit", "leaf"))
    asked = scratch.keep(asked, "asked")
    # The nearest leaf first; the others then return only what is nearer.
    nearest = scratch.keep(_compared(indexed, asked.where("visit = 0").withColumn("limit", F.lit(float("inf"))), sizes, k), "nearest")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    limits = nearest.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("limit"))
    others = asked.where("visit > 0").join(limits, "vec_id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
    near = nearest.unionAll(_compared(indexed, others, sizes, k)).distinct()
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
