"""Nearest vectors by largest inner product, from a forest of random-projection trees.

Equal vectors are one class, so copies are indexed and searched once. A tree halves the vectors again and again, each
level along a random direction of its own, at the median of a node's sample. All vectors are in every tree.

A query goes through all trees with one priority queue of branches, nearest first: a branch costs the squared
distance from the query to the cuts that part it from the query. The first leaves give ``k`` good candidates, and so a
radius that holds the ``k`` nearest. Of a difference between two vectors, random directions see their share of its squared
length; so in a second turn the queue is read on up to ``SLACK`` times that share of the radius, and what lies further is
not read. Leaves therefore follow the data: few for clustered vectors, most of them where vectors have no
structure. Candidates are ranked by their exact inner products.

Branches are dealt over tasks in buckets of neighbouring leaves, and the queries that meet in one bucket in blocks, so that no
task holds more than a bucket and a block.

Defined cases: vectors that are null, empty, zero or hold null, NaN or infinite components take no part, nor do those of another
length than most; rows that repeat an id and vector count once; with fewer than ``k`` candidates all are returned; an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.session import table_path

TREES = 2
LEAF_ROWS = 1024
SLACK = 0.45
FIRST_LEAVES = 8
SAMPLE_ROWS = 1 << 16  # the trees' cuts are fitted to about as many vectors at most
NODE_SAMPLE = 8  # sampled vectors that a node needs for cuts of its own
BUCKET_LEAVES = 4  # as a power of two
BLOCK_QUERIES = 10_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


class Forest:
    """Cuts of all trees. Inner products are turned into distances by one more component that gives all vectors equal length."""

    def __init__(self, sample: np.ndarray, longest: float, depth: int, trees: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest, self.depth, self.trees = longest, depth, trees
        points = self.points(sample)
        self.size = points.shape[1]
        self.own = min(depth, max(0, int(np.log2(max(1, len(sample) / NODE_SAMPLE)))))  # levels whose nodes have their own cuts
        self.directions, self.cuts = [], []
        for _ in range(trees):
            bases = [np.linalg.qr(rng.normal(size=(self.size, self.size)))[0] for _ in range(-(-depth // self.size))]
            directions = np.concatenate([np.zeros((self.size, 0)), *bases], axis=1)[:, :depth]
            seen, node, cuts = points @ directions, np.zeros(len(points), np.int64), []
            for level in range(depth):
                values = pd.Series(seen[:, level])
                median = values.groupby(node).median().reindex(np.arange(1 << min(level, self.own)))
                cuts.append(median.fillna(values.median()).to_numpy())
                if level < self.own:
                    node = 2 * node + (seen[:, level] > cuts[-1][node])
            self.directions.append(directions)
            self.cuts.append(cuts)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The leaf of every vector, by tree."""
        out, points = [], self.points(vectors)
        for directions, cuts in zip(self.directions, self.cuts):
            seen, node = points @ directions, np.zeros(len(points), np.int64)
            for level, cut in enumerate(cuts):
                node = 2 * node + (seen[:, level] > cut[node >> max(0, level - self.own)])
            out.append(node)
        return out

    def search(self, query: np.ndarray):
        """Leaves of all trees as (cost, tree, leaf), nearest first, for a query of any length but zero."""
        point = np.append(query / np.linalg.norm(query), 0.0)
        seen = [(point @ d).tolist() for d in self.directions]
        queue = [(0.0, tree, 0, 0) for tree in range(self.trees)]
        while queue:
            cost, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                gap = seen[tree][level] - self.cuts[tree][level].item(node >> max(0, level - self.own))
                heapq.heappush(queue, (cost + gap * gap, tree, level + 1, 2 * node + (gap <= 0)))
                node, level = 2 * node + (gap > 0), level + 1
            yield cost, tree, node

    def reach(self, query: np.ndarray, score: float) -> float:
        """The cost up to which branches are read, once ``k`` vectors with at least this inner product are known."""
        distance = 2 - 2 * score / (np.linalg.norm(query) * self.longest)
        return SLACK * distance * min(1.0, self.depth / self.size) + 1e-9


def _probes(asking: DataFrame, forest: Forest, kind: str) -> DataFrame:
    """The buckets that each query (node, vector, floor) reads, with the leaves in them: the first few leaves of the
    queue where ``floor`` is null, and else those after them within reach."""

    def probe(batches):
        for batch in batches:
            rows, vectors = [], _matrix(batch.column(1))
            for i, (query, floor) in enumerate(zip(vectors, batch.column(2).to_pylist())):
                limit, found = np.inf if floor is None else forest.reach(query, floor), {}
                for turn, (cost, tree, leaf) in enumerate(forest.search(query)):
                    if cost > limit or (floor is None and turn == FIRST_LEAVES):
                        break
                    if floor is None or turn >= FIRST_LEAVES:
                        found.setdefault((tree, leaf >> BUCKET_LEAVES), []).append(leaf)
                rows += [(i, tree, bucket, leaves) for (tree, bucket), leaves in found.items()]
            i, tree, bucket, leaves = zip(*rows) if rows else ((),) * 4
            picked = batch.take(pa.array(i, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree, pa.int32()), pa.array(bucket, pa.int64()), pa.array(leaves, pa.list_(pa.int64())), *picked.columns],
                ["tree", "bucket", "leaves", "node", "vector", "floor"])

    return asking.select("node", "vector", "floor").mapInArrow(
        probe, f"tree int, bucket long, leaves array<long>, node long, vector {kind}, floor double")


def _best_in_bucket(k: int):
    """The ``k`` best candidates of every query among the leaves that it reads, none below its floor."""

    def score(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(members):
            queries, vectors = (np.stack(side["vector"].to_numpy()).astype(np.float64) for side in (asking, members))
            floors = asking["floor"].fillna(-np.inf).to_numpy()
            reads = pd.Series(asking["leaves"].to_numpy()).explode()
            reads = {leaf: part.index.to_numpy() for leaf, part in reads.groupby(reads.astype("int64"))}
            for leaf, part in members.groupby("leaf").indices.items():
                who, names = reads.get(leaf, np.zeros(0, np.int64)), members["node"].to_numpy()[part]
                for at in range(0, len(who), 1024):
                    some = who[at:at + 1024]
                    scores = queries[some] @ vectors[part].T
                    if len(part) > k:
                        lowest = np.partition(scores, -k, axis=1)[:, -k]
                        row, column = np.nonzero(scores >= np.maximum(lowest, floors[some])[:, None])
                    else:
                        row, column = np.nonzero(scores >= floors[some][:, None])
                    found.append(pd.DataFrame({"node": asking["node"].to_numpy()[some[row]], "other": names[column],
                                               "score": scores[row, column]}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "other": [], "score": []}).astype({"node": "int64", "other": "int64"})

    return score


def _candidates(asking: DataFrame, index: DataFrame, forest: Forest, k: int, kind: str, scratch: Scratch) -> DataFrame:
    """Pairs (node, other, score) from the buckets that the queries read."""
    probes = scratch.land(_probes(asking, forest, kind))
    blocks = scratch.land(probes.groupBy("tree", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("blocks")))
    sides = (probes.join(blocks, ["tree", "bucket"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))),
             index.join(blocks, ["tree", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    # Aliases tell the columns of the two sides apart: both have theirs from ``blocks``.
    asking, members = (side.select(*(F.col(c).alias(c) for c in side.columns)).groupBy("tree", "bucket", "block") for side in sides)
    return scratch.land(asking.cogroup(members).applyInPandas(_best_in_bucket(k), "node long, other long, score double"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The ``k`` nearest other rows (vec_id, embedding) of every row that ``is_query`` marks: query_id, rank from 1, vec_id and
    score, the inner product. Nearest first, ties to the smaller vec_id."""
    scratch = Scratch(vectors.sparkSession, "vector_search")
    kind = vectors.schema["embedding"].dataType.simpleString()
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length.n if length else 0))
    name = ["name1", "name2"]  # 128 bits that stand for a vector
    rows = rows.select("*", F.xxhash64("vector").alias("name1"), F.xxhash64("vector", F.lit(1)).alias("name2"))
    ids = scratch.land(rows.groupBy(*name, "vec_id").agg(F.max("asks").alias("asks")))
    classes = scratch.land(rows.groupBy(*name).agg(F.min("vec_id").alias("node"), F.first("vector").alias("vector"), F.max("asks").alias("asks")))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, longest = classes.agg(F.count(F.lit(1)), F.sqrt(F.max(norm))).first()
    sample = classes.filter(F.pmod(F.xxhash64("node"), F.lit(max(1, count))) < SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    forest = Forest(_matrix(sample) if count else np.zeros((0, 1)), longest or 1.0, max(0, int(np.ceil(np.log2(max(1, count) / leaf_rows)))), trees)

    def place(batches):
        for batch in batches:
            for tree, leaf in enumerate(forest.leaves(_matrix(batch.column(1))) if len(batch) else ()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(leaf), tree, np.int32)), pa.array(leaf >> BUCKET_LEAVES), pa.array(leaf), *batch.columns],
                    ["tree", "bucket", "leaf", "node", "vector"])

    index = classes.select("node", "vector").mapInArrow(place, f"tree int, bucket long, leaf long, node long, vector {kind}")
    asking = classes.filter("asks").select("node", "vector")
    # The k + 1 nearest with the query itself. Of a class only its smallest ids can be among them.
    first = _candidates(asking.withColumn("floor", F.lit(None).cast("double")), index, forest, k + 1, kind, scratch)
    place_of = lambda key, *order: F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    floors = (first.groupBy("node", "other").agg(F.max("score").alias("score"))
              .withColumn("place", place_of(["node"], F.desc("score"), "other")).filter(F.col("place") <= k + 1)
              .groupBy("node").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("floor")))
    more = _candidates(asking.join(floors.hint("merge"), "node"), index, forest, k + 1, kind, scratch)

    pairs = first.union(more).groupBy("node", "other").agg(F.max("score").alias("score"))
    pairs = pairs.withColumn("place", place_of(["node"], F.desc("score"), "other")).filter(F.col("place") <= k + 1)
    smallest = ids.withColumn("place", place_of(name, "vec_id")).filter(F.col("place") <= k + 1).drop("place", "asks")
    smallest = smallest.join(classes.select(*name, F.col("node").alias("other")).hint("merge"), name).select("other", "vec_id")
    best = (pairs.select("node", "other", "score").join(smallest.hint("merge"), "other")
            .withColumn("place", place_of(["node"], F.desc("score"), "vec_id")).filter(F.col("place") <= k + 1)
            .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best")))
    best = scratch.land(best.join(classes.select("node", *name).hint("merge"), "node").drop("node"))
    asked = ids.filter("asks").select(F.col("vec_id").alias("query_id"), *name).join(best.hint("merge"), name)
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all embeddings."""
    return nearest(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 20 == 0)
