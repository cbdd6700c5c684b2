"""Iterative graph measures over an edge DataFrame: PageRank and connected components.

Both are loops of joins and aggregates that Spark distributes: each round
joins the current per-node values with the edges on the node id and
aggregates per target. Parallel edges are first collapsed into one weighted
edge, so a round shuffles distinct edges only. Each round's values (one row
per node) are checkpointed into the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute from there. The only values the driver sees per
round are scalars (the dangling rank mass and the convergence measure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import shared_dir



def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's values in the checkpoint folder.

    A round reads the previous values twice (to send them along edges and to
    keep every node), so without a cut the plan would double every round.
    """
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             rel_tol: float = 1e-6) -> DataFrame:
    """PageRank of every node on a directed multigraph; ranks are positive and sum to 1.

    rank(v) = (1 - d)/N + d * (sum over edges u->v of rank(u)/out(u) + D/N), where
    out(u) counts parallel edges and D is the rank held by nodes without
    out-edges. Power iteration stops when no rank moves by more than
    ``rel_tol`` of itself in a round; the remaining error is then within
    about d / (1 - d) times that. Each round runs one aggregate, which yields
    both that measure and the next round's dangling mass. Returns ``node, rank``.
    """
    shared_dir(edges.sparkSession)
    weighted = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                .groupBy("u", "v").agg(F.count(F.lit(1)).cast("double").alias("w")))
    out_deg = weighted.groupBy("u").agg(F.sum("w").alias("out"))
    links = weighted.join(out_deg, "u").select("u", "v", (F.col("w") / F.col("out")).alias("share"))
    links = links.checkpoint(eager=True)
    nodes = (weighted.select(F.col("u").alias("node")).union(weighted.select(F.col("v").alias("node")))
             .distinct())
    nodes = nodes.join(out_deg.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.col("out").isNull().alias("dangling"))
    nodes = nodes.checkpoint(eager=True)
    n, dangling_count = nodes.agg(F.count(F.lit(1)), F.sum(F.col("dangling").cast("long"))).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank")).limit(0)
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = (dangling_count or 0) / n
    while True:
        flow = (links.join(ranks.select(F.col("node").alias("u"), "rank"), "u")
                .groupBy("v").agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(flow.withColumnRenamed("v", "node"), "node", "left")
               .select("node", "dangling",
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("before")))
        new = _cut(new)
        moved, dangling_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.select("node", "dangling", "rank")
        if moved < rel_tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node with the smallest node id reachable from it, direction ignored.

    Each round sends every node's label across its edges and keeps the minimum
    seen (min-label propagation), then jumps labels one step further along the
    label chain (a label's own label), which shortens long paths. It stops when
    a round changes no label. Returns ``node, component``.
    """
    shared_dir(edges.sparkSession)
    pairs = (edges.select(F.col(a).alias("x"), F.col(b).alias("y"))
             .filter(F.col("x") != F.col("y")))
    undirected = (pairs.union(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct())
    undirected = undirected.checkpoint(eager=True)
    nodes = (edges.select(F.col(a).alias("node")).union(edges.select(F.col(b).alias("node"))).distinct())
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        sent = (undirected.join(labels.select(F.col("node").alias("x"), "label"), "x")
                .groupBy(F.col("y").alias("node")).agg(F.min("label").alias("seen")))
        merged = (labels.join(sent, "node", "left")
                  .select("node", "label", F.least("label", F.coalesce("seen", "label")).alias("next")))
        jumped = (merged.alias("m").join(merged.select(F.col("node").alias("j"), F.col("next").alias("jl")).alias("n"),
                                         F.col("m.next") == F.col("n.j"), "left")
                  .select("node", "label", F.least("next", F.coalesce("jl", "next")).alias("next")))
        jumped = _cut(jumped)
        changed = jumped.filter(F.col("next") != F.col("label")).limit(1).count()
        labels = jumped.select("node", F.col("next").alias("label"))
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
