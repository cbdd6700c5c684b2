"""MinHash near-duplicates by a signature-coordinate inverted join.

Texts with equal shingle sets are one class from the start. Each class is posted under the values of its signature's
coordinates, ``TOGETHER`` coordinates at a time, so that lists hold texts that are alike and stay short as a corpus grows. Lists
of one class are skipped.

First each class meets one other: the leader of a list it is in, whose lists are the longest. Most copies are linked by that. Only
lists whose members are still in different components go on. There all members meet by their signatures, and those that agree with
a member of another component in ``MATCHES`` coordinates meet again on the full sets. A link is returned only when it joins two
components, so that the number of links never exceeds that of the members.

At similarity 0.8 a pair agrees in 51 of 64 coordinates on average. In fewer than 37, or in no group of coordinates as a whole,
it agrees about once in 30,000 times; nothing else is left out.

Defined cases: null and blank texts have no shingles and are linked with nothing; a text shorter than a shingle is one
shingle; rows that repeat an id count as copies; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.llm.words import mix64, portions, shingle_sets, signatures
from feedline.operators.graph import connected_components
from feedline.session import table_path

COORDINATES = 64
MATCHES = 37
TOGETHER = 5
# Four ways to deal the coordinates into groups.
GROUPS = np.array([[(step * (TOGETHER * group + k) + step) % COORDINATES for k in range(TOGETHER)]
                   for step in (1, 11, 19, 29) for group in range(COORDINATES // TOGETHER)])
BLOCK = 10_000
BATCH = 2000


def _signed(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the shingle set, and the signature."""

    def sign(batches):
        for batch in portions(batches):
            hashes, starts = shingle_sets(batch.column(1), width)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix64(hashes + np.uint64(1)))]
            names = [pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for s in sums]
            table = signatures(hashes, starts, COORDINATES).view(np.int32)
            offsets = pa.array(np.arange(len(table) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), *names, pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))],
                ["doc_id", "n_shingles", "name1", "name2", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, name1 long, name2 long, signature array<int>")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """node and its full shingle set, from node and text. Shingles are the same 64-bit hashes that ``n_shingles`` counts, so
    that overlaps and sizes fit together also for very long texts."""

    def expand(batches):
        for batch in portions(batches):
            hashes, starts = shingle_sets(batch.column(1), width)
            sets = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(hashes.view(np.int64))).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(expand, "node long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar."""
    common, n_a, n_b = F.size(F.array_intersect("of_a", "of_b")).cast("long"), F.size("of_a"), F.size("of_b")
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")).hint("merge"), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")).hint("merge"), "b")
            .filter(100 * common >= percent * (n_a + n_b - common)).select("a", "b"))


def _retained(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose signatures agree often enough."""
    equal = F.zip_with("sign_a", "sign_b", lambda x, y: (x == y).cast("int"))
    return (pairs.join(classes.select(F.col("node").alias("a"), F.col("signature").alias("sign_a")).hint("merge"), "a")
            .join(classes.select(F.col("node").alias("b"), F.col("signature").alias("sign_b")).hint("merge"), "b")
            .filter(F.aggregate(equal, F.lit(0), lambda found, one: found + one) >= MATCHES).select("a", "b").distinct())


def _lists(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """The posting lists of two members or more: value, place (which group of coordinates), node, found (members)."""
    keys = [F.xxhash64(F.lit(place), *(F.col("signature")[int(i)] for i in group)) for place, group in enumerate(GROUPS)]
    posted = classes.filter("node is not null").select("node", F.posexplode(F.array(*keys)).alias("place", "value"))
    counts = scratch.land(posted.groupBy("value").agg(F.count(F.lit(1)).alias("found")).filter("found > 1"))
    lists = scratch.land(posted.join(counts, "value").select("value", "place", "node", "found"))
    scratch.drop(counts)
    return lists


def _first_pairs(lists: DataFrame) -> DataFrame:
    """One pair (a, b) for each node b that is not the leader of all its lists; a is the leader with the longest lists."""
    ranks = lists.groupBy("node").agg(F.sum("found").alias("rank"))
    leaders = lists.join(ranks, "node").groupBy("value").agg(F.max(F.struct("rank", "node")).alias("leader"))
    return (lists.join(leaders, "value").filter("node != leader.node").groupBy(F.col("node").alias("b"))
            .agg(F.max("leader").alias("leader")).select(F.col("leader.node").alias("a"), "b"))


def _meet(lists: DataFrame, facts: DataFrame, compare, schema: str, weight: str = "1") -> DataFrame:
    """Give the members of each list (value, node, ...), with their ``facts``, to ``compare``.

    Short lists come many at a time, longer ones alone, and each member once. Only a list whose members weigh more than ``BLOCK``, so that
    a task should not hold it, is dealt into blocks. Every two of these meet in a call of their own (``left`` and ``right``; ``own`` is
    a member's block).
    """
    batches = int(lists.agg(F.sum(F.expr(weight))).first()[0] or 0) // BATCH + 1
    weights = lists.groupBy("value").agg(F.sum(F.expr(weight)).alias("weight"))
    members = lists.join(weights, "value").withColumn("blocks", F.ceil(F.col("weight") / BLOCK))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.withColumns({
        "batch": F.when(F.col("weight") <= min(BATCH, BLOCK), F.pmod("value", F.lit(batches))).otherwise(F.col("value")),
        "left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("weight", "blocks", "other")
    return members.join(facts.hint("merge"), "node").groupBy("batch", "left", "right").applyInPandas(
        lambda rows: _each_list(rows, compare), schema)


def _each_list(rows: pd.DataFrame, compare) -> pd.DataFrame:
    rows = rows.sort_values("value", ignore_index=True)
    values = rows["value"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    return pd.concat([compare(rows.iloc[a:b]) for a, b in zip(edges, edges[1:])])


def _outside_largest(components: np.ndarray) -> np.ndarray:
    """The members outside the largest component: each pair from two components has one of them."""
    _, which, counts = np.unique(components, return_inverse=True, return_counts=True)
    return np.flatnonzero(which != counts.argmax())


def _alike(members: pd.DataFrame) -> pd.DataFrame:
    """The members of a list whose signatures agree often enough with one in another component.

    A pair that shares several lists meets in the first only.
    """
    signatures = np.ascontiguousarray(np.stack(members["signature"].to_numpy()).T)
    components, own = members["component"].to_numpy(), members["own"].to_numpy()
    place, across = members["place"].iat[0], members["left"].iat[0] != members["right"].iat[0]
    found = np.zeros(len(members), bool)
    for i in _outside_largest(components):
        equal = signatures == signatures[:, i:i + 1]
        near = (equal.sum(axis=0, dtype=np.uint8) >= MATCHES) & (components != components[i])
        near = np.flatnonzero(near & (own != own[i]) if across else near)
        near = near[equal[:, near][GROUPS].all(axis=1).argmax(axis=0) == place]
        found[near] = True
        found[i] |= len(near) > 0
    return members.loc[found, ["value", "node", "component", "n_shingles"]]


def _joining_links(percent: int):
    """Links between members of a list, by full sets, that join its components."""

    def join(members: pd.DataFrame) -> pd.DataFrame:
        nodes, components, sets = members["node"].to_numpy(), members["component"].to_numpy().copy(), members["shingles"].to_numpy()
        sizes = np.array([len(one) for one in sets])
        starts, links = np.cumsum(sizes) - sizes, []
        names, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(names), np.int64)
        for i in _outside_largest(components):
            if (components == components[i]).all():
                continue
            mine = shingles[starts[i]:starts[i] + sizes[i]]
            held[mine] = 1
            common = np.add.reduceat(held[shingles], starts)
            held[mine] = 0
            for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)):
                if components[j] != components[i]:
                    links.append((nodes[i], nodes[j]))
                    components[components == components[j]] = components[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return join


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document (doc_id, text): ``n_shingles`` and ``component_id``, the smallest doc_id that links of at least
    ``percent`` similarity on shingles of ``width`` words lead to."""
    scratch = Scratch(documents.sparkSession, "near_dedup")
    signed = scratch.land(_signed(documents, width))
    classes = scratch.land(signed.filter("n_shingles > 0").groupBy("name1", "name2").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.min_by("signature", "doc_id").alias("signature")))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets_of = lambda nodes: scratch.land(_sets(texts.join(nodes.distinct().hint("merge"), "node", "left_semi"), width))

    lists = _lists(classes, scratch)
    pairs = scratch.land(_retained(_first_pairs(lists), classes))
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    found = scratch.land(_linked(pairs, sets, percent))
    scratch.drop(pairs, sets)
    components = scratch.land(connected_components(found))

    # Lists whose members are not all in one component yet.
    members = lists.join(components, "node", "left").select("value", "place", "node", F.coalesce("component", "node").alias("component"))
    open_ = members.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    members = scratch.land(members.join(open_.select("value"), "value", "left_semi"))
    scratch.drop(lists, components)
    alike = scratch.land(_meet(members, classes.select("node", "n_shingles", "signature"), _alike,
                               "value long, node long, component long, n_shingles long").distinct())
    sets = sets_of(alike.select("node"))
    more = scratch.land(_meet(alike, sets, _joining_links(percent), "a long, b long", "1 + n_shingles div 100"))
    scratch.drop(members, alike, sets)

    components = scratch.land(connected_components(found.union(more)))
    named = classes.join(components, "node", "left").select("name1", "name2", F.coalesce("component", "node").alias("component"))
    return signed.drop("signature").join(named, ["name1", "name2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike, and the document that stays."""
    rows = near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), width=2)
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))
