"""Move a sharded table to new shard capacities by minimum-cost flow, moving as few bytes as possible.

Each old shard is cut into a fixed number of blocks by document hash. Spark sums rows and bytes per
block; from these bounded sums the driver solves a flow network (old shards supply their bytes, new shards take their
capacity, staying costs nothing and moving costs one per byte) and gives whole blocks to the shards the flow
names. Only shards that lose or gain blocks are written again.

Defined cases: null text has no bytes but takes up its row; rows that repeat an id are separate rows of the
same block; an empty table gives empty shards. Shards differ by about the smallest block of an old shard; a
document larger than that cannot be split.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch, hash_bits
from feedline.session import table_path

ROW_BYTES = 8
BLOCKS = 1024


def cheapest_flow(supply: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard at least cost, if a byte costs 0 where it is and 1 elsewhere.

    Successive shortest paths: with these costs the free arcs (a shard to itself) fill first, and then
    every path from a surplus to a gap costs the same one per byte, so any order is optimal.
    """
    sent = {(s, s): min(n, capacity.get(s, 0)) for s, n in supply.items()}
    gaps = [[t, room - sent.get((t, t), 0)] for t, room in sorted(capacity.items())]
    for s, n in sorted(supply.items()):
        n -= sent[s, s]
        while n > 0:
            t, room = gaps[-1]
            if room:
                step = min(n, room)
                sent[s, t] = sent.get((s, t), 0) + step
                gaps[-1][1] -= step
                n -= step
            else:
                gaps.pop()
    return {arc: n for arc, n in sent.items() if n}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block), given (old shard, block, bytes) and equal capacities.

    Large blocks go first, each to the arc of its shard with the most flow left; what no arc has room for fills
    the emptiest shards.
    """
    supply: dict[int, int] = {}
    for old, _, size in blocks:
        supply[old] = supply.get(old, 0) + size
    total = sum(supply.values())
    capacity = {t: total // shards + (t < total % shards) for t in range(shards)}
    arcs: dict[int, list[tuple[int, int, int]]] = {}
    for (old, new), n in cheapest_flow(supply, capacity).items():
        arcs.setdefault(old, []).append((-n, old != new, new))
    for heap in arcs.values():
        heapq.heapify(heap)
    placed, room, late = {}, dict(capacity), []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        left, moved, new = arcs[old][0] if old in arcs else (0, True, 0)
        if -left >= size and room[new] >= size:
            heapq.heapreplace(arcs[old], (left + size, moved, new))
            placed[old, block] = new
            room[new] -= size
        else:
            late.append((old, block, size))
    heap = [(-n, t) for t, n in room.items()]
    heapq.heapify(heap)
    for old, block, size in late:
        left, new = heap[0]
        heapq.heapreplace(heap, (left + size, new))
        placed[old, block] = new
    return placed


def reshard(documents: DataFrame, old_shard: Column, shards: int, folder: str, blocks: int = BLOCKS) -> DataFrame:
    """Write the shards that change to ``folder`` (one subfolder each) and return all rows with ``shard`` and ``slot``.

    ``documents`` keeps its columns. ``slot`` counts a shard's rows from 0 without gaps: each block has a
    range of slots, known from the block sums, and numbers its own rows within it.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", old_shard.cast("int").alias("old"),
                            F.pmod(hash_bits(F.col("doc_id"), salt=8), F.lit(blocks)).cast("int").alias("block"),
                            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("bytes"))
    sums = rows.groupBy("old", "block").agg(F.sum("bytes"), F.count(F.lit(1))).collect()  # old shards x blocks
    placed = place_blocks([(old, block, size) for old, block, size, _ in sums], shards)
    first, plan = dict.fromkeys(range(shards), 0), []
    for old, block, _, n in sorted(sums):
        new = placed[old, block]
        plan.append((old, block, new, first[new]))
        first[new] += n
    changed = {s for old, _, new, _ in plan if old != new for s in (old, new)}
    plan = spark.createDataFrame([(*p, p[2] in changed) for p in plan],
                                 "old int, block int, shard int, first long, changed boolean")
    within = Window.partitionBy("old", "block").orderBy("doc_id", "bytes")
    rows = (rows.join(F.broadcast(plan), ["old", "block"])
            .withColumn("slot", F.col("first") + F.row_number().over(within) - 1))
    rows.filter("changed").select("row", "slot", "shard").write.partitionBy("shard").parquet(folder)
    written = (spark.read.schema(rows.select("row", "slot", "shard").schema).parquet(folder))
    if len(changed) < shards:
        written = written.union(rows.filter("not changed").select("row", "slot", "shard"))
    return written.select("row.*", "shard", "slot")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grow 16 hash shards of the documents to 24 of near equal bytes; size, checksum and place as read back."""
    documents = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    old = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    rows = reshard(documents, old, 24, Scratch(spark, "sharding").folder())
    text = F.coalesce("text", F.lit(""))
    return rows.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
