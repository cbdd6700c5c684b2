"""Latest write per key, expiry, and the size of an expiring table over time.

"Latest" is decided by arrival order, never by payload content: the write with
the greatest (record time, partition, offset) wins. The choice is a ``max`` over
a struct whose leading fields are the arrival columns, a hash aggregate with a
map-side partial step, so a key written many times costs one row per task
before the shuffle and no sort of the whole key's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest."""
    rest = [c for c in df.columns if c not in order and c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def with_expiry(df: DataFrame, write_ts: str, ttl_seconds: int) -> DataFrame:
    """Add ``expires_at`` = the write's time plus the time to live."""
    return df.withColumn("expires_at", F.col(write_ts) + F.make_dt_interval(secs=F.lit(ttl_seconds)))


def live_at(df: DataFrame, as_of: F.Column) -> DataFrame:
    """Rows of an expiring table still live at ``as_of``."""
    return df.filter(F.col("expires_at") > as_of)


def live_counts_per_minute(writes: DataFrame, key: str, write_ts: str, ttl_seconds: int) -> DataFrame:
    """How many keys are live at each whole minute, empty minutes included.

    A key is live at minute m when its latest write at or before m was less than
    ``ttl`` before m, that is when some write falls in (m - ttl, m]. Each write
    covers a run of minutes; a key's overlapping runs are merged (a sort within
    the key only), each merged run adds +1 at its first minute and -1 after its
    last, and a running sum over the minute grid gives the count. The grid is as
    long as the time span, not the data.
    """
    minute_us = 60_000_000
    ttl_us = ttl_seconds * 1_000_000
    t = F.unix_micros(F.col(write_ts))
    first_minute = F.ceil(t / minute_us)
    last_minute = F.ceil((t + ttl_us) / minute_us) - 1
    spans = writes.select(F.col(key).alias("k"), first_minute.alias("a"), last_minute.alias("b"),
                          F.floor(t / minute_us).alias("m0"))
    bounds = spans.agg(F.min("m0"), F.max("m0"))
    # Writes of one key starting in the same minute collapse map-side to their longest
    # run, so a key written very often still has at most one row per minute of the span.
    spans = spans.groupBy("k", "a").agg(F.max("b").alias("b"))
    by_key = Window.partitionBy("k").orderBy("a", "b")
    prev_reach = F.max("b").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.select("k", "a", "b", F.when(prev_reach.isNull() | (F.col("a") > prev_reach + 1), 1)
                          .otherwise(0).alias("starts"))
    island = marked.select("k", "a", "b", F.sum("starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
                           .alias("island"))
    runs = island.groupBy("k", "island").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    deltas = (runs.select(F.col("a").alias("m"), F.lit(1).alias("d"))
              .unionByName(runs.select((F.col("b") + 1).alias("m"), F.lit(-1).alias("d")))
              .groupBy("m").agg(F.sum("d").alias("d")))
    lo, hi = bounds.first()
    spark = writes.sparkSession
    if lo is None:
        return spark.range(0).select(F.timestamp_micros(F.col("id")).alias("minute"), F.col("id").alias("live"))
    # No run starts before the first write's minute, so the grid can start there.
    # The running sum is ordered over the whole grid, one row per minute of the span.
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "m")
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    counted = (grid.join(deltas, "m", "left")
               .select("m", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).alias("live")))
    return counted.select(
        F.timestamp_micros(F.col("m") * minute_us).alias("minute"), F.col("live").cast("bigint").alias("live"))
