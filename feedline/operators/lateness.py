"""How late records of a topic arrive, measured so that no task holds a whole partition of the topic.

A record's lateness is the greatest record time that its partition has shown so far, minus its own. The running maximum is
taken within blocks of offsets first; each block then only needs the one maximum of all blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 17  # 131,072 offsets are a block
COARSE_BITS = 20  # values within 1.05 seconds of each other are counted together at first


def with_lateness(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``partition`` and ``late_us``, in microseconds, for every record (partition, offset, timestamp)."""
    keys = ["partition", "block"]
    rows = records.select("partition", "offset", F.shiftright("offset", block_bits).alias("block"),
                          F.unix_micros("timestamp").alias("at"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys).agg(F.max("at").alias("latest")).select(*keys, F.max("latest").over(before).alias("earlier"))
    seen = F.greatest(F.max("at").over(Window.partitionBy(*keys).orderBy("offset")), "earlier")
    return rows.join(earlier, keys).select("partition", (seen - F.col("at")).alias("late_us"))


def lateness_summary(late: DataFrame, permille: dict[str, int]) -> DataFrame:
    """Per partition the number of records and of late ones, exact percentiles and the maximum of ``late_us``.

    ``permille`` names each percentile column; its value is the smallest lateness that at least so many thousandths of
    the records do not exceed. A coarse histogram finds the bucket that holds it, and only that bucket's values are sorted.
    """
    values = late.groupBy("partition", "late_us").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "bucket", F.shiftright("late_us", COARSE_BITS))
    buckets = values.groupBy("partition", "bucket").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("late_us") > 0, F.col("n")).otherwise(0)).alias("late"),
        F.max("late_us").alias("most"))
    whole, before = Window.partitionBy("partition"), Window.partitionBy("partition").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = buckets.select("partition", "bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("below"),
                             F.sum("n").over(whole).alias("records"), F.sum("late").over(whole).alias("late_records"),
                             F.max("most").over(whole).alias("max_us"))
    holds = F.lit(False)
    for share in permille.values():
        holds |= (1000 * F.col("below") < share * F.col("records")) & (
            1000 * (F.col("below") + F.col("n")) >= share * F.col("records"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("partition", "bucket").orderBy("late_us"))
    found = values.join(buckets.filter(holds).drop("n"), ["partition", "bucket"]).withColumn("upto", upto)
    return found.groupBy("partition").agg(
        F.first("records").alias("records"), F.first("late_records").alias("late_records"),
        *(F.min(F.when(1000 * F.col("upto") >= share * F.col("records"), F.col("late_us"))).alias(name)
          for name, share in permille.items()),
        F.first("max_us").alias("max_us"))
