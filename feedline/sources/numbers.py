"""Keyed number sources: the number topic dump and a seeded generator.

The generator replaces a one-record-a-second producer loop with a partitioned,
seeded source: key and value depend only on (seed, row id) through a 64-bit
hash, one salt per column, so any number of partitions or tasks yields the same
rows and keys vary independently of values.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STREAM_START = "2024-03-04 00:00:00"


def keyed_numbers(spark: SparkSession, n: int = 1_000_000, seed: int = 0, keys: int = 100, bound: int = 1000,
                  start: str = STREAM_START, partitions: int | None = None) -> DataFrame:
    """``n`` rows: id, record_ts (``start``, read as UTC, plus id seconds), key ``key-<k>`` with k < keys, value text < bound."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    k = F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("key")), F.lit(keys))
    v = F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("value")), F.lit(bound))
    base = F.lit(int(datetime.datetime.fromisoformat(start).replace(tzinfo=datetime.timezone.utc).timestamp())
                 * 1_000_000)
    return ids.select(
        "id",
        F.timestamp_micros(base + F.col("id") * 1_000_000).alias("record_ts"),
        F.concat(F.lit("key-"), k.cast("string")).alias("key"),
        v.cast("string").alias("value"),
    )
