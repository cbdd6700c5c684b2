"""Versions of keyed rows over time: runs of writes that leave a key's row as it was count as one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(writes: DataFrame, key: str, ts: str, order: list[str], fields: list[str], bucket_seconds: int = 60) -> DataFrame:
    """One row per key and version: ``version`` from 1, the ``fields``, ``valid_from`` (``ts`` of the version's first write) and
    ``valid_to`` (that of the next version, null for the last).

    ``order`` starts with ``ts``. A row without a time comes before all others. A write equal to the one before it in all
    ``fields`` (null equals null) continues its version.

    A key's writes are never sorted as a whole. They are cut into spans of time, and one small row per key and span tells the
    next span how the last one ended, so that a key written very often is spread over many tasks.
    """
    span = F.coalesce(F.floor(F.unix_micros(ts) / (bucket_seconds * 1_000_000)), F.lit(-2**62))
    rows = writes.select(key, F.col(ts).alias("_ts"), F.struct(*order).alias("_at"), F.struct(*fields).alias("_row"), span.alias("_span"))
    inside = Window.partitionBy(key, "_span").orderBy("_at", "_row")
    spans = Window.partitionBy(key).orderBy("_span")

    ends = rows.groupBy(key, "_span").agg(F.max(F.struct("_at", "_row")).alias("_end"))
    ends = ends.select(key, "_span", F.lag("_end._row").over(spans).alias("_earlier"))
    starts = (rows.withColumn("_before", F.lag("_row").over(inside)).join(ends, [key, "_span"])
              .filter(~F.coalesce("_before", "_earlier").eqNullSafe(F.col("_row"))).drop("_before", "_earlier"))

    firsts = starts.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_at", "_ts")).alias("_first"))
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(key, "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_count"),
                           F.lead("_first._ts").over(spans).alias("_later"))
    return starts.select("*", F.row_number().over(inside).alias("_place"), F.lead("_ts").over(inside).alias("_next")).join(
        firsts, [key, "_span"]).select(
        key, (F.col("_count") + F.col("_place")).alias("version"), *[F.col(f"_row.{c}").alias(c) for c in fields],
        F.col("_ts").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"))
