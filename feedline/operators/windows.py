"""Distinct-member measures per key, overall and over hopping or tumbling time windows.

Distinct counts are exact: Spark plans ``count(DISTINCT member)`` as a partial
aggregate on (key, window, member) before the shuffle, so a hot member on a hot
key (one bot writing a third of a server's records) collapses to one row per
task before anything moves, and the final count per (key, window) sees at most
one row per distinct member.
"""

from __future__ import annotations

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import shared_dir


def distinct_sets(df: DataFrame, key: str, member: str) -> DataFrame:
    """One row per key with the sorted set of its distinct members.

    Members are de-duplicated with a map-side combine first, so the collected
    array holds distinct members only, never raw rows.
    """
    pairs = df.select(key, member).where(F.col(member).isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.array_sort(F.collect_list(member)).alias("users"))


def distinct_counts(df: DataFrame, key: str, member: str) -> DataFrame:
    """Distinct members and rows per key."""
    return df.groupBy(key).agg(F.count_distinct(member).alias("users"), F.count(F.lit(1)).alias("records"))


def windowed_distinct(df: DataFrame, key: str, member: str, ts: str, size: str, slide: str | None = None,
                      approx_rsd: float | None = None) -> DataFrame:
    """Distinct members per key and event-time window ``[start, start + size)``.

    Windows start on multiples of ``slide`` (``size`` when tumbling) from the UTC
    epoch; a row falls in every window holding its time. With ``approx_rsd`` the
    count is a HyperLogLog++ estimate of that relative standard deviation, whose
    sketch is merged across tasks instead of shuffling members.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    measure = (F.approx_count_distinct(member, approx_rsd) if approx_rsd
               else F.count_distinct(member))
    return (df.groupBy(key, win.alias("w"))
            .agg(measure.alias("users"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "users"))


def running_distinct(df: DataFrame, key: str, member: str, ts: str, size: str, slide: str,
                     order: list[str], bucket_seconds: int = 1) -> DataFrame:
    """Running distinct count each window emits as its records arrive.

    One row per input row and window holding it: the number of distinct members
    among that window's rows up to and including this one in ``order``.

    ``order`` starts with ``ts``. Time is cut into slots of which every window is made up.
    A member counts from its first arrival in the window, which is also its first in
    a slot: it counts in those of the slot's windows that begin after the last slot
    the member was seen in. So first arrivals come from a partial aggregate per slot
    (skew-safe), and rows are sorted and moved once, not once per window.

    A prefix sum over arrival order gives each row its counts, one for each of its windows
    side by side; only then does the row become one row per window. The sum is split into
    cells, short stretches of a slot, so that a hot key is spread over many tasks: per-cell
    totals of first arrivals give each cell its starting offset per window, and only the
    rows of one cell are sorted together.
    """
    spark = df.sparkSession
    length, step = (span // timedelta(microseconds=1) for span in spark.sql(f"SELECT INTERVAL {size}, INTERVAL {slide}").first())
    slot = gcd(length, step)
    begin = lambda time, span: time - F.pmod(time, F.lit(span))
    # The input feeds three branches; its narrow projection is materialised once in
    # the checkpoint folder so that upstream work (such as decoding) is not repeated.
    shared_dir(spark)
    narrow = (df.select(key, member, ts, *[c for c in order if c not in (key, member, ts)])
              .filter(F.col(ts).isNotNull()).checkpoint(eager=True))
    rows = narrow.select(key, member, F.struct(*order).alias("_arrival"), begin(F.unix_micros(F.col(ts)), slot).alias("_slot"))
    cell = F.greatest("_slot", begin(F.unix_micros(f"_arrival.{ts}"), bucket_seconds * 1_000_000)).alias("_cell")

    def starts(slot_start: Column) -> Column:
        """Starts of the windows that hold a slot, the latest first."""
        earliest = slot_start + slot - length
        return F.sequence(begin(slot_start, step), earliest + F.pmod(-earliest, F.lit(step)), F.lit(-step))

    firsts = (rows.groupBy(key, member, "_slot").agg(F.min("_arrival").alias("_arrival"))
              .select(key, "_slot", "_arrival", F.lag("_slot").over(Window.partitionBy(key, member).orderBy("_slot")).alias("_seen")))
    new_in = F.filter(starts(F.col("_slot")), lambda start: F.col("_seen").isNull() | (start > F.col("_seen")))
    # A first arrival adds one to its ``_new`` latest windows; a row, with none, asks for the counts of all its windows.
    events = (firsts.select(key, cell, "_arrival", F.size(new_in).alias("_new")).filter(F.col("_new") > 0)
              .unionByName(rows.select(key, cell, "_arrival", F.lit(0).alias("_new"))))
    added = [F.count_if(F.col("_new") > nth) for nth in range(-(-length // step))]

    windows_of = F.posexplode(starts(begin(F.col("_cell"), slot))).alias("_nth", "_start")
    per_window = (events.groupBy(key, "_cell").agg(F.array(*added).alias("_added")).select(key, "_cell", "_added", windows_of)
                  .select(key, "_cell", "_nth", "_start", F.get("_added", "_nth").alias("_n")))
    earlier = Window.partitionBy(key, "_start").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_window.select(key, "_cell", "_nth", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
               .groupBy(key, "_cell").agg(F.array(*[F.sum(F.when(F.col("_nth") == nth, F.col("_base"))) for nth in range(len(added))]).alias("_before")))

    within = (Window.partitionBy(key, "_cell").orderBy("_arrival", F.desc("_new"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.select("*", F.array(*[n.over(within) for n in added]).alias("_run")).filter(F.col("_new") == 0)
    return counted.join(offsets.hint("merge"), [key, "_cell"]).select("*", windows_of).select(
        *[F.col(f"_arrival.{c}").alias(c) for c in order if c not in (ts,)],
        key,
        F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + length).alias("window_end"),
        (F.get("_before", "_nth") + F.get("_run", "_nth")).cast("bigint").alias("users"),
    )


def interval_grid(df: DataFrame, ts: str, period_seconds: int) -> DataFrame:
    """Every ``period`` interval from the one holding the earliest time to the one holding the latest.

    Only the two bounds are aggregated (one scalar row reaches the driver); the
    grid is generated in parallel by ``spark.range`` and is as long as the time
    span, not the data. Empty input gives an empty grid.
    """
    period_us = period_seconds * 1_000_000
    lo, hi = df.agg(F.min(F.unix_micros(F.col(ts))), F.max(F.unix_micros(F.col(ts)))).first()
    spark = df.sparkSession
    if lo is None:
        return spark.range(0).select(F.timestamp_micros(F.col("id")).alias("interval_start"),
                                     F.timestamp_micros(F.col("id")).alias("interval_end"))
    first = (lo // period_us) * period_us
    count = (hi // period_us) * period_us // period_us - first // period_us + 1
    steps = spark.range(0, count)
    start = F.lit(first) + F.col("id") * period_us
    return steps.select(F.timestamp_micros(start).alias("interval_start"),
                        F.timestamp_micros(start + period_us).alias("interval_end"))


def sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Activity sessions per key: runs of rows whose consecutive times are at most ``gap`` apart.

    Rows are first summarised per key and minute, or per gap if that is shorter (first and last time, row
    count) with a map-side partial aggregate, so a key holding a large share of
    all rows still yields at most one row per minute (or gap) of its span. A gap wider
    than ``gap`` can only fall between two such summaries, so sessions built from
    the summaries are exact. Returns ``keys``, session_start, session_end and
    records.
    """
    us = F.unix_micros(F.col(ts))
    minute = F.floor(us / (min(60, max(1, gap_seconds)) * 1_000_000))
    per_minute = (df.select(*keys, minute.alias("_m"), us.alias("_t"))
                  .groupBy(*keys, "_m")
                  .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("_n")))
    by_key = Window.partitionBy(*keys).orderBy("_m")
    starts = per_minute.select(
        "*", F.when(F.lag("_hi").over(by_key).isNull()
                    | (F.col("_lo") - F.lag("_hi").over(by_key) > gap_seconds * 1_000_000), 1)
        .otherwise(0).alias("_new"))
    numbered = starts.select("*", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
                             .alias("_session"))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("records"))
            .select(*keys, F.timestamp_micros("_lo").alias("session_start"),
                    F.timestamp_micros("_hi").alias("session_end"), F.col("records").cast("bigint")))
