"""Named batch queries over the change topic dump (``change_log``) and the stored keyed table.

Each function takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.timefmt import report_line, window_label
from feedline.operators import lateness, latest, records, windows
from feedline.schemas import ARRIVAL, KEYED_TABLE
from feedline.session import table_path
from feedline.sources.topics import inspect_lines, read_topic

HOPPING_SIZE = "5 minutes"
HOPPING_SLIDE = "1 minute"
REPORT_PERIOD = "10 seconds"
REPORT_PERIOD_SECONDS = 10
TTL_SECONDS = 3600
NAMESPACE = "wikipedia"
SET_NAME = "changes"


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change_log record unwrapped and decoded (valid or not)."""
    return records.decode_topic(read_topic(spark, table_path(data_dir, "change_log")))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change_log records that decode, typed, with position and record time."""
    return records.decoded(change_records(spark, data_dir))


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record: position, record time, whether it decodes, and the six fields."""
    return change_records(spark, data_dir).select(
        "partition", "offset", "record_ts", "valid", "bot", "id", "server_name", "timestamp", "title", "user")


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: records that are null or do not decode, with reason and failing field."""
    return records.rejects(change_records(spark, data_dir))


def encode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes written back as compact six-field JSON."""
    return records.encode(changes(spark, data_dir), "partition", "offset")


def filter_has_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes with a payload time."""
    return records.has_timestamp(changes(spark, data_dir))


def filter_storable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes with both id and payload time."""
    return records.storable(changes(spark, data_dir))


def rekey_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decodable records keyed by server name, value text unchanged."""
    return records.rekey(change_records(spark, data_dir), F.col("server_name"))


def project_table_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storable write shaped as a keyed-table row."""
    return records.table_row(records.storable(changes(spark, data_dir)))


def project_kv_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storable write shaped as a key-value record."""
    return records.kv_record(records.storable(changes(spark, data_dir)), NAMESPACE, SET_NAME)


def topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable inspection line per record of the topic dump."""
    return inspect_lines(read_topic(spark, table_path(data_dir, "change_log")))


def distinct_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted set of distinct users per server over the whole topic."""
    return windows.distinct_sets(changes(spark, data_dir), "server_name", "user")


def distinct_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and records per server over the whole topic."""
    return windows.distinct_counts(changes(spark, data_dir), "server_name", "user")


def hopping_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per server in 5-minute windows advancing every minute, on record time."""
    return windows.windowed_distinct(changes(spark, data_dir), "server_name", "user", "record_ts",
                                     HOPPING_SIZE, HOPPING_SLIDE)


def approx_hopping_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per server and hopping window (1% relative error)."""
    return windows.windowed_distinct(changes(spark, data_dir), "server_name", "user", "record_ts",
                                     HOPPING_SIZE, HOPPING_SLIDE, approx_rsd=0.01)


def tumbling_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per server in 10-second intervals, for changes with a payload time."""
    return windows.windowed_distinct(records.has_timestamp(changes(spark, data_dir)), "server_name", "user",
                                     "record_ts", REPORT_PERIOD)


def window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-user count per record and hopping window, in arrival order."""
    return windows.running_distinct(changes(spark, data_dir), "server_name", "user", "record_ts",
                                    HOPPING_SIZE, HOPPING_SLIDE, order=ARRIVAL)


def tick_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free grid of 10-second intervals over the topic's record times."""
    env = read_topic(spark, table_path(data_dir, "change_log"))
    return windows.interval_grid(env, "timestamp", REPORT_PERIOD_SECONDS)


def hopping_labels(counts: DataFrame) -> DataFrame:
    """Window label and count text, the statistics topic's record shape."""
    return counts.select(window_label(F.col("server_name"), F.col("window_start"), F.col("window_end")).alias("key"),
                         F.col("users").cast("string").alias("value"))


def report_lines(counts: DataFrame) -> DataFrame:
    """One report line per server and interval."""
    return counts.select(report_line(F.col("window_start"), F.col("window_end"),
                                     F.col("server_name"), F.col("users")).alias("value"))


def _table_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.table_row(records.storable(changes(spark, data_dir)))


def ttl_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of live ids at each whole minute of the stream."""
    writes = records.storable(changes(spark, data_dir)).select("id", "record_ts")
    return latest.live_counts_per_minute(writes, "id", "record_ts", TTL_SECONDS)


def table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc SQL over the stored keyed table: four columns of every row."""
    spark.read.schema(KEYED_TABLE).parquet(table_path(data_dir, "change_rows")).createOrReplaceTempView("changes")
    return spark.sql("SELECT id, `user`, server_name, `timestamp` FROM changes")


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined change records per hour of record time, reason and failing field, to watch feed quality."""
    rejected = records.rejects(change_records(spark, data_dir))
    return (rejected.groupBy(F.window("record_ts", "1 hour").start.alias("hour"), "reason", "field")
            .agg(F.count(F.lit(1)).alias("records")))


def bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and 5-minute hopping window: records and distinct users, overall and from bots.

    Both distinct counts are exact and come from one aggregate; Spark expands
    the two distinct measures into one partial aggregate per measure before
    the shuffle, so hot users still collapse map-side.
    """
    changes_ = changes(spark, data_dir)
    win = F.window("record_ts", HOPPING_SIZE, HOPPING_SLIDE)
    bot_user = F.when(F.col("bot"), F.col("user"))
    return (changes_.groupBy("server_name", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("bot"), 1)).alias("bot_records"),
                 F.count_distinct("user").alias("users"), F.count_distinct(bot_user).alias("bot_users"))
            .select("server_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records", "bot_records", "users", "bot_users"))


def server_user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour of record time: distinct users, and how many of them appear there for the first time.

    A user's first hour on a server comes from a partial aggregate on (server,
    user); the hourly distinct count from another. Joining the two per (server,
    hour) touches one row per distinct user, never raw records.
    """
    hourly = changes(spark, data_dir).select("server_name", "user",
                                             F.window("record_ts", "1 hour").start.alias("hour"))
    active = hourly.groupBy("server_name", "hour").agg(F.count_distinct("user").alias("users"))
    first = (hourly.groupBy("server_name", "user").agg(F.min("hour").alias("hour"))
             .groupBy("server_name", "hour").agg(F.count(F.lit(1)).alias("new_users")))
    return (active.join(first, ["server_name", "hour"], "left")
            .select("server_name", "hour", "users", F.coalesce("new_users", F.lit(0)).alias("new_users"),
                    (F.col("users") - F.coalesce("new_users", F.lit(0))).alias("returning_users")))


SESSION_GAP_SECONDS = 1800


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editing sessions per server and user: record-time runs with no gap over 30 minutes, with record counts."""
    return windows.sessions(changes(spark, data_dir), ["server_name", "user"], "record_ts", SESSION_GAP_SECONDS)


TOP_TITLES = 10


def busiest_titles(spark: SparkSession, data_dir: str, top: int = TOP_TITLES) -> DataFrame:
    """Per server and hour of record time, the ``top`` titles with the most distinct editors (ties by title).

    The distinct count is a partial aggregate on (server, hour, title, user);
    ranking then sorts one row per title within each (server, hour).
    """
    edits = changes(spark, data_dir).select("server_name", "title", "user",
                                            F.window("record_ts", "1 hour").start.alias("hour"))
    counted = edits.groupBy("server_name", "hour", "title").agg(F.count_distinct("user").alias("editors"))
    order = Window.partitionBy("server_name", "hour").orderBy(F.col("editors").desc(), F.col("title"))
    return (counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("server_name", "hour", "rank", "title", "editors"))


BURST_FACTOR = 3.0
BURST_HISTORY_MINUTES = 60


def edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a server's record count exceeds three times its mean over the preceding hour.

    Counts per (server, minute) come from a partial aggregate; the trailing sum
    is a range window over those per-minute rows (empty minutes count as zero),
    so each server's window holds one row per active minute, not its records.
    Only minutes at least an hour after the server's first record are judged.
    """
    per_minute = (changes(spark, data_dir)
                  .select("server_name", F.floor(F.unix_micros("record_ts") / 60_000_000).alias("m"))
                  .groupBy("server_name", "m").agg(F.count(F.lit(1)).alias("records")))
    trailing = (Window.partitionBy("server_name").orderBy("m")
                .rangeBetween(-BURST_HISTORY_MINUTES, -1))
    first = Window.partitionBy("server_name")
    scored = per_minute.select(
        "server_name", "m", "records",
        (F.coalesce(F.sum("records").over(trailing), F.lit(0)) / F.lit(BURST_HISTORY_MINUTES)).alias("trailing_mean"),
        F.min("m").over(first).alias("first_m"))
    bursts = scored.filter((F.col("m") >= F.col("first_m") + BURST_HISTORY_MINUTES)
                           & (F.col("records") > F.lit(BURST_FACTOR) * F.col("trailing_mean")))
    return bursts.select("server_name", F.timestamp_micros(F.col("m") * 60_000_000).alias("minute"),
                         F.col("records").cast("bigint"), F.col("trailing_mean").cast("double"))


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far records arrive behind record time, per partition of the change topic: the facts for choosing a lateness bound.

    Every record counts, also null and malformed ones.
    """
    late = lateness.with_lateness(read_topic(spark, table_path(data_dir, "change_log")))
    return lateness.lateness_summary(late, {"p99_us": 990, "p999_us": 999})
