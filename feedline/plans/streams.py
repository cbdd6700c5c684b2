"""Named queries backed by streaming jobs, plus the frame and number queries.

A streaming query runs its job over the dump with an ``availableNow`` trigger
into its own folder under the shared checkpoint folder, then reads the sink
back, so the result is exactly what the job published. A later call over the
same files resumes from the saved position and finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.changes import with_decoded
from feedline.functions.numbers import parse_int32, reject_reason
from feedline.session import job_dir, table_path
from feedline.sources.feed import read_frames, with_payload
from feedline.sources.numbers import keyed_numbers
from feedline.sources.topics import read_topic
from feedline.streaming import jobs

DEFAULT_LATENESS = "1 day"


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic read as a stream, every record as it came, key and value as text."""
    base = job_dir(spark, "topic_scan", table_path(data_dir, "change_log"))
    jobs.run(jobs.topic_scan(spark, table_path(data_dir, "change_log"), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def deduplicate_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic republished without copies: every record once, key and value as text."""
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "deduplicate_topic", source)
    jobs.run(jobs.deduplicate_topic(spark, source, f"{base}/topic", f"{base}/seen", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "record_ts")


def event_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data payload of every captured frame that has one."""
    frames = with_payload(read_frames(spark, table_path(data_dir, "change_frames")))
    return frames.select("frame_id", "capture", "received_at", "payload")


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed payloads published to the change topic, keyed by user, as compact JSON."""
    frames = table_path(data_dir, "change_frames")
    base = job_dir(spark, "feed_to_topic", frames)
    jobs.run(jobs.feed_to_topic(spark, frames, f"{base}/topic", f"{base}/rejects", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select("frame_id", "key", "value", "topic")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payloads that do not decode as a change, with reason and failing field."""
    frames = read_frames(spark, table_path(data_dir, "change_frames"))
    decoded = with_decoded(with_payload(frames), "payload")
    return decoded.filter(~F.col("valid")).select("frame_id", "capture", "payload", "reason", "field")


def multiply_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed numbers times ten with 32-bit wrap-around, as published by the streaming job."""
    base = job_dir(spark, "multiply_numbers", table_path(data_dir, "number_log"))
    jobs.run(jobs.multiply_numbers(spark, table_path(data_dir, "number_log"), f"{base}/out", f"{base}/rejects",
                                   f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("partition", "offset", "key", "value", "topic")


def number_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed number records whose value is not a 32-bit integer, with the reason."""
    env = read_topic(spark, table_path(data_dir, "number_log"))
    text = F.col("value").cast("string")
    return env.filter(parse_int32(text).isNull()).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), text.alias("value"),
        reject_reason(text).alias("reason"))


def keyed_number_source(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 0) -> DataFrame:
    """A seeded keyed number stream shaped like the number topic (key and value as text)."""
    shape = read_topic(spark, table_path(data_dir, "number_log")).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")).schema
    rows = keyed_numbers(spark, n=n, seed=seed)
    return rows.select("id", "record_ts", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in shape.fields])


def change_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final (window label, distinct-user count text) per server and hopping window, as the statistics topic holds them."""
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "change_statistics", source)
    jobs.run(jobs.change_quarantine(spark, source, f"{base}/rejects", f"{base}/quarantine_checkpoint"))
    jobs.run(jobs.change_statistics(spark, source, f"{base}/topic", f"{base}/checkpoint", lateness=DEFAULT_LATENESS))
    return jobs.latest_by_key(spark, f"{base}/topic")


def late_data_window(spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct users per server and hopping window where late records still update open windows.

    Records more than ``lateness`` behind the latest record time are dropped;
    every other record updates the windows holding it. The result is each
    window's last update.
    """
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "late_data_window", source, lateness)
    jobs.run(jobs.window_updates(spark, source, f"{base}/updates", f"{base}/checkpoint", lateness=lateness))
    return jobs.latest_window_counts(spark, f"{base}/updates")


def interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ten-second report once all input is read: lines of closed intervals, then the still-open ones."""
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "interval_report", source)
    jobs.run(jobs.change_quarantine(spark, source, f"{base}/rejects", f"{base}/quarantine_checkpoint"))
    jobs.run(jobs.interval_report(spark, source, f"{base}/report", f"{base}/checkpoint", lateness=DEFAULT_LATENESS))
    jobs.close_open_intervals(spark, f"{base}/checkpoint", f"{base}/report")
    return spark.read.text(f"{base}/report").select("value")


